"""Corpus operators with default settings, run on a folder containing the ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfmark.llm.columns import digest, sanitize_text
from shelfmark.llm.fingerprints import fingerprint_documents
from shelfmark.llm.language import identify_languages, train_language_filters
from shelfmark.llm.mixing import mix_sources, tempered_weights
from shelfmark.llm.near_duplicates import near_duplicate_classes
from shelfmark.llm.pieces import encode_pieces
from shelfmark.llm.quality import LINE_RULES, apply_quality_rules
from shelfmark.llm.secret_scan import scan_secrets
from shelfmark.llm.sharding import assign_shards, text_size
from shelfmark.llm.token_counts import count_tokens
from shelfmark.schemas import BIGINT, TEXT, schema
from shelfmark.sources.tables import conform_to_schema, table_path

TABLES = {
    "documents": schema(
        doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
    ),
    "pages": schema(page_id=BIGINT, url=TEXT, html=TEXT),
}

# Tokenizer file names, relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

CONTEXT_TOKENS = 1024
NUM_SHARDS = 8
# Sample each source in proportion to the square root of its size.
SOURCE_WEIGHTS = tempered_weights(0.5)


def load(spark: SparkSession, folder: str, table_name: str = "documents") -> DataFrame:
    """Read the declared columns of a table in ``TABLES``, raising if any column is missing."""
    return conform_to_schema(
        spark.read.parquet(table_path(folder, table_name)), TABLES[table_name]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(load(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter result and cleaned text."""
    return apply_quality_rules(load(spark, folder)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            *(f"n_{rule}" for rule in LINE_RULES),
            "lost_share",
            "clean_text",
        ),
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    metadata_df = load(spark, folder).select(
        "doc_id",
        text_size().alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        digest(sanitize_text("text")).alias("digest"),
    )
    plan_df = assign_shards(
        metadata_df,
        NUM_SHARDS,
        size=col("size"),
        group=col("digest"),
        order=col("doc_id"),
    )
    # Adding a shard to a byte-balanced plan recomputes every boundary, so grown_shard is null.
    placement_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return plan_df.selectExpr("doc_id", "size", "text_crc32", *placement_exprs)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(load(spark, folder), COUNTING_TOKENIZER).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from filter training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents_df = load(spark, folder).withColumn("held_out", is_held_out)
    filters = train_language_filters(documents_df.filter("NOT held_out"))
    return identify_languages(documents_df, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one epoch of documents in random order, downweighting large sources."""
    return mix_sources(load(spark, folder), SOURCE_WEIGHTS)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece IDs, decoded text and round-trip check result."""
    return encode_pieces(load(spark, folder), PIECE_MODEL, verify=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_pieces"),
        "decoded",
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's closed syncmers and their offsets."""
    return fingerprint_documents(load(spark, folder)).select("doc_id", "anchors")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of known kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    known_kinds = ("assign", "access", "hex")
    return scan_secrets(load(spark, folder), SECRET_VOCABULARY).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
