"""Build a shuffled, tokenized training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last return the ``documents`` schema. ``run`` materializes each result to shared storage
before the next stage reads it, so executor loss never triggers recomputation of an earlier stage.

Every stage accepts nulls in any column, treats null text as empty, processes the full text and
returns empty output for empty input. Extra columns are dropped regardless of name. Duplicate rows
are processed identically, except that deduplication keeps only one.

Usage: ``spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>``
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from shelfmark.llm.mixing import mix_sources
from shelfmark.llm.near_duplicates import drop_near_duplicates
from shelfmark.llm.pieces import encode_pieces
from shelfmark.llm.quality import apply_quality_rules
from shelfmark.llm.queries import (
    PIECE_MODEL,
    SECRET_VOCABULARY,
    SOURCE_WEIGHTS,
    TABLES,
    load,
)
from shelfmark.llm.secret_scan import scan_secrets
from shelfmark.session import build_session
from shelfmark.sources.scratch import materialize

COLUMNS = TABLES["documents"].names


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    return _replace_text(apply_quality_rules(docs).filter("kept"), col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and leaving other text unchanged."""
    return _replace_text(
        scan_secrets(docs, SECRET_VOCABULARY), coalesce("redacted", "text")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and shuffle. Upsampled rows keep their id."""
    return mix_sources(docs.select(COLUMNS), SOURCE_WEIGHTS).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids (empty for null text) and flag whether it round-trips."""
    return encode_pieces(docs, PIECE_MODEL, verify=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_pieces",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumn("text", text)
    return updated_df.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
