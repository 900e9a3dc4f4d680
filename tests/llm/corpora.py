"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shelfmark.llm.queries import TABLES
from shelfmark.sources.scratch import create_local_df

DOCUMENTS = TABLES["documents"]
SYLLABLES = "ba ko mi ren tal su vor ne li dra po ges".split()


def random_words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed)) + "."


LONG_TEXT = "\n".join(random_text(100, seed) for seed in range(400))

# Covers nulls in every column, empty, blank and long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, random_text(80, 1), "en", "web", 1),
    (1, random_text(80, 1), "en", "web", 1),
    (1, random_text(80, 2), None, "web", None),
    (None, random_text(80, 3), "de", None, 3),
    (None, None, None, None, None),
    (4, None, "en", "books", 0),
    (5, "", "en", "books", 0),
    (6, " \t\n", "fr", "books", 3),
    (7, "Ünï 😀 漢字\r\n\x00 <|endoftext|> it's", "fr", "web", 30),
    (8, LONG_TEXT, "en", "web", len(LONG_TEXT)),
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, make_document_rows(texts))


def collect_in_doc_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with unusual names and types, and some that collide with operator columns."""
    conflicting_names = (
        "row key size group order node root share members rate copy ids spans kept anchors score "
        "shard start host block listed n_tokens N_WORDS _salt _shares"
    )
    extra_columns = {name: lit("extra") for name in conflicting_names.split()}
    return df.withColumns({**extra_columns, "a.b": create_map(lit("k"), lit(1))})
