"""Test helpers for creating small tables and comparing results."""

import io
import os
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.schemas import CATALOG, LISTING
from shelfmark.sources.scratch import create_local_df


def at(time_str: str) -> datetime:
    """Return the given UTC time on Monday 15 January 2024, when Sao Paulo is at UTC-3."""
    return datetime.fromisoformat(f"2024-01-15 {time_str}")


def make_listing_df(
    spark: SparkSession, *files: str | tuple[str, datetime | None]
) -> DataFrame:
    """Create a single-folder listing from file names or ``(name, mtime)`` tuples."""
    entries = [(file, at("10:00")) if isinstance(file, str) else file for file in files]
    return create_local_df(
        spark, [("/pictures", name, True, mtime) for name, mtime in entries], LISTING
    )


def make_catalog_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, CATALOG)


def to_multiset(data: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset so comparisons ignore order but count duplicates."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_rows_equal(actual_df: DataFrame, *expected: Sequence) -> None:
    assert to_multiset(actual_df) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def append_stream_file(
    folder: Path, rows: Iterable[Sequence], schema: StructType
) -> None:
    """Add a Parquet file to a stream's input folder with a later mtime than any existing file."""
    folder.mkdir(exist_ok=True)
    temp_path = folder / ".arriving"
    write_table(temp_path, rows, schema)
    mtime = time.time() + len(list(folder.iterdir()))
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(folder / f"{uuid.uuid4().hex}.parquet")


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, folder: Path, sql: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
