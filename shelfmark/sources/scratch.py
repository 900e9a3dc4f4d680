"""Materialize intermediate results to shared storage so that they survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, collect_set, expr, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.sources.storage import read_parquet

MAX_BROADCAST_ROWS = 100_000


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name an unused folder below the shared one that ``spark.checkpoint.dir`` points to.

    Only a local session may leave the setting out, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfmark-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def write_and_count(df: DataFrame, location: str, *partition_by: str) -> int:
    """Write Parquet to a new location and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, expr("count(*) AS total"))
    observed_df.write.partitionBy(*partition_by).parquet(location)
    return observation.get["total"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to scratch storage and return the materialized DataFrame and its row count."""
    spark = df.sparkSession
    location = new_scratch_path(spark, "stage")
    row_count = write_and_count(df, location)
    return read_parquet(spark, df.schema, location), row_count


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to scratch storage."""
    return materialize_and_count(df)[0]


def materialize_with_distinct_values(
    df: DataFrame, column: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df``, collecting the distinct values of a low-cardinality integer column."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, to_json(collect_set(column)).alias("values"))
    )
    return materialized_df, sorted(json.loads(observation.get["values"]))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Evaluate a narrow DataFrame for reuse: broadcast up to ``max_rows``, else materialize."""
    head = df.limit(max_rows + 1).collect()
    if len(head) > max_rows:
        return materialize(df)
    return broadcast(create_local_df(df.sparkSession, head, df.schema))
