"""Streams that process listing entries as they arrive, without waiting for a complete snapshot.

These streams have no watermark, because a file may be listed again years after it was saved and
must still be counted only once. The state store is used only where state grows with the size of
the file share, not with the number of snapshots.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.functions.times import (
    BUSINESS_HOURS,
    OpeningHours,
    truncate_to_hour,
    within_hours,
)
from shelfmark.operators import inventory
from shelfmark.operators.cleanup import is_removable
from shelfmark.schemas import (
    BIGINT,
    BOOLEAN,
    CATALOG,
    ENTRIES,
    LISTING,
    TEXT,
    TIME,
    schema,
)
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import materialize_with_distinct_values
from shelfmark.sources.storage import StoragePath, read_parquet
from shelfmark.sources.tables import Source, read_stream
from shelfmark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

NEWEST_FILES = schema(CATALOG, root=TEXT, name=TEXT, mtime=TIME)
NEW_REJECTS = schema(root=TEXT, name=TEXT, reason=TEXT, removable=BOOLEAN)
HOURLY_SAVES = schema(hour_start=TIME, versions=BIGINT, within_hours=BOOLEAN)
RUN_COUNTS = schema(
    snapshot_id=BIGINT,
    root=TEXT,
    entries=BIGINT,
    valid_files=BIGINT,
    rejected=BIGINT,
    unique_keys=BIGINT,
)

_PARTIAL_COUNTS_SCHEMA = schema(
    snapshot_id=BIGINT, root=TEXT, product_id=BIGINT, entries=BIGINT, files=BIGINT
)

BatchHandler = Callable[[PublishedTable, DataFrame, int], None]


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has appeared only in the current batch.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def stream_newest_files(
    spark: SparkSession,
    entries: Source,
    target: str,
    *,
    buckets: int = 32,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each product's latest file into ``newest_files``. Products are never deleted.

    The table is the only state. It stores the exact ``mtime``, so comparisons across batches keep
    sub-second precision. Products are hash-partitioned into ``buckets``, a count fixed by the first
    batch, and each batch rewrites only the buckets it affects. Use about one bucket per gigabyte of
    the table's expected maximum size.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, not {buckets}")

    def upsert_batch(table: PublishedTable, batch_df: DataFrame, batch_id: int) -> None:
        num_buckets = table.version.notes.get("buckets", buckets)
        bucket_col = pmod(F.hash("product_id"), lit(num_buckets)).alias("bucket")
        updates_df, affected_buckets = materialize_with_distinct_values(
            inventory.latest_file_per_product(batch_df, keep=["root"]).select(
                "*", bucket_col
            ),
            "bucket",
        )
        existing_df = table.read_parts(
            table.partitions("bucket", affected_buckets)
        ).select(batch_df.columns)
        latest_df = inventory.latest_file_per_product(
            existing_df.unionByName(updates_df.drop("bucket")), keep=["root"]
        )
        output_df = latest_df.select(
            "*", *inventory.image_value_columns("name", "mtime"), bucket_col
        )
        draft = table.draft(output_df.hint("rebalance", "bucket"), "bucket")
        table.swap_partitions(
            draft, "bucket", affected_buckets, batch_id=batch_id, buckets=num_buckets
        )

    valid_df = inventory.get_valid_files(
        read_stream(spark, entries, LISTING, pace.files_per_batch)
    )
    return _start_publishing_stream(
        valid_df.drop("is_file"),
        target,
        "newest_files",
        NEWEST_FILES,
        upsert_batch,
        pace,
    )


def stream_new_rejects(
    spark: SparkSession,
    entries: Source,
    target: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each file with an invalid name to ``new_rejects`` once, when it is first listed."""

    def append_batch(table: PublishedTable, batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_df.withColumn("removable", is_removable("name")), batch_id=batch_id
        )

    rejected_df = inventory.get_rejected_files(
        read_stream(spark, entries, LISTING, pace.files_per_batch)
    )
    return _start_publishing_stream(
        deduplicate_stream(rejected_df),
        target,
        "new_rejects",
        NEW_REJECTS,
        append_batch,
        pace,
    )


def stream_hourly_saves(
    spark: SparkSession,
    entries: Source,
    target: str,
    *,
    hours: OpeningHours = BUSINESS_HOURS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count distinct image versions per UTC hour of modification in ``hourly_saves``."""

    def update_totals(
        table: PublishedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        saves_df = batch_df.select(
            truncate_to_hour("mtime").alias("hour_start"), lit(1).alias("versions")
        )
        totals_df = (
            table.read()
            .select(saves_df.columns)
            .unionByName(saves_df)
            .groupBy("hour_start")
            .agg(F.sum("versions").alias("versions"))
            .withColumn("within_hours", within_hours("hour_start", hours))
        )
        table.replace(totals_df, batch_id=batch_id)

    valid_df = inventory.get_valid_files(
        read_stream(spark, entries, LISTING, pace.files_per_batch)
    )
    versions_df = deduplicate_stream(
        valid_df.filter("mtime IS NOT NULL").select("root", "name", "mtime")
    )
    return _start_publishing_stream(
        versions_df, target, "hourly_saves", HOURLY_SAVES, update_totals, pace
    )


def stream_run_counts(
    spark: SparkSession,
    entries: Source,
    target: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain exact counts per snapshot and root in ``run_counts`` as listings are written.

    Exact distinct counts need every product of every snapshot, which would outgrow a state store.
    Instead, each micro-batch writes partial counts as Parquet under ``tallies``. The table has one
    partition per snapshot, with a manifest of that snapshot's partial counts, and only the
    snapshots affected by a batch are re-aggregated.
    """

    def get_manifest_path(table: PublishedTable, part: str) -> StoragePath:
        return StoragePath(spark, f"{table.path_of(part)}/_tallies.json")

    def update_counts(
        table: PublishedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        batch_dir = f"tallies/{uuid.uuid4().hex}"
        _with_snapshot_partition(_count_by_product(batch_df)).write.partitionBy(
            "pass"
        ).parquet(f"{target}/{batch_dir}")
        new_partitions = StoragePath(spark, f"{target}/{batch_dir}").children("pass=*")
        paths_by_snapshot = {
            name.removeprefix("pass="): [f"{batch_dir}/{name}"]
            for name in new_partitions
        }
        for part in table.partitions("pass", paths_by_snapshot):
            paths_by_snapshot[part.rpartition("=")[2]] += json.loads(
                get_manifest_path(table, part).read_text()
            )

        paths = [
            f"{target}/{rel_path}"
            for rel_paths in paths_by_snapshot.values()
            for rel_path in rel_paths
        ]
        counts_df = _with_snapshot_partition(
            _aggregate_run_counts(read_parquet(spark, _PARTIAL_COUNTS_SCHEMA, *paths))
        )
        draft = table.draft(counts_df.hint("rebalance", "pass"), "pass")
        for snapshot_id, rel_paths in paths_by_snapshot.items():
            get_manifest_path(table, f"{draft.part}/pass={snapshot_id}").create_text(
                json.dumps(rel_paths)
            )
        table.swap_partitions(draft, "pass", list(paths_by_snapshot), batch_id=batch_id)

    stream_df = read_stream(spark, entries, ENTRIES, pace.files_per_batch)
    return _start_publishing_stream(
        stream_df, target, "run_counts", RUN_COUNTS, update_counts, pace
    )


def _with_snapshot_partition(df: DataFrame) -> DataFrame:
    """Copy ``snapshot_id`` for partitioning, as partition columns are not stored in data files."""
    return df.withColumn("pass", col("snapshot_id"))


def _count_by_product(entries: DataFrame) -> DataFrame:
    """Count entries and files per snapshot, root and product (null for invalid entries)."""
    return (
        inventory.with_product_id(entries)
        .groupBy("snapshot_id", "root", "product_id")
        .agg(expr("count(*) AS entries"), expr("count_if(is_file) AS files"))
    )


def _aggregate_run_counts(partial_counts_df: DataFrame) -> DataFrame:
    return partial_counts_df.groupBy("snapshot_id", "root").agg(
        expr("sum(entries) AS entries"),
        expr("sum(if(product_id IS NULL, 0, files)) AS valid_files"),
        expr("sum(if(product_id IS NULL, files, 0)) AS rejected"),
        expr("count(DISTINCT product_id) AS unique_keys"),
    )


def _start_publishing_stream(
    stream_df: DataFrame,
    target: str,
    table_name: str,
    table_schema: StructType,
    publish_batch: BatchHandler,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Publish each micro-batch exactly once; ``publish_batch`` must commit its ``batch_id``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = PublishedTable(
            stream_df.sparkSession, f"{target}/{table_name}", table_schema
        )
        last_batch_id = table.version.notes.get("batch_id")
        if batch_id == (0 if last_batch_id is None else last_batch_id + 1):
            publish_batch(table, batch_df, batch_id)
        elif batch_id == last_batch_id:
            # The batch is already committed, but the state store only advances if it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.location} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
            )

    return start_stream(stream_df, process_batch, target, pace)
