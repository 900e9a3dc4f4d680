"""Queries that run each stream to completion over a folder of tables, from an empty target."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.schemas import CATALOG
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import table_path
from shelfmark.streaming import entries, snapshots

_SNAPSHOT_TABLES = ("snapshot_markers", "snapshot_entries")
_ENTRY_TABLES = ("snapshot_entries",)


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    inputs: Sequence[str],
) -> str:
    """Run a stream over the ``inputs`` tables until it terminates, and return its target path."""
    target = new_scratch_path(spark, "stream")
    job(
        spark, *(table_path(folder, name) for name in inputs), target
    ).awaitTermination()
    return target


def _read_published_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    return PublishedTable(spark, location, schema).read()


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mirror stream's catalog after all markers are processed."""
    target = _run_stream_to_completion(
        spark, folder, snapshots.stream_mirror, _SNAPSHOT_TABLES
    )
    return _read_published_table(spark, f"{target}/catalog", CATALOG)


def stream_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-seen stream's catalog after all markers are processed."""
    target = _run_stream_to_completion(
        spark, folder, snapshots.stream_last_seen, _SNAPSHOT_TABLES
    )
    return _read_published_table(spark, f"{target}/catalog", CATALOG)


def stream_sync_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog of a mirror stream that deletes only after three consecutive misses."""
    target = _run_stream_to_completion(
        spark, folder, snapshots.stream_mirror_with_grace, _SNAPSHOT_TABLES
    )
    return _read_published_table(spark, f"{target}/catalog", snapshots.GRACE_CATALOG)


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every insert, update and delete made by the mirror stream."""
    target = _run_stream_to_completion(
        spark, folder, snapshots.stream_change_feed, _SNAPSHOT_TABLES
    )
    return _read_published_table(spark, f"{target}/changes", snapshots.CHANGES)


def stream_newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest file, computed incrementally from the streamed listing."""
    target = _run_stream_to_completion(
        spark, folder, entries.stream_newest_files, ["file_listing"]
    )
    return _read_published_table(
        spark, f"{target}/newest_files", entries.NEWEST_FILES
    ).drop("mtime")


def stream_new_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file with an invalid name once, flagging whether cleanup would remove it."""
    target = _run_stream_to_completion(
        spark, folder, entries.stream_new_rejects, _ENTRY_TABLES
    )
    return _read_published_table(spark, f"{target}/new_rejects", entries.NEW_REJECTS)


def stream_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts per snapshot and root after all entries are processed."""
    target = _run_stream_to_completion(
        spark, folder, entries.stream_run_counts, _ENTRY_TABLES
    )
    return _read_published_table(spark, f"{target}/run_counts", entries.RUN_COUNTS)


def stream_hourly_saves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of distinct image versions per hour of modification."""
    target = _run_stream_to_completion(
        spark, folder, entries.stream_hourly_saves, _ENTRY_TABLES
    )
    return _read_published_table(spark, f"{target}/hourly_saves", entries.HOURLY_SAVES)
