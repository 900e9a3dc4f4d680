"""Streams that apply each completed snapshot to a database, in one transaction per snapshot.

They process the same snapshots as their counterparts in ``snapshots``. The last applied id is
stored in ``<target>/progress``, and each transaction records its run id, so a crash between the two
commits does not apply a snapshot twice. A failed snapshot is rolled back and reported without
stopping the stream. It stays queued in the commit metadata of ``progress``, along with later
snapshots, and is retried on the next marker or restart.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.times import ANY_HOUR, BUSINESS_HOURS, OpeningHours
from shelfmark.history.passes import Pass, collect_pending_passes
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.plans.catalog import PassResult
from shelfmark.plans.database import DatabaseCatalog, mirror_database, register_database
from shelfmark.schemas import MARKERS, schema
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.tables import Source, read_snapshots, read_stream
from shelfmark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

log = logging.getLogger(__name__)


def stream_mirror_database(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    catalog: DatabaseCatalog,
    target: str,
    *,
    hours: OpeningHours = BUSINESS_HOURS,
    rules: MirrorRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Mirror each completed snapshot taken during opening hours into a database table."""

    def apply_snapshot(listing_df: DataFrame, snapshot: Pass) -> PassResult:
        return mirror_database(
            spark,
            listing_df,
            catalog,
            target,
            rules=rules,
            run_id=_describe_snapshot(snapshot),
        )

    return _start_per_snapshot_stream(
        spark, markers, listings, target, apply_snapshot, hours, pace
    )


def stream_last_seen_database(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    catalog: DatabaseCatalog,
    target: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record each completed snapshot exactly once in a last-seen database table, at any hour."""

    def apply_snapshot(listing_df: DataFrame, snapshot: Pass) -> PassResult:
        return register_database(
            spark,
            listing_df,
            catalog,
            target,
            snapshot.taken_at,
            run_id=_describe_snapshot(snapshot),
        )

    return _start_per_snapshot_stream(
        spark, markers, listings, target, apply_snapshot, ANY_HOUR, pace
    )


def _describe_snapshot(snapshot: Pass) -> str:
    return f"snapshot {snapshot.snapshot_id} of {snapshot.taken_at}"


def _start_per_snapshot_stream(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    apply_snapshot: Callable[[DataFrame, Pass], PassResult],
    hours: OpeningHours,
    pace: TriggerConfig,
) -> StreamingQuery:
    def process_pending(new_snapshots: Sequence[Pass]) -> None:
        progress = PublishedTable(spark, f"{target}/progress", schema())
        saved_backlog = progress.version.notes.get("waiting", ())
        backlog = [
            Pass(snapshot_id, datetime.fromisoformat(taken_at))
            for snapshot_id, taken_at in saved_backlog
        ]
        queue = list(dict.fromkeys([*backlog, *new_snapshots]))
        for index, snapshot in enumerate(queue):
            last_applied_id = progress.version.notes.get("snapshot_id")
            if last_applied_id is not None and snapshot.snapshot_id <= last_applied_id:
                continue
            remaining = [
                (item.snapshot_id, item.taken_at.isoformat()) for item in queue[index:]
            ]
            listing_df = read_snapshots(spark, listings, [snapshot.snapshot_id])
            try:
                counts = apply_snapshot(listing_df, snapshot).counts
            except Exception as error:
                log.exception(
                    "Could not apply %s; %d passes wait",
                    _describe_snapshot(snapshot),
                    len(remaining),
                )
                progress.commit([], waiting=remaining, error=str(error))
                return
            applied_id = (
                last_applied_id
                if counts.get("valid_files") == 0
                else snapshot.snapshot_id
            )
            progress.commit(
                [], snapshot_id=applied_id, waiting=remaining[1:], counts=counts
            )

    stream_df = read_stream(spark, markers, MARKERS, pace.files_per_batch)
    process_pending([])
    return start_stream(
        stream_df,
        lambda batch_df, _: process_pending(collect_pending_passes(batch_df, hours)),
        target,
        pace,
    )
