"""Streams that apply each completed snapshot to ``<target>/catalog``.

Deletes require a complete listing, so these jobs stream the markers rather than the entries. A
snapshot is applied if it was taken during opening hours, contains a valid file, and has a higher id
than every snapshot already applied. The last applied id is committed together with the catalog,
which makes processing idempotent for duplicate markers and replayed micro-batches. Each batch reads
only its own snapshots.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.functions.times import ANY_HOUR, BUSINESS_HOURS, OpeningHours
from shelfmark.history import replay
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.schemas import BIGINT, CATALOG, INT, MARKERS, TEXT, TIME, schema
from shelfmark.sources.published import PublishedTable, Version
from shelfmark.sources.tables import Source, read_stream, read_table
from shelfmark.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

log = logging.getLogger(__name__)

GRACE_CATALOG = schema(CATALOG, missed=INT)
CHANGES = schema(
    snapshot_id=BIGINT, product_id=BIGINT, action=TEXT, extension=TEXT, updated_at=TIME
)


@dataclass(frozen=True)
class _SnapshotJob:
    """Configuration for how a stream aggregates its snapshots and updates its catalog."""

    reduction: replay.Reduction
    advance: Callable[[DataFrame, replay.ReplayBatch], DataFrame]
    hours: OpeningHours
    schema: StructType


def stream_mirror(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    *,
    catalog: Source | None = None,
    hours: OpeningHours = BUSINESS_HOURS,
    rules: MirrorRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Mirror each completed snapshot taken during opening hours into the catalog.

    If the target has no catalog yet, it is initialized from ``catalog`` if given, or starts empty.
    """
    update_catalog = partial(replay.replay_mirror, rules=rules)
    job = _SnapshotJob(
        partial(replay.pictures, rules=rules), update_catalog, hours, CATALOG
    )
    return _start_marker_stream(spark, markers, listings, target, job, pace, catalog)


def stream_last_seen(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    *,
    catalog: Source | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record each completed snapshot exactly once in the last-seen catalog, at any hour.

    If the target has no catalog yet, it is initialized from ``catalog`` if given, or starts empty.
    """
    job = _SnapshotJob(replay.sightings, replay.replay_last_seen, ANY_HOUR, CATALOG)
    return _start_marker_stream(spark, markers, listings, target, job, pace, catalog)


def stream_mirror_with_grace(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    *,
    patience: int = 3,
    hours: OpeningHours = BUSINESS_HOURS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Mirror completed snapshots, deleting a product only after ``patience`` consecutive misses."""
    if patience < 1:
        raise ValueError(f"patience must be at least 1, not {patience}")
    update_catalog = partial(replay.replay_with_grace, patience=patience)
    job = _SnapshotJob(replay.pictures, update_catalog, hours, GRACE_CATALOG)
    return _start_marker_stream(spark, markers, listings, target, job, pace)


def stream_change_feed(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    *,
    hours: OpeningHours = BUSINESS_HOURS,
    rules: MirrorRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Mirror each completed snapshot and append its inserts, updates and deletes to ``changes``.

    The change feed is committed first and the catalog is derived from it. After a crash between the
    two commits, the catalog catches up without duplicating rows in the feed.
    """

    def update_catalog(
        catalog: DataFrame, replay_batch: replay.ReplayBatch
    ) -> DataFrame:
        first_id = replay_batch.ids[0]
        last_id = replay_batch.ids[-1]
        feed = PublishedTable(spark, f"{target}/changes", CHANGES)
        last_published_id = _last_processed_snapshot_id(feed.version)
        if last_published_id < last_id:
            changes_df = replay.replay_changes(catalog, replay_batch, rules)
            pending_ids = [
                snapshot_id
                for snapshot_id in replay_batch.ids
                if snapshot_id > last_published_id
            ]
            feed.append(
                changes_df.filter(col("snapshot_id") >= pending_ids[0]),
                snapshot_id=last_id,
            )
        base_version = feed.version
        while _last_processed_snapshot_id(base_version) >= first_id:
            base_version = feed.version_at(base_version.number - 1)
        recent_changes_df = feed.read_parts(
            feed.version.parts[len(base_version.parts) :]
        )
        return replay.apply_changes(
            catalog, recent_changes_df.filter(col("snapshot_id").isin(replay_batch.ids))
        )

    job = _SnapshotJob(
        partial(replay.pictures, rules=rules), update_catalog, hours, CATALOG
    )
    return _start_marker_stream(spark, markers, listings, target, job, pace)


def _last_processed_snapshot_id(version: Version) -> float:
    snapshot_id = version.notes.get("snapshot_id")
    return -math.inf if snapshot_id is None else snapshot_id


def _start_marker_stream(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    job: _SnapshotJob,
    pace: TriggerConfig,
    initial_catalog: Source | None = None,
) -> StreamingQuery:
    def open_catalog() -> PublishedTable:
        return PublishedTable(spark, f"{target}/catalog", job.schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        catalog = open_catalog()
        last_applied_id = catalog.version.notes.get("snapshot_id")
        for replay_batch in replay.iter_replay_batches(
            batch_df, listings, job.reduction, job.hours, last_applied_id
        ):
            row_count = catalog.replace(
                job.advance(catalog.read(), replay_batch),
                snapshot_id=replay_batch.ids[-1],
            )
            log.info(
                "Applied snapshots %s; %s has %d rows",
                replay_batch.ids,
                catalog.location,
                row_count,
            )

    stream_df = read_stream(spark, markers, MARKERS, pace.files_per_batch)
    if initial_catalog is not None and not (catalog := open_catalog()).version.number:
        catalog.replace(read_table(spark, initial_catalog, job.schema))
    return start_stream(stream_df, process_batch, target, pace)
