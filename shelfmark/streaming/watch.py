"""Long-running service that snapshots folders on a schedule, as input for the other streams."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.times import (
    BUSINESS_HOURS,
    OpeningHours,
    time_literal,
    utc_now,
    within_hours,
)
from shelfmark.plans.folders import take_optional_snapshot, take_snapshot
from shelfmark.schemas import BIGINT, TEXT, TIME, schema
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.snapshots import Snapshot
from shelfmark.sources.tables import Source, read_stream
from shelfmark.streaming.runner import TriggerConfig, start_stream

log = logging.getLogger(__name__)

TICKS = schema(tick=TIME)
ATTEMPTS = schema(tick=TIME, outcome=TEXT, snapshot_id=BIGINT, error=TEXT)
HOURLY = TriggerConfig(interval="1 hour")


def watch_folders(
    spark: SparkSession,
    roots: Source,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
    optional_roots: bool = False,
    hours: OpeningHours = BUSINESS_HOURS,
    pace: TriggerConfig = HOURLY,
    ticks: Source | None = None,
) -> StreamingQuery:
    """Scan folders on every tick during opening hours and store each snapshot with its marker.

    The target is a ``SnapshotStore``. A failed scan writes no marker and does not stop the service,
    regardless of the error. The ``attempts`` table records each tick as ``listed``, ``failed`` or
    ``skipped`` (superseded by a later tick). A missing root fails the scan unless
    ``optional_roots`` is set. If ``roots`` is a table location, it is reloaded for each scan.
    ``ticks`` replaces the system clock with a stream of scan requests that has a ``tick`` column.
    """

    def scan_roots(tick: datetime) -> Snapshot:
        options = {"base": base, "tasks": tasks, "taken_at": tick}
        if optional_roots:
            return take_optional_snapshot(spark, roots, target, **options).snapshot
        return take_snapshot(spark, roots, target, **options)

    def process_ticks(batch_df: DataFrame, _batch_id: int) -> None:
        # A scan only captures the current state, so a backlog of ticks triggers a single scan.
        eligible_df = batch_df.filter(within_hours("tick", hours))
        latest_tick = eligible_df.agg(F.max("tick")).first()[0]
        if latest_tick is None:
            log.info("Outside the opening hours; waiting for the next tick")
            return
        try:
            attempt = (latest_tick, "listed", scan_roots(latest_tick).snapshot_id, None)
        except Exception as error:
            log.exception(
                "The pass of %s failed; trying again at the next tick", latest_tick
            )
            attempt = (latest_tick, "failed", None, f"{type(error).__name__}: {error}")
        skipped_df = eligible_df.filter(col("tick") < time_literal(latest_tick))
        attempts_df = create_local_df(spark, [attempt], ATTEMPTS).unionByName(
            skipped_df.withColumn("outcome", lit("skipped")), allowMissingColumns=True
        )
        attempts_df.write.mode("append").parquet(f"{target}/attempts")

    if ticks is not None:
        ticks_df = read_stream(spark, ticks, TICKS, pace.files_per_batch)
        return start_stream(ticks_df, process_ticks, target, pace)

    def process_heartbeat(_batch_df: DataFrame, batch_id: int) -> None:
        process_ticks(create_local_df(spark, [[utc_now()]], TICKS), batch_id)

    heartbeat_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(heartbeat_df, process_heartbeat, target, pace)
