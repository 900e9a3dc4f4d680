"""Select and order scan passes. Every result in this module has one row per pass."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    when,
)

from shelfmark.functions.times import BUSINESS_HOURS, OpeningHours, within_hours
from shelfmark.operators.inventory import with_product_id
from shelfmark.sources.scratch import broadcast_if_small


class Pass(NamedTuple):
    """A finished pass."""

    snapshot_id: int
    taken_at: datetime


def get_finished_passes(markers: DataFrame) -> DataFrame:
    """Return the ID and timestamps of each finished pass, deduplicating redelivered markers."""
    return markers.groupBy("snapshot_id").agg(
        expr("min(taken_at) AS taken_at"), expr("min(finished_at) AS finished_at")
    )


def filter_to_finished_passes(df: DataFrame, markers: DataFrame) -> DataFrame:
    """Filter to rows from finished passes and add each pass's timestamps."""
    return df.join(broadcast_if_small(get_finished_passes(markers)), "snapshot_id")


def build_timeline(markers: DataFrame, files: DataFrame) -> DataFrame:
    """Build a timeline of usable snapshots in ID order, for joining to their entries.

    ``files`` must cover exactly the snapshots that contain a valid file. Each snapshot gets a
    consecutive, 1-based ``position``, its neighbours' timestamps and the next snapshot's ID.
    """
    snapshot_window = Window.orderBy("snapshot_id")
    non_empty_snapshots = files.select("snapshot_id").distinct()
    return broadcast_if_small(
        get_finished_passes(markers)
        .join(non_empty_snapshots, "snapshot_id")
        .select(
            "snapshot_id",
            "taken_at",
            row_number().over(snapshot_window).alias("position"),
            lag("taken_at").over(snapshot_window).alias("previous_taken_at"),
            lead("snapshot_id").over(snapshot_window).alias("next_id"),
            lead("taken_at").over(snapshot_window).alias("next_taken_at"),
        )
    )


def join_timeline(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """Filter to rows from usable snapshots and replace ``snapshot_id`` with ``position``."""
    return df.join(timeline.select("snapshot_id", "position"), "snapshot_id").drop(
        "snapshot_id"
    )


def pass_ledger(
    markers: DataFrame, entries: DataFrame, hours: OpeningHours = BUSINESS_HOURS
) -> DataFrame:
    """Report each pass's counts and whether the recurring sync applies it or why it is skipped.

    ``outcome`` is the first match among ``unfinished``, ``out_of_hours``, ``empty``, ``late``
    (a higher ID was applied before its marker arrived) and ``applied``.
    """
    count_columns = ["entries", "valid_files", "unique_keys"]
    snapshot_counts = (
        with_product_id(entries)
        .groupBy("snapshot_id")
        .agg(count("*"), count("product_id"), count_distinct("product_id"))
        .toDF("snapshot_id", *count_columns)
    )
    skip_reason = (
        when(isnull("taken_at"), "unfinished")
        .when(~within_hours("taken_at", hours), "out_of_hours")
        .when(col("valid_files") == 0, "empty")
    )
    arrival_window = Window.orderBy("finished_at", "snapshot_id")
    last_applied = expr("max(if(flaw IS NULL, snapshot_id, NULL))").over(arrival_window)
    outcome = (
        "coalesce(flaw, if(snapshot_id < last_applied, 'late', 'applied')) AS outcome"
    )
    return (
        get_finished_passes(markers)
        .join(snapshot_counts, "snapshot_id", "full")
        .fillna(0, count_columns)
        .withColumn("flaw", skip_reason)
        .withColumn("last_applied", last_applied)
        .selectExpr("snapshot_id", "taken_at", outcome, *count_columns)
    )


def collect_pending_passes(
    markers: DataFrame, hours: OpeningHours, after: int | None = None
) -> list[Pass]:
    """Collect passes within opening hours with an ID above ``after``, in marker arrival order.

    Returns a list with one item per pass, because literal IDs let a job read only their files.
    """
    pending = get_finished_passes(markers).filter(within_hours("taken_at", hours))
    if after is not None:
        pending = pending.filter(col("snapshot_id") > after)
    sorted_rows = sorted(
        pending.select("finished_at", "snapshot_id", "taken_at").collect()
    )
    return [Pass(snapshot_id, taken_at) for _, snapshot_id, taken_at in sorted_rows]
