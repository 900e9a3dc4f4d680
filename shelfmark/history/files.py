"""File-level change detection between consecutive usable snapshots."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lag, lead, lit, when

from shelfmark.functions.times import seconds_between
from shelfmark.history.passes import join_timeline, build_timeline
from shelfmark.operators.inventory import filter_regular_files, get_valid_files
from shelfmark.operators.ranking import exact_quantiles
from shelfmark.operators.skew import repartition_skew_aware
from shelfmark.sources.scratch import materialize

_DELAY_QUANTILES = {
    "p50_seconds": Fraction(1, 2),
    "p95_seconds": Fraction(19, 20),
    "max_seconds": Fraction(1),
}


def _deduplicate_per_snapshot(files: DataFrame) -> DataFrame:
    return files.groupBy("root", "name", "position").agg(F.max("mtime").alias("mtime"))


def _build_file_observations(entries: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per file and usable snapshot, compared with the adjacent snapshots.

    ``arrives`` and ``leaves`` flag a file absent from the previous or next snapshot, respectively.
    ``since`` is the position where it was last added, and ``previous_mtime`` is its prior mtime.
    """
    file_window = Window.partitionBy("root", "name").orderBy("position")
    files = join_timeline(filter_regular_files(entries), timeline).select(
        "root", "name", "position", "mtime"
    )
    return (
        _deduplicate_per_snapshot(
            repartition_skew_aware(files, ["root", "name"], _deduplicate_per_snapshot)
        )
        .withColumns(
            {
                "before": lag("position").over(file_window),
                "after": lead("position").over(file_window),
                "previous_mtime": lag("mtime").over(file_window),
            }
        )
        .selectExpr(
            "*",
            "before IS DISTINCT FROM position - 1 AS arrives",
            "after IS DISTINCT FROM position + 1 AS leaves",
        )
        .withColumn("since", expr("max(if(arrives, position, NULL))").over(file_window))
        .join(timeline.select("position", "snapshot_id", "next_id"), "position")
    )


def snapshot_diff(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the files, valid or not, added, removed or modified in each usable snapshot."""
    events_sql = """stack(2,
        snapshot_id,
        CASE WHEN position = 1 THEN NULL
             WHEN arrives THEN 'added'
             WHEN mtime IS DISTINCT FROM previous_mtime THEN 'modified' END,
        if(arrives, NULL, previous_mtime),
        mtime,

        next_id, if(leaves AND next_id IS NOT NULL, 'removed', NULL), mtime, NULL
    ) AS (changed_in, action, old_mtime, new_mtime)"""
    return (
        _build_file_observations(
            entries, build_timeline(markers, get_valid_files(entries))
        )
        .filter("arrives OR leaves OR mtime IS DISTINCT FROM previous_mtime")
        .selectExpr("root", "name", events_sql)
        .filter("action IS NOT NULL")
        .selectExpr(
            "changed_in AS snapshot_id",
            "root",
            "name",
            "action",
            "old_mtime",
            "new_mtime",
        )
    )


def _bucket_by_mtime(files: DataFrame) -> DataFrame:
    """Drop files with a null mtime and add a ``bucket`` column that hashes root and mtime."""
    return files.filter("mtime IS NOT NULL").withColumn(
        "bucket", F.hash("root", "mtime")
    )


def _aggregate_moves_by_mtime(moves: DataFrame) -> DataFrame:
    return moves.groupBy("bucket", "root", "mtime", "position", "snapshot_id").agg(
        expr("sum(files) AS files"),
        expr("min(first_stay) AS first_stay"),
        expr("min(last_stay) AS last_stay"),
    )


def _detect_renames(entries: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each rename as a chain of length one, from ``first_stay`` to ``last_stay``.

    A ``stay`` identifies a run of consecutive snapshots in which a name exists in its root.
    """
    events_sql = """stack(2,
        arrives AND position > 1, true, position, snapshot_id,
        leaves AND next_id IS NOT NULL, false, position + 1, next_id
    ) AS (happens, appeared, position, snapshot_id)"""
    moves = (
        _bucket_by_mtime(
            _build_file_observations(entries, timeline).filter("arrives OR leaves")
        )
        .selectExpr(
            "bucket", "root", "mtime", "struct(since, name) AS stay", events_sql
        )
        .filter("happens")
        .withColumns(
            {
                "files": expr("bigint(1)"),
                "first_stay": expr("if(appeared, NULL, stay)"),
                "last_stay": expr("if(appeared, stay, NULL)"),
            }
        )
        .drop("happens", "appeared", "stay")
    )
    # Each entry yields at most one add and one remove event, so entry counts bound event counts.
    files = _bucket_by_mtime(filter_regular_files(entries))
    return (
        _aggregate_moves_by_mtime(
            repartition_skew_aware(
                moves, ["bucket"], _aggregate_moves_by_mtime, estimate_from=files
            )
        )
        .filter("files = 2 AND first_stay IS NOT NULL AND last_stay IS NOT NULL")
        .selectExpr(
            "root",
            "position - 2 AS period",
            "first_stay",
            "snapshot_id AS first_snapshot_id",
            "last_stay",
            "snapshot_id AS last_snapshot_id",
            "bigint(1) AS renames",
        )
    )


def _merge_adjacent_periods(chains: DataFrame) -> DataFrame:
    """Merge adjacent periods pairwise, linking chains where one ends at the start of the other."""
    return (
        chains.withColumn("link", expr("if((period & 1) = 0, last_stay, first_stay)"))
        .groupBy("root", expr("shiftright(period, 1) AS period"), "link")
        .agg(
            expr("min(first_stay) AS first_stay"),
            expr("min(first_snapshot_id) AS first_snapshot_id"),
            expr("max(last_stay) AS last_stay"),
            expr("max(last_snapshot_id) AS last_snapshot_id"),
            expr("sum(renames) AS renames"),
        )
    )


def rename_chains(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Track files through any number of renames, from their original name to their final one.

    A rename is inferred when exactly one name is removed and exactly one is added for the same root
    and mtime. Chains only run forward in time, so merging adjacent periods resolves all of them in
    ``log2(passes)`` aggregations, each with at most two rows per group.
    """
    timeline = build_timeline(markers, get_valid_files(entries))
    chains = _detect_renames(entries, timeline)
    last_period = max(timeline.count() - 2, 0)
    for _ in range(last_period.bit_length()):
        chains = _merge_adjacent_periods(chains)
    return chains.selectExpr(
        "root",
        "first_stay.name AS first_name",
        "first_snapshot_id",
        "last_stay.name AS last_name",
        "last_snapshot_id",
        "renames",
    )


def pickup_latency(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the detection latency of new image versions per usable snapshot after the first.

    A ``backdated`` version is no newer than the previous pass, so an incremental scan by mtime
    would have missed it. Latency quantiles are exact and exclude backdated versions.
    """
    files = get_valid_files(entries)
    timeline = build_timeline(markers, files)
    later_snapshots = timeline.filter("position > 1")
    delay = greatest(seconds_between("mtime", "taken_at"), lit(0.0))
    versions = materialize(
        join_timeline(files.filter("mtime IS NOT NULL"), timeline)
        .groupBy("root", "name", "mtime")
        .agg(F.min("position").alias("position"))
        .join(later_snapshots, "position")
        .select(
            "snapshot_id", when(expr("mtime > previous_taken_at"), delay).alias("delay")
        )
    )
    counts = versions.groupBy("snapshot_id").agg(
        expr("count(*) AS new_versions"), expr("count_if(delay IS NULL) AS backdated")
    )
    quantiles = exact_quantiles(versions, ["snapshot_id"], "delay", _DELAY_QUANTILES)
    return (
        later_snapshots.select("snapshot_id")
        .join(counts, "snapshot_id", "left")
        .fillna(0, ["new_versions", "backdated"])
        .join(quantiles, "snapshot_id", "left")
    )
