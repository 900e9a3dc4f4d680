"""How products come, go and change their picture over the usable snapshots."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, expr, lag, struct

from shelfmark.history.passes import (
    filter_to_finished_passes,
    join_timeline,
    build_timeline,
)
from shelfmark.operators.inventory import (
    image_value_columns,
    get_valid_files,
    latest_file_per_product,
)
from shelfmark.schemas import BIGINT, BOOLEAN, schema
from shelfmark.sources.scratch import create_local_df, materialize

_VERDICT_SCHEMA = schema(
    snapshot_id=BIGINT,
    baseline_id=BIGINT,
    products=BIGINT,
    inserts=BIGINT,
    deletes=BIGINT,
    accepted=BOOLEAN,
)


def build_image_history(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per product and unbroken run of snapshots in which its picture stayed the same.

    ``valid_to`` is when the first snapshot after the run was taken, and null for a current picture.
    """
    files = get_valid_files(entries)
    passes = build_timeline(markers, files)
    history = Window.partitionBy("product_id").orderBy("position")
    picture = struct(*image_value_columns("name", "mtime"))
    starts_run = "before IS DISTINCT FROM position - 1 OR picture IS DISTINCT FROM picture_before"
    runs = (
        latest_file_per_product(join_timeline(files, passes), per=["position"])
        .select("product_id", "position", picture.alias("picture"))
        .withColumns(
            {
                "before": lag("position").over(history),
                "picture_before": lag("picture").over(history),
            }
        )
        .withColumn(
            "first", expr(f"max(if({starts_run}, position, NULL))").over(history)
        )
        .groupBy("product_id", "first", "picture.extension", "picture.updated_at")
        .agg(F.max("position").alias("last"))
    )
    starts = passes.selectExpr("position AS first", "snapshot_id", "taken_at")
    ends = passes.selectExpr("position AS last", "next_taken_at")
    return (
        runs.join(starts, "first")
        .join(ends, "last")
        .selectExpr(
            "product_id",
            "snapshot_id AS first_snapshot_id",
            "extension",
            "updated_at",
            "taken_at AS valid_from",
            "next_taken_at AS valid_to",
        )
    )


def _build_product_presence(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Each product with ``present``: the ids of the usable snapshots that hold it, in order."""
    return (
        filter_to_finished_passes(get_valid_files(entries), markers)
        .groupBy("product_id")
        .agg(expr("sort_array(collect_set(snapshot_id)) AS present"))
    )


def _explode_presence(presence: DataFrame) -> DataFrame:
    """A row per ``snapshot_id`` in ``present``, with the id before it there as ``last_seen``."""
    exploded = presence.selectExpr("*", "posexplode(present) AS (i, snapshot_id)")
    return exploded.withColumn("last_seen", expr("get(present, i - 1)"))


def flapping_products(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """The products that drop out of the listings and come back, with the gaps that they leave."""
    appearances = _explode_presence(
        materialize(_build_product_presence(markers, entries))
    )
    positions = build_timeline(markers, appearances).select("snapshot_id", "position")
    return (
        appearances.join(positions, "snapshot_id")
        .join(positions.toDF("last_seen", "last_position"), "last_seen", "left")
        .withColumn("gap", expr("bigint(position - last_position - 1)"))
        .groupBy("product_id")
        .agg(
            expr("count_if(gap > 0) AS gaps"),
            expr("max(gap) AS longest_gap"),
            expr("count(*) AS present_in"),
            expr("max(if(gap > 0, snapshot_id, NULL)) AS last_return"),
        )
        .filter("gaps > 0")
    )


def guarded_replay(
    markers: DataFrame, entries: DataFrame, max_deleted: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Replay the usable snapshots, refusing any that would delete too much of the catalog.

    Each may lack at most ``max_deleted`` of the products in its baseline, the last accepted one.
    Products are first grouped by the set of snapshots that hold them. From those groups one job
    counts what each snapshot shares with the one before, and one more is needed per run of
    refusals. Only the verdicts, one per pass and each depending on the last, are drawn in Python.
    """
    held = _explode_presence(
        materialize(
            _build_product_presence(markers, entries).groupBy("present").count()
        )
    )
    # No product can have been seen later than in the snapshot just before, so only the greatest
    # ``last_seen`` can be that one.
    sizes = (
        held.groupBy("snapshot_id", "last_seen")
        .agg(F.sum("count").alias("shared"))
        .groupBy("snapshot_id")
        .agg(
            F.sum("shared").alias("products"),
            expr("max(struct(last_seen, shared)) AS nearest"),
        )
        .select("snapshot_id", "products", "nearest.*")
    )

    def shared_with(baseline: int) -> dict[int, int]:
        both = (
            held.filter(array_contains("present", baseline))
            .groupBy("snapshot_id")
            .sum("count")
        )
        return dict(both.collect())

    verdicts = []
    baseline, baseline_size, overlaps = None, 0, None
    for snapshot_id, products, last_seen, shared in sorted(sizes.collect()):
        if last_seen != baseline:
            overlaps = overlaps or shared_with(baseline)
            shared = overlaps.get(snapshot_id, 0)
        kept = 0 if baseline is None else shared
        deletes = baseline_size - kept
        accepted = deletes <= max_deleted * baseline_size
        verdicts.append(
            (snapshot_id, baseline, products, products - kept, deletes, accepted)
        )
        if accepted:
            baseline, baseline_size, overlaps = snapshot_id, products, None
    return create_local_df(entries.sparkSession, verdicts, _VERDICT_SCHEMA)
