"""Approximate metrics across snapshots. A single scan builds a fixed-size sketch per snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from shelfmark.history.passes import build_timeline
from shelfmark.operators.inventory import (
    filter_regular_files,
    get_valid_files,
    with_product_id,
)
from shelfmark.operators.skew import task_group
from shelfmark.sources.scratch import materialize

# Log2 of the sketch sizes. The standard error is 0.6% for counts and 0.008 for similarities.
_COUNT_PRECISION = 15
_OVERLAP_PRECISION = 12


def product_counts(entries: DataFrame) -> DataFrame:
    """Count valid files and estimate distinct and cumulative distinct products per snapshot."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("snapshot_id"))
    return (
        get_valid_files(entries)
        .groupBy("snapshot_id", task_group())
        .agg(
            count("*").alias("valid_files"),
            hll_sketch_agg("product_id", _COUNT_PRECISION).alias("sketch"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.sum("valid_files").alias("valid_files"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "snapshot_id",
            "valid_files",
            hll_sketch_estimate("sketch").alias("products"),
            hll_sketch_estimate(cumulative_sketch).alias("products_so_far"),
        )
    )


def snapshot_overlap(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of usable snapshots on (root, name, mtime).

    Only the sketches are self-joined, so the join scales with the number of snapshots, not files.
    """
    version_hash = xxhash64("root", "name", "mtime")
    sketches = materialize(
        with_product_id(filter_regular_files(entries))
        .select("snapshot_id", "product_id", version_hash.alias("version"))
        .groupBy("snapshot_id", task_group())
        .agg(
            count("product_id").alias("valid_files"),
            theta_sketch_agg("version", _OVERLAP_PRECISION).alias("sketch"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.sum("valid_files").alias("valid_files"),
            theta_union_agg("sketch", _OVERLAP_PRECISION).alias("sketch"),
        )
    )
    usable_df = sketches.join(
        build_timeline(markers, sketches.filter("valid_files > 0")), "snapshot_id"
    )
    earlier_df = usable_df.selectExpr(
        "snapshot_id AS snapshot_a", "sketch AS a", "position"
    )
    later_df = usable_df.filter("position > 1").selectExpr(
        "snapshot_id AS snapshot_b",
        "sketch AS b",
        "explode(sequence(1, position - 1)) AS position",
    )
    # The union is sampled at a lower rate than the intersection. Restricting both to the union's
    # sample makes their ratio a simple proportion, which is exactly 1 for identical snapshots.
    union = theta_union("a", "b", _OVERLAP_PRECISION)
    intersection = theta_intersection(theta_intersection("a", "b"), union)
    similarity = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return earlier_df.join(later_df, "position").select(
        "snapshot_a", "snapshot_b", similarity.alias("similarity")
    )
