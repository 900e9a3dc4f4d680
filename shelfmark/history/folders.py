"""Detect and handle folders missing from a listing, for example after a mount failure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit

from shelfmark.history.passes import filter_to_finished_passes, build_timeline
from shelfmark.operators.inventory import (
    image_value_columns,
    get_valid_files,
    latest_file_per_product,
    with_product_id,
)
from shelfmark.operators.skew import lookup, adaptive_lookup
from shelfmark.sources.scratch import materialize


def _find_missing_folders(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Find roots that have valid files in ``snapshot_id`` but are missing from ``next_id``."""
    roots = materialize(
        with_product_id(entries)
        .groupBy("snapshot_id", "root")
        .agg(expr("count(product_id) > 0 AS has_valid_file"))
    )
    root_window = Window.partitionBy("root").orderBy("snapshot_id")
    return (
        roots.join(
            build_timeline(markers, roots.filter("has_valid_file")), "snapshot_id"
        )
        .withColumn("back_in", lead("snapshot_id").over(root_window))
        .filter(
            "has_valid_file AND next_id IS NOT NULL AND back_in IS DISTINCT FROM next_id"
        )
        .select("snapshot_id", "root", "next_id", "back_in")
    )


def missing_folders(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Report roots missing from each usable snapshot and how many products would be deleted.

    ``back_in`` is the next usable snapshot that contains the root. Outages affect few folders, so
    missing roots are identified first and only their products are checked.
    """
    files = get_valid_files(entries).select("snapshot_id", "root", "product_id")
    missing_roots = _find_missing_folders(markers, entries)
    affected_df = materialize(
        adaptive_lookup(files, missing_roots, ["snapshot_id", "root"], "inner")
        .selectExpr("next_id AS snapshot_id", "root", "back_in", "product_id")
        .distinct()
    )
    join_keys = ["snapshot_id", "product_id"]
    retained_df = adaptive_lookup(
        files.select(join_keys),
        affected_df.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return (
        lookup(
            affected_df,
            retained_df.distinct().withColumn("survives", lit(True)),
            join_keys,
        )
        .groupBy("snapshot_id", "root")
        .agg(
            expr("count(*) AS products_before"),
            expr("count_if(survives IS NULL) AS products_lost"),
            expr("max(back_in) AS back_in"),
        )
    )


def carry_forward(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest file per product, using each root's last completed pass with valid files.

    This applies the empty-listing guard per folder, so an unavailable mount keeps its last known
    files instead of having its products deleted.
    """
    files = filter_to_finished_passes(get_valid_files(entries), markers)
    latest_snapshots = files.groupBy("root").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    candidates = adaptive_lookup(
        files, latest_snapshots, ["root", "snapshot_id"], "left_semi"
    )
    return latest_file_per_product(candidates, keep=["root", "snapshot_id"]).select(
        "product_id", *image_value_columns("name", "mtime"), "root", "snapshot_id"
    )
