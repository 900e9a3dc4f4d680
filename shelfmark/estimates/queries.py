"""Queries that compute approximate metrics from a directory of standard tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.estimates import listing, snapshots
from shelfmark.sources.tables import LISTED_AT, load, load_snapshots


def approx_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct product counts."""
    return snapshots.product_counts(load(spark, folder, "snapshot_entries"))


def approx_snapshot_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of snapshots."""
    return snapshots.snapshot_overlap(*load_snapshots(spark, folder))


def approx_file_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate image age quantiles for each file type."""
    return listing.file_ages(load(spark, folder, "file_listing"), LISTED_AT)


def approx_frequent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find file names that recur across many folders, such as placeholders and system files."""
    return listing.frequent_names(load(spark, folder, "file_listing"))
