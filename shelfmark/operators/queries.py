"""Entry points that run individual operators on a folder of standard tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import cleanup, inventory, merge, mirror
from shelfmark.sources.tables import load


def parse_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct name into the fields used by the sync and cleanup jobs."""
    return inventory.parse_names(load(spark, folder, "file_listing"))


def parse_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid files as typed rows."""
    return inventory.parse_assets(load(spark, folder, "file_listing"))


def numeric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return files whose stem is all digits, even if it is not a valid product id."""
    return inventory.filter_numeric_files(load(spark, folder, "file_listing"))


def raw_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stem and extension of every file, without validation."""
    return inventory.split_file_names(load(spark, folder, "file_listing"))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid files and distinct products in the listing."""
    return inventory.run_counts(load(spark, folder, "file_listing"))


def cleanup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleanup candidate count and the dry-run flag."""
    plan = cleanup.build_cleanup_plan(
        load(spark, folder, "file_listing"), dry_run=False
    )
    return cleanup.summarize_cleanup(plan, dry_run=False)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged products that are not yet in the catalog."""
    catalog = load(spark, folder, "image_catalog")
    staged = load(spark, folder, "staged_images")
    return merge.find_new_rows(catalog, staged, mirror.KEYS)
