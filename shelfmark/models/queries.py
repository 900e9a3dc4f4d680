"""Entry points that run the machine learning jobs on a folder of standard tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.change import run_change_model
from shelfmark.models.families import run_name_families
from shelfmark.models.keep import run_keep_model
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import load_snapshots, table_path

HOLDOUT_START = datetime(2023, 12, 1)
FORECAST_START = datetime(2024, 3, 10, 15)


def cleanup_keep_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each past review, the predicted probability that the file is worth keeping."""
    reviews = table_path(folder, "cleanup_reviews")
    listing = table_path(folder, "file_listing")
    target = new_scratch_path(spark, "keep-model")
    return run_keep_model(spark, reviews, listing, target, HOLDOUT_START).scores


def image_change_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's predicted probability of an image change and the actual outcome."""
    target = new_scratch_path(spark, "change-model")
    return run_change_model(
        spark, *load_snapshots(spark, folder), target, FORECAST_START
    ).scores


def reject_name_families(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each rejected name to a family of names that a single rename rule could fix."""
    listing = table_path(folder, "file_listing")
    return run_name_families(spark, listing, new_scratch_path(spark, "families"))
