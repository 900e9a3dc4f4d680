"""Run the history reports and jobs on a folder of standard tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.history import files, folders, jobs, passes, products
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import load_snapshots

RESTORE_POINT = datetime(2024, 3, 10, 12)


def pass_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Report each pass's counts and whether the recurring sync applies it or why it is skipped."""
    return passes.pass_ledger(*load_snapshots(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report files added, removed and modified between consecutive snapshots."""
    return files.snapshot_diff(*load_snapshots(spark, folder))


def rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace renamed files from their original name to their final name."""
    return files.rename_chains(*load_snapshots(spark, folder))


def pickup_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report the latency from saving an image to listing it, and count backdated arrivals."""
    return files.pickup_latency(*load_snapshots(spark, folder))


def flapping_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report products that disappear from the listings and reappear."""
    return products.flapping_products(*load_snapshots(spark, folder))


def guarded_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Report which snapshots a delete threshold of one fifth would accept or reject."""
    return products.guarded_replay(*load_snapshots(spark, folder))


def missing_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Report folders missing from a snapshot and the products that would be deleted as a result."""
    return folders.missing_folders(*load_snapshots(spark, folder))


def image_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validity period of each product image version."""
    target = new_scratch_path(spark, "history")
    return jobs.publish_image_history(spark, *load_snapshots(spark, folder), target)


def carry_forward_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build a staging table that carries forward the last known files of missing folders."""
    target = new_scratch_path(spark, "carry-forward")
    return jobs.stage_carried_forward(spark, *load_snapshots(spark, folder), target)


def restore_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the mirror catalog as of noon UTC on 10 March 2024."""
    target = new_scratch_path(spark, "restore")
    return jobs.restore_catalog(
        spark, *load_snapshots(spark, folder), target, RESTORE_POINT
    )
