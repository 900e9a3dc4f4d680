"""Queries that run the batch jobs on a folder of standard tables, writing to a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.merge import INSERT
from shelfmark.operators.mirror import MirrorRules
from shelfmark.plans import mirror, repair
from shelfmark.plans.catalog import PassResult, open_catalog_table
from shelfmark.plans.cleanup import run_cleanup
from shelfmark.plans.last_seen import run_last_seen
from shelfmark.plans.maintenance import run_maintenance
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import LISTED_AT, table_path


def _run_mirror(spark: SparkSession, folder: str, rules: MirrorRules) -> PassResult:
    listing = table_path(folder, "file_listing")
    catalog = table_path(folder, "image_catalog")
    return mirror.run_mirror(
        spark, listing, catalog, new_scratch_path(spark, "mirror"), rules=rules
    )


def _publish_staged(spark: SparkSession, folder: str, **steps: bool) -> PassResult:
    target = new_scratch_path(spark, "mirror")
    open_catalog_table(spark, target).adopt(table_path(folder, "image_catalog"))
    return mirror.publish_staged(
        spark, table_path(folder, "staged_images"), None, target, **steps
    )


def _run_last_seen(
    spark: SparkSession, folder: str, mode: str, null_safe: bool = False
) -> PassResult:
    listing = table_path(folder, "file_listing")
    catalog = table_path(folder, "seen_catalog")
    target = new_scratch_path(spark, "last-seen")
    return run_last_seen(
        spark, listing, catalog, target, LISTED_AT, mode=mode, null_safe=null_safe
    )


def mirror_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that a mirror run inserts, updates, deletes or leaves unchanged."""
    return _run_mirror(spark, folder, MirrorRules()).decisions


def mirror_sync_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decisions of a mirror run that also detects changes to and from null."""
    return _run_mirror(spark, folder, MirrorRules(null_safe=True)).decisions


def stage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table after reloading it with each product's latest file."""
    target = new_scratch_path(spark, "mirror")
    mirror.open_staging_table(spark, target).adopt(table_path(folder, "staged_images"))
    return mirror.stage_listing(spark, table_path(folder, "file_listing"), target).rows


def publish_staged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after resuming a run that stopped once staging was loaded."""
    return _publish_staged(spark, folder).catalog


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after upserting the staged rows, without deletes."""
    return _publish_staged(spark, folder, delete=False).catalog


def delete_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after deleting the products that are missing from staging."""
    return _publish_staged(spark, folder, upsert=False).catalog


def register_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that a last-seen run updates, inserts or leaves unchanged."""
    return _run_last_seen(spark, folder, "upsert").decisions


def register_seen_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Return null-safe last-seen decisions, so files without an extension are not reinserted."""
    return _run_last_seen(spark, folder, "upsert", null_safe=True).decisions


def touch_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-seen catalog after updating timestamps for existing keys only."""
    return _run_last_seen(spark, folder, "touch").catalog


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted into the last-seen catalog from the listing."""
    decisions = _run_last_seen(spark, folder, "insert").decisions
    return decisions.filter(f"action = '{INSERT}'").drop("action")


def cleanup_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing after filtering out files with non-numeric names."""
    listing = table_path(folder, "file_listing")
    return run_cleanup(spark, listing, new_scratch_path(spark, "cleanup")).listing


def cleanup_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that the cleanup would remove."""
    listing = table_path(folder, "file_listing")
    return run_cleanup(
        spark, listing, new_scratch_path(spark, "cleanup"), dry_run=True
    ).plan


def cleanup_sparing_keepers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned listing, retaining the files that reviewers marked worth keeping."""
    listing = table_path(folder, "file_listing")
    reviews = table_path(folder, "cleanup_reviews")
    return run_cleanup(
        spark, listing, new_scratch_path(spark, "cleanup"), reviews=reviews
    ).listing


def maintenance_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changed row counts of the cleanup, mirror and last-seen jobs for one listing."""
    inputs = [
        table_path(folder, name)
        for name in ("file_listing", "image_catalog", "seen_catalog")
    ]
    return run_maintenance(
        spark, *inputs, new_scratch_path(spark, "maintenance"), LISTED_AT
    )


def repair_mirror_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mirror catalog deduplicated by product."""
    catalog = table_path(folder, "image_catalog")
    return repair.repair_mirror(spark, catalog, new_scratch_path(spark, "repair"))


def compact_seen_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-seen catalog deduplicated by product and extension."""
    catalog = table_path(folder, "seen_catalog")
    return repair.compact_last_seen(spark, catalog, new_scratch_path(spark, "repair"))
