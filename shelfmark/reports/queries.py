"""Entry points that run each report against a folder of standard input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.reports import catalogs, hours, links, listing, misnamed, products
from shelfmark.sources.tables import LISTED_AT, load


def folder_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files per folder that are valid, removable, or ignored by both sync and cleanup."""
    return listing.folder_health(load(spark, folder, "file_listing"))


def folder_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up folder counts to each parent share and volume."""
    return listing.folder_tree(load(spark, folder, "file_listing"))


def extension_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the file types in the folders and their share of the catalog."""
    return listing.extension_mix(load(spark, folder, "file_listing"))


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return images superseded by their product's latest file, ranked for archiving."""
    return listing.superseded_files(load(spark, folder, "file_listing"))


def ambiguous_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose catalog extension depends on a tie-break between equally new files."""
    return listing.ambiguous_winners(load(spark, folder, "file_listing"))


def stranded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return files ignored by both sync and cleanup."""
    return misnamed.stranded_files(load(spark, folder, "file_listing"))


def rescue_misnamed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Propose renames that would prevent the cleanup from deleting a product's only image."""
    return misnamed.rescue_misnamed_files(load(spark, folder, "file_listing"))


def reject_name_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected files by name pattern."""
    return misnamed.reject_name_patterns(load(spark, folder, "file_listing"))


def case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find files in the same folder whose names differ only in case."""
    return misnamed.case_collisions(load(spark, folder, "file_listing"))


def file_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return modification times as local timestamps and ISO 8601 strings."""
    return hours.file_local_times(load(spark, folder, "file_listing"))


def opening_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each change waited for the sync window to open."""
    return hours.opening_wait(load(spark, folder, "file_listing"))


def upload_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize image uploads by local weekday and hour."""
    return hours.upload_hours(load(spark, folder, "file_listing"))


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog rows that differ from staging, flagging hidden and backdated changes."""
    return catalogs.staged_differences(
        load(spark, folder, "image_catalog"), load(spark, folder, "staged_images")
    )


def sync_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a mirror sync, grouped by action and file type change."""
    return catalogs.sync_preview(
        load(spark, folder, "file_listing"), load(spark, folder, "image_catalog")
    )


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check both catalogs for null keys, duplicate keys and missing or invalid values."""
    return catalogs.catalog_audit(
        load(spark, folder, "image_catalog"),
        load(spark, folder, "seen_catalog"),
        LISTED_AT,
    )


def compare_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the mirror catalog with the last-seen catalog by product."""
    return catalogs.compare_catalogs(
        load(spark, folder, "image_catalog"), load(spark, folder, "seen_catalog")
    )


def stale_seen_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return last-seen pairs that have had no file for 30 days or more."""
    return catalogs.stale_seen_pairs(
        load(spark, folder, "seen_catalog"),
        load(spark, folder, "file_listing"),
        LISTED_AT,
    )


def image_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active products that have an image, per category."""
    return products.image_coverage(
        load(spark, folder, "product_master"),
        load(spark, folder, "image_catalog"),
        load(spark, folder, "file_listing"),
    )


def orphan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return unknown or inactive products whose images the sync would publish."""
    return products.orphan_images(
        load(spark, folder, "file_listing"), load(spark, folder, "product_master")
    )


def deletes_to_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return active products whose catalog image is about to be deleted, with recovery hints."""
    tables = ("file_listing", "image_catalog", "seen_catalog", "product_master")
    return products.deletes_to_check(*(load(spark, folder, name) for name in tables))


def cleanup_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with an image symlink that would break if misnamed files were cleaned up."""
    return links.cleanup_impact(load(spark, folder, "disk_nodes"))
