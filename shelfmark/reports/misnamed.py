"""Reports on misnamed files: causes, common naming patterns and suggested renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit

from shelfmark.functions import names
from shelfmark.operators.cleanup import is_candidate, is_removable
from shelfmark.operators.inventory import (
    get_products_with_images,
    filter_regular_files,
    get_rejected_files,
)
from shelfmark.operators.ranking import newest_first
from shelfmark.operators.skew import repartition_skew_aware, lookup


def stranded_files(listing: DataFrame) -> DataFrame:
    """Return files ignored by both sync and cleanup, with the product ID of their trimmed stem.

    The ``cause`` is ``padded`` if the stem has leading or trailing whitespace, else ``bad_key``.
    """
    ignored_files = (
        get_rejected_files(listing)
        .filter(~is_removable("name"))
        .withColumn("stem", names.file_stem("name"))
        .withColumn("trimmed", names.strip_whitespace("stem"))
        .select(
            "root",
            "name",
            expr("if(stem = trimmed, 'bad_key', 'padded') AS cause"),
            names.parse_product_id("trimmed").alias("product_id"),
        )
    )
    products_with_images = get_products_with_images(listing).withColumn(
        "pictured", lit(True)
    )
    joined = lookup(
        ignored_files.distinct(),
        products_with_images,
        ["product_id"],
        estimate_from=ignored_files,
    )
    return joined.selectExpr(
        *ignored_files.columns, "pictured IS NOT NULL AS has_valid_file"
    )


def rescue_misnamed_files(listing: DataFrame) -> DataFrame:
    """Propose a rename for each product whose only images are cleanup candidates.

    Candidates are matched to products by the leading ID in their name, e.g. ``0123 (1).JPG``
    matches product 123. The latest candidate for each product is the one to rename.
    """
    latest_candidates = (
        listing.filter(is_candidate())
        .withColumn("product_id", names.leading_product_id("name"))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "root", "name")
        .agg(F.max("mtime").alias("mtime"))
        .groupBy("product_id")
        .agg(
            F.min(newest_first("mtime", "name", "root")).alias("best"),
            count("*").alias("candidates"),
        )
    )
    proposed_name = concat_ws(
        ".", "product_id", names.normalized_extension("best.name")
    )
    return latest_candidates.join(
        get_products_with_images(listing), "product_id", "left_anti"
    ).select(
        "product_id",
        "best.root",
        "best.name",
        proposed_name.alias("proposed_name"),
        "candidates",
    )


def reject_name_patterns(listing: DataFrame) -> DataFrame:
    """Count rejected files by stem pattern and lowercase extension."""
    return (
        get_rejected_files(listing)
        .groupBy(
            names.name_shape(names.file_stem("name")).alias("pattern"),
            names.file_type("name").alias("extension"),
        )
        .agg(
            expr("count(*) AS files"),
            expr("count(DISTINCT root) AS roots"),
            expr("min(name) AS example"),
        )
    )


def _deduplicate_name_variants(spellings: DataFrame) -> DataFrame:
    """Keep the latest variant per root and lowercase name, with the variant count in ``files``."""
    return (
        spellings.groupBy("root", "folded_name", "name")
        .agg(F.max("files").alias("files"), F.max("mtime").alias("mtime"))
        .groupBy("root", "folded_name")
        .agg(
            F.sum("files").alias("files"),
            F.min(newest_first("mtime", "name")).alias("newest"),
        )
        .select("root", "folded_name", "files", "newest.name", "newest.mtime")
    )


def case_collisions(listing: DataFrame) -> DataFrame:
    """Find files in the same folder whose names differ only in case.

    A case-insensitive share exposes only one of them, and copying to it overwrites the others.
    ``newest_name`` is the one to keep.
    """
    name_variants = filter_regular_files(listing).selectExpr(
        "root", "lower(name) AS folded_name", "1 AS files", "name", "mtime"
    )
    return (
        _deduplicate_name_variants(
            repartition_skew_aware(
                name_variants, ["root", "folded_name"], _deduplicate_name_variants
            )
        )
        .filter("files > 1")
        .selectExpr("root", "folded_name", "files", "name AS newest_name")
    )
