"""Reports that reconcile images with the product master."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit

from shelfmark.functions.names import leading_product_id, strip_whitespace
from shelfmark.operators.inventory import (
    get_products_with_images,
    get_rejected_files,
    get_valid_files,
)
from shelfmark.operators.merge import DELETE, delete_unless_empty
from shelfmark.operators.skew import find_hot_keys, join_on


def image_coverage(
    products: DataFrame, catalog: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compute image coverage and catalog/listing mismatches for active products, per category."""
    in_catalog = catalog.selectExpr(
        "product_id", "true AS has_row", "false AS has_file"
    )
    on_disk = get_valid_files(listing).selectExpr(
        "product_id", "false AS has_row", "true AS has_file"
    )
    presence_flags = (
        in_catalog.unionByName(on_disk)
        .groupBy("product_id")
        .agg(expr("bool_or(has_row) AS has_row"), expr("bool_or(has_file) AS has_file"))
    )
    return (
        products.filter("is_active")
        .join(presence_flags, "product_id", "left")
        .groupBy(expr("coalesce(category, '') AS category"))
        .agg(
            expr("count(*) AS products"),
            expr("count_if(has_row) AS in_catalog"),
            expr("count_if(has_file) AS with_file"),
            expr("count_if(has_file AND NOT has_row) AS file_only"),
            expr("count_if(has_row AND NOT has_file) AS catalog_only"),
        )
        .withColumn("coverage", expr("with_file / products"))
    )


def compute_partial_file_counts(files: DataFrame) -> DataFrame:
    """Return partial ``files`` and ``roots`` counts that sum to each product's distinct counts.

    Sorting names within each product and root yields both counts in a single shuffle. Hot keys,
    which have too many rows for one task, use an aggregation instead of the window.
    """
    keys = ["product_id", "root"]

    def flag_first_occurrences(df: DataFrame) -> DataFrame:
        previous_name = lag("name").over(Window.partitionBy(keys).orderBy("name"))
        return df.withColumn("previous", previous_name).selectExpr(
            *keys,
            "int(name IS DISTINCT FROM previous) AS files",
            "int(previous IS NULL) AS roots",
            "mtime",
        )

    hot_keys = find_hot_keys(files, keys)
    if hot_keys is None:
        return flag_first_occurrences(files)
    hot_key_counts = (
        join_on(files, hot_keys, keys, "left_semi", null_safe=True)
        .groupBy(keys)
        .agg(expr("count(DISTINCT name) AS files"), expr("max(mtime) AS mtime"))
        .withColumn("roots", lit(1))
    )
    return flag_first_occurrences(
        join_on(files, hot_keys, keys, "left_anti", null_safe=True)
    ).unionByName(hot_key_counts)


def orphan_images(listing: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``unknown`` or ``inactive`` products that have valid files."""
    product_status = products.selectExpr("product_id", "is_active <=> false AS retired")
    return (
        compute_partial_file_counts(get_valid_files(listing))
        .groupBy("product_id")
        .agg(
            expr("sum(files) AS files"),
            expr("sum(roots) AS roots"),
            expr("max(mtime) AS newest_mtime"),
        )
        .join(product_status, "product_id", "left")
        .filter("retired IS NULL OR retired")
        .withColumn("reason", expr("if(retired, 'inactive', 'unknown')"))
        .select("product_id", "reason", "files", "roots", "newest_mtime")
    )


def deletes_to_check(
    listing: DataFrame,
    mirror_catalog: DataFrame,
    seen_catalog: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return active products that are in the mirror catalog but no longer have a valid file.

    The next sync will delete their catalog rows. ``last_seen`` is when a file was last recorded,
    and ``misnamed_files`` counts the rejected files that start with the ID and could be renamed.
    During an outage (no valid files at all) the sync deletes nothing, so the report is empty.
    """
    keys = ["product_id"]
    will_delete = delete_unless_empty(get_valid_files(listing)) == DELETE
    published_ids = mirror_catalog.filter(lit(will_delete)).select(keys).distinct()
    last_seen = seen_catalog.groupBy(keys).agg(F.max("updated_at").alias("last_seen"))
    misnamed_counts = (
        get_rejected_files(listing)
        .groupBy(leading_product_id(strip_whitespace("name")).alias("product_id"))
        .agg(expr("count(DISTINCT root, name) AS misnamed_files"))
    )
    return (
        products.filter("is_active")
        .join(published_ids, keys, "left_semi")
        .join(get_products_with_images(listing), keys, "left_anti")
        .join(last_seen, keys, "left")
        .join(misnamed_counts, keys, "left")
        .fillna({"misnamed_files": 0})
        .select("product_id", "category", "last_seen", "misnamed_files")
    )
