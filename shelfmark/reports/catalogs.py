"""Data quality reports and change previews for the mirror and last-seen catalogs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfmark.functions.times import time_literal
from shelfmark.operators import merge, mirror, touch
from shelfmark.operators.inventory import (
    get_products_with_images,
    get_last_seen_keys,
    get_valid_files,
)
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.operators.skew import lookup

_IS_BACKDATED = "coalesce(new.updated_at < old.updated_at, false)"


def staged_differences(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the catalog rows that differ from staging, including changes to and from null.

    ``hidden_by_null`` flags changes that the default merge misses, and ``backdated`` flags those
    whose staged timestamp is earlier than the catalog's.
    """
    detected_by_default = merge.row_changed(
        col("old"), col("new"), mirror.VALUE_COLUMNS
    )
    changed_rows = merge.find_changed_rows(
        catalog, staging, mirror.KEYS, mirror.VALUE_COLUMNS, null_safe=True
    )
    return changed_rows.withColumn("hidden_by_null", ~detected_by_default).selectExpr(
        "product_id",
        "old.extension AS old_extension",
        "old.updated_at AS old_updated_at",
        "new.extension",
        "new.updated_at",
        "hidden_by_null",
        f"{_IS_BACKDATED} AS backdated",
    )


def sync_preview(
    listing: DataFrame, catalog: DataFrame, rules: MirrorRules = DEFAULT_RULES
) -> DataFrame:
    """Preview a mirror run as row counts by action, old extension and new extension."""
    aligned = merge.align_rows(
        catalog,
        mirror.get_latest_images(listing, rules),
        mirror.KEYS,
        mirror.VALUE_COLUMNS,
    )
    is_changed = merge.row_changed(
        col("old"), col("new"), mirror.VALUE_COLUMNS, rules.null_safe
    )
    return (
        merge.decide(
            aligned, is_changed, merge.delete_unless_empty(get_valid_files(listing))
        )
        .groupBy(
            "action",
            F.expr("coalesce(old.extension, '') AS old_extension"),
            F.expr("coalesce(new.extension, '') AS new_extension"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({_IS_BACKDATED}) AS backdated"),
        )
    )


def audit_catalog(
    catalog: DataFrame, name: str, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return one row counting a catalog's null values, future timestamps and duplicate ``keys``."""
    metrics = {
        "row_count": count("*"),
        "null_keys": F.expr("count_if(product_id IS NULL)"),
        "null_extensions": F.expr("count_if(extension IS NULL)"),
        "null_times": F.expr("count_if(updated_at IS NULL)"),
        "future_times": count_if(col("updated_at") > time_literal(as_of)),
    }
    return (
        catalog.groupBy(*keys)
        .agg(*(expr.alias(metric) for metric, expr in metrics.items()))
        .withColumn("surplus", F.expr("if(product_id IS NULL, 0, row_count - 1)"))
        .agg(
            lit(name).alias("catalog_name"),
            *(F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics),
            F.expr("count_if(surplus > 0) AS repeated_keys"),
            F.expr("coalesce(sum(surplus), 0) AS surplus_rows"),
        )
    )


def catalog_audit(
    mirror_catalog: DataFrame, seen_catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Audit the mirror and last-seen catalogs, returning one row for each."""
    return audit_catalog(
        mirror_catalog, "image_catalog", mirror.KEYS, as_of
    ).unionByName(audit_catalog(seen_catalog, "seen_catalog", touch.KEYS, as_of))


def compare_catalogs(mirror_catalog: DataFrame, seen_catalog: DataFrame) -> DataFrame:
    """Report, per product, whether the last-seen catalog contains every mirrored extension."""
    extension_expr = "lower(coalesce(extension, '')) AS extension"
    combined = mirror_catalog.selectExpr(
        "product_id", extension_expr, "true AS in_mirror"
    ).unionByName(
        seen_catalog.selectExpr("product_id", extension_expr, "false AS in_mirror")
    )
    status_expr = """CASE WHEN seen_rows = 0 THEN 'mirror_only'
                     WHEN mirror_rows = 0 THEN 'seen_only'
                     WHEN all_seen THEN 'agree'
                     ELSE 'conflict' END"""
    return (
        combined.filter("product_id IS NOT NULL")
        .groupBy("product_id", "extension")
        .agg(
            F.expr("count_if(in_mirror) AS mirrored"),
            F.expr("count_if(NOT in_mirror) AS seen"),
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(mirrored) AS mirror_rows"),
            F.expr("sum(seen) AS seen_rows"),
            F.expr("bool_and(seen > 0) AS all_seen"),
        )
        .selectExpr(
            "product_id", f"{status_expr} AS status", "mirror_rows", "seen_rows"
        )
    )


def stale_seen_pairs(
    seen_catalog: DataFrame, listing: DataFrame, as_of: datetime, min_days: int = 30
) -> DataFrame:
    """Return the (product, extension) keys with no file, last seen at least ``min_days`` days ago."""
    days_unseen = (
        (time_literal(as_of) - col("last_seen")).cast("interval day").cast("bigint")
    )
    valid_rows = seen_catalog.filter("product_id IS NOT NULL").fillna({"extension": ""})
    stale_candidates = (
        valid_rows.groupBy(*touch.KEYS)
        .agg(F.max("updated_at").alias("last_seen"))
        .withColumn("days_unseen", days_unseen)
        .filter(col("days_unseen") >= min_days)
    )
    stale = merge.find_new_rows(
        get_last_seen_keys(listing).fillna({"extension": ""}),
        stale_candidates,
        touch.KEYS,
    )
    products_with_images = get_products_with_images(listing).withColumn(
        "pictured", lit(True)
    )
    joined = lookup(
        stale, products_with_images, ["product_id"], estimate_from=valid_rows
    )
    return joined.selectExpr(*stale.columns, "pictured IS NOT NULL AS product_has_file")
