"""Approximate metrics for a single file listing."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from shelfmark.functions.names import file_type
from shelfmark.functions.times import time_literal, truncate_to_second
from shelfmark.operators.inventory import filter_regular_files, get_valid_files
from shelfmark.operators.skew import task_group

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def file_ages(listing: DataFrame, as_of: datetime) -> DataFrame:
    """Count valid files with an mtime and estimate their age quantiles in seconds, by extension."""
    age = (time_literal(as_of) - truncate_to_second("mtime")).cast("bigint")
    return (
        get_valid_files(listing)
        .filter("mtime IS NOT NULL")
        .select(file_type("name").alias("extension"), age.alias("age"))
        .groupBy("extension")
        .agg(
            count("*").alias("files"),
            percentile_approx("age", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .selectExpr(
            "extension",
            "files",
            "ages[0] AS age_p50",
            "ages[1] AS age_p90",
            "ages[2] AS age_p99",
        )
    )


def frequent_names(listing: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all file names with relative frequency above ``share``, and none below ``share / 2``.

    The sketch error is below ``share / 8``, so a threshold midway between the two bounds is safe.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(24 / share)
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        filter_regular_files(listing)
        .groupBy("is_file", task_group())
        .agg(
            expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Group by a constant column so empty input yields no groups; a global merge would fail.
        .groupBy("is_file")
        .agg(expr(f"{merge_sql} AS sketch"), expr("sum(total) AS total"))
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {top_k})) AS (name, files)"
        )
        .filter(f"files > total * {0.75 * share}")
        .drop("total")
    )
