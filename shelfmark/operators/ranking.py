"""Per-key deduplication, ranking and exact quantiles without sorting a large group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    isnotnull,
    lit,
    negative,
    row_number,
    spark_partition_id,
    struct,
)

from shelfmark.functions import ColumnOrName
from shelfmark.functions.times import epoch_micros
from shelfmark.operators.skew import find_hot_keys, join_on
from shelfmark.sources.scratch import broadcast_if_small, materialize

_NULL_TIME_SORT_KEY = 2**63 - 1


def newest_first(time_col: str, *tie_breakers: ColumnOrName) -> Column:
    """Build a struct that sorts by ``time_col`` descending, nulls last, then by ``tie_breakers``.

    The struct includes these columns under their original names, so taking its minimum both
    selects a row and returns that row's values.
    """
    sort_key = coalesce(negative(epoch_micros(time_col)), lit(_NULL_TIME_SORT_KEY))
    return struct(sort_key.alias("_age"), *tie_breakers, time_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``time_col``, breaking ties by ascending ``tie_breakers``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    other_cols = [
        name for name in value_cols if name != time_col and name not in tie_breakers
    ]
    latest = F.min(newest_first(time_col, *tie_breakers, *other_cols)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *(f"_latest.{name}" for name in value_cols))
    )


def _rank_in_windows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            "rank": row_number().over(window).cast("bigint"),
            "leader": first(order_col).over(window),
        }
    )


def _rank_in_ranges(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rank rows within range partitions, then add the key's row count from preceding partitions."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("size"), F.min(order_col).alias("head"))
        .select(
            *keys,
            "_slice",
            (F.sum("size").over(cumulative_window) - col("size")).alias("_before"),
            F.min("head").over(cumulative_window).alias("leader"),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(order_col)
    )
    ranked_df = partitioned_df.withColumn("rank", local_rank)
    return (
        join_on(
            ranked_df,
            broadcast_if_small(offsets),
            [*keys, "_slice"],
            "inner",
            null_safe=True,
        )
        .withColumn("rank", expr("_before + rank"))
        .drop("_slice", "_before")
    )


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    estimate_from: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``rank`` by ``order_col`` within its key, and the key's minimum as ``leader``.

    Regular keys are ranked with a window; hot keys are range-partitioned across tasks. See
    ``skew.lookup`` for ``estimate_from``.
    """
    hot_keys = find_hot_keys(df if estimate_from is None else estimate_from, keys)
    if hot_keys is None:
        return _rank_in_windows(df, keys, order_col)
    regular_df = _rank_in_windows(
        join_on(df, hot_keys, keys, "left_anti", null_safe=True), keys, order_col
    )
    skewed_df = _rank_in_ranges(
        join_on(df, hot_keys, keys, "left_semi", null_safe=True), keys, order_col
    )
    return regular_df.unionByName(skewed_df)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per key, with one output column for each named quantile.

    Quantile q is the value at position ``ceil(q * n)``. A histogram over ``floor(value_col)``
    locates the bucket containing each position, and only those buckets are then counted by distinct
    value. Window size therefore grows with the range and precision of ``value_col``, not with the
    row count. ``df`` is scanned twice; nulls are ignored.
    """
    bucketed_df = df.filter(isnotnull(value_col)).withColumn(
        "_bucket", floor(value_col)
    )
    window = Window.partitionBy(*keys)
    positions_sql = ", ".join(
        f"'{label}', (total * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}"
        for label, q in quantiles.items()
    )
    target_buckets = (
        bucketed_df.groupBy(*keys, "_bucket")
        .count()
        .withColumn(
            "before", F.sum("count").over(window.orderBy("_bucket")) - col("count")
        )
        .withColumn("total", F.sum("count").over(window))
        .selectExpr("*", f"explode(map({positions_sql})) AS (_label, wanted)")
        .filter("wanted - before BETWEEN 1 AND count")
        .selectExpr(*keys, "_bucket", "_label", "wanted - before AS _place")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_label").orderBy(value_col)
    )
    return (
        bucketed_df.join(broadcast_if_small(target_buckets), [*keys, "_bucket"])
        .groupBy(*keys, "_label", "_place", value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .filter("_reached >= _place")
        .groupBy(*keys)
        .pivot("_label", list(quantiles))
        .agg(F.min(value_col))
    )
