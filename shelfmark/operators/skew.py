"""Many-to-one joins that handle key skew by salting hot keys.

Partial aggregation reduces hot keys before the shuffle, but a join that must keep every row cannot.
Adaptive query execution (AQE) does not split skewed partitions in full outer joins or joins directly
on an aggregate, and a sync uses both. Hot keys are therefore detected by sampling and salted. The
sample only affects the plan: every row is joined, and a plain join is used if no key is hot.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from shelfmark.sources.scratch import (
    MAX_BROADCAST_ROWS,
    create_local_df,
    materialize_and_count,
)

ROWS_PER_SHARE = 50_000
ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01
TASK_GROUPS = 512

_NUM_SALTS = "_shares"
_SALT = "_salt"
_IN_MANY = "_in_many"


def task_group() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no single task receives every sketch."""
    return expr(f"pmod(spark_partition_id(), {TASK_GROUPS}) AS _task_group")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, and the number of salt buckets for each.

    Runs one job over the key columns. The result has at most ``MAX_HOT_KEYS`` rows, so it is safe
    to broadcast; any key dropped by that limit holds under 0.1% of the table. Returns ``None``
    if no key is hot.
    """
    spark = df.sparkSession
    sample_threshold = ROWS_PER_SHARE * SAMPLE_FRACTION
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
        .filter(f"count > {sample_threshold}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            expr(
                f"int(least(ceil(count / {sample_threshold}), {num_partitions})) AS {_NUM_SALTS}"
            ),
        )
    )
    rows = hot_keys.collect()
    return broadcast(create_local_df(spark, rows, hot_keys.schema)) if rows else None


def repartition_skew_aware(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    *,
    estimate_from: DataFrame | None = None,
) -> DataFrame:
    """Repartition by ``keys`` so that an aggregation and a window over them share one shuffle.

    Partitions are sized by row count, up to about ``ROWS_PER_TASK`` each. AQE would size them by
    compressed bytes, which greatly underestimates the memory needed for hash tables and sorts.

    Rows with hot keys are first reduced by ``pre_aggregate``, which must preserve their columns.
    If it is omitted and any key is hot, ``df`` is returned as is for the caller to aggregate.

    If ``df`` is expensive to compute, pass its upstream DataFrame as ``estimate_from`` to sample
    and count that instead.
    """
    source = df if estimate_from is None else estimate_from
    hot_keys = find_hot_keys(source, keys)
    if hot_keys is not None and pre_aggregate is None:
        return df
    num_partitions = math.ceil(source.count() / ROWS_PER_TASK)
    if hot_keys is not None:
        hot_rows = join_on(df, hot_keys, keys, "left_semi", null_safe=True)
        df = join_on(df, hot_keys, keys, "left_anti", null_safe=True).unionByName(
            pre_aggregate(hot_rows)
        )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join, keeping one copy of each key column. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _salt_hot_keys(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    null_safe: bool,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``many`` and replicate the matching row of ``one`` for each salt."""
    # Exact duplicates differ only by position. Sorting first keeps positions deterministic across
    # task retries, so a row's salt cannot change partway through a shuffle.
    sort_columns = [
        col(name).cast("string") if "map<" in dtype else name
        for name, dtype in many.dtypes
    ]
    salted = (
        join_on(many, hot_keys, keys, "inner", null_safe=True)
        .sortWithinPartitions(*sort_columns)
        .withColumn(_SALT, pmod(F.hash(monotonically_increasing_id()), _NUM_SALTS))
        .drop(_NUM_SALTS)
    )
    non_hot_rows = join_on(
        many, hot_keys, keys, "left_anti", null_safe=True
    ).withColumn(_SALT, lit(0))
    replicated = join_on(one, hot_keys, keys, "left", null_safe).withColumn(
        _SALT, explode(sequence(lit(0), coalesce(_NUM_SALTS, lit(1)) - 1))
    )
    return non_hot_rows.unionByName(salted), replicated


def lookup(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    estimate_from: DataFrame | None = None,
    hash_join: bool = False,
) -> DataFrame:
    """Left, inner, semi or anti join ``many`` to ``one``, which must be unique on ``keys``.

    If ``many`` is expensive to compute, pass its upstream DataFrame as ``estimate_from`` to sample
    that instead. ``hash_join`` requests a shuffle hash join, which sorts neither side.
    """
    hot_keys = find_hot_keys(many if estimate_from is None else estimate_from, keys)
    if hot_keys is not None:
        many, one = _salt_hot_keys(many, one, keys, hot_keys, null_safe)
        keys = [*keys, _SALT]
    build_side = one.hint("shuffle_hash") if hash_join else one
    return join_on(many, build_side, keys, how, null_safe).drop(_SALT, _NUM_SALTS)


def adaptive_lookup(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join to a narrow, usually small lookup table, avoiding a shuffle of ``many`` if possible.

    ``one`` is materialized and counted. It is broadcast if it has at most ``MAX_BROADCAST_ROWS``
    rows; otherwise the join falls back to ``lookup``.
    """
    materialized, row_count = materialize_and_count(one)
    if row_count <= MAX_BROADCAST_ROWS:
        return join_on(many, broadcast(materialized), keys, how, null_safe)
    return lookup(many, materialized, keys, how, null_safe=null_safe)


def outer_lookup(
    many: DataFrame, one: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Full outer join ``many`` to ``one``, salting hot keys as in ``lookup``."""
    hot_keys = find_hot_keys(many, keys)
    if hot_keys is None:
        return join_on(many, one, keys, "full", null_safe)
    salted, replicated = _salt_hot_keys(
        many.withColumn(_IN_MANY, lit(True)), one, keys, hot_keys, null_safe
    )
    joined = join_on(salted, replicated, [*keys, _SALT], "full", null_safe).drop(_SALT)
    # A hot key always has a match, so drop replicas left unmatched by an empty salt bucket.
    return joined.filter(f"{_IN_MANY} OR {_NUM_SALTS} IS NULL").drop(
        _IN_MANY, _NUM_SALTS
    )
