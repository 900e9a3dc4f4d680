"""Upsert and delete operators for tables without key constraints.

The target may contain null and duplicate keys: each row is evaluated independently, and null keys
never match. Source keys must be unique. Operators that change the target return *decisions*: the
target columns plus an ``action``. Deleted rows are included with their old values, so the same
result serves as both the new table and its change log.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from shelfmark.operators.skew import join_on, lookup, outer_lookup

INSERT, UPDATE, UNCHANGED, DELETE = ACTIONS = (
    "insert",
    "update",
    "unchanged",
    "delete",
)


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add a constant ``action`` column."""
    return df.withColumn("action", lit(action))


def row_changed(
    old: Column, new: Column, value_cols: Sequence[str], null_safe: bool = False
) -> Column:
    """Check whether two structs differ in any of ``value_cols``. The result is never null.

    As in SQL, a comparison with null does not count as a difference unless ``null_safe`` is set.
    """
    if null_safe:
        return reduce(
            operator.or_, [~equal_null(old[name], new[name]) for name in value_cols]
        )
    is_changed = reduce(operator.or_, [old[name] != new[name] for name in value_cols])
    return coalesce(is_changed, lit(False))


def align_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    how: str = "full",
    *,
    null_keys_match: bool = False,
) -> DataFrame:
    """Join target and source on ``keys``, packing ``value_cols`` into ``old`` and ``new`` structs.

    A struct is null if its side has no row, which distinguishes a missing row from null values.
    """
    old_df = target.withColumn("old", struct(*value_cols)).drop(*value_cols)
    new_df = source.select(*keys, struct(*value_cols).alias("new"))
    if how == "full":
        return outer_lookup(old_df, new_df, keys, null_safe=null_keys_match)
    return lookup(old_df, new_df, keys, how, null_safe=null_keys_match)


def decide(
    pairs: DataFrame, update_if: Column, unmatched: str = UNCHANGED
) -> DataFrame:
    """Add the ``action`` to aligned rows; target rows with no source match get ``unmatched``."""
    action = (
        when(isnull("old"), INSERT)
        .when(isnull("new"), unmatched)
        .when(update_if, UPDATE)
        .otherwise(UNCHANGED)
    )
    return pairs.withColumn("action", action)


def resolve_decisions(
    pairs: DataFrame, columns: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Flatten aligned rows by ``action``: new values for inserts and updates, else old values."""
    is_upsert = f"action IN ('{INSERT}', '{UPDATE}')"
    resolved_cols = {
        name: expr(f"if({is_upsert}, new.`{name}`, old.`{name}`)")
        for name in value_cols
    }
    return pairs.withColumns(resolved_cols).select(*columns, "action")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    null_safe: bool = False,
    unmatched: str = UNCHANGED,
) -> DataFrame:
    """Compute upsert decisions in one join; ``unmatched=DELETE`` also deletes target-only rows.

    If any of ``value_cols`` differs in a matched row, all are updated, even if the source is older.
    """
    is_changed = row_changed(col("old"), col("new"), value_cols, null_safe)
    pairs = decide(align_rows(target, source, keys, value_cols), is_changed, unmatched)
    return resolve_decisions(pairs, target.columns, value_cols)


def delete_unless_empty(source: DataFrame) -> str:
    """Return the action for target rows missing from the source.

    An empty source is treated as an outage, so nothing is deleted.
    """
    return UNCHANGED if source.isEmpty() else DELETE


def delete_missing(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    guard_empty: bool = True,
) -> DataFrame:
    """Mark target rows for deletion if their key is not in the source.

    An empty source deletes nothing unless ``guard_empty`` is disabled.
    """
    unmatched = delete_unless_empty(source) if guard_empty else DELETE
    joined_df = lookup(target, with_action(source.select(*keys), UNCHANGED), keys)
    return joined_df.select(
        *target.columns, coalesce("action", lit(unmatched)).alias("action")
    )


def find_changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the target rows that a merge would update, aligned with their source rows."""
    is_changed = row_changed(col("old"), col("new"), value_cols, null_safe)
    return align_rows(target, source, keys, value_cols, "inner").filter(is_changed)


def find_new_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_keys_match: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return join_on(
        source, target.select(*keys).distinct(), keys, "left_anti", null_keys_match
    )
