"""Apply a batch of snapshots to a catalog, with the same result as applying them sequentially.

Catching up on a backlog costs one join and one catalog rewrite per batch instead of per snapshot.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    forall,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from shelfmark.functions.times import OpeningHours, time_literal
from shelfmark.history.passes import Pass, collect_pending_passes
from shelfmark.operators import merge, mirror, touch
from shelfmark.operators.inventory import (
    get_last_seen_keys,
    get_valid_files,
    latest_file_per_product,
)
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.operators.skew import outer_lookup
from shelfmark.sources.scratch import materialize_with_distinct_values
from shelfmark.sources.tables import Source, read_snapshots

PASSES_PER_STEP = 24

# Reduces entries to the input a replay needs. Only snapshots with a valid file produce rows.
Reduction = Callable[[DataFrame], DataFrame]


class ReplayBatch(NamedTuple):
    """An ordered batch of passes to replay, with their reduced and materialized entries."""

    passes: Sequence[Pass]
    rows: DataFrame

    @property
    def ids(self) -> list[int]:
        """The batch's snapshot IDs, in ascending order."""
        return [scan_pass.snapshot_id for scan_pass in self.passes]


def pictures(entries: DataFrame, rules: MirrorRules = DEFAULT_RULES) -> DataFrame:
    """Reduce entries to each product's catalog values per snapshot, for mirror replays."""
    latest_files = latest_file_per_product(
        get_valid_files(entries), per=["snapshot_id"]
    )
    return latest_files.select("snapshot_id", "product_id", *rules.stored_values())


def sightings(entries: DataFrame) -> DataFrame:
    """Reduce entries to each valid file's composite key and snapshot ID, for last-seen replays."""
    return get_last_seen_keys(entries, "snapshot_id")


def iter_replay_batches(
    markers: DataFrame,
    listings: Source,
    reduction: Reduction,
    hours: OpeningHours,
    after: int | None = None,
) -> Iterator[ReplayBatch]:
    """Yield batches of the passes to apply after snapshot ``after`` (``applied`` in the ledger).

    Batching the backlog bounds the row width. Only snapshots with these markers are read. Each is
    parsed once, and empty snapshots are detected while materializing the result.
    """
    pending_passes = collect_pending_passes(markers, hours, after)
    for start in range(0, len(pending_passes), PASSES_PER_STEP):
        batch_passes = pending_passes[start : start + PASSES_PER_STEP]
        entries = read_snapshots(
            markers.sparkSession,
            listings,
            [scan_pass.snapshot_id for scan_pass in batch_passes],
        )
        reduced_df, non_empty_ids = materialize_with_distinct_values(
            reduction(entries), "snapshot_id"
        )
        applied_passes = []
        for scan_pass in batch_passes:
            if scan_pass.snapshot_id in non_empty_ids and (
                after is None or scan_pass.snapshot_id > after
            ):
                applied_passes.append(scan_pass)
                after = scan_pass.snapshot_id
        if applied_passes:
            ids = [scan_pass.snapshot_id for scan_pass in applied_passes]
            yield ReplayBatch(
                applied_passes, reduced_df.filter(col("snapshot_id").isin(ids))
            )


def replay_mirror(
    catalog: DataFrame, step: ReplayBatch, rules: MirrorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the mirror catalog after applying a batch reduced by ``pictures``.

    The last snapshot alone is not enough, because a null can hide a change from the merge. A
    product missing from any pass has all its rows deleted, so it is reinserted as a single row.
    """
    source_df = _get_source_values_by_pass(step).filter(
        "element_at(offers, -1) IS NOT NULL"
    )
    joined = outer_lookup(
        _pack_catalog_values(catalog).withColumn("unbroken", lit(True)),
        source_df.withColumn("unbroken", forall("offers", isnotnull)),
        [*mirror.KEYS, "unbroken"],
    )
    final_values = aggregate(
        "offers", "held", lambda acc, source: _apply_pass(acc, source, rules)
    )
    retained = joined.filter("offers IS NOT NULL")
    return retained.withColumn("final", final_values).select("product_id", "final.*")


def replay_changes(
    catalog: DataFrame, step: ReplayBatch, rules: MirrorRules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``pictures`` batch's inserts, updates and deletes. Catalog IDs must be unique."""

    def append_state(states: Column, source: Column) -> Column:
        return array_append(states, _apply_pass(element_at(states, -1), source, rules))

    # A product absent from every pass has no source row, but must still be deleted.
    source_values = coalesce("offers", array_repeat(lit(None), len(step.passes)))
    return (
        outer_lookup(
            _pack_catalog_values(catalog), _get_source_values_by_pass(step), mirror.KEYS
        )
        .select(
            "product_id",
            aggregate(source_values, array("held"), append_state).alias("states"),
        )
        .select("*", posexplode(lit(step.ids)).alias("step", "snapshot_id"))
        .selectExpr("*", "states[step] AS old", "states[step + 1] AS new")
        .filter("old IS DISTINCT FROM new")
        .transform(merge.decide, lit(True), merge.DELETE)
        .withColumn("shown", coalesce("new", "old"))
        .selectExpr(
            "bigint(snapshot_id) AS snapshot_id", "product_id", "action", "shown.*"
        )
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed from ``replay_changes`` to a replica of the mirror catalog."""
    latest_change = F.max(struct("snapshot_id", "action", *mirror.VALUE_COLUMNS))
    latest_df = changes.groupBy("product_id").agg(latest_change.alias("change"))
    return (
        outer_lookup(catalog, latest_df, mirror.KEYS)
        .filter(f"change.action IS DISTINCT FROM '{merge.DELETE}'")
        .selectExpr(
            "product_id",
            *(
                f"if(change IS NULL, {name}, change.{name}) AS {name}"
                for name in mirror.VALUE_COLUMNS
            ),
        )
    )


def replay_with_grace(
    catalog: DataFrame, step: ReplayBatch, patience: int
) -> DataFrame:
    """Apply a ``pictures`` batch, deleting products only after ``patience`` consecutive misses.

    The catalog has an extra ``missed`` column. Each product takes the values from its most recent
    snapshot, including nulls, so only the last ``patience`` snapshots matter.
    """
    recent_ids = step.ids[-patience:]
    missed_count = (
        array_position(lit(recent_ids[::-1]), col("snapshot_id")).cast("int") - 1
    )
    recently_seen = (
        step.rows.filter(col("snapshot_id") >= recent_ids[0])
        .groupBy("product_id")
        .agg(
            F.min(struct(missed_count.alias("missed"), *mirror.VALUE_COLUMNS)).alias(
                "last"
            )
        )
        .select("product_id", "last.*")
    )
    # A repair omits the ``missed`` column, which resets the count.
    incremented = catalog.withColumn(
        "missed", coalesce("missed", lit(0)) + len(step.passes)
    )
    within_grace = incremented.filter(col("missed") < patience)
    aligned = merge.align_rows(
        within_grace, recently_seen, mirror.KEYS, [*mirror.VALUE_COLUMNS, "missed"]
    )
    return aligned.withColumn("row", coalesce("new", "old")).select(
        "product_id", "row.*"
    )


def replay_last_seen(catalog: DataFrame, step: ReplayBatch) -> DataFrame:
    """Upsert a ``sightings`` batch into the last-seen catalog, using each pass's ``taken_at``."""
    pass_timestamps = array(
        *(time_literal(scan_pass.taken_at) for scan_pass in step.passes)
    )
    taken_at = map_from_arrays(lit(step.ids), pass_timestamps)[col("snapshot_id")]
    timestamped_keys = step.rows.select(*touch.KEYS, taken_at.alias(touch.TIME))
    latest_timestamps = (
        step.rows.dropna()
        .groupBy(*touch.KEYS)
        .agg(F.max("snapshot_id").alias("snapshot_id"))
        .withColumn(touch.TIME, taken_at)
    )
    decisions = touch.apply_stamps(catalog, latest_timestamps, touch.KEYS, touch.TIME)
    return touch.add_unmatchable(decisions, timestamped_keys, touch.KEYS).drop("action")


def _pack_catalog_values(catalog: DataFrame) -> DataFrame:
    return catalog.select("product_id", struct(*mirror.VALUE_COLUMNS).alias("held"))


def _get_source_values_by_pass(step: ReplayBatch) -> DataFrame:
    """Return each product's ``offers`` array: its source values per pass, or null if absent."""
    map_entry = struct("snapshot_id", struct(*mirror.VALUE_COLUMNS))
    ordered_values_sql = ", ".join(
        f"by_pass[{snapshot_id}L]" for snapshot_id in step.ids
    )
    return (
        step.rows.groupBy("product_id")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_pass"))
        .selectExpr("product_id", f"array({ordered_values_sql}) AS offers")
    )


def _apply_pass(current: Column, source: Column, rules: MirrorRules) -> Column:
    """Return a product's catalog values after one pass. Null means the row does not exist."""
    matched = isnotnull(current) & isnotnull(source)
    changed = merge.row_changed(current, source, mirror.VALUE_COLUMNS, rules.null_safe)
    return when(matched & ~changed, current).otherwise(source)
