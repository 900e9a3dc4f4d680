"""Split rows into contiguous shards that minimize the maximum shard size, without UDFs.

Rows are ordered so that each group is contiguous. A capacity is feasible if greedily packing whole
groups into consecutive shards uses at most the requested number of shards. Binary search finds the
smallest feasible capacity, and the greedy packing at that capacity gives the shard boundaries.
"""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from shelfmark.llm.columns import digest, named, pack_rows, unpack_rows, sanitize_text
from shelfmark.llm.joins import GroupSummary
from shelfmark.sources.scratch import materialize

# Greedy packing only looks up offsets near its cut points, so group boundaries are fetched in
# pages. A page spans at most MAX_PAGE_SIZE offsets, which also caps its number of boundaries.
GROUPS_PER_PAGE = 256
MAX_PAGE_SIZE = 1 << 18
CUTS_PER_READ = 16
MAX_CACHED_BOUNDARIES = 1_000_000


def text_size(text: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for the separator."""
    return octet_length(coalesce(named(text), lit(""))).cast("bigint") + 1


def assign_shards(
    df: DataFrame, shards: int, *, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, a consecutive zero-based row index per shard.

    Rows with the same ``group``, including null, share a shard. Groups are sorted by their minimum
    ``order``, nulls first, then by ``group``. Rows within a group are sorted by ``order``, and ties
    get adjacent slots in arbitrary order. A ``size`` that is null or below 1 counts as 1. A group
    too large for an even split determines the capacity, which may leave trailing shards empty. All
    columns go through three shuffles, so drop text columns first, as ``write_shards`` does.

    Duplicate rows each get a slot and empty input yields empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    packed_df = pack_rows(
        df, size=greatest(size.cast("bigint"), lit(1)), group=struct(group), order=order
    )
    packed_df = materialize(
        packed_df.withColumn("serial", monotonically_increasing_id())
    )
    group_stats_df = packed_df.groupBy("group").agg(
        F.min(struct("order", "serial")).alias("head"),
        F.sum("size").alias("extent"),
        count("*").alias("members"),
    )
    group_summary = GroupSummary(group_stats_df, "group")
    total_size, max_group_size, num_groups = group_summary.rows.selectExpr(
        "sum(extent)", "max(extent)", "count(*)"
    ).first()
    if not num_groups:
        return unpack_rows(
            packed_df.selectExpr("row", "0 AS shard", "0L AS slot"), "shard", "slot"
        )

    offsets_df = _compute_row_offsets(group_summary.describe(packed_df, "serial"))
    group_starts_df = offsets_df.filter("extent IS NOT NULL")
    layout = _GroupLayout(
        group_starts_df,
        total_size,
        min(MAX_PAGE_SIZE, GROUPS_PER_PAGE * total_size // num_groups),
    )
    capacity = layout.smallest_capacity(shards, max_group_size)
    shard_ranges_df = _build_shard_ranges(
        group_starts_df, layout.greedy_cuts(shards, capacity), capacity
    )

    join_condition = expr(f"cell = start div {capacity} AND start >= lo AND start < hi")
    sharded_df = offsets_df.join(broadcast(shard_ranges_df), join_condition)
    return unpack_rows(
        sharded_df.withColumn("slot", col("position") - col("first")), "shard", "slot"
    )


def write_shards(
    documents: DataFrame,
    target: str,
    shards: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write documents in slot order to new ``shard=<n>`` Parquet partitions balanced by bytes.

    Identical texts share a shard. Exact duplicate rows are interchangeable, so the plan identifies
    rows by hash and each distinct row is fetched once.
    """
    packed_df = pack_rows(
        documents,
        size=text_size(text),
        text=digest(sanitize_text(text)),
        id=named(doc_id),
    )
    # JSON distinguishes null from "null", and the cast preserves the microseconds that JSON drops.
    serialized_row = concat(to_json("row"), col("row").cast("string"))
    packed_df = packed_df.withColumn("identity", digest(serialized_row))
    plan_df = assign_shards(
        packed_df.drop("row"),
        shards,
        size=col("size"),
        group=col("text"),
        order=col("id"),
    )
    distinct_df = packed_df.groupBy("identity").agg(
        expr("first(row) row"), expr("count(*) members")
    )
    sharded_df = unpack_rows(
        GroupSummary(distinct_df, "identity", wide=True).describe(plan_df, "slot"),
        "shard",
        "slot",
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(target)


def _compute_row_offsets(df: DataFrame) -> DataFrame:
    """Materialize each row's global ``position`` and ``start`` offset.

    ``extent`` is non-null only on the first row of each group.
    """
    sort_cols = ["head.order", "group", "order", "serial"]
    # Range partition bounds are sampled, so materialize to give both reads the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols).withColumn("range", spark_partition_id())
    )
    offset_window = Window.orderBy("range")
    partition_offsets_df = (
        partitioned_df.groupBy("range")
        .agg(count("*").alias("rows"), F.sum("size").alias("length"))
        .select(
            "range",
            (F.sum("rows").over(offset_window) - col("rows")).alias("rows_before"),
            (F.sum("length").over(offset_window) - col("length")).alias("size_before"),
        )
    )
    partition_window = Window.partitionBy("range").orderBy(*sort_cols)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    return materialize(
        partitioned_df.join(broadcast(partition_offsets_df), "range").select(
            "row",
            (col("rows_before") + count("*").over(running_window) - 1).alias(
                "position"
            ),
            (
                col("size_before") + F.sum("size").over(running_window) - col("size")
            ).alias("start"),
            when(col("serial") == col("head.serial"), col("extent")).alias("extent"),
        )
    )


def _build_shard_ranges(
    group_starts_df: DataFrame, cut_points: list[int], capacity: int
) -> DataFrame:
    """Return each shard's offset range and first row position.

    Emits one row per range-join bin (``cell``) that the shard overlaps, at most two per shard.
    """
    boundaries = lit(sorted(set(cut_points))).cast("array<bigint>")
    return (
        group_starts_df.filter(col("start").isin(cut_points))
        .withColumn("shard", (array_position(boundaries, col("start")) - 1).cast("int"))
        .withColumn("hi", get(boundaries, col("shard") + 1))
        .selectExpr(
            "shard",
            "start AS lo",
            "hi",
            "position AS first",
            f"explode(sequence(start div {capacity}, (hi - 1) div {capacity})) AS cell",
        )
    )


class _GroupLayout:
    """Paged index of the materialized groups, which are contiguous from 0 to ``total_size``."""

    def __init__(
        self, group_starts_df: DataFrame, total_size: int, page_size: int
    ) -> None:
        self._heads = group_starts_df
        self._total = total_size
        self._page_size = page_size
        self._pages: dict[int, list[int]] = {}

    def smallest_capacity(self, shards: int, max_group_size: int) -> int:
        """Binary search for the smallest feasible shard capacity.

        The upper bound, an even split plus the largest group, is always feasible.
        """
        even_size = -(-self._total // shards)
        low = max(even_size, max_group_size)
        high = even_size + max_group_size
        while low < high:
            mid = (low + high) // 2
            if self.greedy_cuts(shards, mid)[-1] == self._total:
                high = mid
            else:
                low = mid + 1
        return low

    def greedy_cuts(self, shards: int, capacity: int) -> list[int]:
        """Return 0 and each shard's end offset, packing as many whole groups as fit per shard."""
        cut_points = [0]
        for _ in range(shards):
            limit = cut_points[-1] + capacity
            cut_points.append(
                self._total if limit >= self._total else self._group_at(limit, capacity)
            )
        return cut_points

    def _group_at(self, offset: int, stride: int) -> int:
        """Return the start offset of the group containing ``offset``."""
        if offset // self._page_size not in self._pages:
            self._read_ahead(offset, stride)
        starts = self._pages[offset // self._page_size]
        return starts[bisect_right(starts, offset) - 1]

    def _read_ahead(self, offset: int, stride: int) -> None:
        """Prefetch the pages around ``offset`` and around the next expected cut points."""
        if sum(map(len, self._pages.values())) > MAX_CACHED_BOUNDARIES:
            self._pages.clear()
        page_size = self._page_size
        expected_cuts = range(offset, self._total, stride)[:CUTS_PER_READ]
        missing_pages = {
            cut // page_size + delta for cut in expected_cuts for delta in (-1, 0, 1)
        } - self._pages.keys()
        predicates = (
            f"start < {(n + 1) * page_size} AND start + extent > {n * page_size}"
            for n in missing_pages
        )
        rows = self._heads.filter(" OR ".join(predicates)).select("start").collect()
        starts = sorted(row.start for row in rows)
        for page in missing_pages:
            first_index = max(bisect_right(starts, page * page_size) - 1, 0)
            self._pages[page] = starts[
                first_index : bisect_right(starts, (page + 1) * page_size)
            ]
