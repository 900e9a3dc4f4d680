"""Tests for minimax sharding against a dynamic programming reference."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import queries, sharding
from shelfmark.schemas import BIGINT, schema
from shelfmark.sources.scratch import create_local_df
from tests.llm.corpora import DOCUMENTS, EDGE_CASE_ROWS, table
from tests.support import to_multiset


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(end: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[end]
        return min(
            max(solve(n, num_parts - 1), prefix_sums[end] - prefix_sums[n])
            for n in range(end + 1)
        )

    return solve(len(sizes), num_shards)


def assert_optimal(spark, rows: list[tuple], num_shards: int) -> None:
    input_df = create_local_df(
        spark, rows, schema(id=BIGINT, kind=BIGINT, bytes=BIGINT)
    ).repartition(3)
    result_rows = sharding.assign_shards(
        input_df, num_shards, size=col("bytes"), group=col("kind"), order=col("id")
    ).collect()
    result_rows.sort(key=lambda row: (row.shard, row.slot))

    group_sizes, shard_sizes = Counter(), Counter()
    for _, group_key, size in rows:
        group_sizes[group_key] += size
    for row in result_rows:
        shard_sizes[row.shard] += row.bytes
    assert [row[:3] for row in result_rows] == sorted(
        rows, key=lambda row: list(group_sizes).index(row[1])
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), num_shards
    )
    assert len({(row.kind, row.shard) for row in result_rows}) == len(group_sizes)
    assert (
        list(shard_sizes) == list(range(len(shard_sizes)))
        and len(shard_sizes) <= num_shards
    )
    row_counts = Counter(row.shard for row in result_rows).values()
    assert [row.slot for row in result_rows] == [
        slot for count in row_counts for slot in range(count)
    ]


def random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    group_keys = [None, *range(90)]
    return [
        (n, rng.choice(group_keys), int(rng.paretovariate(1) * 9)) for n in range(200)
    ]


@pytest.mark.parametrize("seed, shards", [(0, 8), (1, 3), (2, 1)])
def test_minimizes_largest_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 1)
    assert_optimal(spark, random_rows(seed), shards)


def test_skewed_group_of_duplicate_rows_is_not_split(spark, as_if_huge):
    assert_optimal(spark, random_rows(3) + [(200, 1000, 50)] * 100, 8)


def test_more_shards_than_groups(spark):
    assert_optimal(spark, [(0, 0, 1), (1, 1, 1), (2, 2, 1)], 8)


def test_writes_every_row_exactly_once(spark, target):
    sharding.write_shards(table(spark, EDGE_CASE_ROWS), target, 3)
    output_df = spark.read.parquet(target)
    assert to_multiset(output_df.select(DOCUMENTS.names)) == to_multiset(EDGE_CASE_ROWS)
    assert max(to_multiset(output_df.select("shard", "slot")).values()) == 1


def test_query_balances_shards_for_sample_corpus(spark, data_dir):
    plan_df = queries.shard_plan(spark, str(data_dir / "sf0.01"))
    shard_sizes = dict(plan_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.02 * sum(shard_sizes.values()) / 8
