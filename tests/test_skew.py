"""Test that skew-aware operators match native Spark results and spread hot keys across tasks."""

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfmark.operators import skew
from shelfmark.operators.mirror import sync_catalog
from shelfmark.operators.ranking import exact_quantiles, rank_within_key
from shelfmark.reports.products import compute_partial_file_counts
from shelfmark.schemas import BIGINT, DOUBLE, TEXT, schema
from shelfmark.sources.scratch import broadcast_if_small, create_local_df
from tests import examples
from tests.support import (
    assert_rows_equal,
    to_multiset,
    make_catalog_df,
    make_listing_df,
    get_physical_plan,
)

NUM_ROWS = 3_000


@pytest.fixture(autouse=True)
def like_a_cluster(spark, monkeypatch):
    """Simulate large inputs by targeting 100 rows per task and forcing shuffle joins."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 100)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame with equal parts identical rows, null keys and unique keys."""
    return spark.range(0, NUM_ROWS, 1, 30).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def one(spark):
    rows = [(key, f"of {key}") for key in [None, *range(0, NUM_ROWS + 100, 2)]]
    return create_local_df(spark, rows, schema(key=BIGINT, partner=TEXT))


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_find_hot_keys_returns_only_frequent_keys(many, one):
    assert {row.key for row in skew.find_hot_keys(many, ["key"]).collect()} == {0, None}
    assert skew.find_hot_keys(one, ["key"]) is None


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(many, one, how, null_safe):
    join_condition = many.key.eqNullSafe(one.key) if null_safe else many.key == one.key
    expected_df = many.join(one, join_condition, how).drop(one.key)
    assert to_multiset(
        skew.lookup(many, one, ["key"], how, null_safe=null_safe)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    "per_share", [0.01, 100], ids=["most shares empty", "all shares filled"]
)
def test_outer_lookup_matches_full_outer_join(
    many, one, monkeypatch, null_safe, per_share
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", per_share)
    join_condition = many.key.eqNullSafe(one.key) if null_safe else many.key == one.key
    join_key = coalesce(many.key, one.key)
    expected_df = many.join(one, join_condition, "full").select(
        join_key, "value", "partner"
    )
    assert to_multiset(
        skew.outer_lookup(many, one, ["key"], null_safe=null_safe)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("input_tasks", [1, 30])
def test_hot_keys_are_split_across_partitions(many, one, input_tasks):
    assert max_partition_rows(many.join(one, "key", "full")) > NUM_ROWS / 3
    assert (
        max_partition_rows(skew.outer_lookup(many.coalesce(input_tasks), one, ["key"]))
        < NUM_ROWS / 4
    )


def test_partitioning_is_deterministic_when_retry_reorders_input(
    many, one, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)

    def get_partition_assignments(rows):
        df = create_local_df(many.sparkSession, rows, many.schema).coalesce(1)
        return to_multiset(
            skew.outer_lookup(df, one, ["key"]).select("*", spark_partition_id())
        )

    rows = many.collect()
    assert get_partition_assignments(rows) == get_partition_assignments(reversed(rows))


def test_only_hot_key_rows_are_sorted_for_salting(many, one, monkeypatch):
    sorted_row_counts = []
    original_sort = type(many).sortWithinPartitions

    def count_and_sort(df, *sort_cols):
        sorted_row_counts.append(df.count())
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(many), "sortWithinPartitions", count_and_sort)
    skew.lookup(many, one, ["key"])
    assert sorted_row_counts == [NUM_ROWS * 2 / 3]


def test_repartition_is_skipped_when_input_has_hot_keys(many, one):
    assert "hashpartitioning" in get_physical_plan(
        skew.repartition_skew_aware(one, ["key"])
    )
    assert skew.repartition_skew_aware(many, ["key"]) is many


def test_keys_beyond_hot_key_limit_are_still_joined(many, one, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert to_multiset(skew.outer_lookup(many, one, ["key"])) == to_multiset(
        many.join(one, "key", "full")
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(10_000, False), (10, True)])
def test_adaptive_lookup_broadcasts_only_within_row_limit(
    many, one, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    joined_df = skew.adaptive_lookup(many, one, ["key"], "inner")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffles
    assert to_multiset(joined_df) == to_multiset(many.join(one, "key"))


@pytest.mark.parametrize(("limit", "broadcasts"), [(10_000, True), (10, False)])
def test_broadcast_if_small_preserves_all_rows(many, one, limit, broadcasts):
    lookup_df = broadcast_if_small(one, limit)
    assert ("Broadcast" in get_physical_plan(many.join(lookup_df, "key"))) == broadcasts
    assert to_multiset(lookup_df) == to_multiset(one)


def test_sync_catalog_handles_heavily_duplicated_rows(spark):
    catalog_df = make_catalog_df(spark, *examples.CATALOG_BEFORE * 300)
    existing_row_decisions = [row for row in examples.DECISIONS if row[3] != "insert"]
    decisions_df = sync_catalog(make_listing_df(spark, *examples.FILES), catalog_df)
    assert_rows_equal(decisions_df, *examples.DECISIONS, *existing_row_decisions * 299)


@pytest.mark.parametrize("names", [1, NUM_ROWS // 3], ids=["copies", "different names"])
def test_partial_file_counts_split_skewed_folder_across_partitions(spark, names):
    files_df = spark.range(0, NUM_ROWS, 1, 30).selectExpr(
        "if(id % 3 = 0, 0, id) AS product_id",
        "'/pictures' AS root",
        f"concat(product_id, '.', id % {names}) AS name",
        "CAST(NULL AS timestamp_ntz) AS mtime",
    )
    partial_counts_df = compute_partial_file_counts(files_df)
    assert_rows_equal(
        partial_counts_df.filter("product_id = 0").agg(F.sum("files"), F.sum("roots")),
        (names, 1),
    )
    # Read the ``files`` column so Spark does not optimize away the shuffle under test.
    partition_stats_df = partial_counts_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum("files")
    )
    assert (
        max(partition.rows for partition in partition_stats_df.collect()) < NUM_ROWS / 4
    )


def test_rank_within_key_matches_window_functions(spark, many):
    df = many.withColumn("value", F.hash(monotonically_increasing_id()))
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.select("*", row_number().over(window), F.min("value").over(window))
    ranked_df = rank_within_key(df, ["key"], "value")
    assert to_multiset(ranked_df) == to_multiset(expected_df)
    assert max_partition_rows(ranked_df.filter("rank > 0")) < NUM_ROWS / 4


def test_exact_quantiles_match_sort_based_reference(spark):
    rng, group_sizes = Random(0), (1, 2, 20, 21, 500)
    groups = {
        size: [rng.randint(-40, 40) / 8 for _ in range(size)] for size in group_sizes
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"half": Fraction(1, 2), "most": Fraction(19, 20), "all": Fraction(1)}
    df = create_local_df(spark, [*rows, (0, None)], schema(key=BIGINT, value=DOUBLE))
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", quantiles),
        *(
            (
                key,
                *(
                    sorted(values)[math.ceil(q * len(values)) - 1]
                    for q in quantiles.values()
                ),
            )
            for key, values in groups.items()
        ),
    )
