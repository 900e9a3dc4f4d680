"""Tests for filtering wide rows by materialized keys, under each plan the key count can trigger."""

import pytest
from pyspark.sql.functions import col, lit

from shelfmark.llm import bloom
from shelfmark.llm.joins import Lookup
from shelfmark.operators import skew
from shelfmark.schemas import BIGINT, TEXT, schema
from shelfmark.sources.scratch import create_local_df
from tests.support import assert_rows_equal, get_physical_plan

# Includes null keys and two hot keys, only one of which is in the lookup.
KEYS = [None] * 8 + [0] * 40 + [1] * 40 + list(range(2, 400))
LISTED = range(0, 400, 4)


@pytest.mark.parametrize("how", ["inner", "anti"])
@pytest.mark.parametrize(
    "max_blocks", [bloom.MAX_BLOCKS, 1, 0], ids=["roomy", "crowded", "none"]
)
def test_join_is_exact_for_any_bloom_filter_size(
    spark, as_if_huge, monkeypatch, how, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    rows = [(key, f"text {key}") for key in KEYS]
    wide_df = create_local_df(spark, rows, schema(key=BIGINT, text=TEXT))
    lookup = Lookup(create_local_df(spark, zip(LISTED), schema(key=BIGINT)), "key")

    result_df = lookup.sift(wide_df, how, wide_df.select("key"))

    assert "SortMergeJoin" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df, *(row for row in rows if (row[0] in LISTED) == (how == "inner"))
    )


def test_bloom_filter_prunes_rows_before_shuffle_join(spark, as_if_huge, monkeypatch):
    join_input_counts = []
    original_lookup = skew.lookup

    def counting_lookup(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(skew, "lookup", counting_lookup)
    wide_df = spark.range(20_000).select(
        col("id").alias("key"), lit("text").alias("text")
    )
    lookup = Lookup(wide_df.select("key").filter("key % 100 = 0"), "key")

    assert lookup.sift(wide_df, "anti", wide_df).count() == 19_800
    assert 200 <= sum(join_input_counts) < 300
