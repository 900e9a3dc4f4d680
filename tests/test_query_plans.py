"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from shelfmark.operators.mirror import get_latest_images, sync_catalog
from shelfmark.queries import QUERIES
from shelfmark.sources.tables import load
from tests.support import get_physical_plan

# Queries in these packages return a lazy DataFrame with the full plan, not a materialized table.
LAZY_PACKAGES = ("shelfmark.operators", "shelfmark.reports", "shelfmark.estimates")
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith(LAZY_PACKAGES)
]
WRITING_PACKAGES = ("shelfmark.plans", "shelfmark.history")
WRITING_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith(WRITING_PACKAGES)
]


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_lazy_queries_avoid_python_udfs_and_cross_joins(spark, folder, name):
    plan = get_physical_plan(QUERIES[name](spark, folder))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)


def test_staging_prunes_root_column_and_preaggregates_before_single_shuffle(
    spark, folder
):
    plan = get_physical_plan(get_latest_images(load(spark, folder, "file_listing")))
    assert "ReadSchema: struct<name:string,is_file:boolean,mtime:timestamp_ntz>" in plan
    assert "EqualTo(is_file,true)" in plan
    assert "partial_min" in plan
    assert plan.count("hashpartitioning") == 1


def test_sync_catalog_shuffles_each_join_side_once(spark, folder):
    listing_df = load(spark, folder, "file_listing")
    catalog_df = load(spark, folder, "image_catalog")
    assert (
        get_physical_plan(sync_catalog(listing_df, catalog_df)).count(
            "hashpartitioning"
        )
        == 2
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    df_class = type(spark.range(0))
    plans, get_writer = [], df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


def test_mirror_job_shuffles_listing_once_and_each_join_side_once(
    spark, folder, written_plans
):
    QUERIES["mirror_sync"](spark, folder)
    assert sorted(plan.count("hashpartitioning") for plan in written_plans) == [0, 1, 2]


@pytest.mark.parametrize(
    "name", ["stream_sync", "stream_seen", "stream_sync_grace", "stream_change_feed"]
)
def test_marker_stream_parses_snapshots_once(spark, folder, written_plans, name):
    QUERIES[name](spark, folder)
    plans = "".join(written_plans)
    assert len(re.findall("ReadSchema: .*is_file", plans)) == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_job_steps_avoid_python_udfs_and_cross_joins(
    spark, folder, written_plans, name
):
    final_plan = get_physical_plan(QUERIES[name](spark, folder))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", final_plan + "".join(written_plans)
    )


def test_orphans_are_aggregated_before_join(spark, folder):
    plan = get_physical_plan(QUERIES["orphan_images"](spark, folder))
    assert plan.index("Join") < plan.index("Aggregate")


def test_orphans_are_shuffled_once_by_folder_and_once_by_product(spark, folder):
    plan = get_physical_plan(QUERIES["orphan_images"](spark, folder))
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [
        ["product_id", "root"],
        ["product_id"],
    ]
