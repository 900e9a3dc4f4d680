"""Tests for batch job outputs, reported counts and crash recovery."""

import pyarrow.parquet as pq
import pytest

from shelfmark.plans import mirror, repair
from shelfmark.plans.cleanup import PLAN_SCHEMA, run_cleanup
from shelfmark.plans.last_seen import run_last_seen
from shelfmark.plans.maintenance import run_maintenance
from shelfmark.schemas import CATALOG, LISTING, REVIEWS, schema
from shelfmark.sources.published import PublishedTable, publish
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.tables import MissingColumnsError, read_table
from tests.examples import CANDIDATES, CATALOG_AFTER, CATALOG_BEFORE, DECISIONS, ENTRIES
from tests.faults import crash_on_commit
from tests.support import (
    assert_rows_equal,
    at,
    make_catalog_df,
    make_listing_df,
    write_table,
)

NOON = at("12:00")


@pytest.fixture
def listing(spark):
    return create_local_df(spark, ENTRIES, LISTING)


@pytest.fixture
def live(spark, target):
    """Return a target directory that already contains a published catalog."""
    publish(make_catalog_df(spark, *CATALOG_BEFORE), f"{target}/catalog")
    return target


def read_catalog(spark, location):
    return read_table(spark, location, CATALOG)


def get_version_numbers(spark, target, *tables):
    return [
        PublishedTable(spark, f"{target}/{name}", CATALOG).version.number
        for name in tables
    ]


def test_first_run_with_empty_listing_preserves_catalog_for_next_run(
    spark, listing, tmp_path
):
    target = str(tmp_path / "a {target} with [50%] odd characters")
    mirror.run_mirror(
        spark, make_listing_df(spark), make_catalog_df(spark, *CATALOG_BEFORE), target
    )
    assert_rows_equal(
        mirror.run_mirror(spark, listing, None, target).decisions, *DECISIONS
    )


@pytest.mark.parametrize("table", ["rejects", "staging", "catalog"])
def test_mirror_can_be_rerun_after_crash(spark, listing, live, table):
    with crash_on_commit(table):
        mirror.run_mirror(spark, listing, None, live)
    assert_rows_equal(read_catalog(spark, f"{live}/catalog"), *CATALOG_BEFORE)
    assert_rows_equal(
        mirror.run_mirror(spark, listing, None, live).catalog, *CATALOG_AFTER
    )


def test_publish_staged_resumes_interrupted_run_and_is_idempotent(spark, listing, live):
    with crash_on_commit("catalog"):
        mirror.run_mirror(spark, listing, None, live)
    for _ in range(2):
        result = mirror.publish_staged(spark, f"{live}/staging", None, live)
        assert_rows_equal(result.catalog, *CATALOG_AFTER)


def test_repeated_run_id_is_idempotent_after_later_runs(spark, target):
    def run(run_id, *names):
        return run_last_seen(
            spark, make_listing_df(spark, *names), None, target, NOON, run_id=run_id
        )

    first_result = run("A", "3")
    run("B", "4", "5")
    rerun_result = run("A", "3")
    assert rerun_result.counts == first_result.counts
    assert_rows_equal(
        rerun_result.catalog, (3, None, NOON), (4, None, NOON), (5, None, NOON)
    )


def test_listing_without_mtime_column_publishes_nothing(spark, live, tmp_path):
    write_table(tmp_path / "listing.parquet", ENTRIES, LISTING[:3])
    with pytest.raises(MissingColumnsError, match="mtime"):
        mirror.run_mirror(spark, str(tmp_path / "listing.parquet"), None, live)
    assert get_version_numbers(spark, live, "rejects", "staging", "catalog") == [
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("column", ["mtime", "is_file"])
def test_missing_column_in_one_file_leaves_catalog_unchanged(
    spark, live, tmp_path, column
):
    folder = tmp_path / "listing"
    folder.mkdir()
    for name in "az":
        write_table(folder / f"{name}.parquet", ENTRIES, LISTING)
    pq.write_table(
        pq.read_table(folder / "a.parquet").drop_columns(column), folder / "m.parquet"
    )
    with pytest.raises(Exception, match=f"lacks the column {column}"):
        mirror.run_mirror(spark, str(folder), None, live)
    assert get_version_numbers(spark, live, "staging", "catalog") == [0, 1]


def test_maintenance_restart_runs_only_unfinished_jobs(spark, listing, target):
    def run():
        image_catalog_df = make_catalog_df(spark, *CATALOG_BEFORE)
        return run_maintenance(spark, listing, image_catalog_df, None, target, NOON)

    with crash_on_commit("mirror/catalog"):
        run()
    assert_rows_equal(
        run(),
        ("cleanup", "remove", 4),
        ("sync", "insert", 2),
        ("sync", "update", 4),
        ("sync", "delete", 2),
        ("seen", "update", 0),
        ("seen", "insert", 12),
    )
    tables = ["cleanup/plan", "cleanup/listing", "mirror/catalog", "seen/catalog"]
    assert get_version_numbers(spark, target, *tables) == [1, 1, 1, 1]


def test_dry_run_publishes_only_cleanup_plan(spark, listing, target):
    result = run_cleanup(spark, listing, target, dry_run=True)
    assert result.counts == {"candidates": 4, "dry_run": True}
    assert_rows_equal(result.listing, *ENTRIES)
    plan_df = read_table(spark, f"{target}/plan", PLAN_SCHEMA)
    assert_rows_equal(
        plan_df, *(("/pictures", name, "would_remove") for name in CANDIDATES)
    )
    assert get_version_numbers(spark, target, "listing") == [0]


def test_cleanup_is_idempotent(spark, listing, target):
    assert run_cleanup(spark, listing, target).listing.count() == 16
    rerun_result = run_cleanup(spark, f"{target}/listing", target)
    assert rerun_result.counts == {"candidates": 0, "dry_run": False}
    assert rerun_result.listing.count() == 16


def test_cleanup_uses_latest_review_decision(spark, target):
    reviews = [
        ("kept", "09:00", False),
        ("kept", "10:00", True),
        ("kept", "11:00", None),
        ("overruled", "09:00", True),
        ("overruled", "10:00", False),
        ("disputed", "10:00", False),
        ("disputed", "10:00", True),
    ]
    rows = [
        (review_id, "/pictures", name, at(time_str), worth_keeping)
        for review_id, (name, time_str, worth_keeping) in enumerate(reviews)
    ]
    listing_df = make_listing_df(
        spark, "kept", "overruled", "disputed", "unreviewed", "1.jpg"
    )
    result = run_cleanup(
        spark, listing_df, target, reviews=create_local_df(spark, rows, REVIEWS)
    )
    assert_rows_equal(result.listing.select("name"), ["kept"], ["disputed"], ["1.jpg"])


@pytest.mark.parametrize("job", [repair.repair_mirror, repair.compact_last_seen])
def test_repair_jobs_quarantine_null_keys_and_are_idempotent(spark, live, job):
    with crash_on_commit("catalog"):
        job(spark, f"{live}/catalog", live)
    repaired_rows = job(spark, f"{live}/catalog", live).collect()
    assert sum(row.merged_rows for row in repaired_rows) == len(CATALOG_BEFORE) - 1
    assert_rows_equal(
        job(spark, f"{live}/catalog", live), *((*row[:3], 1) for row in repaired_rows)
    )
    assert_rows_equal(read_catalog(spark, f"{live}/quarantine"), CATALOG_BEFORE[-1])
