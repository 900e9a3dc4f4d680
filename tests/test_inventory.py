"""Tests for listing entry classification and cleanup planning."""

import pytest

from shelfmark.operators import cleanup, inventory
from shelfmark.schemas import LISTING
from shelfmark.sources.scratch import create_local_df
from tests.examples import CANDIDATES, ENTRIES, TEN_AM
from tests.support import assert_rows_equal, at, to_multiset, make_listing_df


@pytest.fixture
def listing(spark):
    return create_local_df(spark, ENTRIES, LISTING)


def test_inventory_counts(listing):
    assert inventory.filter_regular_files(listing).count() == 19
    assert inventory.filter_numeric_files(listing).count() == 14
    assert_rows_equal(inventory.run_counts(listing), (12, 8))


def test_rejected_files_include_reason(listing):
    assert_rows_equal(
        inventory.get_rejected_files(listing).drop("root"),
        *((name, "non_numeric") for name in [*CANDIDATES, " 9 .jpg"]),
        ("².jpg", "bad_key"),
        ("9223372036854775808.jpg", "bad_key"),
    )


def test_every_file_is_either_valid_or_rejected(listing):
    valid = to_multiset(inventory.get_valid_files(listing).select("name"))
    rejected = to_multiset(inventory.get_rejected_files(listing).select("name"))
    assert valid + rejected == to_multiset(
        inventory.filter_regular_files(listing).select("name")
    )


def test_selects_latest_file_per_product(listing):
    expected_names = [
        "1.PNG",
        "2.jpg",
        "3",
        "4.",
        "5.txt",
        "6.png",
        "007.jpg",
        "١٢.jpg",
    ]
    assert_rows_equal(
        inventory.latest_file_per_product(inventory.get_valid_files(listing)).select(
            "name"
        ),
        *zip(expected_names),
    )


def test_latest_file_ranks_null_mtime_last_and_breaks_ties_by_name_then_root(spark):
    entries = [
        ("/a", "01.jpg", True, None),
        ("/a", "1.png", True, TEN_AM),
        ("/c", "1.jpg", True, TEN_AM),
        ("/b", "1.jpg", True, TEN_AM),
        ("/a", "2.jpg", True, None),
    ]
    valid_df = inventory.get_valid_files(create_local_df(spark, entries, LISTING))
    assert_rows_equal(
        inventory.latest_file_per_product(valid_df, keep=["root"]),
        (1, "1.jpg", TEN_AM, "/b"),
        (2, "2.jpg", None, "/a"),
    )


def test_parse_assets_converts_time_zone_and_keeps_fractional_seconds(spark):
    listing_df = make_listing_df(spark, ("07.JPG", at("10:00:00.5")))
    assert_rows_equal(
        inventory.parse_assets(listing_df, "America/Sao_Paulo"),
        (7, "jpg", at("07:00:00.5"), "/pictures", "07.JPG"),
    )


def test_cleanup_removes_only_files_with_non_numeric_trimmed_stems(listing):
    plan_df = cleanup.build_cleanup_plan(listing.union(listing), dry_run=False)
    assert_rows_equal(plan_df, *(("/pictures", name, "remove") for name in CANDIDATES))
    assert_rows_equal(cleanup.summarize_cleanup(plan_df, dry_run=False), (4, False))
    remaining = [entry for entry in ENTRIES if entry[1] not in CANDIDATES]
    assert_rows_equal(cleanup.apply_cleanup(listing, plan_df), *remaining)


def test_dry_run_plan_leaves_listing_unchanged(listing):
    assert_rows_equal(
        cleanup.apply_cleanup(listing, cleanup.build_cleanup_plan(listing)), *ENTRIES
    )
