"""Report tests with expected rows calculated by hand from each report's rules."""

from datetime import timedelta

import pytest

from shelfmark.operators import inventory, merge, mirror, skew
from shelfmark.reports import catalogs, hours, links, listing, misnamed, products
from shelfmark.schemas import LISTING, NODES, PRODUCTS
from shelfmark.sources.scratch import create_local_df
from tests.examples import ENTRIES, TEN_AM
from tests.support import assert_rows_equal, at, make_catalog_df, make_listing_df

NINE, NOON = at("09:00"), at("12:00")


def test_folder_health_counts_all_entries(spark):
    health_df = listing.folder_health(create_local_df(spark, ENTRIES, LISTING))
    assert_rows_equal(health_df, ("/pictures", 20, 1, 12, 4, 3, 8, 8, NOON))


def test_folder_tree_counts_winner_only_in_its_own_branch(spark):
    entries = [("/s/v1/a", "1.jpg", True, NINE), ("/s/v2/b", "1.jpg", True, TEN_AM)]
    tree_df = listing.folder_tree(create_local_df(spark, entries, LISTING))
    assert_rows_equal(
        tree_df.select("folder", "roots", "winners"),
        ("/s", 2, 1),
        ("/s/v1", 1, 0),
        ("/s/v2", 1, 1),
    )


def test_superseded_files_deduplicates_by_latest_mtime(spark):
    listing_df = make_listing_df(
        spark, ("1.a", NINE), ("1.a", NOON), ("1.b", TEN_AM), ("1.c", None), "2.a"
    )
    assert_rows_equal(
        listing.superseded_files(listing_df).select("name", "age_rank", "winner_name"),
        ("1.b", 2, "1.a"),
        ("1.c", 3, "1.a"),
    )


def test_only_ties_between_different_extensions_are_ambiguous(spark):
    listing_df = make_listing_df(
        spark, "1.jpg", "1.JPG", ("1.png", NINE), ("2", None), ("02.gif", None)
    )
    assert_rows_equal(
        listing.ambiguous_winners(listing_df), (2, None, 2, ["", "gif"], "02.gif")
    )


def test_stranded_files_reports_padded_names_and_invalid_keys(spark):
    listing_df = make_listing_df(
        spark, "1.jpg", " 1.jpg", "2\t.jpg", "².jpg", " ².jpg", "junk"
    )
    assert_rows_equal(
        misnamed.stranded_files(listing_df).drop("root"),
        (" 1.jpg", "padded", 1, True),
        ("2\t.jpg", "padded", 2, False),
        ("².jpg", "bad_key", None, False),
        (" ².jpg", "padded", None, False),
    )


def test_renames_are_suggested_only_for_products_without_valid_file(spark):
    listing_df = make_listing_df(
        spark, "1.jpg", "1 (1).jpg", ("0123 (1).JPG", NOON), "123_a.png", "7_x."
    )
    assert_rows_equal(
        misnamed.rescue_misnamed_files(listing_df).drop("root"),
        (123, "0123 (1).JPG", "123.jpg", 2),
        (7, "7_x.", "7", 1),
    )


def test_case_collisions(spark):
    listing_df = make_listing_df(spark, "1.JPG", ("1.jpg", NOON), "2.jpg", "2.jpg")
    assert_rows_equal(
        misnamed.case_collisions(listing_df), ("/pictures", "1.jpg", 2, "1.jpg")
    )


def test_seen_pair_is_stale_after_thirty_full_days(spark):
    month_ago = NOON - timedelta(days=30)
    seen_df = make_catalog_df(
        spark,
        (1, "JPG", month_ago),
        (1, "jpg", month_ago),
        (2, None, month_ago),
        (3, "jpg", month_ago + timedelta(microseconds=1)),
        (4, "jpg", None),
    )
    assert_rows_equal(
        catalogs.stale_seen_pairs(seen_df, make_listing_df(spark, "1.jpg"), NOON),
        (1, "JPG", month_ago, 30, True),
        (2, "", month_ago, 30, False),
    )


def test_deletes_to_check_lists_active_products_with_diagnostics(spark):
    product_rows = [
        (1, "food", True),
        (2, "food", True),
        (3, "food", False),
        (4, "food", True),
    ]
    report_df = products.deletes_to_check(
        make_listing_df(spark, "1.jpg", " 2.jpg", "2 (1).jpg", "22 (1).jpg"),
        make_catalog_df(
            spark, *((product_id, "jpg", NINE) for product_id in (1, 2, 2, 3))
        ),
        make_catalog_df(spark, (2, "jpg", NINE), (2, "png", TEN_AM)),
        create_local_df(spark, product_rows, PRODUCTS),
    )
    assert_rows_equal(report_df, (2, "food", TEN_AM, 2))


def test_deletes_to_check_is_empty_during_outage(spark):
    catalog_df = make_catalog_df(spark, (1, "jpg", NINE))
    products_df = create_local_df(spark, [(1, "food", True)], PRODUCTS)
    assert_rows_equal(
        products.deletes_to_check(
            make_listing_df(spark, "Thumbs.db"), catalog_df, catalog_df, products_df
        )
    )


def test_folder_tree_counts_folder_that_is_also_a_root(spark):
    entries = [
        (root, f"{n}.jpg", True, TEN_AM)
        for n, root in enumerate(["/s/v", "/s/v", "/s/v/a"])
    ]
    tree_df = listing.folder_tree(create_local_df(spark, entries, LISTING))
    assert_rows_equal(
        tree_df.select("folder", "roots", "winners"), ("/s", 2, 3), ("/s/v", 2, 3)
    )


def test_staged_differences_flags_hidden_and_backdated_changes(spark):
    catalog_rows = [
        (1, "jpg", TEN_AM),
        (1, "JPG", TEN_AM),
        (2, None, TEN_AM),
        (3, None, NOON),
        (4, None, None),
    ]
    staged_rows = [
        (1, "jpg", TEN_AM),
        (2, "png", TEN_AM),
        (3, "png", TEN_AM),
        (4, None, None),
        (5, "a", TEN_AM),
    ]
    catalog_df = make_catalog_df(
        spark, *catalog_rows, catalog_rows[1], (None, "jpg", TEN_AM)
    )
    assert_rows_equal(
        catalogs.staged_differences(catalog_df, make_catalog_df(spark, *staged_rows)),
        *[(1, "JPG", TEN_AM, "jpg", TEN_AM, False, False)] * 2,
        (2, None, TEN_AM, "png", TEN_AM, True, False),
        (3, None, NOON, "png", TEN_AM, False, True),
    )


def test_find_new_rows_compares_only_keys(spark):
    catalog_df = make_catalog_df(
        spark, (1, "gif", None), (1, "gif", None), (None, None, None)
    )
    staged_df = make_catalog_df(spark, (1, "jpg", TEN_AM), (2, None, None))
    assert_rows_equal(
        merge.find_new_rows(catalog_df, staged_df, mirror.KEYS), (2, None, None)
    )


def test_split_file_names_preserves_raw_values(spark):
    pairs_df = inventory.split_file_names(
        make_listing_df(spark, " 1.JPG", "a.tar.gz", ".10", "2.", "2.")
    )
    assert_rows_equal(
        pairs_df, (" 1", "JPG"), ("a.tar", "gz"), (".10", ""), ("2", ""), ("2", "")
    )


def test_sync_preview(spark):
    catalog_rows = [
        (1, "jpg", NOON),
        (1, "jpg", NINE),
        (2, "jpg", TEN_AM),
        (None, None, TEN_AM),
        (9, None, TEN_AM),
    ]
    assert_rows_equal(
        catalogs.sync_preview(
            make_listing_df(spark, "1.PNG", "2", "3.gif"),
            make_catalog_df(spark, *catalog_rows),
        ),
        ("update", "jpg", "png", 2, 1),
        ("unchanged", "jpg", "", 1, 0),
        ("insert", "", "gif", 1, 0),
        ("delete", "", "", 2, 0),
    )


def test_catalog_audit_uses_catalog_specific_keys(spark):
    rows = [
        *[(None, "a", TEN_AM), (1, None, None)] * 2,
        (1, "a", NOON),
        (1, "A", TEN_AM),
        (2, "a", TEN_AM),
    ]
    assert_rows_equal(
        catalogs.catalog_audit(
            make_catalog_df(spark, *rows), make_catalog_df(spark, *rows), TEN_AM
        ),
        ("image_catalog", 7, 2, 2, 2, 1, 1, 3),
        ("seen_catalog", 7, 2, 2, 2, 1, 1, 1),
    )


def test_catalogs_agree_if_every_mirrored_extension_was_seen(spark):
    mirror_rows = [
        (1, "jpg"),
        (1, None),
        (2, "jpg"),
        (2, "png"),
        (3, "jpg"),
        (None, "jpg"),
    ]
    seen_rows = [(1, "JPG"), (1, ""), (1, "gif"), (2, "jpg"), (2, "png "), (4, None)]
    assert_rows_equal(
        catalogs.compare_catalogs(
            make_catalog_df(spark, *mirror_rows), make_catalog_df(spark, *seen_rows)
        ),
        (1, "agree", 2, 3),
        (2, "conflict", 2, 2),
        (3, "mirror_only", 1, 0),
        (4, "seen_only", 0, 1),
    )


def test_coverage_counts_each_active_product_once(spark):
    product_rows = [
        *((n, "food", True) for n in (1, 2, 3, 4)),
        (5, "food", None),
        (6, None, True),
    ]
    coverage_df = products.image_coverage(
        create_local_df(spark, product_rows, PRODUCTS),
        make_catalog_df(
            spark, *((product_id, "jpg", TEN_AM) for product_id in (1, 1, 2, 5))
        ),
        make_listing_df(spark, "1.jpg", "1.png", "3.jpg", " 4.jpg", "5.jpg"),
    )
    assert_rows_equal(
        coverage_df, ("food", 4, 2, 2, 1, 1, 0.5), ("", 1, 0, 0, 0, 0, 0.0)
    )


def test_orphan_images_reports_unknown_or_explicitly_inactive_products(spark):
    products_df = create_local_df(
        spark, [(1, "", True), (2, "", None), (3, "", False)], PRODUCTS
    )
    listing_df = make_listing_df(
        spark, "1.jpg", "2.jpg", "3.jpg", ("3.jpg", NOON), "03.jpg", ("4", None)
    )
    other_root_df = create_local_df(spark, [("/other", "3.jpg", True, NINE)], LISTING)
    assert_rows_equal(
        products.orphan_images(listing_df.union(other_root_df), products_df),
        (3, "inactive", 3, 2, NOON),
        (4, "unknown", 1, 1, None),
    )


@pytest.mark.parametrize(
    "per_share", [100, 2, 0.5], ids=["none hot", "some hot", "all hot"]
)
def test_orphan_images_handles_nulls_and_duplicates(spark, monkeypatch, per_share):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", per_share)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    # The malformed rows in both tables are synthetic.
    entries = [
        (None, "3.jpg", True, NINE),
        (None, "3.JPG", True, None),
        ("", "3.jpg", True, None),
        ("/a", "3.jpg", True, NINE),
        ("/a", "3.jpg", True, TEN_AM),
        ("/a", "٣.jpg", True, NINE),
        ("/a", "3.png", None, NOON),
        ("/a", "3.gif", False, NOON),
        ("/a", None, True, NOON),
        ("/a", "", True, NOON),
        (None, "4", True, None),
    ]
    product_rows = [
        (3, None, False),
        (3, "", False),
        (3, "", True),
        (None, "", False),
        (5, "", False),
    ]
    orphans_df = products.orphan_images(
        create_local_df(spark, entries * 2, LISTING),
        create_local_df(spark, product_rows, PRODUCTS),
    )
    assert_rows_equal(
        orphans_df, *[(3, "inactive", 5, 3, TEN_AM)] * 2, (4, "unknown", 1, 1, None)
    )


def test_orphan_images_handles_empty_tables(spark):
    products_df = create_local_df(spark, [], PRODUCTS)
    assert_rows_equal(products.orphan_images(make_listing_df(spark), products_df))
    assert_rows_equal(
        products.orphan_images(make_listing_df(spark, "1"), products_df),
        (1, "unknown", 1, 1, TEN_AM),
    )


def test_extension_mix(spark):
    listing_df = make_listing_df(
        spark, "1.jpg", "1.jpg", "2.JPG", ("2.gif", NINE), "3.jpg", "4"
    )
    assert_rows_equal(
        listing.extension_mix(listing_df),
        ("jpg", 4, 2, 3, 3, 0.75),
        ("gif", 1, 1, 1, 0, 0.0),
        ("", 1, 1, 1, 1, 0.25),
    )


def test_upload_hours_uses_local_time(spark):
    uploads = [
        ("1", "02:00"),
        ("2", "09:00"),
        ("2", "09:59:59"),
        ("3", "10:00"),
        ("junk", "10:00"),
    ]
    listing_df = make_listing_df(
        spark, *((name, at(time_str)) for name, time_str in uploads), ("4", None)
    )
    assert_rows_equal(
        hours.upload_hours(listing_df),
        (7, 23, 1, 1, 28_800.0),
        (1, 6, 2, 1, 1_800.5),
        (1, 7, 1, 1, 0.0),
    )


def test_reject_name_patterns(spark):
    listing_df = make_listing_df(
        spark, "IMG_12.JPG", "co\u0301pia_7.jpg", "IMG_12.JPG", "12 (1)", "1.jpg"
    )
    assert_rows_equal(
        misnamed.reject_name_patterns(listing_df),
        ("a_9", "jpg", 3, 1, "IMG_12.JPG"),
        ("9 (9)", "", 1, 1, "12 (1)"),
    )


def test_cleanup_impact_follows_links_to_and_through_candidates(spark):
    file_mtimes = {
        "junk": NOON,
        "older junk": NINE,
        "2.png": TEN_AM,
        "3.png": TEN_AM,
        "sub/junk": TEN_AM,
    }
    link_chain = {f"sub/{n}": f"sub/{n + 1}" for n in range(60)} | {
        "sub/60": "shortcut"
    }
    link_targets = {
        "1.jpg": "sub/0",
        **link_chain,
        "shortcut": "2.png",
        "2.jpg": "junk",
    }
    link_targets |= {
        "3.jpg": "older junk",
        "4.jpg": "sub/junk",
        "5.jpg": "loop",
        "loop": "5.jpg",
    }
    nodes = [("r", path, "file", None, 0, mtime) for path, mtime in file_mtimes.items()]
    nodes += [
        ("r", path, "link", target, None, NOON) for path, target in link_targets.items()
    ]
    assert_rows_equal(
        links.cleanup_impact(create_local_df(spark, nodes, NODES)),
        (1, 1, "lost", None, None),
        (2, 1, "replaced", "r", "2.png"),
        (3, 1, "kept", "r", "3.png"),
    )
