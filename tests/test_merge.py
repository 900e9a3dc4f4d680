"""Example-based and property-based tests for the mirror and last-seen merge rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.operators import merge
from shelfmark.operators.mirror import (
    KEYS,
    VALUE_COLUMNS,
    MirrorRules,
    get_latest_images,
    sync_catalog,
)
from shelfmark.schemas import BIGINT, TEXT, schema
from shelfmark.sources.scratch import create_local_df
from tests import examples
from tests.examples import CATALOG_BEFORE, FILES, TEN_AM, catalog_from_decisions
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    make_catalog_df,
    make_listing_df,
)

EIGHT, NOON = at("08:00"), at("12:00")

_times = st.sampled_from([None, EIGHT, TEN_AM])
_names = st.sampled_from(
    [stem + suffix for stem in [*"1234x", "01"] for suffix in ["", ".a", ".A"]]
)
_products = st.sampled_from([None, 1, 2, 5])
_extensions = st.sampled_from([None, "a", "A"])
file_lists = st.lists(st.tuples(_names, _times), max_size=10)
rows = st.lists(st.tuples(_products, _extensions, _times), max_size=8)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_mirror_decisions(spark):
    decisions_df = sync_catalog(
        make_listing_df(spark, *FILES), make_catalog_df(spark, *CATALOG_BEFORE)
    )
    assert_rows_equal(decisions_df, *examples.DECISIONS)


def test_null_safe_mirror_detects_changes_to_and_from_null(spark):
    listing_df = make_listing_df(spark, *FILES)
    catalog_df = make_catalog_df(spark, *CATALOG_BEFORE)
    decisions_df = sync_catalog(listing_df, catalog_df, MirrorRules(null_safe=True))
    assert_rows_equal(decisions_df, *examples.NULL_SAFE_DECISIONS)


def test_mirror_deletes_unmatched_rows_only_when_listing_has_valid_files(spark):
    catalog_df = make_catalog_df(spark, *CATALOG_BEFORE)
    no_valid_result_df = sync_catalog(make_listing_df(spark, "Thumbs.db"), catalog_df)
    assert_rows_equal(
        no_valid_result_df, *((*row, "unchanged") for row in CATALOG_BEFORE)
    )
    one_valid_result_df = sync_catalog(
        make_listing_df(spark, "Thumbs.db", "2.jpg"), catalog_df
    )
    assert catalog_from_decisions(one_valid_result_df.collect()) == [(2, "jpg", TEN_AM)]


def test_stored_time_zone_and_precision(spark):
    rules = MirrorRules(stored_zone="America/Sao_Paulo", keep_fraction=True)
    images_df = get_latest_images(
        make_listing_df(spark, ("1.jpg", at("10:00:00.25"))), rules
    )
    assert_rows_equal(images_df, (1, "jpg", at("07:00:00.25")))


def test_merge_on_composite_keys_preserves_other_columns(spark):
    stock_schema = schema(shop=TEXT, item=BIGINT, price=BIGINT)
    target_rows = [("a", 1, 5, "kept"), ("b", 1, 5, "kept"), (None, 1, 5, "kept")]
    target_df = create_local_df(spark, target_rows, schema(stock_schema, note=TEXT))
    source_df = create_local_df(spark, [("a", 1, 6), (None, 1, 7)], stock_schema)
    assert_rows_equal(
        merge.merge(target_df, source_df, ["shop", "item"], ["price"]),
        ("a", 1, 6, "kept", "update"),
        ("b", 1, 5, "kept", "unchanged"),
        (None, 1, 5, "kept", "unchanged"),
        (None, 1, 7, None, "insert"),
    )


@few_examples
@given(file_lists, rows)
def test_mirror_is_idempotent_regardless_of_order_or_duplicates(
    spark, files, catalog_rows
):
    first_decisions = sync_catalog(
        make_listing_df(spark, *files), make_catalog_df(spark, *catalog_rows)
    ).collect()
    reordered_df = make_listing_df(spark, *reversed(files), *files)
    rerun_df = sync_catalog(
        reordered_df, make_catalog_df(spark, *catalog_from_decisions(first_decisions))
    )
    assert_rows_equal(
        rerun_df,
        *((*row, "unchanged") for row in catalog_from_decisions(first_decisions))
    )


@few_examples
@given(file_lists, rows)
def test_mirror_equals_upsert_followed_by_delete(spark, files, catalog_rows):
    listing_df = make_listing_df(spark, *files)
    catalog_df = make_catalog_df(spark, *catalog_rows)
    staged_df = make_catalog_df(spark, *get_latest_images(listing_df).collect())
    upserted_df = make_catalog_df(
        spark,
        *catalog_from_decisions(
            merge.merge(catalog_df, staged_df, KEYS, VALUE_COLUMNS).collect()
        )
    )
    two_step_decisions = merge.delete_missing(upserted_df, staged_df, KEYS).collect()
    assert to_multiset(catalog_from_decisions(two_step_decisions)) == to_multiset(
        catalog_from_decisions(sync_catalog(listing_df, catalog_df).collect())
    )
