"""Tests for snapshot history queries, with manually computed expected results.

Each history is a list of snapshots, and each file is written as ``root/name@minute``.
"""

from datetime import timedelta
from fractions import Fraction

import pytest

from shelfmark.functions.times import BUSINESS_HOURS
from shelfmark.history import files, folders, jobs, passes, products, replay
from shelfmark.operators.mirror import MirrorRules, sync_catalog
from shelfmark.schemas import ENTRIES, MARKERS
from shelfmark.sources.scratch import create_local_df
from tests.examples import catalog_from_decisions
from tests.odd_tables import make_dirty_tables
from tests.support import assert_rows_equal, at, make_catalog_df


def at_minute(minute):
    return at("10:00") + timedelta(minutes=int(minute))


def history(spark, *snapshots):
    """Create the markers and entries DataFrames for the given snapshots.

    Snapshot IDs are 10, 20 and so on. Each ID is also the minute the snapshot was taken.
    """
    markers, entries = [], []
    for position, snapshot in enumerate(snapshots, 1):
        snapshot_id = 10 * position
        markers.append(
            (snapshot_id, at_minute(snapshot_id), "", at_minute(snapshot_id + 1))
        )
        for file_spec in snapshot.split():
            path, _, mtime_minute = file_spec.partition("@")
            entries.append(
                (
                    snapshot_id,
                    *path.split("/"),
                    True,
                    at_minute(mtime_minute) if mtime_minute else None,
                )
            )
    return create_local_df(spark, markers, MARKERS), create_local_df(
        spark, entries, ENTRIES
    )


def test_diff_skips_unusable_snapshots_and_is_null_safe(spark):
    history_dfs = history(
        spark, "a/1@0 a/2 a/3 a/x@0", "a/junk@0", "a/1@0 a/1@5 a/2 a/3@1 b/x@0"
    )
    assert_rows_equal(
        files.snapshot_diff(*history_dfs),
        (30, "a", "1", "modified", at_minute(0), at_minute(5)),
        (30, "a", "3", "modified", None, at_minute(1)),
        (30, "a", "x", "removed", at_minute(0), None),
        (30, "b", "x", "added", None, at_minute(0)),
    )


def test_rename_chains_handle_long_chains_with_repeated_names(spark):
    history_dfs = history(
        spark, *(f"a/0@0 a/{'xyz'[step % 3]}@1" for step in range(19))
    )
    assert_rows_equal(files.rename_chains(*history_dfs), ("a", "x", 20, "x", 190, 18))


def test_rename_chains_split_at_gaps_and_ignore_ambiguous_matches(spark):
    history_dfs = history(
        spark,
        "a/0@0 a/x@1 b/p@1 b/q@1 c/old",
        "a/0@0 a/y@1 b/r@1 c/new",
        "a/0@0",
        "a/0@0 a/y@1",
        "a/0@0 a/z@1",
    )
    assert_rows_equal(
        files.rename_chains(*history_dfs),
        ("a", "x", 20, "y", 20, 1),
        ("a", "y", 50, "z", 50, 1),
    )


def test_pickup_latency(spark):
    later_snapshot = "a/1@0 a/2@10 a/3@11 a/4@19 a/5@99 a/6"
    assert_rows_equal(
        files.pickup_latency(*history(spark, "a/1@0", later_snapshot, later_snapshot)),
        (20, 4, 1, 60.0, 540.0, 540.0),
        (30, 0, 0, None, None, None),
    )


def test_gap_closes_version_and_flags_product_as_flapping(spark):
    history_dfs = history(spark, "a/1@0 a/2@0", "a/1@0", "a/1@5", "a/1@5 a/2@0")
    assert_rows_equal(products.flapping_products(*history_dfs), (2, 1, 2, 2, 40))
    assert_rows_equal(
        products.build_image_history(*history_dfs).drop("extension"),
        (1, 10, at_minute(0), at_minute(10), at_minute(30)),
        (1, 30, at_minute(5), at_minute(30), None),
        (2, 10, at_minute(0), at_minute(10), at_minute(20)),
        (2, 40, at_minute(0), at_minute(40), None),
    )


def test_rejected_snapshot_is_never_used_as_baseline(spark):
    history_dfs = history(
        spark, "a/1 a/2 a/3 a/4 a/5", "a/9", "a/1 a/9", "a/1 a/2 a/3 a/4", "a/1 a/2 a/3"
    )
    assert_rows_equal(
        products.guarded_replay(*history_dfs),
        (10, None, 5, 5, 0, True),
        (20, 10, 1, 1, 5, False),
        (30, 10, 2, 1, 4, False),
        (40, 10, 4, 0, 1, True),
        (50, 40, 3, 0, 1, False),
    )
    assert (
        products.guarded_replay(*history_dfs, max_deleted=Fraction(1))
        .filter("accepted")
        .count()
        == 5
    )


def test_missing_mount_is_reported_and_carried_forward(spark):
    history_dfs = history(spark, "a/1 a/5 b/1 b/2 c/3 d/4", "a/1 d/junk", "a/1 c/junk")
    assert_rows_equal(
        folders.missing_folders(*history_dfs),
        (20, "b", 2, 1, None),
        (20, "c", 1, 1, 30),
    )
    assert_rows_equal(
        folders.carry_forward(*history_dfs).select("product_id", "root", "snapshot_id"),
        (1, "a", 30),
        (2, "b", 10),
        (3, "c", 10),
        (4, "d", 10),
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_restore_matches_sequential_snapshot_sync(
    spark, target, monkeypatch, null_safe
):
    monkeypatch.setattr(replay, "PASSES_PER_STEP", 3)
    tables = make_dirty_tables(seed=5, passes=16)
    rules = MirrorRules(null_safe=null_safe)
    markers_df = create_local_df(spark, tables["snapshot_markers"], MARKERS)
    entries_df = create_local_df(spark, tables["snapshot_entries"], ENTRIES)
    applied_snapshots = sorted(
        passes.pass_ledger(markers_df, entries_df)
        .filter("outcome = 'applied'")
        .collect()
    )
    assert len(applied_snapshots) > replay.PASSES_PER_STEP
    batches = replay.iter_replay_batches(
        markers_df, entries_df, replay.pictures, BUSINESS_HOURS
    )
    assert [snapshot for batch in batches for snapshot in batch.passes] == [
        row[:2] for row in applied_snapshots
    ]

    catalog_rows = []
    for snapshot in applied_snapshots:
        listing_df = entries_df.filter(entries_df.snapshot_id == snapshot.snapshot_id)
        catalog_rows = catalog_from_decisions(
            sync_catalog(
                listing_df, make_catalog_df(spark, *catalog_rows), rules
            ).collect()
        )
    as_of = max(marker[3] for marker in tables["snapshot_markers"])
    assert_rows_equal(
        jobs.restore_catalog(spark, markers_df, entries_df, target, as_of, rules=rules),
        *catalog_rows,
    )


def test_restore_includes_snapshot_finished_exactly_at_cutoff(spark, target):
    history_dfs = history(spark, "a/1.jpg@0", "a/1@0 a/2.png@0", "a/3@0")
    restored_df = jobs.restore_catalog(spark, *history_dfs, target, at_minute(21))
    assert_rows_equal(restored_df, (1, "jpg", at_minute(0)), (2, "png", at_minute(0)))
