"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.functions.times import OpeningHours
from shelfmark.plans import repair
from shelfmark.schemas import CATALOG, ENTRIES, LISTING, MARKERS
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.snapshots import SnapshotStore
from shelfmark.streaming import entries, snapshots
from shelfmark.streaming.runner import TriggerConfig
from tests.support import (
    assert_rows_equal,
    at,
    make_catalog_df,
    append_stream_file,
    make_listing_df,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NINE = at("09:00")
TEN = at("10:00")
NOON = at("12:00")
MARKED = "snapshot_markers"
LISTED = "snapshot_entries"

# Query name -> (job, source table, output table name, output schema).
STREAMS = {
    "stream_sync": (snapshots.stream_mirror, MARKED, "catalog", CATALOG),
    "stream_seen": (snapshots.stream_last_seen, MARKED, "catalog", CATALOG),
    "stream_sync_grace": (
        snapshots.stream_mirror_with_grace,
        MARKED,
        "catalog",
        snapshots.GRACE_CATALOG,
    ),
    "stream_change_feed": (
        snapshots.stream_change_feed,
        MARKED,
        "changes",
        snapshots.CHANGES,
    ),
    "stream_newest_file": (
        entries.stream_newest_files,
        "file_listing",
        "newest_files",
        entries.NEWEST_FILES[:-1],
    ),
    "stream_new_rejects": (
        entries.stream_new_rejects,
        LISTED,
        "new_rejects",
        entries.NEW_REJECTS,
    ),
    "stream_run_counts": (
        entries.stream_run_counts,
        LISTED,
        "run_counts",
        entries.RUN_COUNTS,
    ),
    "stream_hourly_saves": (
        entries.stream_hourly_saves,
        LISTED,
        "hourly_saves",
        entries.HOURLY_SAVES,
    ),
}


@pytest.fixture
def day_of_passes(spark, tmp_path):
    """Write snapshot markers in arrival order: two valid, then late, empty and after-hours."""
    scans = [
        (1, "11:00", ["1.jpg", "2.jpg"]),
        (3, "13:00", ["1.png", "3.jpg"]),
        (2, "12:00", ["2.jpg"]),
        (4, "14:00", []),
        (5, "22:00", ["4.jpg"]),
    ]
    for snapshot_id, scan_time, _ in scans:
        append_stream_file(
            tmp_path / "markers",
            [(snapshot_id, at(scan_time), "", at("23:00"))],
            MARKERS,
        )
    rows = [
        (n, "/a", name, True, at("08:00")) for n, _, names in scans for name in names
    ]
    return str(tmp_path / "markers"), create_local_df(spark, rows, ENTRIES)


def test_each_catalog_version_matches_one_applied_snapshot(
    spark, day_of_passes, target
):
    snapshots.stream_mirror(
        spark, *day_of_passes, target, pace=ONE_FILE_PER_BATCH
    ).awaitTermination()
    catalog = PublishedTable(spark, f"{target}/catalog", CATALOG)
    first_version = catalog.version_at(1)
    latest_version = catalog.version
    assert (
        first_version.notes["snapshot_id"],
        latest_version.notes["snapshot_id"],
        latest_version.number,
    ) == (1, 3, 2)
    assert_rows_equal(
        catalog.read_parts(first_version.parts).drop("updated_at"),
        (1, "jpg"),
        (2, "jpg"),
    )
    assert_rows_equal(catalog.read().drop("updated_at"), (1, "png"), (3, "jpg"))


def test_stream_mirror_respects_custom_opening_hours(spark, day_of_passes, target):
    evening_hours = OpeningHours(19, 24)
    snapshots.stream_mirror(
        spark, *day_of_passes, target, hours=evening_hours
    ).awaitTermination()
    assert_rows_equal(
        PublishedTable(spark, f"{target}/catalog", CATALOG).read(),
        (4, "jpg", at("08:00")),
    )


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path, target):
    PublishedTable(spark, f"{target}/new_rejects", entries.NEW_REJECTS).commit(
        [], batch_id=5
    )
    append_stream_file(tmp_path / "inbox", [("/a", "junk", True, None)], LISTING)
    with pytest.raises(StreamingQueryException, match="is at batch 5"):
        entries.stream_new_rejects(
            spark, str(tmp_path / "inbox"), target
        ).awaitTermination()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, target
):
    append_stream_file(tmp_path / "inbox", [("/a", "junk", True, None)], LISTING)
    entries.stream_new_rejects(
        spark, str(tmp_path / "inbox"), target
    ).awaitTermination()
    assert "RocksDB" in Path(target, "checkpoint", "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def follow(spark, store, target, monkeypatch):
    """Return a helper that adds snapshots (taken and finished at noon) and runs a stream over them."""
    monkeypatch.setattr("shelfmark.sources.snapshots.utc_now", lambda: NOON)

    def run_stream(job, *listings, **options):
        for files in listings:
            store.add(make_listing_df(spark, *files), NOON)
        job(spark, store.markers, store.entries, target, **options).awaitTermination()

    return run_stream


def open_published_table(spark, target, name="catalog", table_schema=CATALOG):
    return PublishedTable(spark, f"{target}/{name}", table_schema)


def corrupt_parquet_files(directory):
    """Overwrite all Parquet files under a directory with invalid data so that reads fail."""
    for file in Path(directory).rglob("*.parquet"):
        file.write_text("rubbish")


def test_change_feed_emits_inserts_updates_and_deletes(spark, follow, target):
    follow(
        snapshots.stream_change_feed,
        ["1.jpg", "2.jpg", "3.jpg"],
        [("1.PNG", NINE), "2"],
        ["Thumbs.db"],
        ["2", "3.gif"],
    )
    assert_rows_equal(
        open_published_table(spark, target, "changes", snapshots.CHANGES).read(),
        *((1, product_id, "insert", "jpg", TEN) for product_id in (1, 2, 3)),
        (2, 1, "update", "png", NINE),
        (2, 3, "delete", "jpg", TEN),
        (4, 1, "delete", "png", NINE),
        (4, 3, "insert", "gif", TEN),
    )


def test_grace_period_delays_deletes(spark, follow, target):
    job = snapshots.stream_mirror_with_grace
    follow(job, ["1.jpg", "2.jpg", "3.jpg", "4.jpg"], ["2.png", "3.jpg", "4.jpg"])
    follow(job, ["Thumbs.db"], ["3", "4.jpg"], ["4.jpg"])
    catalog_df = open_published_table(
        spark, target, table_schema=snapshots.GRACE_CATALOG
    ).read()
    assert_rows_equal(
        catalog_df, (2, "png", TEN, 2), (3, None, TEN, 1), (4, "jpg", TEN, 0)
    )


def test_batch_does_not_read_old_snapshots_or_change_feed_parts(
    spark, follow, store, target
):
    follow(snapshots.stream_change_feed, ["1.jpg", "2.jpg"])
    corrupt_parquet_files(store.entries)
    corrupt_parquet_files(f"{target}/changes")
    # Add a conflicting directory so that even partition discovery on the whole store would fail.
    append_stream_file(
        Path(store.entries, "snapshot_id=0000000001", "stray=1"), [], LISTING
    )
    follow(snapshots.stream_change_feed, ["2.png"])
    assert_rows_equal(open_published_table(spark, target).read(), (2, "png", TEN))


@pytest.mark.parametrize(
    ("job", "mend", "expected"),
    [
        (
            snapshots.stream_mirror,
            repair.repair_mirror,
            [(1, "jpg", TEN), (2, "jpg", TEN)],
        ),
        (
            snapshots.stream_last_seen,
            repair.compact_last_seen,
            [(1, "jpg", NOON), (2, "jpg", NOON), (3, None, NOON)],
        ),
    ],
)
def test_in_place_repair_preserves_stream_progress(
    spark, follow, store, target, job, mend, expected
):
    follow(job, ["1.jpg", "3"], ["1.jpg", "2.jpg"])
    mend(spark, f"{target}/catalog", target)
    append_stream_file(Path(store.markers), [(1, NOON, "", NOON)], MARKERS)
    follow(job)
    assert_rows_equal(open_published_table(spark, target).read(), *expected)


EXISTING_CATALOG_ROWS = [
    (None, "jpg", NINE),
    *[(1, "jpg", NINE), (2, "jpg", NINE)] * 2,
    (1, None, None),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            snapshots.stream_mirror,
            [*[(1, "jpg", TEN)] * 2, (1, None, None), (2, "jpg", TEN)],
        ),
        (
            snapshots.stream_last_seen,
            [
                (None, "jpg", NINE),
                *[(1, "jpg", NOON), (2, "jpg", NOON)] * 2,
                (1, None, None),
            ],
        ),
    ],
)
def test_existing_catalog_seeds_only_new_target(spark, follow, target, job, expected):
    follow(
        job,
        ["1.jpg"],
        ["1.jpg", "2.jpg"],
        catalog=make_catalog_df(spark, *EXISTING_CATALOG_ROWS),
    )
    assert_rows_equal(open_published_table(spark, target).read(), *expected)
    follow(
        job,
        ["1.jpg", "2.jpg"],
        catalog=make_catalog_df(spark, *EXISTING_CATALOG_ROWS * 2),
    )
    assert_rows_equal(open_published_table(spark, target).read(), *expected)


@pytest.fixture
def flow(spark, tmp_path, target):
    """Return a helper that appends entries to the source directory and runs a stream over them."""

    def run_stream(job, *rows):
        append_stream_file(tmp_path / "inbox", rows, ENTRIES)
        job(spark, str(tmp_path / "inbox"), target).awaitTermination()

    return run_stream


def test_new_file_rewrites_only_one_bucket(spark, flow, target):
    job = entries.stream_newest_files
    later_mtime = at("10:00:00.5")
    flow(job, *((1, "/b", f"{product_id}.jpg", True, TEN) for product_id in range(10)))
    previous_parts = open_published_table(spark, target, "newest_files").version.parts
    flow(job, (1, "/a", "07.PNG", True, later_mtime), (1, "/a", "7.gif", True, NINE))
    table = open_published_table(spark, target, "newest_files", entries.NEWEST_FILES)
    assert (
        len(set(previous_parts) - set(table.version.parts)) == 1 < len(previous_parts)
    )
    assert_rows_equal(
        table.read(),
        (7, "png", TEN, "/a", "07.PNG", later_mtime),
        *((n, "jpg", TEN, "/b", f"{n}.jpg", TEN) for n in range(10) if n != 7),
    )


def test_late_entries_recompute_only_affected_snapshot(spark, flow, target):
    is_file_by_name = {"1.jpg": True, "junk": True, "folder": False}
    initial_rows = [
        (n, "/a", name, is_file, TEN)
        for n in (1, 2)
        for name, is_file in is_file_by_name.items()
    ]
    flow(entries.stream_run_counts, *initial_rows)
    unaffected_partitions = open_published_table(
        spark, target, "run_counts"
    ).partitions("pass", [1])
    for partition_dir in Path(target, "tallies").glob("*/pass=1"):
        corrupt_parquet_files(partition_dir)
    flow(entries.stream_run_counts, (2, "/a", "01.png", True, TEN))
    table = open_published_table(spark, target, "run_counts", entries.RUN_COUNTS)
    assert table.partitions("pass", [1]) == unaffected_partitions != []
    assert_rows_equal(table.read(), (1, "/a", 3, 1, 1, 1), (2, "/a", 4, 2, 1, 1))


def test_new_rejects_reports_each_file_once(spark, flow, target):
    job = entries.stream_new_rejects
    flow(
        job,
        *(
            (1, "/a", name, name != " 1.jpg", TEN)
            for name in ("junk", " 1.jpg", "1.jpg")
        ),
    )
    flow(job, *((2, "/a", name, True, NOON) for name in ("junk", " 1.jpg", "².jpg")))
    assert_rows_equal(
        open_published_table(spark, target, "new_rejects", entries.NEW_REJECTS).read(),
        ("/a", "junk", "non_numeric", True),
        ("/a", " 1.jpg", "non_numeric", False),
        ("/a", "².jpg", "bad_key", False),
    )


def test_hourly_saves_deduplicates_across_snapshots(spark, flow, target):
    save_events = [
        ("1.jpg", at("09:59:59.9")),
        ("1.jpg", TEN),
        ("junk", TEN),
        ("2.jpg", None),
    ]
    for snapshot_id, root in ((1, "/a"), (2, "/a"), (2, "/b")):
        flow(
            entries.stream_hourly_saves,
            *((snapshot_id, root, name, True, mtime) for name, mtime in save_events),
        )
    counts_df = open_published_table(
        spark, target, "hourly_saves", entries.HOURLY_SAVES
    ).read()
    assert_rows_equal(counts_df, (NINE, 2, False), (TEN, 2, True))


def test_stream_fails_when_new_file_has_missing_column(spark, tmp_path, target):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    query = entries.stream_newest_files(
        spark, str(source_dir), target, pace=TriggerConfig("100 milliseconds")
    )
    append_stream_file(source_dir, [("/a", "1.gif", True)], LISTING[:3])
    try:
        with pytest.raises(StreamingQueryException, match="lacks the column mtime"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert open_published_table(spark, target, "newest_files").version.number == 0
