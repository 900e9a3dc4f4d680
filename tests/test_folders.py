"""Tests for filesystem scans, folder-based jobs and the streaming watch service."""

import errno
import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from shelfmark.functions.times import ANY_HOUR, utc_now
from shelfmark.plans import folders
from shelfmark.schemas import CATALOG, ENTRIES, MARKERS, ROOTS
from shelfmark.sources.folders import _stat_entry, check_roots_exist, scan_folders
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.tables import read_table
from shelfmark.streaming import watch
from shelfmark.streaming.runner import TriggerConfig
from shelfmark.streaming.snapshots import stream_mirror
from tests.support import assert_rows_equal, at, append_stream_file

FILE_MTIME = datetime(2024, 3, 10, 2, 30, 0, 123_456)
TRUNCATED_MTIME = FILE_MTIME.replace(microsecond=0)
ROOT = "lot [50%]"


def save(folder, *names):
    folder.mkdir(parents=True, exist_ok=True)
    mtime_ns = (FILE_MTIME - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    ) * 1000 + 999
    for name in names:
        (folder / name).touch()
        os.utime(folder / name, ns=(mtime_ns, mtime_ns))
    return folder


def make_roots_df(spark, *roots):
    return create_local_df(spark, [[str(root)] for root in roots], ROOTS)


def test_scan_lists_all_files_and_follows_symlinks(spark, tmp_path):
    regular_files = [
        "1.jpg",
        "_2.jpg",
        ".3",
        " 4 .jpg",
        "5+%:[.jpg",
        "6._COPYING_",
        "7\n",
        "商品",
    ]
    folder = save(tmp_path / ROOT, *regular_files)
    save(folder / "k=1", "8.jpg")
    symlinks = {
        "10.jpg": "1.jpg",
        "dangling": "gone",
        "loop": "loop",
        "to folder": "k=1",
    }
    for name, link_target in symlinks.items():
        (folder / name).symlink_to(link_target)

    listing_df = scan_folders(make_roots_df(spark, ROOT, ROOT), str(tmp_path))
    assert_rows_equal(
        listing_df.filter("is_file"),
        *((ROOT, n, True, FILE_MTIME) for n in [*regular_files, "10.jpg"]),
    )
    non_files_df = listing_df.filter("NOT is_file").select("name")
    assert_rows_equal(non_files_df, ["k=1"], ["dangling"], ["loop"], ["to folder"])


def test_scan_handles_non_utf8_file_name(spark, tmp_path):
    # This synthetic file name is deliberately invalid UTF-8.
    save(tmp_path, os.fsdecode(b"c\xf3pia.jpg"))
    assert_rows_equal(
        scan_folders(make_roots_df(spark, tmp_path)).select("name"), [r"c\xf3pia.jpg"]
    )


def test_scan_distributes_large_folder_across_partitions(spark, tmp_path):
    save(tmp_path, *(f"{number}.jpg" for number in range(500)))
    listing_df = scan_folders(make_roots_df(spark, tmp_path)).selectExpr(
        "name", "spark_partition_id()"
    )
    names, partition_ids = zip(*listing_df.collect())
    assert len(names) == len(set(names)) == 500
    assert len(set(partition_ids)) >= min(spark.sparkContext.defaultParallelism, 8)
    repartitioned_df = scan_folders(make_roots_df(spark, tmp_path), tasks=20)
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == 20


def test_permission_error_skips_entry_but_raises_for_root(tmp_path, monkeypatch):
    # The superuser bypasses file permissions, so mock the permission errors.
    def mock_stat(path, real_stat=os.stat, **kwargs):
        if b"closed" in os.fsencode(path):
            raise PermissionError(errno.EACCES, "made-up refusal")
        return real_stat(path, **kwargs)

    monkeypatch.setattr(os, "stat", mock_stat)
    assert _stat_entry(None, str(tmp_path), b"link to closed") == (False, None)
    with pytest.raises(PermissionError):
        _stat_entry(str(tmp_path), "closed", b"1.jpg")


def test_skipped_entries_are_reported_with_product_ids(spark, tmp_path, target):
    folder = save(tmp_path / ROOT, "1.jpg")
    save(folder / "2")
    for name, link_target in {
        "01.png": "gone",
        "3.jpg": "3.jpg",
        "shortcut": "2",
    }.items():
        (folder / name).symlink_to(link_target)
    assert_rows_equal(
        folders.report_skipped_entries(
            spark, make_roots_df(spark, folder), target
        ).drop("root"),
        ("01.png", "unreachable", 1, True),
        ("2", "folder", 2, False),
        ("3.jpg", "unreachable", 3, False),
        ("shortcut", "folder", None, False),
    )


def test_missing_root_fails_run_without_writing_marker(spark, tmp_path, target):
    def run(*roots):
        return folders.mirror_folders(spark, make_roots_df(spark, *roots), None, target)

    root_a = save(tmp_path / "a", "1.jpg")
    root_b = save(tmp_path / "b", "2.PNG")
    run(root_a)
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        run(root_b, tmp_path / "unmounted")
    assert_rows_equal(
        read_table(spark, f"{target}/catalog", CATALOG), (1, "jpg", TRUNCATED_MTIME)
    )

    assert_rows_equal(run(root_b).catalog, (2, "png", TRUNCATED_MTIME))
    markers_df = read_table(spark, f"{target}/snapshots/markers", MARKERS)
    committed_df = read_table(spark, f"{target}/snapshots/entries", ENTRIES).join(
        markers_df, "snapshot_id"
    )
    assert_rows_equal(
        committed_df.select("snapshot_id", "name"), (1, "1.jpg"), (3, "2.PNG")
    )


def test_optional_roots_only_warn_when_missing(spark, tmp_path, target, caplog):
    save(tmp_path / "full", "1.jpg", "junk")
    save(tmp_path / "bare" / "subfolder")
    roots_df = make_roots_df(spark, "full", "bare", "f*")
    scan = folders.take_optional_snapshot(spark, roots_df, target, base=str(tmp_path))
    assert_rows_equal(
        scan.roots,
        ("full", True, 2, FILE_MTIME),
        ("bare", True, 0, None),
        ("f*", False, 0, None),
    )
    assert "'f*'" in caplog.text


def test_roots_cannot_escape_base_directory(spark, tmp_path):
    base = save(tmp_path / "share" / "volume" / "lot").parents[1]
    invalid_roots = ["", ".", "..", "../share", str(tmp_path), "x" * 300]
    status_df = check_roots_exist(
        make_roots_df(spark, "volume/lot", *invalid_roots), str(base)
    )
    assert_rows_equal(
        status_df, ("volume/lot", True), *((root, False) for root in invalid_roots)
    )


def test_unreadable_optional_root_fails_scan(spark, tmp_path, target):
    roots_df = make_roots_df(spark, save(tmp_path, "1.jpg") / "1.jpg")
    with pytest.raises(PySparkException, match="NotADirectoryError"):
        folders.take_optional_snapshot(spark, roots_df, target)


def test_register_folders(spark, tmp_path, target):
    roots_df = make_roots_df(
        spark, save(tmp_path / ROOT, "1.JPG", "01.JPG", "2", "junk")
    )
    result = folders.register_folders(spark, roots_df, None, target, at("12:00"))
    assert_rows_equal(result.catalog, (1, "JPG", at("12:00")), (2, None, at("12:00")))


def test_folder_cleanup_plans_without_deleting_and_confirms_outcomes(
    spark, tmp_path, target
):
    folder = save(tmp_path / ROOT, "1.jpg", " 2 .jpg", "Thumbs.db", "stuck.tmp")
    save(folder / "old", "junk")
    (folder / "shortcut").symlink_to("Thumbs.db")
    paths_before = sorted(folder.rglob("*"))

    plan_result = folders.plan_folder_cleanup(
        spark, make_roots_df(spark, folder), target
    )
    assert_rows_equal(
        plan_result.plan.select("name"), ["Thumbs.db"], ["stuck.tmp"], ["shortcut"]
    )
    assert sorted(folder.rglob("*")) == paths_before

    (folder / "Thumbs.db").unlink()
    confirmation = folders.confirm_folder_cleanup(spark, target)
    assert confirmation.counts == {"candidates": 3, "failed": 2}
    assert_rows_equal(
        confirmation.outcomes.filter("outcome = 'removed'").select("name"),
        ["Thumbs.db"],
    )

    dry_run_result = folders.plan_folder_cleanup(
        spark, make_roots_df(spark, folder), target, dry_run=True
    )
    assert_rows_equal(dry_run_result.plan.drop("root"), ("stuck.tmp", "would_remove"))


def test_watch_recovers_from_failed_scan_and_feeds_mirror_stream(
    spark, tmp_path, target
):
    folder = tmp_path / ROOT
    ticks_dir = tmp_path / "ticks"
    append_stream_file(ticks_dir, [[at("09:00")]], watch.TICKS)
    append_stream_file(ticks_dir, [[at("10:00")]], watch.TICKS)
    roots_df = make_roots_df(spark, folder)
    trigger = TriggerConfig("100 milliseconds", files_per_batch=1)
    query = watch.watch_folders(
        spark, roots_df, target, ticks=str(ticks_dir), pace=trigger
    )
    try:
        query.processAllAvailable()
        for time_str, name in [
            ("11:00", "1.jpg"),
            ("12:00", "2.jpg"),
            ("22:00", "3.jpg"),
        ]:
            save(folder, name)
            append_stream_file(ticks_dir, [[at(time_str)]], watch.TICKS)
            query.processAllAvailable()
    finally:
        query.stop()

    attempts_df = read_table(spark, f"{target}/attempts", watch.ATTEMPTS)
    assert_rows_equal(
        attempts_df.selectExpr(
            "tick", "outcome", "contains(error, 'FileNotFoundError')"
        ),
        (at("10:00"), "failed", True),
        (at("11:00"), "listed", None),
        (at("12:00"), "listed", None),
    )
    mirror_dir = str(tmp_path / "mirror")
    stream_mirror(
        spark, f"{target}/markers", f"{target}/entries", mirror_dir
    ).awaitTermination()
    catalog_df = read_table(spark, f"{mirror_dir}/catalog", CATALOG)
    assert_rows_equal(
        catalog_df, (1, "jpg", TRUNCATED_MTIME), (2, "jpg", TRUNCATED_MTIME)
    )


def test_watch_handles_python_error_and_records_backlogged_ticks(
    spark, tmp_path, target
):
    roots_table = PublishedTable(spark, str(tmp_path / "roots"), ROOTS)
    ticks_dir = tmp_path / "ticks"
    roots_table.draft(make_roots_df(spark, tmp_path))
    append_stream_file(ticks_dir, [[at("10:00")], [at("11:00")]], watch.TICKS)
    query = watch.watch_folders(
        spark, roots_table.location, target, ticks=str(ticks_dir), pace=TriggerConfig()
    )
    query.awaitTermination()
    attempts_df = read_table(spark, f"{target}/attempts", watch.ATTEMPTS)
    assert_rows_equal(
        attempts_df.selectExpr(
            "tick", "outcome", "contains(error, 'never been published')"
        ),
        (at("10:00"), "skipped", None),
        (at("11:00"), "failed", True),
    )


def test_watch_uses_utc_wall_clock_ticks(spark, tmp_path, target):
    roots_df = make_roots_df(spark, save(tmp_path / ROOT, "1.jpg"))
    started_at = utc_now()
    query = watch.watch_folders(
        spark, roots_df, target, hours=ANY_HOUR, pace=TriggerConfig("1 day")
    )
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
    finally:
        query.stop()
    marker = read_table(spark, f"{target}/markers", MARKERS).first()
    assert started_at <= marker.taken_at < marker.finished_at <= utc_now()
