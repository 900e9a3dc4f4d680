"""Test that partition sizes stay bounded as file counts grow, even with a heavily duplicated row."""

import re

import pytest

from shelfmark.history.files import rename_chains, snapshot_diff
from shelfmark.operators import skew
from shelfmark.reports.misnamed import case_collisions
from tests.support import assert_rows_equal, make_listing_df, get_physical_plan
from tests.test_history import history, at_minute
from tests.test_skew import max_partition_rows

NUM_FILES = 1_500
ROWS_PER_TASK = 100

pytestmark = pytest.mark.parametrize("copies", [0, NUM_FILES], ids=["even", "hot"])


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


def test_snapshot_diff_bounds_partition_size(spark, copies):
    before, after = (
        " ".join(f"a/{n}@{minute}" for n in range(NUM_FILES)) for minute in (0, 2)
    )
    changes_df = snapshot_diff(*history(spark, before, after + " a/0@1" * copies))
    assert_rows_equal(
        changes_df,
        *(
            (20, "a", str(n), "modified", at_minute(0), at_minute(2))
            for n in range(NUM_FILES)
        ),
    )
    assert max_partition_rows(changes_df) <= ROWS_PER_TASK


def test_case_collisions_bounds_partition_size(spark, copies):
    mtimes = {"jpg": at_minute(2), "JPG": at_minute(0), "Jpg": None}
    files = [
        (f"{n}.{extension}", mtimes[extension])
        for n in range(NUM_FILES)
        for extension in mtimes
    ]
    collisions_df = case_collisions(
        make_listing_df(spark, *files, *[("0.JPG", at_minute(1))] * copies)
    )
    assert_rows_equal(
        collisions_df,
        *(("/pictures", f"{n}.jpg", 3, f"{n}.jpg") for n in range(NUM_FILES)),
    )
    assert max_partition_rows(collisions_df) <= ROWS_PER_TASK


def test_rename_chains_scales_partition_count_with_input(spark, copies):
    first, second, third = (
        " ".join(f"a/{n}.{extension}@{n}" for n in range(NUM_FILES))
        for extension in "xyz"
    )
    chains_df = rename_chains(
        *history(spark, first, second + " a/0.y@0" * copies, third)
    )
    partition_counts = re.findall(
        r"hashpartitioning\(root#\d+, name#\d+, (\d+)\)", get_physical_plan(chains_df)
    )
    assert_rows_equal(
        chains_df, *(("a", f"{n}.x", 20, f"{n}.z", 30, 2) for n in range(NUM_FILES))
    )
    assert min(map(int, partition_counts)) >= 3 * NUM_FILES / ROWS_PER_TASK


def test_rename_matching_bounds_partition_size(spark, copies):
    before, after = (
        " ".join(f"a/{n}.{extension}@{n}" for n in range(NUM_FILES))
        for extension in "xy"
    )
    same_mtime_files = "".join(f" b/{n}@0" for n in range(copies + 2))
    chains_df = rename_chains(
        *history(spark, before + same_mtime_files, after + " b/new@0")
    )
    assert_rows_equal(
        chains_df, *(("a", f"{n}.x", 20, f"{n}.y", 20, 1) for n in range(NUM_FILES))
    )
    assert max_partition_rows(chains_df) <= ROWS_PER_TASK
