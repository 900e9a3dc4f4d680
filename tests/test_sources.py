"""Tests for published tables, input sources and the shared scratch directory."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from shelfmark.schemas import BIGINT, CATALOG, LISTING, TEXT, TIME, schema
from shelfmark.session import run_concurrently
from shelfmark.sources.published import ConcurrentPublishError, PublishedTable
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import MissingColumnsError, load, read_stream, read_table
from tests.support import assert_rows_equal, make_catalog_df, write_table

OLD = (1, "jpg", None)
NEW = (2, None, datetime(2024, 3, 10, 2, 30))


@pytest.fixture
def table(spark, target):
    published_table = PublishedTable(spark, target, CATALOG)
    published_table.replace(make_catalog_df(spark, OLD), snapshot_id=7)
    return published_table


def test_unpublished_table_is_empty(spark, target):
    assert_rows_equal(PublishedTable(spark, target, CATALOG).read())


def test_version_metadata_is_published_with_data(spark, target, table):
    assert PublishedTable(spark, target, CATALOG).version == table.version
    assert table.version.notes == {"rows_written": 1, "snapshot_id": 7}


def test_replace_from_same_table_preserves_snapshot_isolation(spark, target, table):
    previous_df = table.read()
    table.replace(previous_df.union(make_catalog_df(spark, NEW)))
    assert_rows_equal(read_table(spark, target, CATALOG), OLD, NEW)
    assert_rows_equal(previous_df, OLD)
    assert_rows_equal(table.read_parts(table.version_at(1).parts), OLD)


def test_append_preserves_existing_rows_and_skips_empty_parts(spark, table):
    assert table.append(make_catalog_df(spark, NEW)) == 1
    assert table.append(make_catalog_df(spark)) == 0
    assert_rows_equal(table.read(), OLD, NEW)
    assert len(table.version.parts) == 2


def test_uncommitted_and_failed_writes_are_not_visible(spark, target, table):
    table.draft(make_catalog_df(spark, NEW))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "id AS product_id",
        "if(id = 7, raise_error('made-up failure'), 'jpg') AS extension",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        table.replace(failing_df)
    assert_rows_equal(read_table(spark, target, CATALOG), OLD)


def test_stale_writer_raises_concurrent_publish_error(spark, target, table):
    PublishedTable(spark, target, CATALOG).replace(make_catalog_df(spark, NEW))
    with pytest.raises(ConcurrentPublishError):
        table.replace(make_catalog_df(spark))
    assert_rows_equal(read_table(spark, target, CATALOG), NEW)


def test_resolves_latest_version_after_each_commit(spark, target, table):
    for version_number in range(2, 13):
        table.commit(table.version.parts, expected=version_number)
        latest_version = PublishedTable(spark, target, CATALOG).version
        assert latest_version.notes == {"snapshot_id": 7, "expected": version_number}


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(spark, table):
    table.append(make_catalog_df(spark, NEW))
    first_part, second_part = table.version.parts
    table.commit([], still_needed=second_part)
    assert table.obsolete_folders(2) == table.obsolete_folders(9) == []
    assert table.obsolete_folders(1) == [table.path_of(first_part)]


def test_uncommitted_draft_is_obsolete(spark, table):
    draft = table.draft(make_catalog_df(spark, NEW))
    assert table.obsolete_folders(9) == [table.path_of(draft.part)]


def test_revert_restores_metadata_and_discards_later_runs(spark, table):
    table.replace(make_catalog_df(spark, OLD), run_id="kept")
    table.replace(make_catalog_df(spark, NEW), run_id="undone", snapshot_id=8)
    table.revert(2)
    table.commit(table.version.parts)
    assert_rows_equal(table.read(), OLD)
    assert table.version.notes["snapshot_id"] == 7
    assert table.version_of_run("kept").parts == table.version_at(2).parts
    assert table.version_of_run("undone") is None


def test_all_readers_reject_parquet_with_missing_column(spark, tmp_path, table):
    invalid_path = tmp_path / "staged_images.parquet"
    write_table(invalid_path, [OLD], schema(id=BIGINT, EXTENSION=TEXT, updated_at=TIME))
    table.adopt(str(invalid_path))
    for read in (
        lambda: read_table(spark, str(invalid_path), CATALOG),
        lambda: read_table(spark, table.location, CATALOG),
        lambda: read_stream(spark, str(invalid_path), CATALOG),
        lambda: load(spark, str(tmp_path), "staged_images"),
    ):
        with pytest.raises(MissingColumnsError, match="lacks the columns product_id$"):
            read()


def test_all_source_types_conform_to_declared_schema(spark, tmp_path, table):
    parquet_path = tmp_path / "plain.parquet"
    write_table(parquet_path, [NEW], CATALOG)
    table.adopt(str(parquet_path))
    csv_path = tmp_path / "plain.csv"
    csv_path.write_text("product_id,extension,updated_at\n2,,2024-03-10T02:30:00\n")
    nonconforming_df = table.read().selectExpr(
        "updated_at", "1 AS extra", "extension", "int(product_id)"
    )
    nonconforming_df.createOrReplaceTempView("loose_catalog")
    for source in (
        str(parquet_path),
        str(csv_path),
        table.location,
        "table:loose_catalog",
        nonconforming_df,
    ):
        df = read_table(spark, source, CATALOG)
        assert df.schema.simpleString() == CATALOG.simpleString()
        assert_rows_equal(df, NEW)


def test_read_table_raises_on_missing_path(spark, target):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, target, LISTING)


def test_read_table_raises_if_first_write_was_never_committed(spark, target):
    PublishedTable(spark, target, CATALOG).draft(make_catalog_df(spark, OLD))
    with pytest.raises(FileNotFoundError, match="never been published"):
        read_table(spark, target, CATALOG)


def mock_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first_path = new_scratch_path(session, "stage")
    second_path = new_scratch_path(session, "stage")
    assert (
        first_path.startswith("hdfs:///shared/shelfmark-") and first_path != second_path
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "stage")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
