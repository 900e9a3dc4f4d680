"""Tests for the command-line interface."""

import json

import pytest

from shelfmark import cli
from shelfmark.commands import JOBS, REPORTS
from shelfmark.functions.times import OpeningHours
from shelfmark.schemas import BIGINT, CATALOG, LISTING, schema
from shelfmark.sources.tables import read_table
from shelfmark.streaming.runner import TriggerConfig
from tests import examples
from tests.support import assert_rows_equal, at, write_table


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def listing(tmp_path):
    write_table(tmp_path / "listing.parquet", examples.ENTRIES, LISTING)
    return tmp_path / "listing.parquet"


def test_mirror_prints_counts(spark, tmp_path, listing, target, capsys):
    catalog_path = tmp_path / "catalog.parquet"
    write_table(catalog_path, examples.CATALOG_BEFORE, CATALOG)
    path_options = [
        f"--listing={listing}",
        f"--catalog={catalog_path}",
        f"--target={target}",
    ]
    cli.main(["mirror", *path_options, "--null-safe"])
    assert json.loads(capsys.readouterr().out)["update"] == 6
    published_df = read_table(spark, f"{target}/catalog", CATALOG)
    assert_rows_equal(
        published_df, *examples.catalog_from_decisions(examples.NULL_SAFE_DECISIONS)
    )


def test_timestamp_option_accepts_utc_offset(spark, listing, target):
    as_of = "--as-of=2024-01-15T09:00-03:00"
    cli.main(["last-seen", f"--listing={listing}", f"--target={target}", as_of])
    timestamps_df = (
        read_table(spark, f"{target}/catalog", CATALOG).select("updated_at").distinct()
    )
    assert_rows_equal(timestamps_df, [at("12:00")])


def test_report_command_publishes_result(spark, listing, target):
    cli.main(["run-counts", f"--listing={listing}", f"--target={target}"])
    counts_schema = schema(valid_files=BIGINT, unique_keys=BIGINT)
    assert_rows_equal(read_table(spark, f"{target}/run-counts", counts_schema), (12, 8))


def test_config_objects_are_built_from_options_and_defaults():
    _, arguments = cli.parse_command(
        ["watch", "--roots=r", "--target=t", "--start=8", "--zone=Asia/Tokyo"]
    )
    assert arguments["hours"] == OpeningHours(8, 19, "Asia/Tokyo")
    assert arguments["pace"] == TriggerConfig("1 hour")


def test_invalid_config_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(
            ["opening-wait", "--listing=l", "--target=t", "--start=19", "--end=7"]
        )
    assert "Opening hours" in capsys.readouterr().err


def test_database_credentials_are_read_from_environment(monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("SHELFMARK_DB_USER", "nobody")
    monkeypatch.setenv("SHELFMARK_DB_PASSWORD", "made-up")
    options = [
        "--listing=l",
        "--target=t",
        "--url=jdbc:unused",
        "--table=a",
        "--staging=b",
    ]
    _, arguments = cli.parse_command(["mirror-database", *options])
    assert arguments["catalog"].database.properties == {
        "user": "nobody",
        "password": "made-up",
    }


@pytest.mark.parametrize("command", [*JOBS, *REPORTS])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_command([command, "--help"])
    assert exc_info.value.code == 0
    assert "--target" in capsys.readouterr().out
