"""Test local time and opening hours against hand-calculated values and ``zoneinfo``."""

from datetime import UTC, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from shelfmark.functions import times
from shelfmark.functions.times import OpeningHours
from shelfmark.schemas import TIME, schema
from shelfmark.sources.scratch import create_local_df
from tests.odd_tables import TIMES
from tests.support import assert_rows_equal


def make_timestamps_df(spark, timestamps):
    return create_local_df(spark, zip(timestamps), schema(t=TIME)).repartition(2)


@pytest.mark.parametrize(
    ("utc", "iso", "opening", "wait"),
    [
        (
            "2024-01-15 09:59:59.5",
            "2024-01-15T06:59:59.500000-03:00",
            "2024-01-15 07:00",
            0.5,
        ),
        ("2024-01-15 10:00:00", "2024-01-15T07:00:00-03:00", None, 0),
        ("2024-01-15 21:59:59", "2024-01-15T18:59:59-03:00", None, 0),
        (
            "2024-01-15 22:00:00",
            "2024-01-15T19:00:00-03:00",
            "2024-01-16 07:00",
            43_200,
        ),
        (
            "2024-01-16 03:00:00",
            "2024-01-16T00:00:00-03:00",
            "2024-01-16 07:00",
            25_200,
        ),
        ("2024-01-21 15:00:00", "2024-01-21T12:00:00-03:00", None, 0),
        (
            "2024-03-01 02:30:00",
            "2024-02-29T23:30:00-03:00",
            "2024-03-01 07:00",
            27_000,
        ),
        (
            "2018-11-03 23:00:00",
            "2018-11-03T20:00:00-03:00",
            "2018-11-04 07:00",
            36_000,
        ),
    ],
)
def test_opening_hours_boundaries(spark, utc, iso, opening, wait):
    result_df = make_timestamps_df(spark, [datetime.fromisoformat(utc)]).select(
        times.iso_timestamp("t"),
        times.within_hours("t"),
        times.next_opening("t"),
        times.wait_seconds("t"),
    )
    assert_rows_equal(
        result_df, (iso, not opening, opening and datetime.fromisoformat(opening), wait)
    )


@pytest.mark.parametrize(
    "hours",
    [
        OpeningHours(),
        OpeningHours(9, 24, "Asia/Kathmandu"),
        OpeningHours(5, 6, "America/New_York"),
        times.ANY_HOUR,
    ],
    ids=lambda hours: hours.zone,
)
def test_matches_zoneinfo_across_dst_transitions(spark, hours):
    zone = ZoneInfo(hours.zone)
    days = [datetime(2018, 2, 17), datetime(2018, 11, 3), datetime(2024, 3, 9)]
    timestamps = [
        day + step * timedelta(seconds=1799.75) for day in days for step in range(110)
    ]
    timestamps += filter(None, TIMES)

    def build_expected_row(ts):
        local_ts = ts.replace(tzinfo=UTC).astimezone(zone)
        is_open = hours.start <= local_ts.hour < hours.end
        opening_date = local_ts.date() + timedelta(days=local_ts.hour >= hours.end)
        opening_ts = datetime.combine(opening_date, time(hours.start), zone)
        wait_seconds = (
            0.0 if is_open else (opening_ts - ts.replace(tzinfo=UTC)).total_seconds()
        )
        return (
            ts,
            local_ts.replace(tzinfo=None),
            local_ts.isoformat(),
            f"{local_ts:%d/%m %H:%M}",
            wait_seconds,
        )

    result_df = make_timestamps_df(spark, timestamps).select(
        "t",
        times.local_time("t", hours.zone),
        times.iso_timestamp("t", hours.zone),
        times.format_local_time("t", "dd/MM HH:mm", hours.zone),
        times.wait_seconds("t", hours),
    )
    assert_rows_equal(result_df, *map(build_expected_row, timestamps))


def test_truncation_rounds_down_including_before_epoch(spark):
    timestamps = list(filter(None, TIMES))
    result_df = make_timestamps_df(spark, timestamps).select(
        times.truncate_to_second("t"), times.truncate_to_hour("t")
    )
    truncated_timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    assert_rows_equal(
        result_df,
        *((ts, ts.replace(minute=0, second=0)) for ts in truncated_timestamps),
    )


def test_null_timestamp_returns_null(spark):
    functions = [
        times.iso_timestamp,
        times.within_hours,
        times.next_opening,
        times.wait_seconds,
    ]
    result_df = make_timestamps_df(spark, [None]).select(
        [function("t") for function in functions]
    )
    assert_rows_equal(result_df, [None] * len(functions))


def test_time_literal_converts_aware_datetime_to_utc(spark):
    ts = datetime(2024, 3, 9, 23, 30, tzinfo=timezone(timedelta(hours=-3)))
    assert_rows_equal(
        spark.range(1).select(times.time_literal(ts)), [datetime(2024, 3, 10, 2, 30)]
    )


@pytest.mark.parametrize(("start", "end"), [(19, 7), (7, 7), (-1, 5), (0, 25)])
def test_rejects_invalid_opening_hours(start, end):
    with pytest.raises(ValueError, match="Opening hours"):
        OpeningHours(start, end)
