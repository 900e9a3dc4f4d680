"""Local time and business hours expressions for ``TIMESTAMP_NTZ`` values stored in UTC.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session time
zone, shifting any that fall in an offset transition such as DST. The expressions here use epoch
microseconds instead, so their results are independent of the session time zone.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_add,
    expr,
    from_utc_timestamp,
    get_json_object,
    instr,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    replace,
    rpad,
    struct,
    timestamp_micros,
    to_json,
    to_utc_timestamp,
    unix_micros,
    when,
)

from shelfmark.functions import ColumnOrName, as_column

DEFAULT_TIME_ZONE = "America/Sao_Paulo"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND


@dataclass(frozen=True)
class OpeningHours:
    """Local business hours from ``start`` (inclusive) to ``end`` (exclusive), seven days a week."""

    start: int = 7
    end: int = 19
    zone: str = DEFAULT_TIME_ZONE

    def __post_init__(self) -> None:
        if not 0 <= self.start < self.end <= 24:
            raise ValueError(f"Opening hours need 0 <= start < end <= 24, not {self}")


BUSINESS_HOURS = OpeningHours()
ANY_HOUR = OpeningHours(0, 24, "UTC")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def time_literal(dt: datetime) -> Column:
    """Build a UTC ``TIMESTAMP_NTZ`` literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp (inverse of ``epoch_micros``)."""
    return expr(_EPOCH) + micros * expr(_MICROSECOND)


def _truncate(time: ColumnOrName, unit_micros: int) -> Column:
    micros = epoch_micros(time)
    return from_epoch_micros(micros - pmod(micros, lit(unit_micros)))


def truncate_to_second(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return _truncate(time, _MICROS_PER_SECOND)


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return _truncate(time, _MICROS_PER_HOUR)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (epoch_micros(end) - epoch_micros(start)) / _MICROS_PER_SECOND


def _convert_time_zone(
    time: ColumnOrName, convert: Callable[[Column, str], Column], zone: str
) -> Column:
    # These conversions resolve the zone once, whereas ``convert_timezone`` does so for every row.
    instant = timestamp_micros(epoch_micros(time))
    return from_epoch_micros(unix_micros(convert(instant, zone)))


def local_time(time: ColumnOrName, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, using the rules in effect on that date."""
    return (
        as_column(time)
        if zone == "UTC"
        else _convert_time_zone(time, from_utc_timestamp, zone)
    )


def iso_timestamp(time: ColumnOrName, zone: str = DEFAULT_TIME_ZONE) -> Column:
    """ISO 8601 local time with offset, such as ``2024-01-15T06:59:59.500000-03:00``.

    The fraction and the offset's seconds are left out when they are zero.
    """
    local_ts = local_time(time, zone)
    text = replace(local_ts.cast("string"), lit(" "), lit("T"))
    dot_pos = instr(text, ".")
    offset = (local_ts - as_column(time)).cast("bigint")
    abs_offset = F.abs(offset)
    hours, minutes, seconds = (
        lpad(part.cast("int").cast("string"), 2, "0")
        for part in (abs_offset / 3600, abs_offset % 3600 / 60, abs_offset % 60)
    )
    return concat(
        when(dot_pos > 0, rpad(text, dot_pos + 6, "0")).otherwise(text),
        when(offset < 0, "-").otherwise("+"),
        concat_ws(":", hours, minutes, when(abs_offset % 60 > 0, seconds)),
    )


def format_local_time(
    time: ColumnOrName, pattern: str, zone: str = DEFAULT_TIME_ZONE
) -> Column:
    """Format a timestamp as local time in ``zone`` using a Spark datetime pattern."""
    # Use ``to_json`` because it is the built-in formatter that ignores the session time zone.
    record = struct(local_time(time, zone).alias("time"))
    return get_json_object(to_json(record, {"timestampNTZFormat": pattern}), "$.time")


def within_hours(time: ColumnOrName, hours: OpeningHours = BUSINESS_HOURS) -> Column:
    """Check whether a timestamp falls within business hours."""
    return F.hour(local_time(time, hours.zone)).between(hours.start, hours.end - 1)


def next_opening(time: ColumnOrName, hours: OpeningHours = BUSINESS_HOURS) -> Column:
    """Return the next opening time as a local timestamp, or null during business hours."""
    local_ts = local_time(time, hours.zone)
    hour = F.hour(local_ts)
    local_date = local_ts.cast("date")
    day = when(hour < hours.start, local_date).when(
        hour >= hours.end, date_add(local_date, 1)
    )
    return day.cast("timestamp_ntz") + make_dt_interval(hours=lit(hours.start))


def micros_until_open(
    time: ColumnOrName, hours: OpeningHours = BUSINESS_HOURS
) -> Column:
    """Return the microseconds until the next opening (DST-aware), or 0 during business hours."""
    opening_utc = _convert_time_zone(
        next_opening(time, hours), to_utc_timestamp, hours.zone
    )
    return epoch_micros(coalesce(opening_utc, time)) - epoch_micros(time)


def wait_seconds(time: ColumnOrName, hours: OpeningHours = BUSINESS_HOURS) -> Column:
    """Return ``micros_until_open`` in fractional seconds."""
    return micros_until_open(time, hours) / _MICROS_PER_SECOND
