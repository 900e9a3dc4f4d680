"""Reports on local file modification times and the wait until the sync's business hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions import times
from shelfmark.functions.times import BUSINESS_HOURS, DEFAULT_TIME_ZONE, OpeningHours
from shelfmark.operators.inventory import get_valid_files


def file_local_times(listing: DataFrame, zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Return each entry's modification time as local wall-clock time and as an ISO 8601 string."""
    return listing.select(
        "root",
        "name",
        "mtime",
        times.local_time("mtime", zone).alias("local_time"),
        times.iso_timestamp("mtime", zone).alias("iso_time"),
    )


def opening_wait(listing: DataFrame, hours: OpeningHours = BUSINESS_HOURS) -> DataFrame:
    """Report whether each entry was modified in business hours and, if not, the wait until opening."""
    return listing.select(
        "root",
        "name",
        "mtime",
        times.within_hours("mtime", hours).alias("within_hours"),
        times.next_opening("mtime", hours).alias("next_opening"),
        times.wait_seconds("mtime", hours).alias("wait_seconds"),
    )


def upload_hours(listing: DataFrame, hours: OpeningHours = BUSINESS_HOURS) -> DataFrame:
    """Count valid files and products, with mean wait, by local weekday (1 is Monday) and hour."""
    return (
        get_valid_files(listing)
        .filter("mtime IS NOT NULL")
        .select(
            "product_id",
            times.local_time("mtime", hours.zone).alias("saved"),
            times.micros_until_open("mtime", hours).cast("decimal(12,0)").alias("wait"),
        )
        .groupBy(
            expr("weekday(saved) + 1 AS local_weekday"),
            expr("hour(saved) AS local_hour"),
        )
        .agg(
            expr("count(*) AS files"),
            expr("count(DISTINCT product_id) AS products"),
            # The decimal sum is exact, so the mean is deterministic regardless of partitioning.
            expr("double(sum(wait)) / count(*) / 1e6 AS mean_wait_seconds"),
        )
    )
