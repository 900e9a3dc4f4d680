"""The cleanup rule: a file whose trimmed stem is not all digits is a candidate for removal.

The sync does not trim stems, so a whitespace-padded number is neither synced nor cleaned up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shelfmark.functions import ColumnOrName
from shelfmark.functions.names import has_numeric_stem
from shelfmark.operators.skew import lookup

REMOVE = "remove"
WOULD_REMOVE = "would_remove"


def is_removable(name: ColumnOrName) -> Column:
    """Check whether a file name is eligible for cleanup."""
    return ~has_numeric_stem(name, trimmed=True)


def is_candidate() -> Column:
    """Check whether a listing row is a file eligible for cleanup."""
    return col("is_file") & is_removable("name")


def find_candidates(listing: DataFrame) -> DataFrame:
    """Return the distinct ``root`` and ``name`` pairs of the cleanup candidates."""
    return listing.filter(is_candidate()).select("root", "name").distinct()


def build_cleanup_plan(listing: DataFrame, dry_run: bool = True) -> DataFrame:
    """Return the candidates with an ``action``: ``would_remove`` in a dry run, else ``remove``."""
    return find_candidates(listing).withColumn(
        "action", lit(WOULD_REMOVE if dry_run else REMOVE)
    )


def apply_cleanup(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop the listing rows marked ``remove`` in the plan, which may have been edited."""
    to_remove = plan.filter(col("action") == REMOVE).select("root", "name")
    return lookup(listing, to_remove, ["root", "name"], "left_anti").select(
        listing.columns
    )


def summarize_cleanup(plan: DataFrame, dry_run: bool) -> DataFrame:
    """Return one row with the candidate count and dry-run flag, even for an empty plan."""
    return plan.agg(count("*").alias("candidates"), lit(dry_run).alias("dry_run"))
