"""Cleanup job for a stored listing. It only publishes a plan and never deletes files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import cleanup
from shelfmark.operators.merge import find_new_rows
from shelfmark.operators.ranking import latest_per_key
from shelfmark.schemas import LISTING, REVIEWS, TEXT, schema
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.tables import Source, read_table

log = logging.getLogger(__name__)

PLAN_SCHEMA = schema(root=TEXT, name=TEXT, action=TEXT)


@dataclass(frozen=True)
class CleanupResult:
    """The cleanup plan, the resulting listing, and the ``candidates`` count and ``dry_run`` flag."""

    plan: DataFrame
    listing: DataFrame
    counts: dict[str, int | bool]


def get_files_to_keep(reviews: DataFrame) -> DataFrame:
    """Return the files marked worth keeping by their latest review; ties favor keeping the file."""
    labeled_reviews = reviews.filter("worth_keeping IS NOT NULL").selectExpr(
        "root", "name", "reviewed_at", "NOT worth_keeping AS is_junk"
    )
    latest_reviews = latest_per_key(
        labeled_reviews, ["root", "name"], "reviewed_at", ["is_junk"]
    )
    return latest_reviews.filter("NOT is_junk").select("root", "name")


def run_cleanup(
    spark: SparkSession,
    listing: Source,
    target: str,
    *,
    dry_run: bool = False,
    reviews: Source | None = None,
    run_id: str | None = None,
) -> CleanupResult:
    """Plan the removal of files with non-numeric names and return the resulting listing.

    Publishes ``plan`` under the target and, unless this is a dry run, the cleaned ``listing``.
    Files marked worth keeping in ``reviews`` are excluded from the plan. A retry with the same
    ``run_id`` skips the tables that are already published.
    """
    entries = read_table(spark, listing, LISTING)
    plan_table = PublishedTable(spark, f"{target}/plan", PLAN_SCHEMA)
    version = plan_table.version_of_run(run_id)
    if not version or version.notes["dry_run"] != dry_run:
        new_plan = cleanup.build_cleanup_plan(entries, dry_run)
        if reviews is not None:
            files_to_keep = get_files_to_keep(read_table(spark, reviews, REVIEWS))
            new_plan = find_new_rows(files_to_keep, new_plan, ["root", "name"])
        plan_table.replace(new_plan, run_id=run_id, dry_run=dry_run)
        version = plan_table.version
    plan = plan_table.read_parts(version.parts)
    counts = {"candidates": version.notes["rows_written"], "dry_run": dry_run}
    log.info("Published %s: %s", plan_table.location, counts)
    if dry_run:
        return CleanupResult(plan, entries, counts)

    listing_table = PublishedTable(spark, f"{target}/listing", LISTING)
    if not listing_table.version_of_run(run_id):
        # Non-candidates are identified by name alone, so they skip the join and avoid a shuffle.
        remaining = entries.filter(~cleanup.is_candidate())
        if reviews is not None:
            retained_candidates = cleanup.apply_cleanup(
                entries.filter(cleanup.is_candidate()), plan
            )
            remaining = remaining.unionByName(retained_candidates)
        listing_table.replace(remaining, run_id=run_id)
    return CleanupResult(plan, listing_table.read(), counts)
