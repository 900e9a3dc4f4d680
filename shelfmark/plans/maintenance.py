"""Run all file share maintenance jobs from one listing: cleanup, mirror and last-seen."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.times import as_utc
from shelfmark.operators.cleanup import REMOVE
from shelfmark.operators.merge import DELETE, INSERT, UPDATE
from shelfmark.plans.cleanup import run_cleanup
from shelfmark.plans.last_seen import run_last_seen
from shelfmark.plans.mirror import run_mirror
from shelfmark.schemas import BIGINT, TEXT, schema
from shelfmark.session import run_concurrently
from shelfmark.sources.published import publish
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.tables import Source

SUMMARY_SCHEMA = schema(job=TEXT, action=TEXT, row_count=BIGINT)


def run_maintenance(
    spark: SparkSession,
    listing: Source,
    mirror_catalog: Source | None,
    seen_catalog: Source | None,
    target: str,
    as_of: datetime,
) -> DataFrame:
    """Run cleanup, mirror and last-seen on one listing and return row counts per job and action.

    The jobs publish to ``cleanup``, ``mirror`` and ``seen`` under the target, and the counts go to
    ``summary``. ``as_of`` identifies the run, so a retry with the same value skips completed jobs.
    Cleanup candidates are never valid files, so both catalog jobs can use the original listing.
    """
    run_id = f"maintenance {as_utc(as_of).isoformat()}"
    cleanup_result, mirror_result, seen_result = run_concurrently(
        spark,
        lambda: run_cleanup(spark, listing, f"{target}/cleanup", run_id=run_id),
        lambda: run_mirror(
            spark, listing, mirror_catalog, f"{target}/mirror", run_id=run_id
        ),
        lambda: run_last_seen(
            spark, listing, seen_catalog, f"{target}/seen", as_of, run_id=run_id
        ),
    )
    totals = [
        ("cleanup", REMOVE, cleanup_result.counts["candidates"]),
        *(
            ("sync", action, mirror_result.counts.get(action, 0))
            for action in (INSERT, UPDATE, DELETE)
        ),
        *(
            ("seen", action, seen_result.counts.get(action, 0))
            for action in (UPDATE, INSERT)
        ),
    ]
    summary = create_local_df(spark, totals, SUMMARY_SCHEMA).coalesce(1)
    return publish(summary, f"{target}/summary", run_id=run_id)
