"""Jobs that scan the filesystem. Each saves a snapshot first, so all its steps see the same files.

``roots`` is a table with a ``root`` column. Roots are folder names under ``base`` if it is given,
and full paths otherwise. The scanned folders are never modified.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfmark.operators.cleanup import REMOVE
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.plans.catalog import Counts, PassResult
from shelfmark.plans.cleanup import PLAN_SCHEMA, CleanupResult, run_cleanup
from shelfmark.plans.last_seen import run_last_seen
from shelfmark.plans.mirror import run_mirror
from shelfmark.reports.links import skipped_entries
from shelfmark.schemas import ROOTS
from shelfmark.sources.folders import check_roots_exist, scan_folders
from shelfmark.sources.published import publish
from shelfmark.sources.scratch import materialize
from shelfmark.sources.snapshots import Snapshot, SnapshotStore
from shelfmark.sources.tables import Source, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OptionalScan:
    """A snapshot of the roots that exist, and one summary row per requested root."""

    snapshot: Snapshot
    roots: DataFrame


@dataclass(frozen=True)
class CleanupOutcomes:
    """The ``outcome`` of each planned removal, with the ``candidates`` and ``failed`` counts."""

    outcomes: DataFrame
    counts: Counts


def take_snapshot(
    spark: SparkSession,
    roots: Source,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
    taken_at: datetime | None = None,
) -> Snapshot:
    """Scan folders and save the listing with its marker; fail if a root is missing."""
    listing = scan_folders(read_table(spark, roots, ROOTS), base, tasks)
    return SnapshotStore(spark, target).add(listing, taken_at)


def take_optional_snapshot(
    spark: SparkSession,
    roots: Source,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
    taken_at: datetime | None = None,
) -> OptionalScan:
    """Snapshot folders, skipping missing or unmounted roots with a warning.

    Mirroring such a snapshot deletes the missing folders' products from the catalog.
    """
    missing_metrics = Observation()
    root_status = materialize(
        check_roots_exist(read_table(spark, roots, ROOTS), base).observe(
            missing_metrics,
            expr("count_if(NOT is_present) AS roots"),
            expr("min(if(is_present, NULL, root)) AS example"),
        )
    )
    if missing_metrics.get["roots"]:
        log.warning(
            "%(roots)d roots are missing or not mounted, such as %(example)r",
            missing_metrics.get,
        )

    existing_roots = root_status.filter("is_present")
    snapshot = take_snapshot(
        spark, existing_roots, target, base=base, tasks=tasks, taken_at=taken_at
    )
    file_stats = (
        snapshot.listing.filter("is_file")
        .groupBy("root")
        .agg(count("*").alias("files"), F.max("mtime").alias("newest_mtime"))
    )
    return OptionalScan(
        snapshot, root_status.join(file_stats, "root", "left").fillna({"files": 0})
    )


def report_skipped_entries(
    spark: SparkSession,
    roots: Source,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Snapshot folders and publish the non-file entries as ``skipped``."""
    snapshot = take_snapshot(spark, roots, target, base=base, tasks=tasks)
    return publish(skipped_entries(snapshot.listing), f"{target}/skipped")


def mirror_folders(
    spark: SparkSession,
    roots: Source,
    catalog: Source | None,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
    rules: MirrorRules = DEFAULT_RULES,
) -> PassResult:
    """Mirror folders into the catalog; a missing or unreadable root leaves it unchanged."""
    snapshot = take_snapshot(
        spark, roots, f"{target}/snapshots", base=base, tasks=tasks
    )
    return run_mirror(spark, snapshot.listing, catalog, target, rules=rules)


def register_folders(
    spark: SparkSession,
    roots: Source,
    catalog: Source | None,
    target: str,
    as_of: datetime,
    *,
    base: str | None = None,
    tasks: int | None = None,
    null_safe: bool = False,
    run_id: str | None = None,
) -> PassResult:
    """Scan folders and update the last-seen catalog; fail if a root is missing or unreadable."""
    snapshot = take_snapshot(
        spark, roots, f"{target}/snapshots", base=base, tasks=tasks
    )
    return run_last_seen(
        spark,
        snapshot.listing,
        catalog,
        target,
        as_of,
        null_safe=null_safe,
        run_id=run_id,
    )


def plan_folder_cleanup(
    spark: SparkSession,
    roots: Source,
    target: str,
    *,
    base: str | None = None,
    tasks: int | None = None,
    dry_run: bool = False,
) -> CleanupResult:
    """Scan folders, classify every file and publish a plan of the files to remove.

    The owner of the file share executes the plan, after which ``confirm_folder_cleanup`` reports
    the outcome. A new plan includes only the candidates that still exist.
    """
    snapshot = take_snapshot(
        spark, roots, f"{target}/snapshots", base=base, tasks=tasks
    )
    return run_cleanup(spark, snapshot.listing, target, dry_run=dry_run)


def confirm_folder_cleanup(
    spark: SparkSession, target: str, *, base: str | None = None
) -> CleanupOutcomes:
    """Rescan the folders in the plan and report each planned file as ``removed`` or ``failed``.

    Reads ``plan`` and publishes ``outcomes`` under the target. A symlink counts as removed only if
    the link itself no longer exists.
    """
    planned_removals = read_table(spark, f"{target}/plan", PLAN_SCHEMA).filter(
        col("action") == REMOVE
    )
    remaining = scan_folders(planned_removals, base).selectExpr(
        "root", "name", "'failed' AS outcome"
    )
    observation = Observation()
    removal_status = (
        planned_removals.select("root", "name")
        .join(remaining, ["root", "name"], "left")
        .fillna({"outcome": "removed"})
        .observe(
            observation,
            expr("count(*) AS candidates"),
            expr("count_if(outcome = 'failed') AS failed"),
        )
    )
    outcomes = publish(removal_status, f"{target}/outcomes")
    log.info(
        "%(failed)d of %(candidates)d cleanup candidates are still there",
        observation.get,
    )
    return CleanupOutcomes(outcomes, observation.get)
