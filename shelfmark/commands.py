"""Registry of CLI jobs and reports, with help text for their parameters."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmark.estimates.listing import file_ages, frequent_names
from shelfmark.estimates.snapshots import product_counts, snapshot_overlap
from shelfmark.history.files import pickup_latency, rename_chains, snapshot_diff
from shelfmark.history.folders import missing_folders
from shelfmark.history.jobs import (
    publish_image_history,
    restore_catalog,
    stage_carried_forward,
)
from shelfmark.history.passes import pass_ledger
from shelfmark.history.products import flapping_products, guarded_replay
from shelfmark.models import change, families, keep
from shelfmark.operators import inventory
from shelfmark.plans import (
    cleanup,
    database,
    folders,
    last_seen,
    maintenance,
    mirror,
    repair,
)
from shelfmark.plans.rejects import report_rejects
from shelfmark.reports import catalogs, hours, links, listing, misnamed, products
from shelfmark.schemas import CATALOG, ENTRIES, LISTING, MARKERS, NODES, PRODUCTS
from shelfmark.sources.published import publish
from shelfmark.sources.tables import read_table
from shelfmark.streaming import entries, snapshots, watch
from shelfmark.streaming.database import (
    stream_last_seen_database,
    stream_mirror_database,
)

JOBS: dict[str, Callable[..., Any]] = {
    "mirror": mirror.run_mirror,
    "stage": mirror.stage_listing,
    "publish-staged": mirror.publish_staged,
    "last-seen": last_seen.run_last_seen,
    "cleanup": cleanup.run_cleanup,
    "rejects": report_rejects,
    "maintenance": maintenance.run_maintenance,
    "repair-mirror": repair.repair_mirror,
    "compact-last-seen": repair.compact_last_seen,
    "scan": folders.take_snapshot,
    "scan-optional": folders.take_optional_snapshot,
    "skipped-entries": folders.report_skipped_entries,
    "mirror-folders": folders.mirror_folders,
    "last-seen-folders": folders.register_folders,
    "plan-folder-cleanup": folders.plan_folder_cleanup,
    "confirm-folder-cleanup": folders.confirm_folder_cleanup,
    "mirror-database": database.mirror_database,
    "last-seen-database": database.register_database,
    "restore": restore_catalog,
    "image-history": publish_image_history,
    "carry-forward": stage_carried_forward,
    "watch": watch.watch_folders,
    "stream-mirror": snapshots.stream_mirror,
    "stream-mirror-grace": snapshots.stream_mirror_with_grace,
    "stream-last-seen": snapshots.stream_last_seen,
    "stream-mirror-database": stream_mirror_database,
    "stream-last-seen-database": stream_last_seen_database,
    "stream-changes": snapshots.stream_change_feed,
    "stream-newest-files": entries.stream_newest_files,
    "stream-new-rejects": entries.stream_new_rejects,
    "stream-run-counts": entries.stream_run_counts,
    "stream-hourly-saves": entries.stream_hourly_saves,
    "keep-model": keep.run_keep_model,
    "change-model": change.run_change_model,
    "name-families": families.run_name_families,
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "parse-names": inventory.parse_names,
    "parse-assets": inventory.parse_assets,
    "run-counts": inventory.run_counts,
    "folder-health": listing.folder_health,
    "folder-tree": listing.folder_tree,
    "extension-mix": listing.extension_mix,
    "superseded-files": listing.superseded_files,
    "ambiguous-winners": listing.ambiguous_winners,
    "case-collisions": misnamed.case_collisions,
    "stranded-files": misnamed.stranded_files,
    "rescue-misnamed-files": misnamed.rescue_misnamed_files,
    "reject-name-patterns": misnamed.reject_name_patterns,
    "file-local-times": hours.file_local_times,
    "opening-wait": hours.opening_wait,
    "upload-hours": hours.upload_hours,
    "staged-differences": catalogs.staged_differences,
    "sync-preview": catalogs.sync_preview,
    "catalog-audit": catalogs.catalog_audit,
    "compare-catalogs": catalogs.compare_catalogs,
    "stale-seen-pairs": catalogs.stale_seen_pairs,
    "image-coverage": products.image_coverage,
    "orphan-images": products.orphan_images,
    "deletes-to-check": products.deletes_to_check,
    "cleanup-impact": links.cleanup_impact,
    "pass-ledger": pass_ledger,
    "snapshot-diff": snapshot_diff,
    "rename-chains": rename_chains,
    "pickup-latency": pickup_latency,
    "missing-folders": missing_folders,
    "flapping-products": flapping_products,
    "guarded-replay": guarded_replay,
    "product-counts": product_counts,
    "snapshot-overlap": snapshot_overlap,
    "file-ages": file_ages,
    "frequent-names": frequent_names,
}

# Read credentials from the environment, since other users on the host can see CLI arguments.
JDBC_VARIABLES = {"user": "SHELFMARK_DB_USER", "password": "SHELFMARK_DB_PASSWORD"}

HELP = {
    "as_of": "the time to take as the present, in ISO 8601; UTC unless it has an offset",
    "base": "the folder that holds the roots, if they are not full paths",
    "batch_size": "rows per fetch and per batch of inserts",
    "buckets": "how many parts to hash the products into",
    "catalog": "the catalog; a job that is given none continues from its target's own",
    "connections": "the most database connections to hold at once",
    "cutoff": "learn only from passes taken before this time",
    "delete": "delete the products that staging lacks",
    "dry_run": "only plan",
    "end": "the local hour at which the opening hours end",
    "entries": "the listing entries",
    "extension_column": "the database table's column for the extension",
    "files_per_batch": "the most input files per micro-batch",
    "held_out_from": "learn only from verdicts given before this time",
    "interval": "how often to run, such as '1 hour'; without it, catch up and stop",
    "keep_fraction": "store microseconds instead of whole seconds",
    "key_column": "the database table's column for the product id",
    "listing": "the stored listing",
    "listings": "the entries of all passes",
    "markers": "the markers of the finished passes",
    "max_deleted": "the largest fraction of the products that a pass may delete",
    "min_days": "how many days a pair must have gone unseen",
    "mirror_catalog": "the mirror catalog",
    "mode": "stamp and add pairs (upsert), only stamp (touch) or only add (insert)",
    "moment": "the time to go back to",
    "nodes": "the files, folders and links of a share",
    "null_safe": "treat null as a value like any other",
    "optional_roots": "only warn about missing roots",
    "patience": "how many listings in a row must lack a product before it is deleted",
    "products": "the product master",
    "reviews": "people's verdicts on cleanup candidates",
    "roots": "a table of folders, with the column root",
    "run_id": "a name for this pass, so that a retry does not apply it twice",
    "seen_catalog": "the last-seen catalog",
    "share": "report the names that more than this share of the files carry",
    "staging": "the staging table",
    "start": "the local hour at which the opening hours begin",
    "stored_zone": "the time zone whose wall-clock time the catalog stores",
    "table": "the catalog table in the database",
    "taken_at": "the time to record for the pass; now by default",
    "target": "the folder to publish to",
    "tasks": "how many tasks share a scan; one per core by default",
    "ticks": "a folder of scan requests to follow instead of the clock",
    "time_column": "the database table's column for the time",
    "upsert": "insert and update from staging",
    "url": f"the JDBC URL; credentials come from {' and '.join(JDBC_VARIABLES.values())}",
    "zone": "the local time zone",
}

_REPORT_INPUTS = {
    "listing": LISTING,
    "catalog": CATALOG,
    "staging": CATALOG,
    "mirror_catalog": CATALOG,
    "seen_catalog": CATALOG,
    "products": PRODUCTS,
    "nodes": NODES,
    "markers": MARKERS,
    "entries": ENTRIES,
}


def run_report(
    name: str, spark: SparkSession, target: str, **arguments: Any
) -> DataFrame:
    """Load a report's input tables, run it and publish the result to ``<target>/<name>``."""
    for table in arguments.keys() & _REPORT_INPUTS.keys():
        arguments[table] = read_table(spark, arguments[table], _REPORT_INPUTS[table])
    return publish(REPORTS[name](**arguments), f"{target}/{name}")
