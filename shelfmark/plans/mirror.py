"""Mirror job: stage the latest file for each product, then merge staging into the catalog.

The job owns the ``rejects``, ``staging`` and ``catalog`` tables under its target. It is safe to
rerun after a failure at any point, and ``publish_staged`` resumes a run that completed staging.
See ``CatalogPass`` for ``catalog``, ``target`` and ``run_id``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import merge
from shelfmark.operators.mirror import (
    DEFAULT_RULES,
    KEYS,
    VALUE_COLUMNS,
    MirrorRules,
    get_latest_images,
)
from shelfmark.plans.catalog import CatalogPass, Counts, PassResult
from shelfmark.plans.rejects import report_rejects
from shelfmark.schemas import CATALOG, LISTING
from shelfmark.session import run_concurrently
from shelfmark.sources.published import PublishedTable
from shelfmark.sources.tables import Source, read_table


@dataclass(frozen=True)
class StagingResult:
    """The contents of the staging table and the count of ``products`` found in the listing."""

    rows: DataFrame
    counts: Counts


def open_staging_table(spark: SparkSession, target: str) -> PublishedTable:
    """Open the staging table of a mirror job."""
    return PublishedTable(spark, f"{target}/staging", CATALOG)


def run_mirror(
    spark: SparkSession,
    listing: Source,
    catalog: Source | None,
    target: str,
    *,
    rules: MirrorRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> PassResult:
    """Mirror a stored listing into the catalog, applying inserts, updates and deletes.

    A listing with no valid files is treated as an outage and leaves staging and catalog unchanged.
    """
    catalog_pass = CatalogPass(spark, catalog, target, run_id)
    if catalog_pass.is_published:
        return catalog_pass.result()

    entries = read_table(spark, listing, LISTING)
    reject_report, staging = run_concurrently(
        spark,
        lambda: report_rejects(spark, entries, target),
        lambda: stage_listing(spark, entries, target, rules=rules),
    )
    counts = {**reject_report.counts, **staging.counts}
    if not counts["products"]:
        return catalog_pass.skip(counts)
    decisions = _merge_staged(
        catalog_pass.before, staging.rows, rules.null_safe, merge.DELETE
    )
    return catalog_pass.publish(catalog_pass.prepare(decisions), counts)


def stage_listing(
    spark: SparkSession,
    listing: Source,
    target: str,
    *,
    rules: MirrorRules = DEFAULT_RULES,
) -> StagingResult:
    """Overwrite the staging table with each product's latest file, unless no file is valid."""
    staging = open_staging_table(spark, target)
    draft = staging.draft(get_latest_images(read_table(spark, listing, LISTING), rules))
    if draft.rows:
        staging.commit([draft.part], rows_written=draft.rows)
    return StagingResult(staging.read(), {"products": draft.rows})


def publish_staged(
    spark: SparkSession,
    staging: Source,
    catalog: Source | None,
    target: str,
    *,
    upsert: bool = True,
    delete: bool = True,
    null_safe: bool = False,
) -> PassResult:
    """Merge a staging table into the catalog; an empty staging table is a no-op.

    Staging must have one row per product. Set ``delete=False`` if the listing may be
    incomplete, or ``upsert=False`` to apply only deletes.
    """
    catalog_pass = CatalogPass(spark, catalog, target)
    staged = read_table(spark, staging, CATALOG)
    if not (upsert or delete) or staged.isEmpty():
        return catalog_pass.skip({})
    if upsert:
        unmatched_action = merge.DELETE if delete else merge.UNCHANGED
        decisions = _merge_staged(
            catalog_pass.before, staged, null_safe, unmatched_action
        )
    else:
        decisions = merge.delete_missing(
            catalog_pass.before, staged, KEYS, guard_empty=False
        )
    return catalog_pass.publish(catalog_pass.prepare(decisions))


def _merge_staged(
    catalog: DataFrame, staged: DataFrame, null_safe: bool, unmatched_action: str
) -> DataFrame:
    return merge.merge(
        catalog,
        staged,
        KEYS,
        VALUE_COLUMNS,
        null_safe=null_safe,
        unmatched=unmatched_action,
    )
