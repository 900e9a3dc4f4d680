"""Last-seen job: record when a file was last seen for each product and extension.

Its catalog is keyed differently from the mirror's, so the two jobs must not share a target.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession

from shelfmark.operators import touch
from shelfmark.operators.inventory import get_last_seen_keys
from shelfmark.plans.catalog import CatalogPass, PassResult
from shelfmark.plans.rejects import report_rejects
from shelfmark.schemas import LISTING
from shelfmark.session import run_concurrently
from shelfmark.sources.scratch import materialize_and_count
from shelfmark.sources.tables import Source, read_table

_MODES = {
    "upsert": touch.touch_upsert,
    "touch": touch.touch_existing,
    "insert": touch.insert_if_absent,
}


def run_last_seen(
    spark: SparkSession,
    listing: Source,
    catalog: Source | None,
    target: str,
    as_of: datetime,
    *,
    mode: Literal["upsert", "touch", "insert"] = "upsert",
    null_safe: bool = False,
    run_id: str | None = None,
) -> PassResult:
    """Upsert the (product, extension) keys of a stored listing with the timestamp ``as_of``.

    Publishes ``rejects`` and ``catalog`` under the target. ``mode`` can restrict the job to updates
    (``touch``) or inserts (``insert``). Unless ``null_safe`` is set, a file without an extension
    inserts a row on every run, so pass a ``run_id`` if the run may be retried.
    """
    merge_fn = _MODES[mode]
    catalog_pass = CatalogPass(spark, catalog, target, run_id)
    if catalog_pass.is_published:
        return catalog_pass.result()
    entries = read_table(spark, listing, LISTING)
    reject_report, (seen_keys, file_count) = run_concurrently(
        spark,
        lambda: report_rejects(spark, entries, target),
        lambda: materialize_and_count(get_last_seen_keys(entries)),
    )
    if not file_count:
        return catalog_pass.skip(reject_report.counts)
    decisions = merge_fn(
        catalog_pass.before,
        seen_keys,
        touch.KEYS,
        touch.TIME,
        as_of,
        null_safe=null_safe,
    )
    return catalog_pass.publish(catalog_pass.prepare(decisions), reject_report.counts)
