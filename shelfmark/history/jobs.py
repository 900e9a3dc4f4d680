"""Jobs that publish tables derived from historical listings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.times import BUSINESS_HOURS, OpeningHours, as_utc, time_literal
from shelfmark.history import folders, products, replay
from shelfmark.operators.mirror import DEFAULT_RULES, MirrorRules
from shelfmark.schemas import CATALOG, ENTRIES, MARKERS
from shelfmark.sources.published import publish
from shelfmark.sources.scratch import create_local_df, materialize
from shelfmark.sources.tables import Source, read_table


def restore_catalog(
    spark: SparkSession,
    markers: Source,
    listings: Source,
    target: str,
    moment: datetime,
    *,
    hours: OpeningHours = BUSINESS_HOURS,
    rules: MirrorRules = DEFAULT_RULES,
) -> DataFrame:
    """Restore ``<target>/catalog`` to its synced state as of ``moment`` to roll back a bad pass.

    A stream that resumes on this target continues with its unprocessed markers.
    """
    finished_by_cutoff = col("finished_at") <= time_literal(moment)
    markers_df = read_table(spark, markers, MARKERS).filter(finished_by_cutoff)
    catalog = create_local_df(spark, [], CATALOG)
    last_applied_id = None
    for batch in replay.iter_replay_batches(
        markers_df, listings, partial(replay.pictures, rules=rules), hours
    ):
        base_catalog = catalog if last_applied_id is None else materialize(catalog)
        catalog = replay.replay_mirror(base_catalog, batch, rules)
        last_applied_id = batch.ids[-1]
    restored_to = as_utc(moment).isoformat()
    return publish(
        catalog,
        f"{target}/catalog",
        snapshot_id=last_applied_id,
        restored_to=restored_to,
    )


def publish_image_history(
    spark: SparkSession, markers: Source, listings: Source, target: str
) -> DataFrame:
    """Publish ``<target>/history`` with the validity interval of each image version."""
    history = products.build_image_history(
        read_table(spark, markers, MARKERS), read_table(spark, listings, ENTRIES)
    )
    return publish(history, f"{target}/history")


def stage_carried_forward(
    spark: SparkSession, markers: Source, listings: Source, target: str
) -> DataFrame:
    """Populate ``<target>/staging`` from each folder's last known files, ready for publishing."""
    images = folders.carry_forward(
        read_table(spark, markers, MARKERS), read_table(spark, listings, ENTRIES)
    )
    return publish(images, f"{target}/staging")
