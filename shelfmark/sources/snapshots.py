"""Append-only store of listing snapshots, in the layout read by streams and history reports."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.times import as_utc, utc_now
from shelfmark.schemas import LISTING, MARKERS
from shelfmark.sources.scratch import create_local_df
from shelfmark.sources.storage import StoragePath, read_parquet

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "snapshot_id="


@dataclass(frozen=True)
class Snapshot:
    """A completed listing, read back from the snapshot store."""

    snapshot_id: int
    taken_at: datetime
    listing: DataFrame


class SnapshotStore:
    """Two single-writer Parquet tables: ``entries``, partitioned by snapshot, and ``markers``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.entries = f"{location}/entries"
        self.markers = f"{location}/markers"

    def add(self, listing: DataFrame, taken_at: datetime | None = None) -> Snapshot:
        """Write a listing under the next snapshot ID, then write its completion marker.

        A failed write consumes its ID but gets no marker, so readers never treat it as complete.
        """
        started_at = utc_now()
        taken_at = as_utc(taken_at) if taken_at else started_at
        last_partition = StoragePath(self._spark, self.entries).last_child(
            f"{_PARTITION_PREFIX}*"
        )
        snapshot_id = (
            int(last_partition.removeprefix(_PARTITION_PREFIX)) + 1
            if last_partition
            else 1
        )
        path = f"{self.entries}/{_PARTITION_PREFIX}{snapshot_id:010d}"
        StoragePath(self._spark, f"{path}/_STARTED").create_text(taken_at.isoformat())
        listing.select(LISTING.names).write.mode("append").parquet(path)

        marker = (snapshot_id, taken_at, path, taken_at + (utc_now() - started_at))
        create_local_df(self._spark, [marker], MARKERS).write.mode("append").parquet(
            self.markers
        )
        log.info("Stored snapshot %d in %s", snapshot_id, path)
        return Snapshot(snapshot_id, taken_at, read_parquet(self._spark, LISTING, path))
