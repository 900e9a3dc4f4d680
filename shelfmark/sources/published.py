"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder empties it first, so a failed job would lose the catalog. Instead, each
write goes to a new folder under ``_data`` and becomes visible only once a numbered manifest in
``_versions`` references it. The manifest also holds commit metadata (``notes``), such as the last
snapshot applied, so data and progress stay consistent. Nothing is ever overwritten or deleted.
"""

import hashlib
import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.sources.scratch import create_local_df, write_and_count
from shelfmark.sources.storage import StoragePath, read_parquet

log = logging.getLogger(__name__)

_DATA_PREFIX = "_data/"
_VERSIONS_DIR = "_versions"
_RUNS_DIR = "_runs"
# Metadata carried over between versions, so that repairs and batch runs do not reset a stream.
_PROGRESS_KEYS = ("snapshot_id", "batch_id", "undone")


class ConcurrentPublishError(RuntimeError):
    """Another job published the table after this one opened it."""


@dataclass(frozen=True)
class Version:
    """A table version: its data folders and commit metadata."""

    number: int = 0
    parts: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedPart:
    """A part that has been written but not yet committed, and its row count."""

    part: str
    rows: int


class PublishedTable:
    """A table as of the latest version at the time it was opened. Version 0 is empty."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.version = self.version_at(self._latest_number())

    def version_at(self, number: int) -> Version:
        """Look up a published version by its number."""
        if not number:
            return Version()
        return Version(**json.loads(self._version_file(number).read_text()))

    def path_of(self, part: str) -> str:
        """Resolve a part's path. The table's own parts are relative so that it can be moved."""
        return f"{self.location}/{part}" if part.startswith(_DATA_PREFIX) else part

    def read(self) -> DataFrame:
        """Read the current version, isolated from later commits."""
        return self.read_parts(self.version.parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, such as a staged part or those of an earlier version."""
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, *map(self.path_of, parts))

    def version_of_run(self, run_id: str | None) -> Version | None:
        """Return the version that ``run_id`` committed at any point, unless it was reverted."""
        if run_id is None:
            return None
        reverted_ranges = self.version.notes.get("undone", ())
        for claim in reversed(self._path(_run_claims_path(run_id)).children("*.claim")):
            number = int(claim.removesuffix(".claim"))
            if number > self.version.number or any(
                start < number <= end for start, end in reverted_ranges
            ):
                continue
            # A run claims its version number before committing, so the manifest is authoritative.
            if (version := self.version_at(number)).notes.get("run_id") == run_id:
                return version
        return None

    def replace(self, df: DataFrame, **metadata: Any) -> int:
        """Replace the table contents with ``df`` and return the number of rows written."""
        staged = self.draft(df.select(self.schema.names))
        self.commit([staged.part], rows_written=staged.rows, **metadata)
        return staged.rows

    def append(self, df: DataFrame, **metadata: Any) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        staged = self.draft(df.select(self.schema.names))
        new_parts = [staged.part] if staged.rows else []
        self.commit(
            [*self.version.parts, *new_parts], rows_written=staged.rows, **metadata
        )
        return staged.rows

    def adopt(self, location: str) -> None:
        """Register existing Parquet data as the table contents without copying it."""
        self.commit([location])

    def draft(self, df: DataFrame, *partition_by: str) -> StagedPart:
        """Stage a part that is not visible to readers until it is committed."""
        part = _DATA_PREFIX + uuid.uuid4().hex
        return StagedPart(part, write_and_count(df, self.path_of(part), *partition_by))

    def partitions(self, column: str, values: Iterable) -> list[str]:
        """Return the current parts that ``draft`` wrote for the given partition values."""
        partition_dirs = {f"{column}={value}" for value in values}
        return [
            part
            for part in self.version.parts
            if part.rpartition("/")[2] in partition_dirs
        ]

    def swap_partitions(
        self, staged: StagedPart, column: str, values: Sequence, **metadata: Any
    ) -> None:
        """Replace the given partitions with their staged data, keeping all other parts."""
        replaced_parts = set(self.partitions(column, values))
        retained_parts = [
            part for part in self.version.parts if part not in replaced_parts
        ]
        self.commit(
            [*retained_parts, *(f"{staged.part}/{column}={value}" for value in values)],
            **metadata,
        )

    def commit(self, parts: Sequence[str], **metadata: Any) -> None:
        """Atomically publish ``parts``. Progress metadata carries over unless overridden."""
        progress = {
            key: value
            for key, value in self.version.notes.items()
            if key in _PROGRESS_KEYS
        }
        version = Version(
            self.version.number + 1, list(parts), {**progress, **metadata}
        )
        if metadata.get("run_id") is not None:
            claim = self._path(
                f"{_run_claims_path(metadata['run_id'])}/{version.number:010d}.claim"
            )
            if not claim.exists():
                claim.create_text(metadata["run_id"])
        try:
            self._version_file(version.number).create_text(
                json.dumps(asdict(version), indent=2)
            )
        except FileExistsError as error:
            message = f"{self.location} already has a version {version.number}; run the job again"
            raise ConcurrentPublishError(message) from error
        self.version = version

    def revert(self, number: int) -> None:
        """Republish an earlier version with its metadata. Later runs can then be reapplied."""
        target_version = self.version_at(number)
        reverted_ranges = [
            *target_version.notes.get("undone", ()),
            [number, self.version.number],
        ]
        metadata = {
            **dict.fromkeys(_PROGRESS_KEYS),
            **target_version.notes,
            "undone": reverted_ranges,
        }
        self.commit(target_version.parts, **metadata)

    def has_only_drafts(self) -> bool:
        """Return whether the table has staged data but no committed version."""
        return (
            not self.version.number
            and self._path(_DATA_PREFIX).last_child("*") is not None
        )

    def obsolete_folders(self, versions_to_keep: int) -> list[str]:
        """List folders of expired versions and abandoned writes, for a retention tool to remove.

        Call this only while no job is writing, as an in-progress write looks like an abandoned one.
        """
        if versions_to_keep < 1:
            raise ValueError("The current version must be kept")
        stored_parts = {
            _DATA_PREFIX + name for name in self._path(_DATA_PREFIX).children("*")
        }
        retained_versions = range(1, self._latest_number() + 1)[-versions_to_keep:]
        manifest_text = "".join(
            self._version_file(number).read_text() for number in retained_versions
        )
        return sorted(
            map(
                self.path_of,
                stored_parts - set(re.findall(rf'"({_DATA_PREFIX}\w+)', manifest_text)),
            )
        )

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, relying on gapless numbering."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        if is_missing(1):
            latest_manifest = self._path(_VERSIONS_DIR).last_child("*.json")
            return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _version_file(self, number: int) -> StoragePath:
        return self._path(f"{_VERSIONS_DIR}/{number:010d}.json")

    def _path(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")


def _run_claims_path(run_id: str) -> str:
    return f"{_RUNS_DIR}/{hashlib.sha256(run_id.encode()).hexdigest()}"


def publish(df: DataFrame, location: str, **metadata: Any) -> DataFrame:
    """Replace the table at ``location`` with ``df`` and read back the published data."""
    table = PublishedTable(df.sparkSession, location, df.schema)
    row_count = table.replace(df, **metadata)
    log.info("Published %s: %d rows", location, row_count)
    return table.read()
