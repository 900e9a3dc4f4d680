"""List filesystem folders on the executors, which must all mount them at the same path.

Spark's ``binaryFile`` source is unsuitable: it skips empty and hidden files, expands globs and
treats ``key=value`` subfolders as partitions. Any file missing from a listing becomes a delete.
"""

import errno
import itertools
import os
import stat
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from shelfmark.schemas import BOOLEAN, LISTING, TEXT, schema

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROOT_PRESENCE_SCHEMA = schema(root=TEXT, is_present=BOOLEAN)
_RAW_NAMES_SCHEMA = schema(root=TEXT, raw_name=BinaryType())
_BATCH_ROWS = 10_000
_NOT_FOUND_ERRNOS = {errno.ENOENT, errno.ENAMETOOLONG}
_UNREACHABLE_ERRNOS = _NOT_FOUND_ERRNOS | {
    errno.ENOTDIR,
    errno.ELOOP,
    errno.EACCES,
    errno.EPERM,
}

Batches = Iterable[pa.RecordBatch]


def check_roots_exist(roots: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Flag whether each distinct ``root`` ``is_present``. Errors other than not-found propagate."""

    def check_batches(batches: Batches) -> Batches:
        return _to_record_batches(
            ((root, _root_exists(base_dir, root)) for (root,) in _rows(batches)),
            _ROOT_PRESENCE_SCHEMA,
        )

    return _distinct_roots(roots).mapInArrow(check_batches, _ROOT_PRESENCE_SCHEMA)


def scan_folders(
    roots: DataFrame, base_dir: str | None = None, tasks: int | None = None
) -> DataFrame:
    """List the entries of each distinct ``root`` non-recursively, without opening any file.

    Roots are full paths, or relative to ``base_dir`` if given. Symlinks are followed. An entry that
    is inaccessible, or resolves to neither a file nor a folder, gets a false ``is_file`` and a null
    ``mtime``. A missing or unreadable root fails the scan, as does a storage error. Each evaluation
    rescans the folders, so materialize the result before reusing it.

    Only listing a folder's names is sequential, and they are streamed. The expensive per-entry
    ``stat`` calls run after a shuffle, so even a single huge folder is spread across all tasks.
    ``tasks`` defaults to one per core; increase it to keep tasks short on a very large share.
    """

    def list_names(batches: Batches) -> Batches:
        name_rows = (
            (root, name)
            for (root,) in _rows(batches)
            for name in _list_entry_names(base_dir, root)
        )
        return _to_record_batches(name_rows, _RAW_NAMES_SCHEMA)

    def stat_entries(batches: Batches) -> Batches:
        entries = (
            (
                root,
                name.decode(errors="backslashreplace"),
                *_stat_entry(base_dir, root, name),
            )
            for root, name in _rows(batches)
        )
        return _to_record_batches(entries, LISTING)

    names = _distinct_roots(roots, tasks).mapInArrow(list_names, _RAW_NAMES_SCHEMA)
    return _repartition_by_all_columns(names, tasks).mapInArrow(stat_entries, LISTING)


def _repartition_by_all_columns(df: DataFrame, tasks: int | None) -> DataFrame:
    # These rows are small but slow to process, so Spark must not coalesce partitions by size.
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *df.columns)


def _distinct_roots(roots: DataFrame, tasks: int | None = None) -> DataFrame:
    return _repartition_by_all_columns(roots.select("root").distinct(), tasks)


def _resolve_root_path(base_dir: str | None, root: str) -> bytes:
    """Return the path of a root, which must be strictly below ``base_dir`` if one is given."""
    if base_dir is None:
        return root.encode()
    if {"", ".", ".."} & set(root.split("/")):
        raise FileNotFoundError(errno.ENOENT, f"Not a folder below {base_dir}", root)
    return os.path.join(base_dir, root).encode()


def _root_exists(base_dir: str | None, root: str) -> bool:
    try:
        os.stat(_resolve_root_path(base_dir, root))
    except OSError as error:
        if error.errno in _NOT_FOUND_ERRNOS:
            return False
        raise
    return True


def _list_entry_names(base_dir: str | None, root: str) -> Iterator[bytes]:
    with os.scandir(_resolve_root_path(base_dir, root)) as entries:
        yield from (entry.name for entry in entries)


def _stat_entry(
    base_dir: str | None, root: str, name: bytes
) -> tuple[bool, int | None]:
    """Return whether the entry resolves to a regular file, and its mtime in epoch microseconds."""
    try:
        stat_result = os.stat(os.path.join(_resolve_root_path(base_dir, root), name))
    except OSError as error:
        if error.errno not in _UNREACHABLE_ERRNOS:
            raise
        # Raise if the root itself is missing or inaccessible, so its files do not appear deleted.
        os.stat(os.path.join(_resolve_root_path(base_dir, root), b"."))
        return False, None
    if not (stat.S_ISREG(stat_result.st_mode) or stat.S_ISDIR(stat_result.st_mode)):
        return False, None
    return stat.S_ISREG(stat_result.st_mode), stat_result.st_mtime_ns // 1000


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(rows: Iterator[tuple], row_schema: StructType) -> Batches:
    arrow_schema = to_arrow_schema(row_schema)
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=arrow_schema
        )
