"""Helpers for running Python on executors without preinstalling this library or tokenizer files."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.storage import StoragePath

# Text is processed in slices of about this many bytes, regardless of Spark's Arrow batch size.
MAX_SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless already configured.

    Spark's default batches hold up to 64 MB, and each task keeps several copies off-heap. The
    setting is left on the session because it is only read when a plan executes.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_SLICE_BYTES)


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Zip this library to shared scratch storage and make it importable on the executors."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_files(files("shelfmark"), "shelfmark"):
            archive.writestr(path, source)
    archive_path = new_scratch_path(spark, "library") + ".zip"
    StoragePath(spark, archive_path).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size and ship the code it depends on."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a local or remote tokenizer file. Bare file names resolve against ``TOKENIZER_DIR``."""
    if "/" not in path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"Give the full path of {path}, or set TOKENIZER_DIR")
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    file = Path(path) if os.path.isfile(path) else StoragePath(spark, path)
    return file.read_bytes()


def slice_by_bytes(batch: pa.Array | pa.RecordBatch, row_sizes: pa.Array) -> Iterator:
    """Split a batch into slices of about ``MAX_SLICE_BYTES``.

    As with Spark's Arrow batches, the row that reaches the limit is the last in its slice.
    """
    lengths = row_sizes.to_numpy(zero_copy_only=False)
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // MAX_SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def map_text_batches(
    func: Callable[[list[str]], Any], return_type: DataType, text: Column
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF.

    ``func`` receives a size-bounded list of texts and must return one result per text.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(batch, pc.binary_length(batch)):
                yield pa.array(func(texts.to_pylist()), arrow_type)

    return arrow_udf(apply, return_type)(text)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each batch by the byte size of its ``text`` column, which must be non-null."""
    for batch in batches:
        yield from slice_by_bytes(batch, pc.binary_length(batch["text"]))
