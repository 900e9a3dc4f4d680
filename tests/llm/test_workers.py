"""Tests for the size limits on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from shelfmark.llm.workers import (
    BATCH_BYTES_SETTING,
    MAX_SLICE_BYTES,
    prepare_workers,
    slice_by_bytes,
)

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 3 * MAX_SLICE_BYTES])
def test_batch_size_defaults_to_slice_size_unless_configured(spark, own_limit):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [len(batch) * TEXT_BYTES]})

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    prepare_workers(session)

    texts_df = session.range(100, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}) text"
    )
    sizes = [
        row.bytes
        for row in texts_df.mapInArrow(measure_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(sizes) == 100 * TEXT_BYTES
    assert max(sizes) == pytest.approx(own_limit or MAX_SLICE_BYTES, abs=TEXT_BYTES)


def test_slicing_preserves_row_boundaries_and_order():
    sizes = pa.array([0, MAX_SLICE_BYTES - 1, 5, 3 * MAX_SLICE_BYTES, 1, 0])
    slices = [chunk.to_pylist() for chunk in slice_by_bytes(pa.array(range(6)), sizes)]
    assert slices == [[0, 1, 2], [3], [4, 5]]
    assert list(slice_by_bytes(sizes[:0], sizes[:0])) == []
