"""Start streaming queries that process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# State holds one row per file, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 hour"``. If unset, the stream
            processes all available input and stops.
        files_per_batch: Maximum input files per micro-batch; the rest go to later batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Stream new and updated rows to ``process_batch``. A batch is replayed after a failure."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger_options)
    )
    # A query copies the session config on start, so the caller's can be restored immediately.
    session_conf = stream_df.sparkSession.conf
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if session_conf.get(key, None) is None
    ]
    for key in unset_keys:
        session_conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            session_conf.unset(key)
