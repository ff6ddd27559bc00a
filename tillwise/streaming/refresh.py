"""Run a streaming aggregation and upsert its results into a merge-on-read table."""

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import exists
from tillwise.streaming.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# State retains every ID ever seen, so use RocksDB with changelog checkpointing to keep it on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def refresh_table(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Process new data since the last run for this `folder` and return the updated table.

    Data is stored in the `table` subfolder and the streaming checkpoint in `progress`. If a run is interrupted
    at any point, the next call replays the unfinished batch, so every row is counted exactly once.
    """
    spark = aggregate_df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", aggregate_df.schema, keys)
    checkpoint_path = f"{folder}/progress"
    if exists(spark, table.folder) and not exists(spark, checkpoint_path):
        raise ValueError(
            f"{table.folder} cannot be updated without {checkpoint_path}; start again in a new folder"
        )
    with _start_lock, _use_state_store_defaults(spark):
        query = (
            aggregate_df.writeStream.outputMode("update")
            .foreachBatch(table.upsert)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if superseded := table.superseded_folders():
        log.info(
            "the %d folders through %s are superseded and may be deleted",
            len(superseded),
            superseded[-1],
        )
    return table.read()
