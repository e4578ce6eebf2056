"""The base class for streaming jobs and a helper for replaying a table as a stream."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wedgework.plans.groups import aggregate
from wedgework.sources.folders import (
    OwnFolder,
    as_pattern,
    count_files,
    list_folders_with_marker,
    read_parquet,
    shared_folder,
)

READY_MARKER = "_READY"
# State grows without bound when there are no watermarks, so store it on disk instead of the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that maintain tables under ``folder``. Restarting with the same folder resumes the job.

    Spark replays the last batch after a crash. Every table is a ``KeyedTable`` versioned by batch ID, so the
    replay skips committed writes. There are no watermarks, so late rows are never dropped. Streaming state is
    stored in RocksDB unless the session configures another state store provider.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of output from ``prepare``. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing any ``trigger`` options to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with _state_defaults(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream_df``, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch runs stateful operators exactly once, as Spark requires, and lets downstream
        # processing use the caller's session, where adaptive query execution is not disabled.
        with OwnFolder(
            self.spark, shared_folder(self.spark), "batch"
        ) as staging_folder:
            batch_df.write.parquet(staging_folder.path)
            self.apply(
                read_parquet(self.spark, batch_df.schema, staging_folder.path), batch_id
            )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def replay(df: DataFrame, order_by: str, folder: str, n_batches: int = 3) -> DataFrame:
    """Stream a copy of ``df`` in approximately ``n_batches`` micro-batches.

    The copy is range-partitioned by the numeric SQL expression ``order_by``. Files arrive in whatever order they
    were written, as in a real feed. The copy is written under ``folder`` only once, so a restarted job resumes
    from the same files.
    """
    spark = df.sparkSession
    if not list_folders_with_marker(spark, folder, READY_MARKER):
        low, high = aggregate(
            df, [], low=f"nvl(min({order_by}), 0)", high=f"nvl(max({order_by}), 0)"
        ).first()
        slice_expr = f"least(int((double({order_by}) - {low}D) * {n_batches / (high - low + 1)}D), {n_batches - 1})"
        replay_folder = OwnFolder(spark, folder, "replay")
        df.selectExpr("*", f"{slice_expr} AS slice").write.partitionBy("slice").parquet(
            replay_folder.path
        )
        replay_folder.mark(READY_MARKER)
    source_pattern = as_pattern(
        list_folders_with_marker(spark, folder, READY_MARKER)[0]
    )
    n_files = count_files(spark, f"{source_pattern}/*/part-*")
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max(1, math.ceil(n_files / n_batches)),
    }
    return spark.readStream.schema(df.schema).options(**options).parquet(source_pattern)
