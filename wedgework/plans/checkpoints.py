"""Checkpoint intermediate results to shared storage, collecting size statistics during the write.

Checkpointing truncates the lineage in a way that survives executor loss. Later joins use the measured size to
decide whether to broadcast, because Spark's own estimate is unreliable after an ``explode`` or a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wedgework.sources.folders import OwnFolder, read_parquet, shared_folder

WORD_BYTES = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and byte size, and any metrics observed when it was stored.

    If ``bounded`` is set, its size has a fixed limit and it is broadcast regardless of the session's threshold.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]
    folder: OwnFolder | None = None
    bounded: bool = False

    def with_frame(self, frame: DataFrame) -> Sized:
        """Apply the same size bounds to a DataFrame that is known to be no larger."""
        return replace(self, frame=frame)

    def select(self, *expressions: str) -> Sized:
        """Select and rename columns, keeping the size bounds."""
        return self.with_frame(self.frame.selectExpr(*expressions))

    def where(self, condition: str) -> Sized:
        """Filter rows, keeping the size bounds."""
        return self.with_frame(self.frame.where(condition))

    def release(self) -> None:
        """Delete the files backing a ``store_table`` result. It must not be read afterwards."""
        if self.folder:
            self.folder.discard()


def store(frame: DataFrame, **metrics: str) -> Sized:
    """Checkpoint ``frame`` reliably. ``metrics`` are SQL aggregates to compute in the same pass."""
    shared_folder(frame.sparkSession)
    with _shuffle_cleanup(frame.sparkSession):
        observed_df, observation = _observe(frame, metrics)
        return _build_sized_frame(observed_df.checkpoint(), observation)


def store_with_partitioning(frame: DataFrame, **metrics: str) -> Sized:
    """Like ``store``, but preserve partitioning so later joins and aggregations on the same keys avoid a shuffle."""
    # Checkpointing an adaptive plan loses its output partitioning.
    with _temporary_conf(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return store(frame, **metrics)


def store_table(frame: DataFrame, **metrics: str) -> Sized:
    """Like ``store``, but write a Parquet table that can be released. Use it for the state of iterative algorithms.

    A checkpoint inherits the size estimate of its plan. Self-joins square that estimate on every iteration, until
    planning alone takes minutes. A table gets a new estimate from its file sizes.
    """
    spark = frame.sparkSession
    folder = OwnFolder(spark, shared_folder(spark), "state")
    with _shuffle_cleanup(spark):
        observed_df, observation = _observe(frame, metrics)
        observed_df.write.option("parquet.enable.dictionary", "false").parquet(
            folder.path
        )
    return _build_sized_frame(
        read_parquet(spark, frame.schema, folder.path), observation, folder
    )


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when a query ends. Otherwise they accumulate until JVM garbage collection."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP, "true")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _observe(
    frame: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    field_sizes = (
        _value_bytes(f"`{field.name.replace('`', '``')}`", field.dataType)
        for field in frame.schema
    )
    row_bytes = _sum_sizes([WORD_BYTES, *field_sizes])
    all_metrics = {
        "n_rows": "count(1)",
        "n_bytes": f"nvl(sum(bigint({row_bytes})), 0)",
        **metrics,
    }
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in all_metrics.items()]
    return frame.observe(observation, *aggregates), observation


def _build_sized_frame(
    frame: DataFrame, observation: Observation, folder: OwnFolder | None = None
) -> Sized:
    metrics = dict(observation.get)
    return Sized(frame, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics, folder)


def _value_bytes(value: str, data_type: DataType) -> int | str:
    """Estimate a value's in-memory size in bytes: an integer for fixed-width types, otherwise a SQL expression."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{WORD_BYTES} + nvl(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _sum_sizes(
            [
                2 * WORD_BYTES,
                *(_value_bytes(f"{value}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("item", data_type.elementType)
        if isinstance(element_bytes, int):
            payload_bytes = f"{element_bytes}L * array_size({value})"
        else:
            payload_bytes = (
                f"aggregate({value}, 0L, (total, item) -> total + {element_bytes})"
            )
        return f"{3 * WORD_BYTES} + nvl({payload_bytes}, 0)"
    return WORD_BYTES


def _sum_sizes(sizes: list[int | str]) -> int | str:
    return (
        sum(sizes)
        if all(isinstance(size, int) for size in sizes)
        else " + ".join(map(str, sizes))
    )
