"""Hourly activity metrics for the edge change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.times import HOUR_MICROS, period_number, period_start
from wedgework.operators.changes import valid_changes
from wedgework.plans.groups import aggregate
from wedgework.sources.keyed_table import KeyedTable
from wedgework.streaming.base import StreamJob


class HourlyActivity(StreamJob):
    """Counts additions, removals, distinct vertices and late arrivals per UTC hour.

    Late rows update the counts for their event-time hour.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp, n_adds bigint, n_removes bigint, n_vertices bigint, n_late bigint"
        self.hours = KeyedTable(spark, f"{folder}/hours", schema, ["hour_start"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate changes and vertices within each hour, then aggregate by hour.

        Each change expands to three rows: one for the change and one per endpoint. This lets a single stateful
        operator drop both duplicate deliveries and duplicate vertices, and its keys distribute a high-volume hour
        across all tasks.
        """
        stacked_df = valid_changes(stream_df).selectExpr(
            f"{period_start(period_number('changed_at', HOUR_MICROS), HOUR_MICROS)} AS hour_start",
            "present",
            f"unix_micros(received_at) - unix_micros(changed_at) > {HOUR_MICROS} AS late",
            "stack(3, true, change_id, false, u, false, v) AS (is_change, id)",
        )
        return aggregate(
            stacked_df.dropDuplicates(["hour_start", "is_change", "id"]),
            ["hour_start"],
            n_adds="count_if(is_change AND present)",
            n_removes="count_if(is_change AND NOT present)",
            n_vertices="count_if(NOT is_change)",
            n_late="count_if(is_change AND late)",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new batch is evaluated only once, by the upsert, so it does not need staging.
        if self.hours.has(batch_id):
            super()._on_batch(batch_df, batch_id)
        else:
            self.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
