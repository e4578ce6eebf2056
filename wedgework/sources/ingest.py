"""Incremental ingestion of edge-list files into a typed edge table, reloading files when they change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.plans.checkpoints import store
from wedgework.plans.groups import empty_frame
from wedgework.plans.joins import skew_join
from wedgework.sources.edge_lists import EdgeFiles
from wedgework.sources.folders import as_pattern, matching_paths
from wedgework.sources.keyed_table import KeyedTable

FILES_SCHEMA = "file_id bigint, file_path string, n_lines bigint, n_bad bigint"


class IngestTable:
    """Edges and malformed lines under ``<edges or bad_lines>/file_id=<id>/load_id=<id>``, and each file's active load.

    A load is committed when it is recorded in the ``files`` table. Reloading a file therefore replaces its rows
    atomically, a load that fails partway has no effect, and a file that becomes invalid loses its edges. Unchanged
    files are skipped. Readers open only the active partitions; the others are left for the table owner to expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.files = KeyedTable(
            spark,
            f"{folder}/files",
            f"{FILES_SCHEMA}, digest string, load_id string",
            ["file_id"],
        )
        self._refused = KeyedTable(
            spark, f"{folder}/refused", FILES_SCHEMA, ["file_id"]
        )

    def load(self, files: EdgeFiles) -> None:
        """Write the edges of accepted files and the malformed lines of rejected files, then refresh ``refused``."""
        load_id = F.lit(f"load-{uuid.uuid4().hex}")
        version = self.files.next_version()
        incoming_df = empty_frame(self._spark, FILES_SCHEMA).unionByName(
            files.digests(), allowMissingColumns=True
        )
        changed = store(
            incoming_df.join(self.files.read(), ["file_id", "digest"], "left_anti"),
            n_bad="sum(n_bad)",
        )
        if changed.n_rows:
            self._append(
                "edges",
                files.records(among=changed)
                .drop("line_no")
                .withColumn("load_id", load_id),
            )
            if changed.metrics["n_bad"]:
                bad_lines = skew_join(
                    files.bad_lines(),
                    changed.select("file_id"),
                    ["file_id"],
                    "left_semi",
                )
                self._append("bad_lines", bad_lines.withColumn("load_id", load_id))
            self.files.upsert(changed.frame.withColumn("load_id", load_id), version)
        if changed.n_rows or version:
            self._refused.replace(
                self.files.read().where("n_bad > 0"), self.files.last_version()
            )
            self._refused.drop_history()

    def edges(self) -> DataFrame:
        """Return ``file_id, src, dst`` from each file's latest load."""
        return self._read(
            "edges",
            "file_id bigint, src bigint, dst bigint",
            "n_bad = 0 AND n_lines > 0",
        )

    def bad_lines(self) -> DataFrame:
        """Return ``file_id, line_no, line_text`` from each file's latest load. ``line_no`` is null if unnumbered."""
        return self._read(
            "bad_lines", "file_id bigint, line_no bigint, line_text string", "n_bad > 0"
        )

    def refused(self) -> DataFrame:
        """Return ``file_id, file_path, n_lines, n_bad`` for the files whose latest load was rejected."""
        return self._refused.read()

    def replaced_folders(self) -> list[str]:
        """List the unused folders of superseded and uncommitted loads. They are safe to delete while no load runs."""
        active_partitions = set(self._live("true"))
        stored_paths = matching_paths(
            self._spark, f"{as_pattern(self._folder)}/*/file_id=*/load_id=*"
        )
        return [
            path
            for path in stored_paths
            if "/".join(path.split("/")[-2:]) not in active_partitions
        ]

    def _append(self, table_name: str, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("file_id", "load_id").parquet(
            f"{self._folder}/{table_name}"
        )

    def _live(self, condition: str) -> list[str]:
        loads = self.files.read().where(condition).select("file_id", "load_id")
        return [
            f"file_id={file_id}/load_id={load_id}"
            for file_id, load_id in loads.collect()
        ]

    def _read(self, table_name: str, schema: str, condition: str) -> DataFrame:
        path = f"{self._folder}/{table_name}"
        empty_df = empty_frame(self._spark, schema)
        if folders := [
            as_pattern(f"{path}/{partition}") for partition in self._live(condition)
        ]:
            return (
                self._spark.read.schema(schema)
                .option("basePath", path)
                .parquet(*folders)
                .select(*empty_df.columns)
            )
        return empty_df
