"""Folder utilities for any Hadoop-compatible file system (HDFS, an object store, or local disk in local mode)."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``; also enables checkpoints.

    Only a local session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wedgework-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def as_pattern(path: str) -> str:
    """Escape glob characters in ``path``. Spark treats paths as globs when reading, but as literals when writing."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """List the folders directly under ``parent`` that contain a file named ``marker``."""
    return [
        path.rpartition("/")[0]
        for path in matching_paths(spark, f"{as_pattern(parent)}/*/{marker}")
    ]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet from ``paths`` without glob expansion. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(*map(as_pattern, paths))


class OwnFolder:
    """A uniquely named folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def __enter__(self) -> OwnFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def mark(self, marker: str) -> None:
        """Create an empty file named ``marker`` in the folder."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{marker}"
        )
        file_system.create(hadoop_path, False).close()

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
