"""A Spark session with settings tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete a checkpoint's files once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression can take longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only if not already set in the cluster configuration.
SQL_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wedgework").config(
        map={**START_UP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
