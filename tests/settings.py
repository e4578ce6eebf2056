"""Configuration overrides that exercise large-scale code paths on small inputs."""

from contextlib import contextmanager

import pytest

from wedgework.operators import graph
from wedgework.plans import joins


@contextmanager
def spark_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def salted_joins(spark):
    """Disable automatic broadcast joins and lower the thresholds so even mildly skewed keys are salted."""
    with spark_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 40)
        patch.setattr(joins, "SAMPLE_ONE_IN", 2)
        patch.setattr(graph, "MANY_COPIES", 40)
        yield
