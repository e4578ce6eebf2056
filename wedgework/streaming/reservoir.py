"""Triangle count estimation over an unbounded stream using a fixed-size reservoir sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.hashing import DEFAULT_SEED, random_key
from wedgework.operators.graph import Graph, undirected
from wedgework.plans.groups import aggregate
from wedgework.sources.keyed_table import KeyedTable
from wedgework.streaming.base import StreamJob


class ReservoirEstimate(StreamJob):
    """Samples the ``size`` added edges with the lowest hashes and writes an estimate after every batch.

    Duplicate edges have the same hash, so the sample is uniform over distinct edges. The largest hash in the
    sample also gives an estimate of the number of distinct edges seen (Bar-Yossef et al. 2002).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int = 20_000,
        seed: int = DEFAULT_SEED,
    ):
        if size < 3:
            raise ValueError(f"a sample of {size} edges cannot hold a triangle")
        super().__init__(spark, folder)
        self._size, self._seed = size, seed
        self._cutoff = 2**63 - 1
        self.sample = KeyedTable(
            spark, f"{folder}/sample", "u bigint, v bigint, priority bigint", ["u", "v"]
        )
        schema = "batch_id bigint, n_sample bigint, n_edges bigint, sampled bigint, estimate double"
        self.estimates = KeyedTable(spark, f"{folder}/estimates", schema, ["batch_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        additions_df = undirected(stream_df.where("kind = 'add'").select("src", "dst"))
        return additions_df.withColumn("priority", random_key(self._seed, "u", "v"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.sample.read().unionByName(
            batch_df.where(f"priority <= {self._cutoff}L")
        )
        self.sample.replace(
            candidates_df.distinct().orderBy("priority", "u", "v").limit(self._size),
            batch_id,
        )
        self.sample.drop_history()
        if not self.estimates.has(batch_id):
            self.estimates.upsert(
                self._estimate().selectExpr("*", f"{batch_id} AS batch_id"), batch_id
            )

    def _estimate(self) -> DataFrame:
        sample_df = self.sample.read()
        n_edges, max_priority = aggregate(
            sample_df, [], n="count(1)", highest="max(priority)"
        ).first()
        n_sample = n_edges
        if n_sample == self._size:
            self._cutoff = max_priority
            n_edges = max(
                n_sample, round((n_sample - 1) * 2**64 / (max_priority + 2**63 + 1))
            )
        scale = (n_edges / n_sample) ** 3 if n_sample else 0.0
        estimate_df = (
            Graph(sample_df)
            .totals()
            .selectExpr("triangles AS sampled", f"triangles * {scale}D AS estimate")
        )
        return estimate_df.selectExpr(
            f"{n_sample}L AS n_sample", f"{n_edges}L AS n_edges", "*"
        )

    def result(self) -> DataFrame:
        last_version = self.estimates.last_version()
        return (
            self._estimate()
            if last_version is None
            else self.estimates.upserted(last_version).drop("batch_id")
        )
