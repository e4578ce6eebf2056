"""Jobs that train, save and apply models on triangle features of ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.jobs.inputs import load_graph
from wedgework.learning.classifiers import score_accounts, score_suggestions
from wedgework.learning.outliers import flag_outliers
from wedgework.learning.roles import assign_roles
from wedgework.sources.folders import new_folder
from wedgework.sources.tables import read_table


def fake_account_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each account is fake, using a model trained on ``vertex_labels``.

    Returns ``vertex_id, held_out, score``. Saves the ``model`` and its ``quality`` metrics on the 20% holdout set.
    """
    labels = read_table(spark, data_dir, "vertex_labels")
    folder = output_dir or new_folder(spark, "fake-accounts")
    return score_accounts(load_graph(spark, data_dir), labels, folder)


def link_acceptance_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each suggested link is accepted, using a model trained on ``candidate_pairs``.

    Returns ``pair_id, held_out, score``. Saves the ``model`` and its ``quality`` metrics on the 20% holdout set.
    """
    pairs = read_table(spark, data_dir, "candidate_pairs")
    folder = output_dir or new_folder(spark, "acceptance")
    return score_suggestions(load_graph(spark, data_dir), pairs, folder)


def triangle_degree_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag vertices whose neighbourhoods are unusually star-like or clique-like.

    ``ratio`` compares a vertex's triangle count with the prediction for its degree. Saves the regression ``fit``.
    """
    return flag_outliers(
        load_graph(spark, data_dir), output_dir or new_folder(spark, "outliers")
    )


def vertex_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the vertices into at most eight structural roles with k-means.

    Returns ``vertex_id, role_no, distance``. Saves the cluster ``centres`` and the feature ``scaling`` parameters.
    """
    return assign_roles(
        load_graph(spark, data_dir), output_dir or new_folder(spark, "roles")
    )
