"""Logistic regression on graph features, for fake account detection and link acceptance prediction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from wedgework.operators.closure import score_pairs
from wedgework.operators.clustering import clustering_coefficients
from wedgework.operators.graph import Graph, single_graph
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, single_row_frame
from wedgework.plans.joins import join_by_size
from wedgework.sources.tables import write_table

HOLDOUT_MODULUS = 5
REGULARIZATION = 1e-4
SCORE_BINS = 10_000

ACCOUNT_FEATURES = {
    "log_degree": "ln(degree)",
    "log_triangles": "log1p(triangles)",
    "clustering": "clustering",
    "root_clustering": "sqrt(clustering)",
    "inverse_degree": "1 / degree",
    "neighbor_log_degree": "neighbor_log_degree",
    "neighbor_log_triangles": "neighbor_log_triangles",
    "neighbor_clustering": "neighbor_clustering",
}
PAIR_FEATURES = {
    "log_common": "log1p(n_common)",
    "any_common": "n_common > 0",
    "root_jaccard": "sqrt(jaccard)",
    "log_adamic_adar": "log1p(adamic_adar)",
    "is_edge": "is_edge",
    "log_min_degree": "log1p(min_degree)",
    "log_max_degree": "log1p(max_degree)",
}


@single_graph
def score_accounts(graph: Graph, labels: DataFrame, folder: str) -> DataFrame:
    """Predict the probability of ``is_fake`` from the features of each vertex and its neighbours.

    Returns ``vertex_id, held_out, score``.
    """
    vertex_features = store(clustering_coefficients(graph))
    neighbor_features = aggregate(
        graph.attach(graph.arcs(), vertex_features, "neighbor"),
        ["vertex_id"],
        neighbor_log_degree="avg(ln(degree))",
        neighbor_log_triangles="avg(log1p(triangles))",
        neighbor_clustering="avg(clustering)",
    )
    account_labels = labels.selectExpr("vertex_id", "is_fake AS label")
    accounts = join_by_size(neighbor_features, vertex_features, ["vertex_id"]).join(
        account_labels, "vertex_id", "left"
    )
    return train_and_score(accounts, "vertex_id", ACCOUNT_FEATURES, folder)


def score_suggestions(graph: Graph, candidates: DataFrame, folder: str) -> DataFrame:
    """Predict the probability of ``accepted`` for each candidate pair.

    Returns ``pair_id, held_out, score``. The score is symmetric in ``src`` and ``dst``.
    """
    pairs = score_pairs(graph, candidates.where("src != dst")).withColumnRenamed(
        "accepted", "label"
    )
    return train_and_score(pairs, "pair_id", PAIR_FEATURES, folder)


def train_and_score(
    df: DataFrame, key_col: str, feature_exprs: Mapping[str, str], folder: str
) -> DataFrame:
    """Train a logistic regression on the boolean ``label`` and score all rows with the saved model.

    ``feature_exprs`` maps feature names to SQL expressions. Rows whose ``key_col`` is divisible by five are held
    out. The ``model``, the ``scores`` and the holdout ``quality`` metrics are written under ``folder``. Training
    uses iteratively reweighted least squares (IRLS), which converges in a few passes.
    """
    examples = store(
        df.selectExpr(
            key_col,
            f"{key_col} % {HOLDOUT_MODULUS} = 0 AS held_out",
            "double(label) AS label",
            *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items()),
        )
    ).frame
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    # Laplace smoothing: one pseudo-example per class keeps the fit well defined with no labels or a single class.
    zero_features = (f"0D AS {name}" for name in feature_exprs)
    prior = single_row_frame(df.sparkSession).selectExpr(
        "explode(array(0D, 1D)) AS label", *zero_features
    )
    train_df = (
        examples.where("NOT held_out AND label IS NOT NULL")
        .select(*prior.columns)
        .unionByName(prior)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-2, predictionCol="score"
    )
    estimator.fit(
        store(assembler.transform(train_df).select("label", "features")).frame
    ).save(f"{folder}/model")

    model = GeneralizedLinearRegressionModel.load(f"{folder}/model")
    predictions = model.transform(assembler.transform(examples)).select(
        key_col, "held_out", "label", "score"
    )
    scores = write_table(predictions, f"{folder}/scores")
    write_table(
        evaluate_scores(scores.where("held_out AND label IS NOT NULL")),
        f"{folder}/quality",
    )
    return scores.drop("label")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute evaluation metrics for rows with a 0/1 ``label`` and a ``score``.

    Returns one row: ``n_positive, n_negative, auc, mean_squared_error``. ROC AUC is computed over a fixed number
    of score bins, with ties given half weight.
    """
    bins = aggregate(
        scores.selectExpr("*", f"floor(score * {SCORE_BINS}) AS bin"),
        ["bin"],
        positive="count_if(label = 1)",
        negative="count_if(label = 0)",
        squared_error="sum(pow(score - label, 2))",
    )
    return aggregate(
        bins.selectExpr(
            "*", "sum(negative) OVER (ORDER BY bin) - negative / 2 AS beaten"
        ),
        [],
        n_positive="nvl(sum(positive), 0)",
        n_negative="nvl(sum(negative), 0)",
        auc="try_divide(sum(positive * beaten), double(sum(positive)) * sum(negative))",
        mean_squared_error="try_divide(sum(squared_error), sum(positive + negative))",
    )
