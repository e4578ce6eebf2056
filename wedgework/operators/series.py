"""Table-driven coloring trials: resumable runs, early stopping and batched request processing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.functions.coloring import (
    DEFAULT_PRIME,
    Draw,
    same_color,
    same_color_in_array,
)
from wedgework.operators.estimators import color_trials, summarize_trials
from wedgework.operators.graph import Graph, undirected
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate
from wedgework.plans.joins import join_by_size, skew_join
from wedgework.sources.edge_lists import EdgeFiles
from wedgework.sources.keyed_table import KeyedTable

TRIAL_SCHEMA = "trial bigint, n_edges bigint, sampled bigint, estimate bigint"
RUN_SCHEMA = "request_id bigint, status string, n_edges bigint, color_mean bigint, color_median double"
MIN_STABLE_TRIALS = 3
MAX_TRIALS_PER_WAVE = 16


def first_draws(draws: DataFrame, n: int) -> list[Draw]:
    """Collect the ``n`` rows with the lowest trial numbers from a ``trial, hash_a, hash_b`` DataFrame."""
    return [Draw(*row) for row in draws.select(*Draw._fields).orderBy("trial").take(n)]


def resume_trials(
    edges: DataFrame,
    n_colors: int,
    draws: DataFrame,
    output_dir: str,
    batch_size: int = 8,
) -> DataFrame:
    """Run the trials in ``draws`` missing from the result table in ``output_dir`` and return the full table.

    Trials are run and committed in batches of ``batch_size``, so an interruption loses at most one batch.
    """
    results = KeyedTable(
        edges.sparkSession, f"{output_dir}/{n_colors}-colors", TRIAL_SCHEMA, ["trial"]
    )
    while batch := first_draws(
        draws.join(results.read(), "trial", "left_anti"), batch_size
    ):
        results.upsert(color_trials(edges, n_colors, batch), results.next_version())
    return results.read()


def repeat_until_stable(
    edges: DataFrame, n_colors: int, draws: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return ``trial, estimate, running_mean, std_error, stable`` up to the first trial where the mean converges.

    Convergence requires at least three trials and a relative standard error of at most ``tolerance``. Trials run in
    batches of increasing size, so high-variance graphs need few jobs and low-variance graphs waste few trials.
    """
    completed = draws.limit(0).selectExpr("trial", "0L AS estimate")
    batch_size, last_trial = MIN_STABLE_TRIALS, None
    while last_trial is None and (batch := first_draws(draws, batch_size)):
        estimates = completed.unionByName(
            color_trials(edges, n_colors, batch).select(*completed.columns)
        )
        progress = store(
            _with_running_error(estimates, tolerance),
            last_trial="min(if(stable, trial, NULL))",
        )
        completed = progress.frame.select(*completed.columns)
        last_trial = progress.metrics["last_trial"]
        draws = draws.where(f"trial > {batch[-1].trial}")
        batch_size = min(2 * batch_size, MAX_TRIALS_PER_WAVE)
    return _with_running_error(
        completed if last_trial is None else completed.where(f"trial <= {last_trial}"),
        tolerance,
    )


def _with_running_error(estimates: DataFrame, tolerance: float) -> DataFrame:
    running_window = "OVER (ORDER BY trial)"
    running_stats = estimates.selectExpr(
        "*",
        f"count(1) {running_window} AS n",
        f"avg(estimate) {running_window} AS running_mean",
        f"stddev_samp(estimate) {running_window} / sqrt(count(1) {running_window}) AS std_error",
    )
    is_stable = f"n >= {MIN_STABLE_TRIALS} AND running_mean > 0 AND std_error <= {tolerance}D * running_mean"
    return running_stats.selectExpr("*", f"{is_stable} AS stable").drop("n")


def process_requests(
    requests: DataFrame,
    catalog: DataFrame,
    lines: DataFrame,
    draws: DataFrame,
    output_dir: str,
    batch_size: int = 32,
) -> DataFrame:
    """Process the requests missing from the result table in ``output_dir`` and return the full table.

    Requests with invalid arguments get an error ``status`` and are not run. Results are committed in batches of
    ``batch_size``, and identical trials are deduplicated within each batch.
    """
    results = KeyedTable(requests.sparkSession, output_dir, RUN_SCHEMA, ["request_id"])
    indexed_draws = store(
        draws.selectExpr(
            "bigint(row_number() OVER (ORDER BY trial)) AS place", "hash_a", "hash_b"
        )
    )
    while True:
        pending = (
            requests.join(results.read(), "request_id", "left_anti")
            .orderBy("request_id")
            .limit(batch_size)
        )
        batch = store(_validate_requests(pending, catalog, indexed_draws.n_rows))
        if batch.n_rows:
            results.upsert(
                _process_request_batch(batch, lines, indexed_draws),
                results.next_version(),
            )
        if batch.n_rows < batch_size:
            return results.read()


def _validate_requests(
    requests: DataFrame, catalog: DataFrame, n_draws: int
) -> DataFrame:
    error_expr = f"""CASE
        WHEN (n_colors BETWEEN 1 AND {DEFAULT_PRIME}) IS NOT TRUE THEN 'bad_colors'
        WHEN (n_trials BETWEEN 1 AND {n_draws}) IS NOT TRUE THEN 'bad_trials'
        WHEN file_id IS NULL THEN 'no_file'
    END AS refusal"""
    with_file_ids = requests.join(catalog, "file_path", "left")
    return with_file_ids.selectExpr(
        "request_id", "file_id", "n_colors", "n_trials", error_expr
    )


def _process_request_batch(
    batch: Sized, lines: DataFrame, indexed_draws: Sized
) -> DataFrame:
    valid = batch.where("refusal IS NULL")
    files = EdgeFiles(
        skew_join(
            lines.select("file_id", "line_text"),
            valid.select("file_id"),
            ["file_id"],
            "left_semi",
        )
    )
    requested_trials = valid.frame.selectExpr(
        "*", "explode(sequence(1L, n_trials)) AS place"
    )
    trial_keys = ["file_id", "n_colors", "place"]
    trials = store(
        join_by_size(
            requested_trials.select(*trial_keys).distinct(), indexed_draws, ["place"]
        )
    )
    file_colorings = aggregate(
        trials.frame,
        ["file_id"],
        colorings="collect_list(struct(n_colors, hash_a, hash_b))",
    )

    edges = skew_join(undirected(files.records()), store(file_colorings), ["file_id"])
    subgraph = Graph(
        edges.where(same_color_in_array("u", "v", colorings="colorings")), ["file_id"]
    )
    sampled = skew_join(subgraph.triangles(), trials, ["file_id"]).where(
        same_color("u", "v", "w", n_colors="n_colors")
    )
    trial_counts = requested_trials.join(
        aggregate(sampled, trial_keys, sampled="count(1)"), trial_keys, "left"
    )
    estimates = trial_counts.selectExpr(
        "request_id", "nvl(sampled, 0) * n_colors * n_colors AS estimate"
    )
    return (
        batch.frame.join(files.verdicts().drop("status"), "file_id", "left")
        .join(summarize_trials(estimates, ["request_id"]), "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(refusal, if(n_bad > 0, 'bad_line', 'ok')) AS status",
            "if(status = 'ok', nvl(n_lines, 0), NULL) AS n_edges",
            "if(status = 'ok', mean_estimate, NULL) AS color_mean",
            "if(status = 'ok', median_estimate, NULL) AS color_median",
        )
    )
