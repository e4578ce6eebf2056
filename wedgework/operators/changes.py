"""Edge change feeds (adds and removes) and their effect on triangle counts over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wedgework.functions.times import DAY_MICROS, period_number
from wedgework.operators.graph import Graph, undirected
from wedgework.plans.checkpoints import store
from wedgework.plans.groups import aggregate, sum_by

VALID_CHANGE = (
    "(kind IN ('add', 'remove') AND changed_at IS NOT NULL AND src != dst) IS TRUE"
)
# Sentinel day numbers below and above the range of valid timestamps.
ALWAYS, NEVER = -(2**31) + 1, 2**31 - 1


def valid_changes(feed: DataFrame) -> DataFrame:
    """Return valid feed rows with endpoints ``u < v`` and ``present`` true for adds. Supports streaming input."""
    return undirected(feed.where(VALID_CHANGE)).selectExpr(
        "* EXCEPT (kind)", "kind = 'add' AS present"
    )


def invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, with a rejection ``reason``."""
    reason_expr = """CASE
        WHEN (kind IN ('add', 'remove')) IS NOT TRUE THEN 'unknown_kind'
        WHEN changed_at IS NULL THEN 'no_time'
        WHEN src = dst THEN 'loop'
        ELSE 'missing_end'
    END AS reason"""
    return feed.where(f"NOT ({VALID_CHANGE})").selectExpr("*", reason_expr)


def latest_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each edge as ``by..., u, v, changed_at, change_id, present``."""
    latest = aggregate(
        changes, ["u", "v", *by], latest="max(struct(changed_at, change_id, present))"
    )
    return latest.selectExpr(*by, "u", "v", "latest.*")


def daily_history(initial_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return end-of-day ``utc_day, n_edges, triangles`` for each day with a valid change to ``initial_edges``.

    Each edge is labeled with its validity intervals in days. A triangle exists where the intervals of its three
    edges overlap, so a single triangle enumeration over all historical edges covers every day.
    """
    daily_changes = changes.selectExpr(
        "*", f"int({period_number('changed_at', DAY_MICROS)}) AS day"
    )
    states = store(
        latest_changes(daily_changes, ["day"]).select("u", "v", "day", "present")
    ).frame
    edges = store(
        _edge_validity_intervals(initial_edges.select("u", "v").distinct(), states)
    ).frame

    overlaps = (
        Graph(edges, label="spells")
        .triangles()
        .selectExpr("*", "explode_outer(uv) AS x")
        .selectExpr("*", "explode_outer(uw) AS y")
        .where("x.since < y.until AND y.since < x.until")
        .selectExpr("*", "explode_outer(vw) AS z")
        .selectExpr(
            "greatest(x.since, y.since, z.since) AS since",
            "least(x.until, y.until, z.until) AS until",
        )
        .where("since < until")
    )
    intervals = edges.selectExpr("inline(spells)", "false AS triangle").unionByName(
        overlaps.selectExpr("*", "true AS triangle")
    )
    deltas = intervals.selectExpr("*", "explode(array(1, -1)) AS step").selectExpr(
        "if(step = 1, since, until) AS day",
        "if(triangle, 0, step) AS n_edges",
        "if(triangle, step, 0) AS triangles",
    )
    daily_deltas = sum_by(
        deltas.unionByName(
            states.selectExpr("day", "1 AS n_changes"), allowMissingColumns=True
        ),
        ["day"],
    )
    running_totals = daily_deltas.selectExpr(
        "day",
        "n_changes",
        "sum(n_edges) OVER (ORDER BY day) AS n_edges",
        "sum(triangles) OVER (ORDER BY day) AS triangles",
    )
    return running_totals.where("n_changes > 0").selectExpr(
        "date_from_unix_date(day) AS utc_day", "n_edges", "triangles"
    )


def _edge_validity_intervals(initial_edges: DataFrame, states: DataFrame) -> DataFrame:
    """Return validity intervals as ``u, v, spells``. Expects at most one state per edge and day, bounding array size.

    Most edges have no changes; they get a single unbounded interval and need no further processing.
    """
    histories = aggregate(
        states, ["u", "v"], states="sort_array(collect_list(struct(day, present)))"
    )
    all_edges = initial_edges.selectExpr("*", "true AS at_start").join(
        histories, ["u", "v"], "full"
    )
    timeline = f"array_prepend(states, named_struct('day', {ALWAYS}, 'present', at_start IS NOT NULL))"
    transitions = "filter(timeline, (state, i) -> state.present != nvl(get(timeline, i - 1).present, false))"
    until = f"nvl(get(turns, i + 1).day, {NEVER})"
    intervals = f"transform(turns, (turn, i) -> named_struct('since', turn.day, 'until', {until}))"
    unbounded = f"array(named_struct('since', {ALWAYS}, 'until', {NEVER}))"
    return (
        all_edges.where("at_start OR array_contains(states.present, true)")
        .selectExpr("u", "v", f"{timeline} AS timeline")
        .selectExpr("u", "v", f"{transitions} AS turns")
        .selectExpr(
            "u",
            "v",
            f"nvl(filter({intervals}, (span, i) -> i % 2 = 0), {unbounded}) AS spells",
        )
    )


def closure_times(changes: DataFrame) -> DataFrame:
    """Count ``triangles`` by whole days from first to second edge (``open_days``) and second to third (``close_days``).

    Each edge uses the timestamp of its earliest add; removals are ignored.
    """
    edges = store(
        aggregate(
            changes.where("present"), ["u", "v"], added="unix_micros(min(changed_at))"
        )
    ).frame
    timestamps = (
        Graph(edges, label="added")
        .triangles()
        .selectExpr("sort_array(array(uv, uw, vw)) AS t")
    )
    durations = timestamps.selectExpr(
        f"(t[1] - t[0]) DIV {DAY_MICROS} AS open_days",
        f"(t[2] - t[1]) DIV {DAY_MICROS} AS close_days",
    )
    return aggregate(durations, durations.columns, triangles="count(1)")
