"""Jobs that ingest edge-list files and build per-file reports.

By default, jobs process every file in the ``edge_files`` and ``edge_lines`` tables. Those with a ``path`` argument can
read a text file, directory or glob instead. Reports treat all files matched by the path as one graph; ingestion and
validation jobs process each file separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.coloring import MAX_PRIME, Draw, check_colors, seeded_draws
from wedgework.functions.hashing import DEFAULT_SEED
from wedgework.functions.parsing import LineFormat
from wedgework.operators import reports
from wedgework.operators.graph import Graph
from wedgework.operators.motifs import count_four_cycles
from wedgework.operators.series import process_requests
from wedgework.operators.sweeps import SWEEP_SETTINGS, Settings, audit_collisions
from wedgework.plans.checkpoints import store
from wedgework.plans.joins import skew_join
from wedgework.sources.edge_lists import (
    EdgeFiles,
    parse_lines,
    read_each_file,
    read_line_files,
    validate_lines,
    write_line_files,
    write_whole_files,
)
from wedgework.sources.folders import OwnFolder, new_folder, shared_folder
from wedgework.sources.ingest import IngestTable
from wedgework.sources.tables import read_table, write_table

# Hash coefficients that the collision audit uses with the largest prime modulus.
LARGE_PRIME_DRAW = Draw(0, 1_327_217_885, 604_911_733)


def scan_edge_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``edge_lines`` as text files, one directory per source file, and read the lines back.

    Returns ``file_id, line_text`` in no particular order.
    """
    output_path = output_dir or new_folder(spark, "edge-lists")
    write_line_files(read_table(spark, data_dir, "edge_lines"), output_path)
    return read_line_files(spark, output_path)


def _validate_source(data_dir: str | None, path: str | None) -> None:
    if data_dir is None and path is None:
        raise ValueError(
            "give the path of an edge list, or a folder with the tables edge_files and edge_lines"
        )


def _create_staging_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(spark, shared_folder(spark), "edge-lists")


def _load_edge_files(
    spark: SparkSession,
    data_dir: str | None,
    path: str | None,
    line_format: LineFormat,
    numbered: bool = False,
) -> EdgeFiles:
    _validate_source(data_dir, path)
    if path is not None:
        return EdgeFiles.from_paths(spark, [path], line_format, numbered)
    catalog = read_table(spark, data_dir, "edge_files")
    if numbered:
        # Read the table directly, since staging it as text files would lose the original line numbers.
        return EdgeFiles(
            read_table(spark, data_dir, "edge_lines"), line_format, catalog
        )
    with _create_staging_folder(spark) as staging_folder:
        return EdgeFiles(
            scan_edge_lines(spark, data_dir, staging_folder.path), line_format, catalog
        )


def triangle_run_report(
    spark: SparkSession,
    data_dir: str | None = None,
    n_colors: int = 4,
    n_trials: int = 5,
    path: str | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the main report with each file's line count, repeated coloring estimates and a random-partition estimate.

    Returns one row per file. ``n_edges`` counts lines, including duplicates and self-loops. ``color_mean`` (rounded
    down) and ``color_median`` summarize the trials. Any malformed line sets ``status`` to ``failed`` and the metrics
    to null.
    """
    check_colors(n_colors)
    draws = seeded_draws(n_trials, seed)
    report = reports.run_report(
        _load_edge_files(spark, data_dir, path, LineFormat.STRICT),
        n_colors,
        draws,
        seed,
    )
    return write_table(report, output_dir or new_folder(spark, "run-report"))


def median_run_report(
    spark: SparkSession,
    data_dir: str | None = None,
    n_colors: int = 2,
    n_trials: int = 5,
    path: str | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the median coloring estimate and a round-robin partition estimate for ``dst,src`` files.

    Returns one row per file. Lines are assigned to ``n_colors`` partitions by line number, so ``partition_estimate``
    does not depend on the seed, and a duplicate edge can count in several partitions.
    """
    check_colors(n_colors)
    draws = seeded_draws(n_trials, seed)
    files = _load_edge_files(spark, data_dir, path, LineFormat.REVERSED, numbered=True)
    return write_table(
        reports.median_report(files, n_colors, draws),
        output_dir or new_folder(spark, "median-report"),
    )


def color_trial_report(
    spark: SparkSession,
    data_dir: str | None = None,
    n_colors: int = 8,
    n_trials: int = 5,
    path: str | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the estimate from each coloring trial, allowing extra fields in the input lines.

    Returns one row per file and ``trial``. A failed file keeps its line count but has a null ``estimate``.
    """
    check_colors(n_colors)
    draws = seeded_draws(n_trials, seed)
    report = reports.trial_report(
        _load_edge_files(spark, data_dir, path, LineFormat.WIDE), n_colors, draws
    )
    return write_table(report, output_dir or new_folder(spark, "trial-report"))


def sweep_comparison_table(
    spark: SparkSession,
    data_dir: str | None = None,
    settings: Settings = SWEEP_SETTINGS,
    path: str | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare both estimators at each setting for every valid file.

    Writes the results to ``comparison`` and the rejected files to ``refused``. Returns one row per file and ``method``.
    For example, column ``c4r5`` is the floored mean of 5 trials with 4 colors or partitions.
    """
    output_path = output_dir or new_folder(spark, "sweep")
    files = _load_edge_files(spark, data_dir, path, LineFormat.STRICT)
    write_table(files.refused(), f"{output_path}/refused")
    return write_table(
        reports.sweep_report(files, settings, seed), f"{output_path}/comparison"
    )


def exact_count_per_file(
    spark: SparkSession,
    data_dir: str | None = None,
    path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the graph size and exact triangle count for each file.

    ``n_edges`` counts lines, and ``n_simple_edges`` counts distinct undirected edges, excluding self-loops.
    """
    report = reports.exact_report(
        _load_edge_files(spark, data_dir, path, LineFormat.STRICT)
    )
    return write_table(report, output_dir or new_folder(spark, "exact-counts"))


def requested_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process ``run_requests``, skipping requests that already have a result in ``output_dir``.

    Returns one row per request. ``status`` is the first of ``bad_colors``, ``bad_trials``, ``no_file`` and ``bad_line``
    that applies, otherwise ``ok``. Trials take their hash coefficients from the first rows of ``hash_draws``.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("run_requests", "edge_files", "edge_lines", "hash_draws")
    )
    return process_requests(*tables, output_dir or new_folder(spark, "requested-runs"))


def _ingest(
    spark: SparkSession,
    data_dir: str | None,
    line_format: LineFormat,
    output_dir: str | None,
    path: str | None,
) -> DataFrame:
    _validate_source(data_dir, path)
    if path is not None:
        lines, catalog = read_each_file(spark, path)
        files = EdgeFiles(lines, line_format, catalog)
    else:
        with _create_staging_folder(spark) as staging_folder:
            files = EdgeFiles(
                scan_edge_lines(spark, data_dir, staging_folder.path), line_format
            )
    table = IngestTable(spark, output_dir or new_folder(spark, "ingested"))
    table.load(files)
    return table.edges()


def ingest_edges_strict(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load ``src,dst`` files into a typed edge table, rejecting any file with a malformed line.

    Returns ``file_id, src, dst`` for every line, including duplicates and self-loops. Reloading a file into the same
    ``output_dir`` overwrites its rows.
    """
    return _ingest(spark, data_dir, LineFormat.STRICT, output_dir, path)


def ingest_edges_reversed(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load ``dst,src`` files into a typed edge table, rejecting any file with a malformed line."""
    return _ingest(spark, data_dir, LineFormat.REVERSED, output_dir, path)


def ingest_edges_wide(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load files that may have weights or notes after the two vertex IDs, rejecting any file with a malformed line."""
    return _ingest(spark, data_dir, LineFormat.WIDE, output_dir, path)


def check_and_load_files(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Detect each text file's format, validate its lines, and load the files with no malformed lines.

    Returns one row per file with its ``status`` (``empty``, ``refused``, ``wide`` or ``strict``) and first malformed
    line, plus ``file_path`` if ``path`` is set. Edges and malformed lines are written to an ``IngestTable`` in
    ``output_dir``. Reloading a file overwrites both for that file.
    """
    _validate_source(data_dir, path)
    if path is not None:
        lines, catalog = read_each_file(spark, path, numbered=True)
        files = EdgeFiles(lines, LineFormat.WIDE, catalog)
    else:
        with _create_staging_folder(spark) as staging_folder:
            write_whole_files(
                read_table(spark, data_dir, "edge_lines"), staging_folder.path
            )
            lines = read_line_files(spark, staging_folder.path, numbered=True)
            files = EdgeFiles(
                lines, LineFormat.WIDE, read_table(spark, data_dir, "edge_files")
            )
    IngestTable(spark, output_dir or new_folder(spark, "checked")).load(files)
    return files.formats().drop("file_path") if path is None else files.formats()


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write valid lines to a typed ``edges`` table and malformed lines to a ``quarantine`` table.

    Returns the quarantined lines with a ``reason`` of ``blank``, ``too_few_fields``, ``too_many_fields``,
    ``not_integer`` or ``out_of_range``, plus ``file_path`` if ``path`` is set.
    """
    _validate_source(data_dir, path)
    output_path = output_dir or new_folder(spark, "triage")
    if path is None:
        lines = validate_lines(read_table(spark, data_dir, "edge_lines"))
    else:
        numbered_lines, catalog = read_each_file(spark, path, numbered=True)
        lines = skew_join(validate_lines(numbered_lines), store(catalog), ["file_id"])
    write_table(
        lines.where("reason IS NULL").select("file_id", "line_no", "src", "dst"),
        f"{output_path}/edges",
    )
    return write_table(
        lines.where("reason IS NOT NULL").drop("src", "dst"),
        f"{output_path}/quarantine",
    )


def _build_graphs_from_valid_lines(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, DataFrame]:
    records = store(
        parse_lines(read_table(spark, data_dir, "edge_lines").drop("line_no"))
    ).frame
    return (
        Graph.from_records(records, ["file_id"]),
        records.select("file_id").distinct(),
    )


def color_collision_audit(
    spark: SparkSession, data_dir: str, n_colors: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Check whether vertex ID collisions modulo 8191 bias each file's estimate by comparing with a larger prime.

    ``two_alike`` and ``three_alike`` count triangles with two and three colliding IDs. Malformed lines are skipped.
    """
    graphs, file_ids = _build_graphs_from_valid_lines(spark, data_dir)
    return audit_collisions(
        graphs,
        n_colors,
        seeded_draws(1, seed)[0],
        LARGE_PRIME_DRAW,
        MAX_PRIME,
        file_ids,
    )


def four_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cycles in each file, a measure of cohesion for triangle-free graphs.

    Returns ``file_id, n_edges, four_cycles``. Cycles are counted with or without chords. Malformed lines are skipped.
    """
    return count_four_cycles(*_build_graphs_from_valid_lines(spark, data_dir))
