"""The command line: reports on an edge-list file, and any ready-made job on a folder of tables."""

from __future__ import annotations

import argparse
import ast
import inspect
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from wedgework.jobs import (
    estimates,
    feeds,
    files,
    measures,
    models,
    preparation,
    structure,
)
from wedgework.session import build_session
from wedgework.sources.ingest import IngestTable
from wedgework.sources.tables import write_table

Job = Callable[..., DataFrame]

MAX_DISPLAY_ROWS = 40


def available_jobs() -> dict[str, Job]:
    """The ready-made jobs by name."""
    return {
        name: job
        for module in (
            files,
            preparation,
            estimates,
            measures,
            feeds,
            structure,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result. Exits with an error for bad arguments or a refused file."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    save_to = arguments.pop("save", None)
    if command == "jobs":
        print(
            "\n".join(
                f"{name}: {_get_job_summary(job)}"
                for name, job in available_jobs().items()
            )
        )
        return

    job = available_jobs()[arguments.pop("job")]
    was_refused = arguments.pop("was_refused", _has_no_good_file)
    arguments.update(arguments.pop("set", []))
    if unknown := arguments.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{job.__name__} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session()
    started = time.perf_counter()
    try:
        result = job(spark, **arguments)
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))
    if save_to:
        result = write_table(result, save_to)
    result.orderBy(result.columns[:2]).show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"Finished in {time.perf_counter() - started:.1f} s")
    if command != "run" and was_refused(result, arguments):
        parser.exit(
            1,
            f"{arguments['path']} has lines that are not edges; the command quarantine lists them\n",
        )


def _get_job_summary(job: Job) -> str:
    return job.__doc__.splitlines()[0]


def _has_no_good_file(report: DataFrame, arguments: dict[str, Any]) -> bool:
    return (
        report.where("status = 'ok'") if "status" in report.columns else report
    ).isEmpty()


def _has_bad_lines(report: DataFrame, arguments: dict[str, Any]) -> bool:
    return not (
        report.where("n_bad > 0") if "n_bad" in report.columns else report
    ).isEmpty()


def _has_refused_files(edges: DataFrame, arguments: dict[str, Any]) -> bool:
    return (
        not IngestTable(edges.sparkSession, arguments["output_dir"]).refused().isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wedgework", description="Count and estimate triangles with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def file_command(name: str, job: Job, *numbers: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=_get_job_summary(job), argument_default=argparse.SUPPRESS
        )
        command.set_defaults(job=job.__name__)
        for number in numbers:
            command.add_argument(number, type=int)
        command.add_argument(
            "path", help="an edge-list text file, a folder of them, or a glob"
        )
        command.add_argument(
            "--output-dir",
            required=name == "ingest",
            help="the folder for the tables written",
        )
        return command

    file_command("count", files.exact_count_per_file)
    file_command("check", files.check_and_load_files).set_defaults(
        was_refused=_has_bad_lines
    )
    file_command("quarantine", files.quarantine_bad_lines).set_defaults(
        was_refused=_has_bad_lines
    )
    ingest = file_command("ingest", files.ingest_edges_strict)
    ingest.set_defaults(was_refused=_has_refused_files)
    for flag, job in (
        ("--reversed", files.ingest_edges_reversed),
        ("--wide", files.ingest_edges_wide),
    ):
        ingest.add_argument(
            flag,
            dest="job",
            action="store_const",
            const=job.__name__,
            help=_get_job_summary(job),
        )
    sweep = file_command("sweep", files.sweep_comparison_table)
    sweep.add_argument("--settings", nargs="+", type=_setting, metavar="COLORS,TRIALS")
    for seeded in (
        sweep,
        file_command("report", files.triangle_run_report, "n_colors", "n_trials"),
        file_command("median-report", files.median_run_report, "n_colors", "n_trials"),
        file_command("trial-report", files.color_trial_report, "n_colors", "n_trials"),
    ):
        seeded.add_argument(
            "--seed", type=int, help="fixes the colourings and the random parts"
        )

    commands.add_parser("jobs", help="List the ready-made jobs.")
    run = commands.add_parser(
        "run", help="Run a ready-made job on a folder of Parquet tables."
    )
    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE"
    )
    run.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    return parser


def _setting(text: str) -> tuple[int, int]:
    n_colors, n_trials = text.split(",")
    return int(n_colors), int(n_trials)


def _parameter(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
