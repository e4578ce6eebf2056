"""Tests for edge-list ingestion, file reports and the CLI."""

import gzip
import statistics

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.settings import spark_setting
from tests.tables import EDGE_CASE_TABLES, frame, random_edges
from wedgework import EdgeFiles, LineFormat, read_edge_list, seeded_draws
from wedgework.cli import main
from wedgework.jobs import files
from wedgework.sources import edge_lists
from wedgework.sources.edge_lists import read_lines
from wedgework.sources.ingest import IngestTable

EDGES = random_edges(range(-10, 30), 0.5, seed=1)
GOOD_FILES = (1, 4, 5, 6)
REFUSED_FILES = (2, 3, 7, 8)


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "graph.txt"
    path.write_text("".join(f"{u},{v}\r\n" for u, v in EDGES))
    return str(path)


def get_file_records(file_id):
    return [
        tuple(map(int, text.split(",")))
        for line_file_id, _, text in EDGE_CASE_TABLES["edge_lines"]
        if line_file_id == file_id
    ]


def test_reads_plain_and_compressed_edge_lists(spark, edge_file, tmp_path):
    assert to_sorted_rows(read_edge_list(spark, edge_file)) == EDGES
    (tmp_path / "wide.txt.gz").write_bytes(gzip.compress(b"1,2,0.5\n3,4"))
    assert to_sorted_rows(
        read_edge_list(spark, f"{tmp_path}/*.gz", LineFormat.WIDE)
    ) == [(1, 2), (3, 4)]


def test_malformed_line_raises_even_on_count(spark, tmp_path):
    (tmp_path / "bad.txt").write_text("1,2\nsrc,dst\n")
    with pytest.raises(Exception, match="not an edge: src,dst"):
        read_edge_list(spark, f"{tmp_path}/bad.txt").count()


def test_line_numbers_are_consecutive_across_splits(spark, edge_file):
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        numbered_lines = to_sorted_rows(read_lines(spark, edge_file, numbered=True))
    assert numbered_lines == [(i + 1, f"{u},{v}") for i, (u, v) in enumerate(EDGES)]


def test_triangle_run_report(spark, odd_dir, tmp_path):
    names = [
        "friends.txt",
        "notes.csv",
        "broken.txt",
        "empty.txt",
        "friends.txt",
        "roué.txt",
        "marked.txt",
        "",
    ]
    expected = [
        (i, names[i - 1], 4, 5, "failed", None, None, None, None) for i in REFUSED_FILES
    ]
    for i in GOOD_FILES:
        edges = brute.simple(get_file_records(i))
        trials = [brute.color_estimate(edges, 4, draw) for draw in seeded_draws(5)]
        stats = (
            sum(trials) // 5,
            statistics.median(trials),
            brute.partition_estimate(edges, 4),
        )
        expected.append((i, names[i - 1], 4, 5, "ok", len(get_file_records(i)), *stats))
    assert to_sorted_rows(
        files.triangle_run_report(spark, odd_dir, output_dir=f"{tmp_path}/out")
    ) == sorted(expected)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == sorted(expected)


def test_sweep_reports_rejected_files(spark, odd_dir, tmp_path):
    expected = []
    settings = [(1, 1), (2, 5), (4, 5), (8, 5)]
    for i in GOOD_FILES:
        edges = brute.simple(get_file_records(i))
        color_means = (
            sum(brute.color_estimate(edges, c, d) for d in seeded_draws(r)) // r
            for c, r in settings
        )
        partition_means = (
            sum(brute.partition_estimate(edges, c, trial=t) for t in range(r)) // r
            for c, r in settings
        )
        expected += [
            (i, "NodeColors", *color_means),
            (i, "SparkPartitions", *partition_means),
        ]
    assert (
        to_sorted_rows(
            files.sweep_comparison_table(spark, odd_dir, output_dir=str(tmp_path))
        )
        == expected
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refused").select("file_id")
    ) == [(i,) for i in REFUSED_FILES]


def test_median_report_partitions_lines_round_robin(spark, edge_file):
    median = statistics.median(
        brute.color_estimate(EDGES, 3, draw) for draw in seeded_draws(4)
    )
    round_robin_estimate = 9 * sum(
        len(brute.triangles(EDGES[partition::3])) for partition in range(3)
    )
    report_df = files.median_run_report(spark, n_colors=3, n_trials=4, path=edge_file)
    assert to_sorted_rows(report_df) == [
        (0, edge_file, 4, "ok", median, round_robin_estimate)
    ]


@pytest.mark.parametrize(
    "report",
    [files.triangle_run_report, files.median_run_report, files.color_trial_report],
)
def test_reports_reject_invalid_arguments(spark, edge_file, report):
    for kwargs in ({"n_colors": 0}, {"n_trials": 0}, {"n_colors": 8192}):
        with pytest.raises(ValueError):
            report(spark, path=edge_file, **kwargs)
    with pytest.raises(FileNotFoundError):
        report(spark, path=f"{edge_file}.missing")


def test_reloading_file_overwrites_only_its_rows(spark, tmp_path):
    def load(*lines):
        IngestTable(spark, str(tmp_path)).load(
            EdgeFiles(frame(spark, "file_id bigint, line_text string", lines))
        )
        return to_sorted_rows(IngestTable(spark, str(tmp_path)).edges())

    assert load((1, "1,2"), (1, "1,2"), (2, "3,4"), (3, "5,6")) == [
        (1, 1, 2),
        (1, 1, 2),
        (2, 3, 4),
        (3, 5, 6),
    ]
    assert load((1, "7,8"), (3, "5,6"), (3, "x"), (3, "")) == [(1, 7, 8), (2, 3, 4)]
    assert to_sorted_rows(
        IngestTable(spark, str(tmp_path)).refused().select("file_id", "n_bad")
    ) == [(3, 2)]
    assert (tmp_path / "edges" / "file_id=2").is_dir()
    assert load((3, "5,6"), (2, "3")) == [(1, 7, 8), (3, 5, 6)]
    table = IngestTable(spark, str(tmp_path))
    assert to_sorted_rows(table.refused()) == [(2, None, 1, 1)] and to_sorted_rows(
        table.bad_lines()
    ) == [(2, None, "3")]
    assert len({path.rpartition("/")[0] for path in table.edges().inputFiles()}) == 2
    assert len(table.replaced_folders()) == 4


def test_reloading_unchanged_files_writes_nothing(spark, odd_dir, tmp_path):
    loaded_rows = to_sorted_rows(
        files.ingest_edges_strict(spark, odd_dir, str(tmp_path))
    )
    written_paths = sorted(tmp_path.rglob("*"))
    assert (
        to_sorted_rows(files.ingest_edges_strict(spark, odd_dir, str(tmp_path)))
        == loaded_rows
    )
    assert sorted(tmp_path.rglob("*")) == written_paths and spark.read.parquet(
        f"{tmp_path}/edges"
    ).count() == len(loaded_rows)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    contents = {
        "a+é 1%.txt": "1,2\n" * 300,
        "b.txt": "3,4\n5,6,\n",
        "c.txt": "7,8\n" * 200 + " x \n\n",
        "d.txt": "",
    }
    for name, text in contents.items():
        (input_dir / name).write_text(text)
    return input_dir


def test_validates_and_loads_each_file_and_reloads_corrected_file(
    spark, inbox, tmp_path
):
    def validate_and_load(path):
        with spark_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
            return to_sorted_rows(
                files.check_and_load_files(
                    spark, path=str(path), output_dir=f"{tmp_path}/out"
                ).drop("file_id")
            )

    table = IngestTable(spark, f"{tmp_path}/out")
    assert validate_and_load(inbox) == [
        (f"file:{inbox}/a+é 1%.txt", "strict", 300, 0, 0, None, None),
        (f"file:{inbox}/b.txt", "wide", 2, 1, 0, None, None),
        (f"file:{inbox}/c.txt", "refused", 202, 0, 2, 201, " x "),
        (f"file:{inbox}/d.txt", "empty", 0, 0, 0, None, None),
    ]
    assert table.edges().count() == 302 and to_sorted_rows(
        table.bad_lines().drop("file_id")
    ) == [(201, " x "), (202, "")]
    (inbox / "c.txt").write_text("7,8\n")
    assert validate_and_load(inbox / "c.txt")[0][1] == "strict"
    assert (
        table.edges().count(),
        table.bad_lines().count(),
        table.refused().count(),
    ) == (303, 0, 0)
    with pytest.raises(FileNotFoundError):
        validate_and_load(inbox / "missing.txt")


def test_multiple_paths_are_read_in_single_scan(spark, inbox, monkeypatch):
    plans, original_store = [], edge_lists.store
    monkeypatch.setattr(
        edge_lists,
        "store",
        lambda df: plans.append(df._jdf.queryExecution()) or original_store(df),
    )
    paths = [str(inbox / name) for name in ("b.txt", "a*", "d.txt", "")]
    assert to_sorted_rows(
        EdgeFiles.from_paths(spark, paths).verdicts().select("file_id", "n_lines")
    ) == list(enumerate([2, 300, 0, 504]))
    assert sum(plan.simpleString().count("FileScan text") for plan in plans) == 1


def test_every_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    invalid_keys = {
        row[:2]
        for row in to_sorted_rows(
            files.quarantine_bad_lines(spark, odd_dir, str(tmp_path))
        )
    }
    valid_rows = [
        (*key, *map(int, text.split(",")))
        for *key, text in EDGE_CASE_TABLES["edge_lines"]
        if tuple(key) not in invalid_keys
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/edges")) == sorted(valid_rows)
    assert {
        row[:2] for row in to_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    } == invalid_keys


def test_cli_check_quarantine_and_ingest_commands(spark, inbox, tmp_path, capsys):
    for command in (
        ["check"],
        ["quarantine"],
        ["ingest", "--output-dir", f"{tmp_path}/all"],
    ):
        with pytest.raises(SystemExit) as exc_info:
            main([*command, str(inbox)])
        assert exc_info.value.code == 1
    assert f"|201|x|too_few_fields|file:{inbox}/c.txt|".replace(
        " ", ""
    ) in capsys.readouterr().out.replace(" ", "")
    main(["ingest", str(inbox / "b.txt"), "--wide", "--output-dir", f"{tmp_path}/wide"])
    assert to_sorted_rows(
        IngestTable(spark, f"{tmp_path}/wide").edges().drop("file_id")
    ) == [(3, 4), (5, 6)]


def test_cli_prints_file_report(spark, edge_file, capsys):
    main(["report", "1", "1", edge_file])
    exact = len(brute.triangles(EDGES))
    assert (
        f"|graph.txt|1|1|ok|{len(EDGES)}|{exact}|{exact}.0|{exact}|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_cli_runs_job_and_saves_output(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "top_triangle_vertices",
            odd_dir,
            "--set",
            "n=3",
            "--save",
            f"{tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
