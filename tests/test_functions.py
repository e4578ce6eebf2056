"""Tests for vertex coloring, hashing and line parsing."""

import pytest

from tests import brute
from tests.compare import to_sorted_rows
from tests.tables import BAD_LINES, HIGHEST, LOWEST, frame, make_edges_df
from wedgework.functions.coloring import (
    MAX_PRIME,
    Draw,
    check_colors,
    color,
    seeded_draws,
)
from wedgework.functions.hashing import edge_bucket
from wedgework.functions.parsing import (
    LineFormat,
    base_name,
    parse_edge_endpoints,
    line_error_reason,
)

IDS = [LOWEST, -8191, -7, 0, 1, 2, 3, 8192, 2**53 + 1, HIGHEST]
GOOD_LINES = {
    "1,2": (1, 2),
    " 3 ,\t4\t": (3, 4),
    "+2,007": (2, 7),
    "-0,-5": (0, -5),
    f"{LOWEST},{HIGHEST}": (LOWEST, HIGHEST),
    f"{'0' * 5000}9,{' ' * 5000}1": (9, 1),
}


def test_default_seed_gives_documented_coefficients():
    coefficients = [(4280, 5144), (962, 232), (2872, 7796), (5861, 7170), (5293, 1964)]
    assert seeded_draws(5) == [
        Draw(trial, *pair) for trial, pair in enumerate(coefficients)
    ]
    assert seeded_draws(5, seed=1) != seeded_draws(5)
    assert all(
        1 <= d.hash_a <= 4 and 0 <= d.hash_b <= 4 for d in seeded_draws(200, prime=5)
    )


@pytest.mark.parametrize("prime", [8191, MAX_PRIME])
def test_colors_match_arbitrary_precision_reference(spark, prime):
    draw = Draw(0, prime - 1, prime - 2)
    colored_df = frame(spark, "x bigint", [(x,) for x in IDS]).withColumn(
        "c", color("x", 7, draw, prime)
    )
    assert to_sorted_rows(colored_df) == [
        (x, brute.color(x, 7, draw, prime)) for x in IDS
    ]


@pytest.mark.parametrize(
    "n_colors, prime",
    [(0, 8191), (-1, 8191), (8192, 8191), (2, 8190), (1, 1), (2, 2**61 - 1)],
)
def test_rejects_invalid_coloring_parameters(n_colors, prime):
    with pytest.raises(ValueError):
        check_colors(n_colors, prime)


def test_buckets_can_be_reproduced_outside_spark(spark):
    edges = list(zip(IDS, IDS[1:]))
    bucketed_df = make_edges_df(spark, edges).withColumn(
        "bucket", edge_bucket(1000, seed=5, trial=3)
    )
    assert to_sorted_rows(bucketed_df) == [
        (*edge, brute.bucket(edge, 1000, 5, 3)) for edge in edges
    ]


def parse_lines(spark, lines, line_format):
    parsed_df = frame(spark, "line string", [(line,) for line in lines]).select(
        "line", *parse_edge_endpoints("line", line_format)
    )
    return {
        line: None if None in endpoints else tuple(endpoints)
        for line, *endpoints in to_sorted_rows(parsed_df)
    }


def test_parses_strict_and_reversed_formats(spark):
    lines = [*GOOD_LINES, *BAD_LINES]
    rejected = dict.fromkeys(BAD_LINES)
    assert parse_lines(spark, lines, LineFormat.STRICT) == GOOD_LINES | rejected
    assert (
        parse_lines(spark, lines, LineFormat.REVERSED)
        == {line: edge[::-1] for line, edge in GOOD_LINES.items()} | rejected
    )


def test_wide_format_ignores_only_extra_fields(spark):
    wide_lines = {
        "5,6,7": (5, 6),
        "1,2,": (1, 2),
        '3,4 ,"x, y"\N{LINE SEPARATOR}z': (3, 4),
    }
    expected = GOOD_LINES | dict.fromkeys([*BAD_LINES, "1,2x,3"]) | wide_lines
    assert parse_lines(spark, expected, LineFormat.WIDE) == expected


def test_malformed_lines_report_first_error_reason(spark):
    expected = BAD_LINES | dict.fromkeys(GOOD_LINES)
    lines_df = frame(spark, "line string", [(line,) for line in expected])
    assert (
        dict(
            to_sorted_rows(
                lines_df.select("line", line_error_reason("line").alias("reason"))
            )
        )
        == expected
    )


def test_base_name_handles_posix_and_windows_separators(spark):
    expected = {
        "a/b.txt": "b.txt",
        "D:\\x y\\c.txt": "c.txt",
        "a\\b/c\\d": "d",
        "plain": "plain",
        "dir/": "",
    }
    paths_df = frame(spark, "path string", [(path,) for path in expected])
    assert (
        dict(to_sorted_rows(paths_df.select("path", base_name("path").alias("name"))))
        == expected
    )
