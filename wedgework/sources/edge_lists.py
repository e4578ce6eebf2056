"""Read and write edge-list text files: one ``u,v`` per line, one graph per file."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework.functions.parsing import (
    LineFormat,
    parse_edge_endpoints,
    line_error_reason,
)
from wedgework.plans.checkpoints import Sized, store
from wedgework.plans.groups import aggregate, empty_frame
from wedgework.plans.joins import HotKeys, skew_join
from wedgework.plans.ordering import add_row_numbers_by_chunk
from wedgework.sources.folders import as_pattern, count_files

BAD_LINE = "src IS NULL OR dst IS NULL"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark formats a URI that has no host with one slash in some places and three in others.
NO_HOST = ":///"


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read ``line_text`` from a text file, folder or glob. ``numbered`` adds a 1-based ``line_no``."""
    return _finalize_lines(_scan(spark, [path]), numbered, [])


def read_each_file(
    spark: SparkSession, path: str, numbered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the text files at ``path`` into ``file_id, [line_no,] line_text`` rows and a ``file_id, file_path`` catalog.

    Each file is a separate graph. Its id is a hash of its path, so it is stable across runs.
    """
    lines = _scan(spark, [path])
    paths = spark.createDataFrame(
        pa.table({"part": _input_files(lines)}), "part string"
    )
    catalog = paths.selectExpr(
        "xxhash64(part) AS file_id",
        "url_decode(replace(part, '+', '%2B')) AS file_path",
    )
    return (
        _finalize_lines(
            lines.selectExpr("*", "xxhash64(part) AS file_id"), numbered, ["file_id"]
        ),
        catalog,
    )


def _scan(
    spark: SparkSession, paths: Sequence[str], schema: str = "value string"
) -> DataFrame:
    """Read all ``paths`` in one scan, adding each line's file URI as ``part`` and its split offset as ``split``."""
    if missing := [path for path in paths if not count_files(spark, path)]:
        raise FileNotFoundError(f"no such edge list: {missing[0]}")
    lines = spark.read.schema(schema).text(list(paths))
    metadata = (
        f"regexp_replace(_metadata.file_path, '{NO_HOST}', ':/') AS part",
        "_metadata.file_block_start AS split",
    )
    return lines.selectExpr(
        "value AS line_text", *metadata, *StructType.fromDDL(schema).names[1:]
    )


def _input_files(df: DataFrame) -> pa.Array:
    return pa.array(
        [re.sub(NO_HOST, ":/", uri) for uri in df.inputFiles()], pa.string()
    )


def _finalize_lines(lines: DataFrame, numbered: bool, by: Sequence[str]) -> DataFrame:
    if not numbered:
        return lines.select(*by, "line_text")
    return add_row_numbers_by_chunk(lines, ["part", "split"], "place", by).selectExpr(
        *by, "place + 1 AS line_no", "line_text"
    )


def parse_lines(
    lines: DataFrame, line_format: LineFormat = LineFormat.STRICT
) -> DataFrame:
    """Replace ``line_text`` with the parsed ``src, dst``. Malformed lines are kept as rows that match ``BAD_LINE``."""
    return lines.select("*", *parse_edge_endpoints("line_text", line_format)).drop(
        "line_text"
    )


def read_edge_list(
    spark: SparkSession, path: str, line_format: LineFormat = LineFormat.STRICT
) -> DataFrame:
    """Read an edge list as ``src, dst`` rows. A malformed line fails any action that reads it.

    The assertion runs in a filter because the optimizer would prune it if it were in an unused column.
    """
    parsed_df = read_lines(spark, path).select(
        "line_text", *parse_edge_endpoints("line_text", line_format)
    )
    assertion = (
        f"assert_true(NOT ({BAD_LINE}), concat('not an edge: ', line_text)) IS NULL"
    )
    return parsed_df.where(assertion).drop("line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and an error ``reason``, which is null for valid lines."""
    return lines.select(
        "*",
        *parse_edge_endpoints("line_text"),
        line_error_reason("line_text").alias("reason"),
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``file_id, line_text`` rows as text, partitioned by ``file_id``.

    Text readers strip a byte-order mark (BOM) at the start of a file, which could make a malformed line valid.
    Lines that start with a BOM are therefore prefixed with a space, which every format ignores.
    """
    text = F.col("line_text")
    escaped = F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), text)
    ).otherwise(text)
    lines.select("file_id", escaped.alias("value")).write.partitionBy("file_id").text(
        folder
    )


def write_whole_files(lines: DataFrame, folder: str) -> None:
    """Like ``write_line_files``, but write one file per ``file_id``, with lines unchanged and in ``line_no`` order.

    Each file is written by a single task, so prefer ``write_line_files`` for very large edge lists. A byte-order mark
    at the start of the first line is doubled, because readers strip one.
    """
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    text = F.col("line_text")
    escaped = F.when(
        (row_number == 1) & text.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), text),
    )
    sorted_df = lines.withColumn("value", escaped.otherwise(text)).sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_df.select("file_id", "value").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("file_id").text(folder)


def read_line_files(
    spark: SparkSession, folder: str, numbered: bool = False
) -> DataFrame:
    """Read ``file_id, [line_no,] line_text`` from a folder written by ``write_line_files`` or ``write_whole_files``."""
    folder = as_pattern(folder)
    if not count_files(spark, f"{folder}/file_id=*"):
        return empty_frame(
            spark,
            f"file_id bigint, {'line_no bigint, ' if numbered else ''}line_text string",
        )
    return _finalize_lines(
        _scan(spark, [folder], "value string, file_id bigint"), numbered, ["file_id"]
    )


class EdgeFiles:
    """Multiple edge lists, parsed in one pass and validated per file: a malformed line rejects only its own file.

    ``lines`` has ``file_id, line_text`` and optionally ``line_no``. A ``catalog`` of ``file_id, file_path``
    lists all files, including empty ones. ``lines`` is read once, on construction.
    """

    def __init__(
        self,
        lines: DataFrame,
        line_format: LineFormat = LineFormat.STRICT,
        catalog: DataFrame | None = None,
    ):
        parsed_df = lines.select("*", *parse_edge_endpoints("line_text", line_format))
        is_wide = (
            "substring_index(line_text, ',', 2) != line_text"
            if line_format is LineFormat.WIDE
            else "false"
        )
        validation_exprs = (
            f"if({BAD_LINE}, line_text, NULL) AS bad_text",
            f"NOT ({BAD_LINE}) AND {is_wide} AS wide",
        )
        self._records = store(
            parsed_df.selectExpr("* EXCEPT (line_text)", *validation_exprs)
        ).frame
        counts = {
            "n_lines": "count(1)",
            "n_bad": f"count_if({BAD_LINE})",
            "n_wide": "count_if(wide)",
        }
        row_hash = f"xxhash64({', '.join(self._records.columns)})"
        digest = (
            f"concat_ws(':', bit_xor({row_hash}), try_sum(shiftright({row_hash}, 32)))"
        )
        file_stats = aggregate(self._records, ["file_id"], **counts, digest=digest)
        if catalog is not None:
            file_stats = catalog.join(file_stats, "file_id", "left").fillna(
                0, list(counts)
            )
        self._verdicts = store(
            file_stats.selectExpr("*", "if(n_bad = 0, 'ok', 'failed') AS status")
        )

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        line_format: LineFormat = LineFormat.STRICT,
        numbered: bool = False,
    ) -> EdgeFiles:
        """Read one graph per path in a single scan, numbering ``file_id`` from 0. A missing path raises an error."""
        if not paths:
            raise ValueError("at least one edge list is needed")
        if len(paths) == 1:
            lines = _scan(spark, paths).selectExpr("*", "0L AS file_id")
        else:
            files_by_path = pa.array(
                [_input_files(_scan(spark, [path])) for path in paths],
                pa.list_(pa.string()),
            )
            id_lookup = pa.table(
                {
                    "part": files_by_path.flatten(),
                    "file_id": files_by_path.value_parent_indices(),
                }
            )
            files = [
                as_pattern(unquote(part))
                for part in id_lookup["part"].unique().to_pylist()
            ]
            lines = skew_join(
                _scan(spark, files or paths),
                store(spark.createDataFrame(id_lookup)),
                ["part"],
            )
        catalog = spark.range(len(paths), numPartitions=1).select(
            F.col("id").alias("file_id"),
            F.lit(list(paths))[F.col("id").cast("int")].alias("file_path"),
        )
        return cls(_finalize_lines(lines, numbered, ["file_id"]), line_format, catalog)

    def verdicts(self) -> DataFrame:
        """Return validation results as ``file_id, [file_path,] n_lines, n_bad, status`` (``ok`` or ``failed``)."""
        return self._verdicts.frame.drop("n_wide", "digest")

    def formats(self) -> DataFrame:
        """Return ``file_id, [file_path,] status, n_lines, n_wide, n_bad, first_bad_line, first_bad_text`` per file.

        Requires numbered lines. The status is the first match among ``empty``, ``refused``, ``wide`` (a valid line has
        extra fields) and ``strict``.
        """
        first_error = {
            "first_bad_line": "min(line_no)",
            "first_bad_text": "min_by(line_text, line_no)",
        }
        status = "CASE WHEN n_lines = 0 THEN 'empty' WHEN n_bad > 0 THEN 'refused' WHEN n_wide > 0 THEN 'wide'"
        file_cols = [
            name for name in self._verdicts.frame.columns if name.startswith("file_")
        ]
        joined = self._verdicts.frame.join(
            aggregate(self.bad_lines(), ["file_id"], **first_error), "file_id", "left"
        )
        return joined.selectExpr(
            *file_cols,
            f"{status} ELSE 'strict' END AS status",
            "n_lines",
            "n_wide",
            "n_bad",
            *first_error,
        )

    def digests(self) -> DataFrame:
        """Return ``verdicts`` with a ``digest`` of each file's parsed lines, for change detection."""
        return self._verdicts.frame.drop("n_wide").fillna("", "digest")

    def bad_lines(self) -> DataFrame:
        """Return ``file_id, [line_no,] line_text`` for every malformed line."""
        malformed_df = self._records.where(BAD_LINE).drop("src", "dst", "wide")
        return malformed_df.withColumnRenamed("bad_text", "line_text")

    def accepted(self) -> DataFrame:
        """Return the ``file_id`` of each file with no malformed lines."""
        return self.verdicts().where("n_bad = 0").select("file_id")

    def refused(self) -> DataFrame:
        """Return ``file_id, [file_path,] n_lines, n_bad`` for each file rejected because of malformed lines."""
        return self.verdicts().where("n_bad > 0").drop("status")

    def records(self, among: Sized | None = None) -> DataFrame:
        """Return ``file_id, [line_no,] src, dst`` for each line of the accepted files.

        Pass a subset of the validation results as ``among`` to restrict the output to those files.
        """
        accepted = (among or self._verdicts).where("n_bad = 0")
        hot_keys = HotKeys(accepted.frame, ["file_id"], "n_lines")
        return skew_join(
            self._records.drop("bad_text", "wide"),
            accepted.select("file_id"),
            ["file_id"],
            "left_semi",
            hot_keys,
        )
