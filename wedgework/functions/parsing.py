"""Column expressions for parsing vertex IDs from edge-list lines."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vertex ID field: ASCII digits with an optional sign, optionally padded with spaces or tabs.
_INTEGER_PATTERN = r"[ \t]*+[+-]?[0-9]++[ \t]*+"
_STRICT_LINE_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN}\z"
_WIDE_LINE_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN}(?:,|\z)"
_BLANK_LINE_PATTERN = r"\A[ \t]*+\z"


class LineFormat(Enum):
    """Field layout of an edge-list line."""

    STRICT = "strict"
    """Exactly ``src,dst``."""
    REVERSED = "reversed"
    """Exactly ``dst,src``."""
    WIDE = "wide"
    """``src,dst`` followed by any extra fields, which are ignored."""


def parse_edge_endpoints(
    line_col: str, line_format: LineFormat = LineFormat.STRICT
) -> tuple[Column, Column]:
    """Parse ``line_col`` into ``src`` and ``dst`` columns. At least one is null for a malformed line."""
    pattern = (
        _WIDE_LINE_PATTERN if line_format is LineFormat.WIDE else _STRICT_LINE_PATTERN
    )
    first, second = (
        f"if({line_col} RLIKE r'{pattern}', {expr}, NULL)"
        for expr in _parse_endpoints_sql(line_col)
    )
    if line_format is LineFormat.REVERSED:
        first, second = second, first
    return F.expr(f"{first} AS src"), F.expr(f"{second} AS dst")


def line_error_reason(line_col: str) -> Column:
    """Return the reason ``line_col`` fails strict ``src,dst`` validation, or null if it is valid."""
    first, second = _parse_endpoints_sql(line_col)
    return F.expr(f"""CASE
            WHEN {line_col} RLIKE r'{_STRICT_LINE_PATTERN}'
                THEN if({first} IS NULL OR {second} IS NULL, 'out_of_range', NULL)
            WHEN {line_col} IS NULL OR {line_col} RLIKE r'{_BLANK_LINE_PATTERN}' THEN 'blank'
            WHEN NOT contains({line_col}, ',') THEN 'too_few_fields'
            WHEN substring_index({line_col}, ',', 2) != {line_col} THEN 'too_many_fields'
            ELSE 'not_integer'
        END""")


def base_name(path_col: str) -> Column:
    """Return the last path component of ``path_col``, treating slashes and backslashes as separators."""
    return F.substring_index(F.translate(path_col, "\\", "/"), "/", -1)


def _parse_endpoints_sql(line_col: str) -> tuple[str, str]:
    first = f"substring_index({line_col}, ',', 1)"
    second = f"substring_index(substring_index({line_col}, ',', 2), ',', -1)"
    return f"try_cast({first} AS bigint)", f"try_cast({second} AS bigint)"
