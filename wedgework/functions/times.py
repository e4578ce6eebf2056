"""SQL expression builders for bucketing timestamps by UTC hour or day, independent of the session time zone."""

from __future__ import annotations

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def period_number(timestamp: str, period_micros: int) -> str:
    """Return SQL for the number of periods from the Unix epoch to ``timestamp``, floored even before 1970."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_micros})) DIV {period_micros})"


def period_start(period_index: str, period_micros: int) -> str:
    """Return SQL for the start timestamp of the period at ``period_index``."""
    return f"timestamp_micros({period_index} * {period_micros})"
