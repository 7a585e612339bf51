"""Row predicates the leaderboards use. Each is total: no unknown truth value passes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxlake.config import ROLLUP_PREFIX, TOTAL


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_value(col: Column | str) -> Column:
    """True when the value is present."""
    return _c(col).isNotNull()


def outside_prefix(col: Column | str, prefix: str = ROLLUP_PREFIX) -> Column:
    """True when the code is present and does not start with ``prefix`` (case-sensitive).

    A NULL code is false, as ``NOT LIKE 'prefix%'`` would leave it. ``startswith`` is
    pushed to Parquet as a ``StringStartsWith`` filter.
    """
    c = _c(col)
    return c.isNotNull() & ~c.startswith(prefix)


def eligible(code: Column | str = "iso_code", total: Column | str = TOTAL, prefix: str = ROLLUP_PREFIX) -> Column:
    """Readings the leaderboards rank: a code outside the roll-up prefix and a present total."""
    return outside_prefix(code, prefix) & has_value(total)
