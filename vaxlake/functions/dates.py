"""Date parsing and calendar parts.

All helpers are session-time-zone independent: dates are parsed as calendar dates
and instants are compared in epoch seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxlake.config import DATE_PATTERN


def parse_date(col: Column | str, pattern: str = DATE_PATTERN) -> Column:
    """The calendar date a string names under ``pattern``, or NULL when it names none.

    ``try_to_date`` never raises, whatever the ANSI setting, and is strict: one-digit
    months, signed or five-digit years, other separators, trailing text and impossible days
    all give NULL. Each letter of ``pattern`` stands for one digit.
    """
    text = F.col(col) if isinstance(col, str) else col
    shape = re.sub("[A-Za-z]", "[0-9]", re.escape(pattern))
    return F.when(text.rlike(rf"\A{shape}\z"), F.try_to_date(text, pattern))


def utc_midnight_seconds(date_col: Column | str) -> Column:
    """Epoch seconds of midnight UTC at the start of a date."""
    return F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col).cast("bigint") * F.lit(86400)


def epoch_seconds(ts_col: Column | str) -> Column:
    """Epoch seconds of a timestamp (an instant), independent of the session time zone."""
    return F.unix_seconds(F.col(ts_col) if isinstance(ts_col, str) else ts_col)
