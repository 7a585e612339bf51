"""Delimited-list helpers for the location dimension's vaccine column."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_list(col: Column | str, sep: str = ",") -> Column:
    """Cut a string at every ``sep`` and keep every piece as written.

    Blanks, case, repeats and empty pieces stay: ``"A, B,"`` gives ``["A", " B", ""]``.
    A NULL string stays NULL. ``sep`` is a literal, not a pattern.
    """
    return F.split(_c(col), re.escape(sep), -1)


def list_size(col: Column | str) -> Column:
    """Number of items in an array; NULL (never -1) for a NULL array."""
    return F.array_size(_c(col))


# Leading and trailing white space, Unicode spaces included.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def clean_list(col: Column | str, sep: str = ",") -> Column:
    """Split, trim every item, drop empty items and later repeats, keep first-seen order.

    Items compare exactly, so case variants stay distinct. NULL stays NULL; a string of
    only separators and blanks gives an empty array.
    """
    items = F.transform(split_list(col, sep), lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
