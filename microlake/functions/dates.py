"""Compact census dates such as ``05FEB2018:00:00:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(col: Column | str) -> Column:
    """Read the first nine characters as ``ddMMMyyyy`` with English month abbreviations.

    Anything that is not a real calendar date (``31FEB2018``, ``0``, NULL) gives NULL instead of
    failing under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 9)
    return F.when(head.rlike("^[0-9]{2}[A-Za-z]{3}[0-9]{4}$"), F.try_to_date(head, "ddMMMyyyy"))
