"""Strict number parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_int(col: Column | str) -> Column:
    """The value as ``int`` if the string is all ASCII digits and fits, else NULL.

    ``'1.5'``, ``'x'``, ``''`` and ``' 7'`` all give NULL; nothing throws under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def plain_decimal(col: Column | str) -> Column:
    """The value as ``double`` if it is a decimal number with ``.`` as separator.

    An exponent is accepted (``'3e-05'`` is how some writers print 0.00003); ``'1,25'``,
    ``'n/d'``, ``'x'`` and empty strings give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))
