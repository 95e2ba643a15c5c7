"""Code decoding, bucketing and per-row indicator arithmetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_codes(col: Column | str, codes: Mapping[str, str], operator: str = "==") -> Column:
    """Code to label. Exact match; unknown codes and NULL give NULL.

    Equality uses a literal map lookup (one hash probe per row). Other comparison operators
    (``<``, ``<=``, ``>``, ``>=``, ``!=``) build an ordered ``when`` chain in which the first
    match wins. Labels travel as literals, so quotes in them need no escaping.
    """
    c = _col(col)
    if operator == "==":
        if not codes:
            return F.lit(None).cast("string")
        mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
        return F.try_element_at(mapping, c)
    ops = {
        "<": lambda x, v: x < v,
        "<=": lambda x, v: x <= v,
        ">": lambda x, v: x > v,
        ">=": lambda x, v: x >= v,
        "!=": lambda x, v: x != v,
    }
    if operator not in ops:
        raise ValueError(f"unsupported operator {operator!r}")
    out = None
    for k, v in codes.items():
        cond = ops[operator](c, F.lit(k))
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out if out is not None else F.lit(None).cast("string")


def bucket_labels(col: Column | str, buckets: Mapping[str, str], default: str | None = None) -> Column:
    """Regroup codes into buckets; unknown codes and NULL land in ``default`` (NULL if None)."""
    decoded = decode_codes(col, buckets)
    return decoded if default is None else F.coalesce(decoded, F.lit(default))


def flag_indicator(col: Column | str, value: str) -> Column:
    """1 if the column equals ``value``, else 0; NULL gives 0."""
    return F.when(_col(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def count_equal(cols: Sequence[Column | str], value: str) -> Column:
    """Per row, how many of ``cols`` equal ``value`` (NULL counts as not equal)."""
    if not cols:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [flag_indicator(c, value) for c in cols])


def sum_nullsafe(cols: Sequence[Column | str]) -> Column:
    """Per row, the sum of ``cols`` as ``bigint`` with NULL as 0."""
    if not cols:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint")) for c in cols])
