"""Deterministic content-hash keys for star schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def surrogate_key(cols: Sequence[Column | str], salt: str, length_prefixed: bool = False) -> Column:
    """SHA-256 lower-case hex of the columns as strings followed by the salt.

    Default mode concatenates with no separator and NULL as empty, so ``("ab", "c")`` and
    ``("a", "bc")`` share a key; that is the conformed key both the exam and the census use.
    ``length_prefixed=True`` writes each part as ``<length>:<text>`` (NULL as ``-1:``), which
    keeps such tuples apart.
    """
    texts = [_as_text(c) for c in cols]
    if length_prefixed:
        # Over an array, so that each column, which may be a long expression, is worked out once.
        sized = lambda t: F.when(t.isNull(), F.lit("-1:")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t))
        return F.sha2(F.concat(F.array_join(F.transform(F.array(*texts), sized), ""), F.lit(salt)), 256)
    return F.sha2(F.concat(*[F.coalesce(t, F.lit("")) for t in texts], F.lit(salt)), 256)


def struct_text(col: Column | str) -> Column:
    """Spark's text form of a struct, e.g. ``{a, null, 3}``; field order matters."""
    return _as_text(col)


def struct_key(col: Column | str, salt: str) -> Column:
    """Key of a whole struct: :func:`surrogate_key` over its text form."""
    return surrogate_key([struct_text(col)], salt)


def row_hash(cols: Sequence[str]) -> Column:
    """A 64-bit hash that is equal for rows equal in all columns, NULL equal to NULL alone."""
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in cols])
    return F.xxhash64(nulls, *[F.col(c) for c in cols])
