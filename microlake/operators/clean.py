"""Typing, sentinels and null handling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PrefixRule = tuple[str, Callable[[Column], Column]]


def cast_by_prefix(df: DataFrame, rules: Sequence[PrefixRule], default: Callable[[Column], Column] | None = None) -> DataFrame:
    """Type each column by the first rule whose prefix its name starts with, in one projection.

    ``rules`` is a sequence of ``(prefix, column -> column)``; unmatched columns go through
    ``default`` (unchanged if None). Column order is kept.
    """
    out = []
    for name in df.columns:
        src = F.col(f"`{name}`")
        fn = next((f for p, f in rules if name.startswith(p)), default)
        out.append((fn(src) if fn else src).alias(name))
    return df.select(*out)


def sentinel_to_null(df: DataFrame, columns: Sequence[str], sentinel) -> DataFrame:
    """Replace a placeholder value by NULL in the given columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in columns})


def filtered_max_caps(df: DataFrame, columns: Sequence[str], sentinel, by: Sequence[str] = ()) -> DataFrame:
    """One pass of filtered maxima: ``max(c) + 1`` over values other than the sentinel."""
    aggs = [(F.max(F.when(F.col(c) != F.lit(sentinel), F.col(c))) + 1).alias(c) for c in columns]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def sentinel_to_max(df: DataFrame, columns: Sequence[str], sentinel, by: str) -> DataFrame:
    """Replace ``sentinel`` by one more than the largest other value of its column in the same group (e.g. census year).

    A group whose column holds no other value gets NULL. A cap is kept whatever its value, 0 included. NULL stays NULL,
    rows without a group have no cap, and other values are unchanged. The caps are one row per group, joined back to the rows.
    """
    caps = filtered_max_caps(df, columns, sentinel, [by]).withColumnsRenamed({c: f"__cap_{c}" for c in columns})
    joined = df.join(F.broadcast(caps), by, "left")
    repaired = {c: F.when(F.col(c) == F.lit(sentinel), F.col(f"__cap_{c}")).otherwise(F.col(c)).alias(c) for c in columns}
    return joined.select(*[repaired.get(c, F.col(f"`{c}`")) for c in df.columns])


def fill_nulls(df: DataFrame, value=0, columns: Sequence[str] | None = None) -> DataFrame:
    """Zero-fill (or ``value``-fill) numeric columns."""
    return df.na.fill(value, subset=list(columns)) if columns else df.na.fill(value)


def filter_rows(df: DataFrame, not_null: Sequence[str] = (), equals: Mapping[str, object] | None = None) -> DataFrame:
    """Keep rows whose ``not_null`` columns are set and whose ``equals`` columns match exactly.

    Built as a single conjunction so Catalyst pushes it to the scan.
    """
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)
