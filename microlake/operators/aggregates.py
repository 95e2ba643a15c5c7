"""Grouped aggregates: sums, dimensions, composite medians and means, per-group maps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum each column per key (partial aggregation happens before the shuffle)."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def distinct_dimension(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    """One row per distinct key and attribute set: ``select(key, struct.*).distinct()``."""
    return df.select(key, f"{struct_col}.*").distinct()


def composite(parts: Sequence[Column]) -> Column:
    """The mean of several columns; NULL if one of them is."""
    return reduce(lambda a, b: a + b, parts) / F.lit(float(len(parts)))


def median_composite(df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str], alias: str = "nota") -> DataFrame:
    """Mean of the exact, interpolated medians of each measure per group.

    Each median skips its own NULLs; one all-NULL measure makes the result NULL. ``percentile``
    keeps a value-to-count map per group and merges partial maps across the shuffle, so its state
    grows with the number of distinct values (bounded for scores), not with the rows.
    """
    meds = [F.percentile(F.col(m), F.lit(0.5)) for m in measures]
    return df.groupBy(*keys).agg(composite(meds).alias(alias))


def approx_median_composite(df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str], accuracy: int = 10_000, alias: str = "nota") -> DataFrame:
    """Like :func:`median_composite` with ``percentile_approx`` (rank error about 1/accuracy)."""
    meds = [F.percentile_approx(F.col(m), 0.5, accuracy) for m in measures]
    return df.groupBy(*keys).agg(composite(meds).alias(alias))


def mean_composite(df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str], alias: str = "nota") -> DataFrame:
    """Mean of the per-measure means per group, with the same NULL rules."""
    return df.groupBy(*keys).agg(composite([F.avg(F.col(m)) for m in measures]).alias(alias))


def map_by_group(df: DataFrame, keys: Sequence[str], map_key: str, map_value: str, alias: str) -> DataFrame:
    """One ``map`` per group from ``map_key`` to ``map_value``.

    Meant for groups of bounded size (the items of one booklet); entries are sorted so the map
    is deterministic.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(map_key).alias("key"), F.col(map_value).alias("value"))))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias(alias))
