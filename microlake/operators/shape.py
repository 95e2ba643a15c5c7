"""Nesting, flattening, renaming, unions and replication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_columns(df: DataFrame, base: Sequence[str], groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Pack leaves into named structs; every column not listed in ``base`` or a group is dropped."""
    return df.select(*[F.col(c) for c in base], *[F.struct(*[F.col(c) for c in cols]).alias(g) for g, cols in groups.items()])


def flatten_structs(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Project nested leaves (``'g.leaf'``) and expand whole structs (``'g.*'``)."""
    return df.select(*paths)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], lower: bool = False) -> DataFrame:
    """Bulk rename; names that are absent are ignored. ``lower`` lower-cases every name after."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    return out.toDF(*[c.lower() for c in out.columns]) if lower else out


def tag_and_drop(df: DataFrame, constants: Mapping[str, object] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Add constant columns and drop consumed ones."""
    out = df.withColumns({k: F.lit(v) for k, v in (constants or {}).items()}) if constants else df
    return out.drop(*drop) if drop else out


def union_by_name(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Bag union matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row exactly ``n`` times, generated in place (no join, no shuffle)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return df
    cols = df.columns
    return df.select(F.explode(F.array_repeat(F.lit(0), n)).alias("__copy"), *cols).drop("__copy")


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Spread rows evenly over tasks; rows are unchanged. Opt-in, since it shuffles every row."""
    return df.repartition(n) if n else df.hint("rebalance")


def spread_to_cores(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's cores when the input has fewer partitions.

    Meant for CPU-heavy per-row steps (Python batches) after a scan of a few large files; a scan
    that already yields enough splits, as any large table does, is left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
