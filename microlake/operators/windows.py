"""Window operators: renumbering, first-per-group and change versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_renumber(df: DataFrame, column: str, partition: Sequence[str], order: Sequence[Column | str] | None = None, as_string: bool = True) -> DataFrame:
    """Replace ``column`` by its dense rank within ``partition`` (ascending ``order``, default the column)."""
    w = Window.partitionBy(*partition).orderBy(*(order or [F.col(column)]))
    rank = F.dense_rank().over(w)
    return df.withColumn(column, rank.cast("string") if as_string else rank)


def keep_first(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``partition``: the first by ``order``; a full tie-break keeps it deterministic."""
    tie = [F.col(c) for c in df.columns]
    w = Window.partitionBy(*partition).orderBy(*order, *tie)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def change_versions(df: DataFrame, key: Sequence[str], order: str, attrs: Sequence[str]) -> DataFrame:
    """Collapse ordered snapshots into versions: a version starts where ``attrs`` change.

    Input: one row per (key, order). Output: one row per version with ``inicio`` (first order
    value), ``fim`` (last order value of the version), the attributes and ``atual`` (true for the
    key's last version). NULL compares equal to NULL.
    """
    w = Window.partitionBy(*key).orderBy(order)
    prev = F.struct(*[F.lag(F.col(a)).over(w).alias(a) for a in attrs])
    cur = F.struct(*[F.col(a) for a in attrs])
    first = F.row_number().over(w) == 1
    marked = df.withColumn("__start", F.when(first | ~prev.eqNullSafe(cur), F.lit(1)).otherwise(F.lit(0)))
    marked = marked.withColumn("__ver", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = marked.groupBy(*key, "__ver").agg(
        F.min(order).alias("inicio"), F.max(order).alias("fim"), *[F.first(a, ignorenulls=False).alias(a) for a in attrs]
    )
    last = Window.partitionBy(*key)
    return versions.withColumn("atual", F.col("__ver") == F.max("__ver").over(last)).drop("__ver")
