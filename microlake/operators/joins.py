"""Star-schema joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def star_join(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Many-to-one equi-join of a fact to a dimension.

    No broadcast is forced: a dimension keyed by a content hash can be as large as the fact, so
    the strategy is left to AQE, which broadcasts only when runtime statistics show a small side.
    """
    return fact.join(dim, on=key, how=how)


def conformed_key_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join two star schemas that hash the same natural key with the same salt."""
    return left.join(right, on=key, how=how)
