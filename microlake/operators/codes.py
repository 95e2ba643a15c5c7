"""Codebooks and indicator expansion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.functions.codes import decode_codes


def apply_codebook(df: DataFrame, codebooks: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Decode many columns in place in one projection; other columns pass through unchanged.

    Column order is kept. A codebook for a column that is absent is ignored.
    """
    cols = []
    for name in df.columns:
        if name in codebooks:
            cols.append(decode_codes(F.col(f"`{name}`"), codebooks[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def one_hot(df: DataFrame, column: str, max_categories: int | None = None) -> DataFrame:
    """Append one 0/1 column ``<column>_<i>`` per distinct value and keep the source column.

    Categories are sorted ascending with NULL last as its own category, so the numbering is
    stable across runs. The result has a column for each value, so only the values travel to the driver;
    ``max_categories`` may name a number beyond which the column is refused.
    """
    values = [r[0] for r in df.select(column).distinct().orderBy(F.col(column).asc_nulls_last()).toLocalIterator()]
    if max_categories is not None and len(values) > max_categories:
        raise ValueError(f"{column} has {len(values)} values, more than {max_categories}")
    src = F.col(column)
    indicators = [src.eqNullSafe(F.lit(v)).cast("int").alias(f"{column}_{i}") for i, v in enumerate(values)]
    return df.select("*", *indicators)
