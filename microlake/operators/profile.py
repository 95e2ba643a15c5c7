"""Table profiles: column catalog with fill counts, row counts and stored sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIZE_UNITS = {"b": 1, "kb": 1024, "mb": 1024**2, "gb": 1024**3}


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()):
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            yield from _leaves(f.dataType, path)
        else:
            yield path, f.dataType


def column_catalog(df: DataFrame, table_name: str) -> DataFrame:
    """One row per leaf column: ``Tabela, Coluna_1, Coluna_2, Tipo, linhas, preenchidos``.

    ``Coluna_1`` is the top-level name and ``Coluna_2`` the nested path ('' for top-level
    columns); ``Tipo`` is Spark's type name (``string``, ``integer``, ``long``, ``double``, ...)
    at any depth. All fill counts come from a single aggregate pass over the table.
    """
    leaves = list(_leaves(df.schema))
    counts = [F.count(F.col(".".join(f"`{p}`" for p in path))).alias(f"c{i}") for i, (path, _) in enumerate(leaves)]
    agg = df.agg(F.count(F.lit(1)).alias("linhas"), *counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(path[0]).alias("Coluna_1"),
                F.lit(".".join(path[1:])).alias("Coluna_2"),
                F.lit(dtype.typeName()).alias("Tipo"),
                F.col(f"c{i}").alias("preenchidos"),
            )
            for i, (path, dtype) in enumerate(leaves)
        ]
    )
    return agg.select(F.lit(table_name).alias("Tabela"), "linhas", F.inline(entries)).select(
        "Tabela", "Coluna_1", "Coluna_2", "Tipo", "linhas", "preenchidos"
    )


def raw_row_counts(df: DataFrame, keys: Sequence[str], alias: str = "linhas") -> DataFrame:
    """Rows per key (e.g. per dataset and source file)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def storage_footprint(manifest: DataFrame, group: str, bytes_col: str, unit: str = "gb", alias: str = "size") -> DataFrame:
    """Stored bytes per group in ``b``/``kb``/``mb``/``gb`` (powers of 1024), largest first."""
    if unit not in _SIZE_UNITS:
        raise ValueError(f"size unit {unit!r} is invalid; use one of {sorted(_SIZE_UNITS)}")
    size = (F.sum(F.col(bytes_col)).cast("double") / F.lit(float(_SIZE_UNITS[unit]))).alias(alias)
    return manifest.groupBy(group).agg(size).orderBy(F.col(alias).desc())
