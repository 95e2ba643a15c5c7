"""Scans of raw delimited text: typed by position, all-string by header, versioned layouts, and
already-loaded binary lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microlake.functions.numbers import plain_decimal

CSV_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1", "header": "true", "mode": "PERMISSIVE"}


def csv_typed_scan(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, options: Mapping[str, str] | None = None) -> DataFrame:
    """``;``-separated ISO-8859-1 files with a header, fields bound to ``schema`` by position.

    Unparseable numbers and missing trailing fields become NULL.
    """
    opts = {**CSV_OPTIONS, **(options or {}), "enforceSchema": "true"}
    return spark.read.options(**opts).schema(schema).csv(path)


def csv_string_scan(spark: SparkSession, path: str | Sequence[str], options: Mapping[str, str] | None = None) -> DataFrame:
    """Same dialect; names come from the header and every column is a string."""
    opts = {**CSV_OPTIONS, **(options or {}), "inferSchema": "false"}
    return spark.read.options(**opts).csv(path)


def align_layouts(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Bring several layouts to one shape, matching columns by name, never by position.

    Columns of ``columns`` missing from a layout become NULL; extra columns are dropped.
    """
    out = None
    for df in frames:
        present = set(df.columns)
        proj = df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])
        out = proj if out is None else out.unionByName(proj, allowMissingColumns=True)
    return out


def csv_versioned_scan(
    spark: SparkSession,
    paths_by_layout: Mapping[str, Sequence[str]],
    schemas: Mapping[str, T.StructType],
    columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One typed scan per layout, aligned by name to ``columns``."""
    frames = [csv_typed_scan(spark, list(paths), schemas[name], options) for name, paths in paths_by_layout.items() if paths]
    return align_layouts(frames, columns)


def _field(fields: Column, k: int) -> Column:
    raw = F.get(fields, k - 1)
    return F.when(raw != F.lit(""), raw)


def parse_delimited_lines(
    df: DataFrame,
    line_col: str,
    columns: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
    sep: str = ";",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Parse encoded text lines into typed columns, binding field k to the k-th column.

    ``columns`` is ``[(name, type)]`` with type ``string`` or ``double``. Missing trailing fields
    and empty fields are NULL, extra fields are ignored, and a double that is not a plain
    decimal number with ``.`` is NULL while the rest of the row is kept. Strings are kept exactly.
    """
    text = F.decode(F.col(line_col), encoding)
    fields = F.split(text, sep, -1)
    parsed = df.select(*keep, fields.alias("__f"))
    out = []
    for k, (name, typ) in enumerate(columns, start=1):
        v = _field(F.col("__f"), k)
        out.append((plain_decimal(v) if typ == "double" else v.cast(typ) if typ != "string" else v).alias(name))
    return parsed.select(*keep, *out)
