"""The layered lake: ``<root>/<namespace>/<layer>/<table>`` addressed tables.

Parquet is the default format. Delta can be named as the format where its jar is on the
classpath; then ``replaceWhere`` and ``overwriteSchema`` are passed through as options.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("transient", "bronze", "silver", "gold")


def lake_path(root: str, namespace: str, layer: str, table: str) -> str:
    """Path of a layer table; unknown layers are rejected."""
    if layer not in LAYERS:
        raise ValueError(f"layer {layer!r} is invalid; allowed: {', '.join(LAYERS)}")
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate((root, namespace, layer, table)) if p)


def read_table(
    spark: SparkSession,
    path: str,
    table_format: str = "parquet",
    schema: T.StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a table in any format with optional schema and reader options."""
    reader = spark.read.format(table_format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


#: Partitions that one task writes side by side; only a task with rows of more of them sorts its rows first.
OPEN_PARTITIONS = 8


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Lets tasks write the few partitions of a table side by side, instead of holding all their rows to sort them by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    table_format: str = "parquet",
    partition_by: Sequence[str] | str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a table with any save mode, format and partitioning."""
    writer = df.write.format(table_format).mode(mode)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    with unsorted_writes(df.sparkSession):
        writer.save(path)


def _table_schema(spark: SparkSession, path: str, table_format: str) -> T.StructType | None:
    """Schema of a stored table, None where nothing has been written yet; any other failure to read is raised."""
    try:
        return spark.read.format(table_format).load(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_values(df: DataFrame, column: str) -> list[str]:
    """The distinct values of a partition column, sorted, NULL left out.

    A partitioned table has a folder for each of them, which Spark's driver lists anyway, so this list adds nothing to what it holds.
    """
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().toLocalIterator())


def partition_schema(df: DataFrame, column: str) -> T.StructType:
    """Schema of a table partitioned by ``column``: data columns first, the partition last as string."""
    fields = [f for f in df.schema.fields if f.name != column]
    return T.StructType(fields + [T.StructField(column, T.StringType(), True)])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, table_format: str = "parquet") -> DataFrame:
    """Read a partitioned table with its partition column typed as given (e.g. a string year)."""
    return spark.read.format(table_format).schema(schema).load(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, values, table_format: str = "parquet"
) -> None:
    """Idempotently reload some partitions (e.g. years) in one write; others stay untouched.

    Guards, checked before anything is replaced:

    - an empty input is rejected (a dynamic overwrite would otherwise leave the old data);
    - a row whose ``column`` is not among ``values`` fails the write job itself, so nothing is
      committed (the check runs inside the single write pass, not as an extra scan);
    - a data schema that differs from the stored table's is rejected.

    Every listed value must have rows: a listed partition with none would silently keep its old
    contents, so loading it is refused as an empty load. Parquet gives no atomic commit across
    partitions; with Delta the same call writes with ``replaceWhere``.
    """
    values = [str(v) for v in values]
    if not values:
        raise ValueError("no partition values to replace")
    spark = df.sparkSession
    present = {r[0] for r in df.where(F.col(column).isin(values)).select(column).distinct().limit(len(values) + 1).collect()}
    missing = [v for v in values if v not in present]
    if missing:
        raise ValueError(f"refusing to replace {column}={missing} with an empty input")
    data_fields = [f for f in df.schema.fields if f.name != column]
    stored = _table_schema(spark, path, table_format)
    if stored is not None:
        stored_fields = [(f.name, f.dataType) for f in stored.fields if f.name != column]
        if stored_fields != [(f.name, f.dataType) for f in data_fields]:
            raise ValueError(f"schema of the load differs from the table at {path}")
    checked = df.withColumn(
        column,
        F.when(F.col(column).isin(values), F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"row outside the loaded {column} values: "), F.coalesce(F.col(column).cast("string"), F.lit("NULL"))))
        ),
    )
    if table_format == "delta":
        where = f"{column} IN ({', '.join(repr(v) for v in values)})"
        write_table(checked, path, "overwrite", "delta", column, {"replaceWhere": where})
    else:
        write_table(checked, path, "overwrite", table_format, column, {"partitionOverwriteMode": "dynamic"})


def replace_partition(df: DataFrame, path: str, column: str, value: str, table_format: str = "parquet") -> None:
    """Idempotently reload one partition (e.g. one year); see :func:`replace_partitions`."""
    replace_partitions(df, path, column, [value], table_format)


def overwrite_table(df: DataFrame, path: str, table_format: str = "parquet", partition_by=None) -> None:
    """Full rebuild in which the schema may change (static overwrite)."""
    opts = {"overwriteSchema": "true"} if table_format == "delta" else None
    write_table(df, path, "overwrite", table_format, partition_by, opts)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a whole table and read it back."""
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_by(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write a whole table partitioned by ``column`` (e.g. a year) and read it back, the column as a string."""
    overwrite_table(df, path, partition_by=column)
    return read_partitioned(df.sparkSession, path, partition_schema(df, column))
