"""Streaming readers for Parquet deliveries landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def delivery_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int = 256) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``glob``, oldest first.

    A match may also be a folder of part files, as Spark writes tables. The schema is taken from
    the files already present, as a streaming scan needs it up front.
    """
    path = f"{folder.rstrip('/')}/{glob}"
    schema = spark.read.parquet(path).schema
    if not any(c in glob for c in "*?[{"):
        # A streaming scan takes one file only as the match of a pattern, so the name becomes one.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
