"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Folders that this process has made, in order.
_made: list[str] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the folders of all SharedTables made inside the block when it ends well. Nothing that still reads them may be used later."""
    before = len(_made)
    yield
    for folder in _made[before:]:
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    del _made[before:]


class SharedTables:
    """Writes tables to a new folder under the session's checkpoint folder and reads them back, which cuts their lineage."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        self.spark, self.written = spark, 0
        self.folder = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        _made.append(self.folder)

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        self.written += 1
        df.write.options(**options).parquet(path := f"{self.folder}/{self.written}")
        return self.spark.read.schema(df.schema).parquet(path)
