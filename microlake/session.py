"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet table that a job may not have written yet: None where the path is missing.

    Any other failure to read is raised, so that a damaged table never passes for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store its path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below this folder, which every executor can
    reach. It is never replaced by a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/microlake/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per Spark context.

    Jobs whose tasks run library code (Arrow batches, archive extraction) call this. The package
    is zipped into the shared checkpoint folder, whatever store that is in, and added with
    ``addPyFile``, the same thing ``--py-files`` does at submit time.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package, content = Path(__file__).resolve().parent, io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(package.parent))
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'package')}/microlake.zip")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(content.getvalue())
    out.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(id(sc))


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total stored bytes below ``folder``, from a file listing (no file content is read)."""
    from pyspark.sql import functions as F

    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("length")
    return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def configure_for_scale(spark: SparkSession, total_input_bytes: int, partition_bytes: int = 128 * 1024**2) -> dict[str, str]:
    """Session settings for a run over ``total_input_bytes`` of Parquet.

    Scan splits and the advisory shuffle partition size are ``partition_bytes``; the initial
    shuffle partition count is sized so that a shuffle of the whole input would fit that size,
    and AQE coalesces it down for the many small aggregates. AQE also splits skewed join
    partitions (a hot key holding a large share of the rows). Returns the settings applied.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, -(-total_input_bytes // partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
