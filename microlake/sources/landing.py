"""The landing zone: file manifests, routing of raw files to bronze datasets, archive extraction.

All three work on a *manifest* DataFrame (one row per file) so they run as Spark jobs over any
number of files; only file bytes move, and they move inside tasks, never through the driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window

from microlake.session import ship_package
from pyspark.sql import functions as F

# Routing rules: the first case-insensitive substring of the file name that matches decides the
# bronze dataset folder.
DEFAULT_ROUTES = (("enem", "enem"), ("itens", "itens-prova"), ("ed_basica", "censo-escolar"))


def file_manifest(spark: SparkSession, root: str, name_regex: str | None = None, recursive: bool = True) -> DataFrame:
    """List files below ``root`` as ``path, file_name, bytes, modified`` without reading content.

    ``name_regex`` keeps files whose base name matches anywhere (an unanchored search).
    Spark's listing leaves out empty files and names starting with ``_`` or ``.``.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
        .select(
            F.col("path"),
            F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified"),
        )
    )
    return df.where(F.col("file_name").rlike(name_regex)) if name_regex else df


def find_files(spark: SparkSession, root: str, name_regex: str) -> list[str]:
    """Every file below ``root`` whose base name matches ``name_regex`` (unanchored), sorted.

    All matches are returned, not only the first, and finding none fails, since a load that
    reads nothing would silently write an empty edition.
    """
    rows = list(file_manifest(spark, root, name_regex).select("path").orderBy("path").toLocalIterator())
    if not rows:
        raise FileNotFoundError(f"no file under {root} matches {name_regex!r}")
    return [r[0] for r in rows]


def folder_footprint(spark: SparkSession, root: str, unit: str = "gb", recursive: bool = False) -> float:
    """Stored size of the files in a folder (not recursive by default) in b/kb/mb/gb."""
    from microlake.operators.profile import storage_footprint

    manifest = file_manifest(spark, root, recursive=recursive).withColumn("folder", F.lit(root))
    row = storage_footprint(manifest, "folder", "bytes", unit).first()
    return 0.0 if row is None else float(row["size"])


def route_dataset(name: Column, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> Column:
    """Dataset of a file name by the first matching rule (case-insensitive), else NULL."""
    low = F.lower(name)
    out = None
    for needle, dataset in routes:
        cond = low.contains(needle)
        out = F.when(cond, F.lit(dataset)) if out is None else out.when(cond, F.lit(dataset))
    return out


def target_name(dataset: Column, name: Column) -> Column:
    """``<dataset>/<name lower-cased with each run of white space replaced by one '_'>``."""
    return F.concat(dataset, F.lit("/"), F.regexp_replace(F.lower(name), r"\s+", "_"))


def route_files(files: DataFrame, name_col: str, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> DataFrame:
    """Add ``dataset`` and ``target`` to each file; the job fails on an unroutable name or on
    two files with one target."""
    name = F.col(name_col)
    routed = files.withColumn("dataset", route_dataset(name, routes))
    routed = routed.withColumn(
        "dataset",
        F.coalesce(F.col("dataset"), F.raise_error(F.concat(F.lit("no bronze dataset for file "), name))),
    ).withColumn("target", target_name(F.col("dataset"), name))
    clash = F.count(F.lit(1)).over(Window.partitionBy("target"))
    # Both columns carry the check, so it runs whichever of them a caller keeps.
    checked = lambda c: F.when(F.col("__files") == 1, F.col(c)).otherwise(F.raise_error(F.concat(F.lit("two files route to "), F.col("target"))))
    return routed.withColumn("__files", clash).withColumns({c: checked(c) for c in ("dataset", "target")}).drop("__files")


def _filesystem(path: str) -> tuple:
    """The file system that holds a path or URI, and the path inside it."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _wanted_members(zf, suffix: str | None) -> list[tuple]:
    """Base name and entry of each file in an open archive whose name ends in the suffix."""
    files = [(posixpath.basename(info.filename), info) for info in zf.infolist() if not info.is_dir()]
    return [(base, info) for base, info in files if suffix is None or base.lower().endswith(suffix.lower())]


def _copy_members(archive: str, dest_root: str, suffix: str | None, fs) -> list[tuple]:
    import zipfile

    out = []
    with fs.open_input_file(archive) as raw, zipfile.ZipFile(raw) as zf:
        for base, info in _wanted_members(zf, suffix):
            final = f"{dest_root.rstrip('/')}/{base}"
            part = f"{final}.part-{posixpath.basename(archive)}"
            with zf.open(info) as src, fs.open_output_stream(part) as dst:
                while True:
                    chunk = src.read(1 << 20)
                    if not chunk:
                        break
                    dst.write(chunk)
            fs.move(part, final)
            out.append((archive, info.filename, final, info.file_size))
    return out


def _spread(paths: DataFrame, column: str) -> DataFrame:
    """As many partitions as paths: the rows are tiny, but each stands for a whole file's work.

    The number is given, so adaptive execution leaves the small partitions apart.
    """
    return paths.repartition(max(1, paths.count()), column)


def extract_archives(archives: DataFrame, path_col: str, dest_root: str, suffix: str | None = None) -> DataFrame:
    """Extract ZIP members to ``dest_root`` (spread over tasks), returning what was written.

    Folders are skipped, member names are flattened to their base name and, with ``suffix``, only
    names whose lower case ends in it are kept. Members that share a base name, in one archive or
    in several, fail the call before anything is written. Each member streams through a temporary name and is then
    moved into place, so a retried task leaves no half-written file. ``dest_root`` must be
    storage every executor can reach.
    """

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zipfile

        for batch in batches:
            for archive in batch[path_col]:
                filesystem, local = _filesystem(archive)
                with filesystem.open_input_file(local) as raw, zipfile.ZipFile(raw) as zf:
                    yield pd.DataFrame({"archive": archive, "name": [base for base, _ in _wanted_members(zf, suffix)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive in batch[path_col]:
                filesystem, local = _filesystem(archive)
                dest = _filesystem(dest_root)[1]
                filesystem.create_dir(dest, recursive=True)
                rows.extend(_copy_members(local, dest, suffix, filesystem))
            yield pd.DataFrame(rows, columns=["archive", "member", "target", "bytes"])

    ship_package(archives.sparkSession)
    spread = _spread(archives.select(path_col).distinct(), path_col)
    found = spread.mapInPandas(names, "archive string, name string").groupBy("name")
    clash = found.agg(F.count("archive").alias("n"), F.min("archive").alias("one"), F.max("archive").alias("other")).where("n > 1").first()
    if clash:
        raise ValueError(f"{clash['n']} archive members are named {clash['name']!r}, for example in {clash['one']} and {clash['other']}")
    return spread.mapInPandas(run, "archive string, member string, target string, bytes long")
