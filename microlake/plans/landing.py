"""Landing zone to bronze: which landed files are raw data, where each goes, what a yearly load
reads, and what bronze holds. All jobs run on the landing listing (one row per entry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.operators.profile import column_catalog as catalog_of
from microlake.operators.profile import raw_row_counts as count_rows
from microlake.operators.profile import storage_footprint
from microlake.operators.shape import union_by_name
from microlake.plans import layouts as L
from microlake.session import read_table
from microlake.sources.landing import route_files


def csv_candidates(listing: DataFrame) -> DataFrame:
    """Entries that are CSV files: not folders, not archives, name ending in ``.csv`` (any case)."""
    archives = listing.where(F.col("ARCHIVE").isNotNull()).select(F.col("ARCHIVE").alias("FILE_NAME")).distinct()
    files = listing.where(~F.col("PATH").endswith("/") & F.lower(F.col("FILE_NAME")).endswith(".csv"))
    loose = files.where(F.col("ARCHIVE").isNotNull())
    standalone = files.where(F.col("ARCHIVE").isNull()).join(archives, "FILE_NAME", "left_anti")
    return loose.unionByName(standalone)


def routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files with their bronze dataset and target; fails on unroutable or clashing names."""
    return route_files(csv_candidates(read_table(spark, data_dir, "landing_files")), "FILE_NAME")


def land_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing plan of every landed CSV: which bronze dataset folder and file name it gets.

    The listing has no bytes. Archives that a table holds as bytes are unpacked to bronze by
    :func:`microlake.sources.archives.unpack_archives`, archives at a path by
    :func:`microlake.sources.landing.extract_archives`.
    """
    return routed_files(spark, data_dir).select("FILE_ID", "FILE_NAME", "BYTES", "dataset", "target")


def discover_edition_files(spark: SparkSession, data_dir: str, years=L.YEARS) -> DataFrame:
    """Per dataset and edition, every routed file whose name mentions that year.

    A (dataset, year) pair may have no file; :func:`files_for` fails a load that needs one.
    """
    routed = routed_files(spark, data_dir)
    year_list = F.array(*[F.lit(y) for y in years])
    found = routed.select(
        "dataset", "target", F.explode(F.filter(year_list, lambda y: F.instr(F.col("FILE_NAME"), y) > 0)).alias("ano")
    )
    return found.select("dataset", "ano", "target")


def files_for(discovered: DataFrame, dataset: str, year: str) -> list[str]:
    """Targets a load of one dataset and edition reads; fails if there is none."""
    rows = discovered.where((F.col("dataset") == dataset) & (F.col("ano") == year)).select("target").collect()
    if not rows:
        raise FileNotFoundError(f"no bronze file for {dataset} {year}")
    return [r[0] for r in rows]


def bronze_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored GiB per bronze dataset, largest first."""
    return storage_footprint(routed_files(spark, data_dir), "dataset", "BYTES", "gb").withColumnRenamed("dataset", "table")


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows (headers excluded) each raw yearly file delivered, per dataset."""
    parts = [
        read_table(spark, data_dir, t).select(F.lit(d).alias("dataset"), "SOURCE_FILE")
        for t, d in (("exam_entries", "enem"), ("exam_entries_legacy", "enem"), ("exam_items", "itens-prova"), ("school_census", "censo-escolar"))
    ]
    return count_rows(union_by_name(*parts), ["dataset", "SOURCE_FILE"])


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stacked catalog of the exam, item and census columns with fill counts."""
    return union_by_name(*[catalog_of(read_table(spark, data_dir, t), t) for t in ("exam_entries", "exam_items", "school_census")])
