"""Loads that start from landed archives: bytes to bronze files, to silver tables by year, to the joined city-year gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.numbers import digits_to_int
from microlake.operators.joins import conformed_key_join
from microlake.operators.shape import union_by_name
from microlake.plans import layouts as L
from microlake.plans.census import gold_city_year, silver_census
from microlake.plans.dictionary import codebooks
from microlake.plans.exam import with_correct_counts
from microlake.plans.star import CITY_YEAR_COLUMNS, city_year_outcomes, silver_eligible, silver_exam
from microlake.session import read_table, run_folder
from microlake.sources.archives import unpack_archives, unpacked_rows
from microlake.sources.lake import store, store_by
from microlake.sources.text import align_layouts


def land_archives(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Unpacks every landed archive to ``<root>/bronze`` and returns the stored log of copied and unreadable files."""
    archives = read_table(spark, data_dir, "landing_archives").select(F.col("ARCHIVE_ID").alias("id"), F.col("FILE_NAME").alias("name"), F.col("CONTENT").alias("content"))
    return store(unpack_archives(archives, f"{root}/bronze"), f"{root}/landing_log")


def unpacked_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the CSV files of every landed archive to bronze; one row for each file, and one for each archive or file that can't be read."""
    return land_archives(spark, data_dir, run_folder(spark, "unpacked")).select("archive", "member", "dataset", "target", "bytes", "error")


def landed_exam_rows(spark: SparkSession, root: str, log: DataFrame) -> list[tuple[str, DataFrame]]:
    """Typed exam rows of all landed files in the newer layout's shape, by the exam table whose layout they came in."""
    found = []
    for rows in unpacked_rows(spark, f"{root}/bronze", log, "enem", L.EXAM_DOUBLES):
        table = "exam_entries_legacy" if set(L.LEGACY_ONLY) & set(rows.columns) else "exam_entries"
        aligned = align_layouts([rows], ["archive", "source_file", *L.EXAM_COLUMNS])
        found.append((table, aligned.withColumns({c: digits_to_int(F.col(c).cast("string")) for c in L.EXAM_INTS})))
    return found


def exam_archives_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads landed exam archives into a scored table partitioned by edition and reads it back."""
    root = run_folder(spark, "exam-archives")
    rows = [with_correct_counts(df) for _, df in landed_exam_rows(spark, root, land_archives(spark, data_dir, root))]
    names = {"archive": "ARCHIVE", "source_file": "SOURCE_FILE", "NU_ANO": "ANO_PROVA"}
    return store_by(union_by_name(*rows).withColumnsRenamed(names), f"{root}/silver/enem-scored", "ANO_PROVA").select(
        "ARCHIVE", "SOURCE_FILE", "NU_INSCRICAO", "ANO_PROVA", "NO_MUNICIPIO_PROVA", *L.SCORE_COLUMNS, *[f"ACERTOS_{s}" for s in L.SUBJECTS], "Q005", "Q025", "Q027"
    )


def lake_rebuild_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the lake from landed archives: bronze files, silver exam and census by year, and two gold tables by city and year.

    Returns the exam outcomes of each city and year with the school measures of the same key, from the gold tables.
    """
    root = run_folder(spark, "archive-lake")
    log = land_archives(spark, data_dir, root)
    silver = [silver_exam(rows, codebooks(spark, data_dir, table)) for table, rows in landed_exam_rows(spark, root, log)]
    exam = store_by(union_by_name(*silver), f"{root}/silver/enem", "ANO_PROVA")
    landed = union_by_name(*unpacked_rows(spark, f"{root}/bronze", log, "censo-escolar"), allow_missing=True).drop("archive", "source_file")
    schools = store_by(silver_census(landed, codebooks(spark, data_dir, "school_census")), f"{root}/silver/censo-escolar", "ANO_CENSO")
    candidates = silver_eligible(exam).select(F.col("ANO_PROVA").alias("NU_ANO"), "ESCOLA.NO_MUNICIPIO_ESC", "ESCOLA.SG_UF_ESC", "NOTA_PROVA.*", "REDACAO.NU_NOTA_REDACAO")
    outcomes = store(city_year_outcomes(candidates), f"{root}/gold/enem-city-year")
    measures = store(gold_city_year(schools), f"{root}/gold/censo-escolar-dimension")
    return conformed_key_join(outcomes, measures, "ID_CIDADE_ANO", "left").select(*CITY_YEAR_COLUMNS)
