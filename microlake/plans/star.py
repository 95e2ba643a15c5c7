"""Exam silver and gold: decoded nested editions, the star schema, and the conformed city-year key
that joins exam outcomes to census measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.keys import surrogate_key
from microlake.functions.text import fold_accents
from microlake.operators.aggregates import distinct_dimension
from microlake.operators.clean import filter_rows
from microlake.operators.codes import apply_codebook
from microlake.operators.joins import conformed_key_join, star_join
from microlake.operators.shape import nest_columns, rename_columns, union_by_name
from microlake.plans import layouts as L
from microlake.plans.census import census, city_year_totals, gold_city_year, silver_census
from microlake.plans.dictionary import Codebooks, codebooks
from microlake.plans.exam import EXAM_TABLES, PRESENT, eligible, exam_rows, with_correct_counts
from microlake.plans.items import silver_items
from microlake.session import read_table, run_folder
from microlake.sources.lake import overwrite_table, store, store_by
from microlake.sources.landing import file_manifest
from microlake.sources.text import align_layouts

CITY_YEAR_COLUMNS = (
    "ID_CIDADE_ANO", "ANO_PROVA", "NO_MUNICIPIO_ESC", "SG_UF_ESC", "candidatos", "nota_media",
    "QT_DIURNO", "QT_NOTURNO", "QT_EAD", "QT_ALIMENTACAO", "QT_INTERNET", "QT_EQUIPAMENTOS", "QT_INFRAESTRUTURA",
)


def fold_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city name of both sources with its folded form."""
    exam = exam_rows(spark, data_dir, ["NO_MUNICIPIO_ESC", "NO_MUNICIPIO_PROVA"])
    names = (
        exam.select(F.col("NO_MUNICIPIO_ESC").alias("raw_name"))
        .unionByName(exam.select(F.col("NO_MUNICIPIO_PROVA").alias("raw_name")))
        .unionByName(census(spark, data_dir).select(F.col("NO_MUNICIPIO").alias("raw_name")))
        .where(F.col("raw_name").isNotNull())
        .distinct()
    )
    return names.select("raw_name", fold_accents("raw_name").alias("folded"))


# ---------------------------------------------------------------------------------------------
# Silver exam

def silver_exam(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Fold city names, decode the coded columns, score the four sheets, drop the sheets and nest
    the eight column groups; ``NU_ANO`` becomes ``ANO_PROVA`` (the partition column)."""
    folded = df.withColumns({c: fold_accents(c) for c in ("NO_MUNICIPIO_ESC", "NO_MUNICIPIO_PROVA")})
    scored = with_correct_counts(apply_codebook(folded, codebooks))
    nested = nest_columns(scored, ["NU_INSCRICAO", "NU_ANO"], L.EXAM_GROUPS)
    return nested.withColumnRenamed("NU_ANO", "ANO_PROVA")


def silver_exam_rows(spark: SparkSession, data_dir: str, years: Sequence[str] | None = None) -> DataFrame:
    """Both exam tables in silver form, each decoded with the labels of its own layout."""
    parts = []
    for table in EXAM_TABLES:
        rows = align_layouts([read_table(spark, data_dir, table)], L.EXAM_COLUMNS)
        parts.append(silver_exam(rows.where(F.col("NU_ANO").isin(list(years))) if years else rows, codebooks(spark, data_dir, table)))
    return union_by_name(*parts)


def exam_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver exam table by edition and read it back."""
    return store_by(silver_exam_rows(spark, data_dir), f"{run_folder(spark, 'exam-silver')}/enem", "ANO_PROVA")


# ---------------------------------------------------------------------------------------------
# Gold star

GOLD_TABLES = ("enem-fact", "enem-dimension-participante", "enem-dimension-questionario-socio-economico")
PROFILE_KEYS = {"PARTICIPANTE": "ID_PARTICIPANTE", "QUESTIONARIO_SOCIO_ECONOMICO": "ID_QUESTIONARIO_SOCIO_ECONOMICO"}


def silver_eligible(silver: DataFrame) -> DataFrame:
    """Silver rows of candidates with a school city and state who sat all four tests."""
    return filter_rows(silver, ["ESCOLA.NO_MUNICIPIO_ESC", "ESCOLA.SG_UF_ESC"], {f"PRESENCA_PROVA.TP_PRESENCA_{s}": L.ATTENDANCE[PRESENT] for s in L.SUBJECTS})


def keyed_candidates(silver: DataFrame, salt: str = L.KEY_SALT) -> DataFrame:
    """Eligible candidates with the three keys of the star.

    The city-year key hashes year, folded school city and state without a separator, as the census does. A
    profile's key hashes its values with their lengths, so two profiles never share one, and NULL differs from any text.
    Give it the stored silver table: over the loading plan itself, every key would repeat the decoding of its columns.
    """
    profile = [surrogate_key([F.col(f"{group}.{c}") for c in L.EXAM_GROUPS[group]], salt, length_prefixed=True).alias(key) for group, key in PROFILE_KEYS.items()]
    return silver_eligible(silver).select(
        surrogate_key([F.col("ANO_PROVA"), F.col("ESCOLA.NO_MUNICIPIO_ESC"), F.col("ESCOLA.SG_UF_ESC")], salt).alias("ID_CIDADE_ANO"),
        *profile, "ANO_PROVA", "NOTA_PROVA", "ACERTOS", F.col("REDACAO.NU_NOTA_REDACAO").alias("NU_NOTA_REDACAO"), *PROFILE_KEYS,
    )


def gold_star(base: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact, participant dimension, questionnaire dimension) from :func:`keyed_candidates`."""
    fact = rename_columns(base.select("ID_CIDADE_ANO", *PROFILE_KEYS.values(), "ANO_PROVA", "NOTA_PROVA.*", "ACERTOS.*", "NU_NOTA_REDACAO"), L.SCORE_NAMES)
    names = (L.PARTICIPANT_NAMES, L.QUESTION_NAMES)
    return fact, *(rename_columns(distinct_dimension(base, key, group), own) for (group, key), own in zip(PROFILE_KEYS.items(), names, strict=True))


def write_gold_star(silver: DataFrame, gold_root: str) -> dict[str, str]:
    """Write the three star tables (full rebuilds) and return their paths.

    The keyed candidates are written once beside them, so silver is read and hashed once, and each table reads only its own columns.
    """
    base = store(keyed_candidates(silver), f"{gold_root}/enem-keyed")
    paths = {name: f"{gold_root}/{name}" for name in GOLD_TABLES}
    for path, table in zip(paths.values(), gold_star(base), strict=True):
        overwrite_table(table, path)
    return paths


def exam_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the gold star, then return the fact joined to its questionnaire dimension."""
    paths = write_gold_star(exam_silver_build(spark, data_dir), run_folder(spark, "exam-gold"))
    fact, _, dim = (spark.read.parquet(p) for p in paths.values())
    return star_join(fact, dim, PROFILE_KEYS["QUESTIONARIO_SOCIO_ECONOMICO"])


# ---------------------------------------------------------------------------------------------
# Conformed city-year key

def city_year_outcomes(candidates: DataFrame, salt: str = L.KEY_SALT) -> DataFrame:
    """Eligible candidates per (year, folded school city, state) with the conformed key and the
    mean over complete rows of the five scores' average.

    Rows are first aggregated per raw spelling (partially, before the shuffle); only the
    distinct spellings are then folded and merged, so the fold runs once per name, not once
    per candidate, and the hash once per city-year.
    """
    scores = [F.col(c) for c in L.SCORE_COLUMNS]
    complete = scores[0].isNotNull() & scores[1].isNotNull() & scores[2].isNotNull() & scores[3].isNotNull() & scores[4].isNotNull()
    avg5 = F.when(complete, (scores[0] + scores[1] + scores[2] + scores[3] + scores[4]) / F.lit(5.0))
    per_spelling = candidates.groupBy("NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC").agg(
        F.count(F.lit(1)).alias("n"), F.sum(avg5).alias("s"), F.count(avg5).alias("k")
    )
    grouped = per_spelling.groupBy(
        F.col("NU_ANO").alias("ANO_PROVA"), fold_accents("NO_MUNICIPIO_ESC").alias("NO_MUNICIPIO_ESC"), F.col("SG_UF_ESC")
    ).agg(F.sum("n").alias("candidatos"), (F.sum("s") / F.sum("k")).alias("nota_media"))
    return grouped.select(
        surrogate_key(["ANO_PROVA", "NO_MUNICIPIO_ESC", "SG_UF_ESC"], salt).alias("ID_CIDADE_ANO"), "*"
    )


def exam_city_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`city_year_outcomes` of the exam tables."""
    cols = ["NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + list(L.SCORE_COLUMNS)
    return city_year_outcomes(eligible(exam_rows(spark, data_dir, cols)))


def city_year_key_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed city-year key of eligible exam candidates and their count."""
    return exam_city_years(spark, data_dir).drop("nota_media")


def exam_census_city_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam outcomes per city-year left-joined to the census city-year measures."""
    left = exam_city_years(spark, data_dir)
    right = city_year_totals(census(spark, data_dir))
    joined = conformed_key_join(left, right, "ID_CIDADE_ANO", "left")
    return joined.select(*CITY_YEAR_COLUMNS)


def unmatched_city_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam city-years without a census row of the same key, each with the names that the census has for its municipalities.

    Municipality codes tell which census names belong to a city-year; one without any has NULL names.
    """
    natural = ["ANO_PROVA", "NO_MUNICIPIO_ESC", "SG_UF_ESC"]
    schools = census(spark, data_dir).select(L.CENSUS_YEAR, "CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF").distinct().select(
        F.col(L.CENSUS_YEAR).alias("ANO_PROVA"), "CO_MUNICIPIO", fold_accents("NO_MUNICIPIO").alias("NO_MUNICIPIO_CENSO"), F.col("SG_UF").alias("SG_UF_CENSO")
    ).distinct()
    known = schools.select(surrogate_key(["ANO_PROVA", "NO_MUNICIPIO_CENSO", "SG_UF_CENSO"], L.KEY_SALT).alias("ID_CIDADE_ANO")).distinct()
    base = city_year_key_exam(spark, data_dir).join(known, "ID_CIDADE_ANO", "left_anti")
    rows = exam_rows(spark, data_dir, ["NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC", "CO_MUNICIPIO_ESC", *[f"TP_PRESENCA_{s}" for s in L.SUBJECTS]])
    places = eligible(rows).select("NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC", "CO_MUNICIPIO_ESC").distinct()
    places = places.select(F.col("NU_ANO").alias("ANO_PROVA"), fold_accents("NO_MUNICIPIO_ESC").alias("NO_MUNICIPIO_ESC"), "SG_UF_ESC", F.col("CO_MUNICIPIO_ESC").alias("CO_MUNICIPIO"))
    names = places.join(schools, ["ANO_PROVA", "CO_MUNICIPIO"]).select(*natural, "NO_MUNICIPIO_CENSO", "SG_UF_CENSO").distinct()
    return base.join(names, natural, "left").select(*natural, "candidatos", "NO_MUNICIPIO_CENSO", "SG_UF_CENSO")


# ---------------------------------------------------------------------------------------------
# Whole-lake rebuild

def build_lake(spark: SparkSession, data_dir: str, root: str, years: Sequence[str] | None = None) -> dict[tuple[str, str], str]:
    """Store every silver table (exam, items, census) below ``root``, by year, then the gold tables; returns the path of each (layer, table)."""
    silver = {
        "enem": silver_exam_rows(spark, data_dir, years),
        "censo-escolar": silver_census(census(spark, data_dir), codebooks(spark, data_dir, "school_census")),
        "itens-prova": silver_items(read_table(spark, data_dir, "exam_items")),
    }
    stored = {}
    for name, table in silver.items():
        year = "ANO_CENSO" if name == "censo-escolar" else "ANO_PROVA"
        kept = table.where(F.col(year).isin(list(years))) if years else table
        stored[name] = store_by(kept, f"{root}/silver/{name}", year)
    gold = write_gold_star(stored["enem"], f"{root}/gold")
    gold["censo-escolar-dimension"] = f"{root}/gold/censo-escolar-dimension"
    overwrite_table(gold_city_year(stored["censo-escolar"]), gold["censo-escolar-dimension"])
    return {("silver", name): f"{root}/silver/{name}" for name in silver} | {("gold", name): path for name, path in gold.items()}


def multi_year_rebuild(spark: SparkSession, data_dir: str, years: Sequence[str] = L.YEARS) -> DataFrame:
    """Rebuild the lake for the given editions: one row per table with its layer and row count."""
    tables = build_lake(spark, data_dir, run_folder(spark, "lake"), years)
    return measure_tables(spark, tables).select(F.col("camada").alias("layer"), F.col("tabela").alias("table"), "linhas")


def lake_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole lake, then report rows and stored GiB of every silver and gold table, largest first."""
    return measure_tables(spark, build_lake(spark, data_dir, run_folder(spark, "lake-footprint"))).orderBy(F.desc("size"))


def measure_tables(spark: SparkSession, tables: Mapping[tuple[str, str], str]) -> DataFrame:
    """``camada, tabela, linhas, size``: rows and GiB of the live files of each stored table."""
    measured = []
    for (layer, name), path in tables.items():
        own = [F.lit(layer).alias("camada"), F.lit(name).alias("tabela")]
        measured.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas")).select(*own, "linhas", F.lit(0).alias("bytes")))
        measured.append(file_manifest(spark, path).agg(F.sum("bytes").alias("bytes")).select(*own, F.lit(0).alias("linhas"), "bytes"))
    return union_by_name(*measured).groupBy("camada", "tabela").agg(F.sum("linhas").alias("linhas"), (F.sum("bytes") / 1024**3).alias("size"))
