"""One job per building block: the smallest real use of each library operator on the lake tables.

These let a data team run, time and inspect a single operator over whole tables, apart from the
larger jobs that compose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microlake.functions.codes import bucket_labels, count_equal, decode_codes, flag_indicator, sum_nullsafe
from microlake.functions.dates import parse_compact_date
from microlake.functions.keys import struct_key, surrogate_key
from microlake.functions.text import fold_accents
from microlake.operators.aggregates import distinct_dimension, group_sum, mean_composite, median_composite
from microlake.operators.clean import fill_nulls, filter_rows, filtered_max_caps, sentinel_to_null
from microlake.operators.codes import apply_codebook
from microlake.operators.ml import forest_pipeline
from microlake.operators.shape import flatten_structs, nest_columns, rebalance, rename_columns, tag_and_drop, union_by_name
from microlake.operators.windows import dense_renumber, keep_first
from microlake.plans import layouts as L
from microlake.plans.census import census, city_year_totals, typed_census
from microlake.plans.dictionary import codebooks
from microlake.plans.exam import EXAM_TABLES, exam_rows, file_year
from microlake.plans.items import read_items_silver, silver_items
from microlake.plans.landing import csv_candidates
from microlake.plans.ml import FEATURES, LABEL, ml_features
from microlake.session import read_table, run_folder
from microlake.sources.lake import lake_path, overwrite_table, partition_schema, partition_values, read_partitioned, read_table as lake_read_table, replace_partitions, write_table
from microlake.sources.landing import route_files
from microlake.sources.text import align_layouts

NAMESPACE = "microdados"
ITEM_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType() if t == "double" else T.StringType()) for n, t in L.ITEM_COLUMNS] + [T.StructField("SOURCE_FILE", T.StringType())]
)


# Lake -----------------------------------------------------------------------------------------

def lake_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item bank with an explicit schema and reader options."""
    return lake_read_table(spark, f"{data_dir.rstrip('/')}/exam_items.parquet", "parquet", ITEM_SCHEMA, {"mergeSchema": "false"})


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item bank as a bronze table partitioned by edition and read it back."""
    path = lake_path(run_folder(spark, "lake-write"), NAMESPACE, "bronze", "itens-prova")
    df = read_table(spark, data_dir, "exam_items").withColumn("ANO", file_year())
    write_table(df, path, partition_by="ANO")
    return read_partitioned(spark, path, partition_schema(df, "ANO"))


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every item edition, reload each once more, and count rows per edition."""
    items = read_table(spark, data_dir, "exam_items")
    silver = silver_items(items)
    path = lake_path(run_folder(spark, "partition-replace"), NAMESPACE, "silver", "itens-prova")
    years = partition_values(silver, "ANO_PROVA")
    replace_partitions(silver, path, "ANO_PROVA", years)
    replace_partitions(silver, path, "ANO_PROVA", years)
    return read_items_silver(spark, path, silver).groupBy("ANO_PROVA").agg(F.count(F.lit(1)).alias("linhas"))


def schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the city-year gold table twice, the second time with a wider schema."""
    df = census(spark, data_dir)
    path = lake_path(run_folder(spark, "schema-overwrite"), NAMESPACE, "gold", "censo-escolar-dimension")
    overwrite_table(city_year_totals(df), path)
    overwrite_table(city_year_totals(df, keep_natural_key=True), path)
    return spark.read.parquet(path)


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files with their bronze dataset and target (every listing column kept)."""
    return route_files(csv_candidates(read_table(spark, data_dir, "landing_files")), "FILE_NAME")


# Projections and predicates ---------------------------------------------------------------------

def decode_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """School type of every exam row decoded to its label."""
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO", "TP_ESCOLA"])
    return df.select("NU_INSCRICAO", "NU_ANO", "TP_ESCOLA", decode_codes("TP_ESCOLA", L.SCHOOL_TYPE).alias("tipo_escola"))


def apply_codebook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 44 coded exam columns decoded in one projection with the labels of each layout, other columns unchanged."""
    columns = [*L.EXAM_COLUMNS, "SOURCE_FILE"]
    return union_by_name(*[apply_codebook(align_layouts([read_table(spark, data_dir, t)], columns), codebooks(spark, data_dir, t)) for t in EXAM_TABLES])


def cast_by_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole census typed by column prefix."""
    return typed_census(census(spark, data_dir))


def sentinel_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder tax ids replaced by NULL."""
    df = census(spark, data_dir).select(L.CENSUS_YEAR, "CO_ENTIDADE", *L.TAX_ID_COLUMNS)
    return sentinel_to_null(df, L.TAX_ID_COLUMNS, L.TAX_ID_PLACEHOLDER)


def nest_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows packed into the silver groups (correct counts excluded)."""
    groups = {g: cols for g, cols in L.EXAM_GROUPS.items() if g != "ACERTOS"}
    return nest_columns(exam_rows(spark, data_dir), ["NU_INSCRICAO", "NU_ANO"], groups)


def flatten_structs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested exam rows flattened back to leaves (the inverse of nesting)."""
    nested = nest_columns_job(spark, data_dir)
    return flatten_structs(nested, ["NU_INSCRICAO", "NU_ANO", "NOTA_PROVA.*", "REDACAO.NU_NOTA_REDACAO", "ESCOLA.*"])


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire answers renamed to their gold names."""
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO"] + list(L.QUESTIONS))
    return rename_columns(df, L.QUESTION_NAMES)


def tag_and_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows tagged with their edition and table name, the source file name dropped."""
    items = read_table(spark, data_dir, "exam_items").withColumn("ANO_PROVA", file_year())
    return tag_and_drop(items, {"TABELA": "itens-prova"}, ["SOURCE_FILE"])


def eligibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with a school city and state who sat all four tests."""
    df = exam_rows(spark, data_dir)
    return filter_rows(df, ["NO_MUNICIPIO_ESC", "SG_UF_ESC"], {f"TP_PRESENCA_{s}": "1" for s in L.SUBJECTS})


def flag_indicator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for schools that offer meals, else 0."""
    df = census(spark, data_dir)
    return df.select(L.CENSUS_YEAR, "CO_ENTIDADE", flag_indicator("IN_ALIMENTACAO", "1").alias("QT_ALIMENTACAO"))


def row_flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, how many of the 44 infrastructure flags say yes."""
    df = census(spark, data_dir)
    return df.select(L.CENSUS_YEAR, "CO_ENTIDADE", count_equal(L.INFRASTRUCTURE_FLAGS, "1").alias("QT_INFRAESTRUTURA"))


def row_sum_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, the 19 equipment counts summed with NULL as 0."""
    df = typed_census(census(spark, data_dir))
    return df.select(L.CENSUS_YEAR, "CO_ENTIDADE", sum_nullsafe(L.EQUIPMENT_COUNTS).alias("QT_EQUIPAMENTOS"))


def fill_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam scores with NULL as 0."""
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO"] + list(L.SCORE_COLUMNS))
    return fill_nulls(df, 0)


def bucket_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family income folded into six bands; unknown codes land in a default band."""
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO", "Q006"])
    from microlake.plans.reports import INCOME_BANDS

    return df.select("NU_INSCRICAO", "NU_ANO", "Q006", bucket_labels("Q006", INCOME_BANDS, "(F) Acima 2500").alias("salario"))


# Scalar functions -------------------------------------------------------------------------------

def parse_compact_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-year start and end dates of every census row."""
    df = census(spark, data_dir)
    return df.select(L.CENSUS_YEAR, "CO_ENTIDADE", *[parse_compact_date(c).alias(c) for c in ("DT_ANO_LETIVO_INICIO", "DT_ANO_LETIVO_TERMINO")])


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed city-year key of every census row."""
    df = census(spark, data_dir)
    key = surrogate_key([F.col(L.CENSUS_YEAR), fold_accents("NO_MUNICIPIO"), F.col("SG_UF")], L.KEY_SALT)
    return df.select(key.alias("ID_CIDADE_ANO"), L.CENSUS_YEAR, "CO_ENTIDADE", "NO_MUNICIPIO", "SG_UF")


def struct_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire key of every exam row: a hash of the answer set's text form."""
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO"] + list(L.QUESTIONS))
    answers = F.struct(*L.QUESTIONS)
    return df.select("NU_INSCRICAO", "NU_ANO", struct_key(answers, L.KEY_SALT).alias("ID_QUESTIONARIO_SOCIO_ECONOMICO"))


# Aggregates and windows -------------------------------------------------------------------------

def filtered_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per census year, one more than the largest informed value of each sentinel count."""
    df = census(spark, data_dir).select(L.CENSUS_YEAR, *[F.col(c) for c in L.CENSUS_SENTINEL_COLUMNS])
    typed = typed_census(df)
    return filtered_max_caps(typed, L.CENSUS_SENTINEL_COLUMNS, L.CENSUS_SENTINEL, [L.CENSUS_YEAR])


def group_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments, teachers and classes summed per city and year (repeats included)."""
    df = typed_census(census(spark, data_dir).select(L.CENSUS_YEAR, "CO_MUNICIPIO", "QT_MAT_BAS", "QT_DOC_BAS", "QT_TUR_BAS"))
    return group_sum(df, [L.CENSUS_YEAR, "CO_MUNICIPIO"], ["QT_MAT_BAS", "QT_DOC_BAS", "QT_TUR_BAS"])


def distinct_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant dimension: one row per distinct participant profile with its key."""
    df = exam_rows(spark, data_dir, L.EXAM_GROUPS["PARTICIPANTE"])
    keyed = df.select(struct_key(F.struct(*L.EXAM_GROUPS["PARTICIPANTE"]), L.KEY_SALT).alias("ID_PARTICIPANTE"), F.struct(*L.EXAM_GROUPS["PARTICIPANTE"]).alias("PARTICIPANTE"))
    return rename_columns(distinct_dimension(keyed, "ID_PARTICIPANTE", "PARTICIPANTE"), L.PARTICIPANT_NAMES)


def median_composite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite score of all candidates per edition."""
    return median_composite(exam_rows(spark, data_dir, ["NU_ANO"] + list(L.SCORE_COLUMNS)), ["NU_ANO"], L.SCORE_COLUMNS)


def mean_composite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite score of all candidates per edition."""
    return mean_composite(exam_rows(spark, data_dir, ["NU_ANO"] + list(L.SCORE_COLUMNS)), ["NU_ANO"], L.SCORE_COLUMNS)


def dense_renumber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids renumbered densely within edition, area and booklet, in string order."""
    items = read_table(spark, data_dir, "exam_items").withColumn("ANO_PROVA", file_year())
    out = dense_renumber(items.withColumn("CO_ITEM_ORIGINAL", F.col("CO_ITEM")), "CO_ITEM", ["ANO_PROVA", "SG_AREA", "CO_PROVA"], [F.col("CO_ITEM_ORIGINAL")])
    return out.select("ANO_PROVA", "SG_AREA", "CO_PROVA", "CO_ITEM_ORIGINAL", "CO_ITEM", "CO_POSICAO")


def keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item row per edition, booklet and item id: the one at the smallest position."""
    items = read_table(spark, data_dir, "exam_items").withColumn("ANO_PROVA", file_year())
    return keep_first(items, ["ANO_PROVA", "CO_PROVA", "CO_ITEM"], [F.col("CO_POSICAO").asc()])


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exam layouts stacked by column name; columns of only one layout are NULL elsewhere."""
    new, old = read_table(spark, data_dir, "exam_entries"), read_table(spark, data_dir, "exam_entries_legacy")
    return union_by_name(new, old, allow_missing=True)


def rebalance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows of both layouts in partitions of even size, as many as the data fills; the rows themselves are unchanged."""
    return rebalance(exam_rows(spark, data_dir))


def rf_regression(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A forest of 10 trees of depth 5 fitted on every row, with its predictions."""
    data = ml_features(spark, data_dir)
    pipeline, _ = forest_pipeline(FEATURES, LABEL, 10, 5, seed)
    return pipeline.fit(data).transform(data).select(*FEATURES, LABEL, "prediction")
