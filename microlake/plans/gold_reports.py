"""Reports that read stored gold tables: the questionnaire star, and exam outcomes beside school measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.codes import decode_codes
from microlake.functions.keys import surrogate_key
from microlake.operators.aggregates import composite
from microlake.operators.joins import conformed_key_join, star_join
from microlake.plans import layouts as L
from microlake.plans.census import census, city_year_totals
from microlake.plans.reports import COUNT_BANDS, INCOME_BANDS, INTERNET_BANDS, eligible_candidates
from microlake.plans.star import exam_city_years
from microlake.session import run_folder
from microlake.sources.lake import store

KEY = "ID_QUESTIONARIO"
#: Report name: the question it groups by and the band of each answer.
QUESTIONNAIRE_REPORTS = {"celular": ("Q022", COUNT_BANDS), "computador": ("Q024", COUNT_BANDS), "internet": ("Q025", INTERNET_BANDS), "salario": ("Q006", INCOME_BANDS)}


def questionnaire_star(candidates: DataFrame, salt: str = L.KEY_SALT) -> tuple[DataFrame, DataFrame]:
    """(fact, dimension): a row of scores for each candidate and one for each distinct answer set, with the answers as given.

    The key hashes the answers with their lengths, so that different sets never share one and NULL differs from any text.
    """
    keyed = candidates.withColumn(KEY, surrogate_key(L.QUESTIONS, salt, length_prefixed=True))
    return keyed.select(KEY, "NU_ANO", *L.SCORE_COLUMNS), keyed.select(KEY, *L.QUESTIONS).distinct()


def questionnaire_reports(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """``relatorio, ano_prova, resposta, nota``: composite score by edition and band for each report, from one join.

    Computers are reported by the mean, the others by the median. Answers without a band are left out.
    """
    answers = [F.struct(F.lit(name).alias("relatorio"), decode_codes(q, bands).alias("resposta")) for name, (q, bands) in QUESTIONNAIRE_REPORTS.items()]
    questions = [q for q, _ in QUESTIONNAIRE_REPORTS.values()]
    rows = star_join(fact, dimension.select(KEY, *questions), KEY).select(F.col("NU_ANO").alias("ano_prova"), F.inline(F.array(*answers)), *L.SCORE_COLUMNS)
    medians, means = (composite([f(c) for c in L.SCORE_COLUMNS]) for f in (lambda c: F.percentile(c, F.lit(0.5)), F.avg))
    nota = F.when(F.col("relatorio") == "computador", means).otherwise(medians)
    return rows.where("resposta is not null").groupBy("relatorio", "ano_prova", "resposta").agg(nota.alias("nota"))


def gold_questionnaire_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the questionnaire star of both exam tables and answer the four reports from it."""
    root = f"{run_folder(spark, 'questionnaire-star')}/gold"
    fact, dimension = questionnaire_star(eligible_candidates(spark, data_dir, L.QUESTIONS))
    return questionnaire_reports(store(fact, f"{root}/enem-fact"), store(dimension, f"{root}/enem-dimension-questionario"))


def score_infrastructure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between a city's mean exam score and each school measure per school, by edition.

    Cities count once each, whatever their size. NULL where the scores or the measure have fewer than two values.
    """
    schools = city_year_totals(census(spark, data_dir), rows_col="escolas")
    measures = [c for c in schools.columns if c.startswith("QT_")]
    cities = conformed_key_join(exam_city_years(spark, data_dir).where("nota_media is not null"), schools, "ID_CIDADE_ANO", "inner")
    per_school = F.array(*[F.struct(F.lit(c).alias("medida"), (F.col(c) / F.col("escolas")).alias("valor")) for c in measures])
    rows = cities.select("ANO_PROVA", "nota_media", F.inline(per_school))
    differ = lambda c: F.min(c) < F.max(c)
    spread = F.stddev_pop("nota_media") * F.stddev_pop("valor")
    correlation = F.when(differ("nota_media") & differ("valor"), F.try_divide(F.covar_pop("nota_media", "valor"), spread))
    return rows.groupBy("ANO_PROVA", "medida").agg(F.count(F.lit(1)).alias("cidades"), correlation.alias("correlacao"))
