"""Test-city rankings and trends.

Every job aggregates to one row per city and edition first (partial aggregation before the
shuffle absorbs a hot city), and only then applies windows, whose partitions are editions or
cities of already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.plans import layouts as L
from microlake.plans.exam import all_present, exam_rows


def _math_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = exam_rows(spark, data_dir, ["NU_ANO", "CO_MUNICIPIO_PROVA", "TP_PRESENCA_MT", "NU_NOTA_MT"])
    return df.where((F.col("TP_PRESENCA_MT") == "1") & F.col("NU_NOTA_MT").isNotNull())


def top_cities_by_score(spark: SparkSession, data_dir: str, top: int = 10, min_candidates: int = 30) -> DataFrame:
    """Per edition, the ``top`` test cities by exact median mathematics score (ties by city code)."""
    per_city = _math_rows(spark, data_dir).groupBy("NU_ANO", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("candidatos"), F.percentile("NU_NOTA_MT", F.lit(0.5)).alias("mediana_mt")
    )
    w = Window.partitionBy("NU_ANO").orderBy(F.col("mediana_mt").desc(), F.col("CO_MUNICIPIO_PROVA").asc())
    ranked = per_city.where(F.col("candidatos") >= min_candidates).withColumn("posicao", F.row_number().over(w))
    return ranked.where(F.col("posicao") <= top).select("NU_ANO", "posicao", "CO_MUNICIPIO_PROVA", "candidatos", "mediana_mt")


def city_rank_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of test cities within state and edition by mean composite (4 decimals, half up).

    The mean is taken in decimal arithmetic, so rounding at the fourth decimal is exact.
    """
    df = exam_rows(spark, data_dir, ["NU_ANO", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + list(L.SCORE_COLUMNS))
    cond = all_present()
    for c in L.SCORE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    total = None
    for c in L.SCORE_COLUMNS:
        d = F.col(c).cast("decimal(12,4)")
        total = d if total is None else total + d
    per_city = df.where(cond).groupBy("NU_ANO", "SG_UF_PROVA", "CO_MUNICIPIO_PROVA").agg(
        F.count(F.lit(1)).alias("candidatos"), F.sum(total).alias("__s")
    )
    mean = F.round(F.col("__s") / (F.col("candidatos") * 5), 4).cast("double")
    per_city = per_city.withColumn("nota_media", mean).drop("__s")
    w = Window.partitionBy("NU_ANO", "SG_UF_PROVA").orderBy(F.col("nota_media").desc())
    return per_city.withColumn("posicao", F.dense_rank().over(w).cast("int"))


def city_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mathematics score per test city and edition and its change from the city's previous edition."""
    per = _math_rows(spark, data_dir).groupBy("CO_MUNICIPIO_PROVA", "NU_ANO").agg(F.avg("NU_NOTA_MT").alias("media_mt"))
    w = Window.partitionBy("CO_MUNICIPIO_PROVA").orderBy("NU_ANO")
    return per.withColumn("variacao", F.col("media_mt") - F.lag("media_mt").over(w))
