"""The data dictionary: labels of coded columns by layout, and the codes it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.operators.shape import union_by_name
from microlake.plans import layouts as L
from microlake.session import read_table

Codebooks = dict[str, dict[str, str]]

#: The dictionary's name for the layout of each table, and the table's year column.
LAYOUTS = {"exam_entries": ("exame-2017", "NU_ANO"), "exam_entries_legacy": ("exame-2016", "NU_ANO"), "school_census": ("censo", L.CENSUS_YEAR)}


def codebooks(spark: SparkSession, data_dir: str, table: str) -> Codebooks:
    """Code to label for each coded column of a table, as its own layout has them.

    The dictionary describes the layouts, so its size doesn't depend on the data.
    """
    labels = read_table(spark, data_dir, "code_labels").where(F.col("CONJUNTO") == LAYOUTS[table][0])
    books: Codebooks = {}
    for r in labels.select("COLUNA", "CODIGO", "ROTULO").distinct().orderBy("COLUNA", "CODIGO", "ROTULO").toLocalIterator():
        books.setdefault(r["COLUNA"], {}).setdefault(r["CODIGO"], r["ROTULO"])
    return books


def coded_columns(table: str, columns: list[str]) -> list[str]:
    """The columns of a table that hold codes: types, flags and questionnaire answers."""
    if table == "school_census":
        return [c for c in columns if c.startswith(("TP_", "IN_"))]
    return [c for c in columns if c == "IN_TREINEIRO" or c.startswith("TP_") and c != "TP_SEXO" or c in L.QUESTIONS and c != "Q005"]


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conjunto, coluna, ano, codigo, linhas``: how many rows of each layout and year hold each value of each coded column, NULL included.

    Rows are unpivoted in place and counted before the shuffle, which then carries codes instead of rows.
    """
    counts = []
    for table, (layout, year) in LAYOUTS.items():
        df = read_table(spark, data_dir, table)
        values = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("codigo")) for c in coded_columns(table, df.columns)])
        long = df.select(F.lit(layout).alias("conjunto"), F.col(year).alias("ano"), F.inline(values))
        counts.append(long.groupBy("conjunto", "coluna", "ano", "codigo").agg(F.count(F.lit(1)).alias("linhas")))
    return union_by_name(*counts)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code that the dictionary lacks, by layout, column and year, with the rows that hold it. A load turns these into NULL."""
    known = read_table(spark, data_dir, "code_labels").select(F.col("CONJUNTO").alias("conjunto"), F.col("COLUNA").alias("coluna"), F.col("CODIGO").alias("codigo"))
    return code_counts(spark, data_dir).where("codigo is not null").join(known, ["conjunto", "coluna", "codigo"], "left_anti").select("conjunto", "coluna", "ano", "codigo", "linhas")


def edition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each coded column moved since the edition before: half the summed differences of their shares, from 0 to 1."""
    dataset = F.when(F.col("conjunto") == "censo", "censo-escolar").otherwise("enem")
    counts = code_counts(spark, data_dir).groupBy(dataset.alias("dataset"), "coluna", "ano", "codigo").agg(F.sum("linhas").alias("linhas"))
    # Every column holds a value or NULL in every row, so any one column's counts add up to the edition's rows.
    by_year = Window.partitionBy("dataset", "coluna", "ano")
    shares = counts.withColumn("parte", F.col("linhas") / F.sum("linhas").over(by_year))
    editions = shares.select("dataset", "ano").distinct()
    before = editions.withColumn("ano_anterior", F.lag("ano").over(Window.partitionBy("dataset").orderBy("ano"))).where("ano_anterior is not null")
    now = shares.join(before, ["dataset", "ano"]).select("dataset", "coluna", "ano", "ano_anterior", "codigo", "parte")
    then = before.join(shares.withColumnRenamed("ano", "ano_anterior"), ["dataset", "ano_anterior"]).select("dataset", "coluna", "ano", "ano_anterior", "codigo", (-F.col("parte")).alias("parte"))
    moved = now.unionByName(then).groupBy("dataset", "coluna", "ano", "ano_anterior", "codigo").agg(F.abs(F.sum("parte")).alias("diferenca"))
    return moved.groupBy("dataset", "coluna", "ano", "ano_anterior").agg((F.sum("diferenca") / 2).alias("distancia"))
