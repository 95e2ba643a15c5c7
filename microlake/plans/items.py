"""The item bank: parsing, the silver load, summaries, and the link between answer sheets and items.

Sheet character ``i`` of subject S and booklet ``CO_PROVA`` maps to a booklet position: CN, CH
and MT run from their first position (91, 46, 136); LC holds five English items (positions
1-5, language 0), then five Spanish items (positions 1-5, language 1), then positions 6-45.
:func:`sheet_items` turns every item row into its sheet index once, so sheets never join the
item bank row by row: they are exploded to ``(booklet, index, character)`` and pre-aggregated
before they meet the (small) item side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microlake.functions.numbers import digits_to_int
from microlake.operators.aggregates import map_by_group
from microlake.operators.shape import spread_to_cores
from microlake.operators.windows import dense_renumber, keep_first
from microlake.plans import layouts as L
from microlake.plans.exam import PRESENT, exam_rows, file_year, sheet_columns, subject_sheets
from microlake.session import read_table, run_folder, ship_package
from microlake.sources.lake import partition_schema, partition_values, read_partitioned, replace_partitions
from microlake.sources.text import parse_delimited_lines

#: The last character of an answer sheet that :func:`sheet_index` gives to a position.
LAST_PLACE = 50
#: How many sheets are counted in one go.
SHEETS_AT_ONCE = 100_000
ITEM_KEY = ["CO_ITEM", "CO_POSICAO", "CO_PROVA", "SOURCE_FILE"]


def items_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw item-bank lines (header skipped) with the fixed 14-column layout, by position."""
    lines = read_table(spark, data_dir, "item_file_lines").where(F.col("LINE_NO") > 1)
    return parse_delimited_lines(lines, "LINE", L.ITEM_COLUMNS, keep=["FILE_NAME", "LINE_NO"])


def bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item bank with exact repeats removed and the edition year taken from the file name."""
    items = read_table(spark, data_dir, "exam_items").dropDuplicates(ITEM_KEY)
    return items.withColumn("ANO_PROVA", file_year())


# ---------------------------------------------------------------------------------------------
# Silver load

def silver_items(items: DataFrame) -> DataFrame:
    """Renumber items densely within (year, area, booklet) in string order, keep the row with the
    smallest position (as a string) per (year, booklet, item), and nest its info."""
    df = items.withColumn("ANO_PROVA", file_year()) if "ANO_PROVA" not in items.columns else items
    df = dense_renumber(df, "CO_ITEM", ["ANO_PROVA", "SG_AREA", "CO_PROVA"])
    df = keep_first(df.select("ANO_PROVA", "CO_PROVA", "CO_ITEM", *L.ITEM_INFO), ["ANO_PROVA", "CO_PROVA", "CO_ITEM"], [F.col("CO_POSICAO").asc()])
    return df.select("CO_PROVA", "CO_ITEM", F.struct(*L.ITEM_INFO).alias("INFO_ITEM"), "ANO_PROVA")


def load_items_silver(items: DataFrame, table_path: str, years) -> None:
    """Load editions into the year-partitioned silver table; each listed year is replaced whole,
    all of them in one write pass."""
    years = list(years)
    silver = silver_items(items)
    replace_partitions(silver.where(F.col("ANO_PROVA").isin(years)), table_path, "ANO_PROVA", years)


def read_items_silver(spark: SparkSession, table_path: str, like: DataFrame) -> DataFrame:
    """Read the silver item table back with ``ANO_PROVA`` as a string."""
    return read_partitioned(spark, table_path, partition_schema(like, "ANO_PROVA")).select(
        "ANO_PROVA", "CO_PROVA", "CO_ITEM", "INFO_ITEM"
    )


def items_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver item table year by year into a partitioned table and read it back."""
    items = read_table(spark, data_dir, "exam_items")
    path = f"{run_folder(spark, 'items-silver')}/itens-prova"
    silver = silver_items(items)
    load_items_silver(items, path, partition_values(items.select(file_year().alias("ANO_PROVA")), "ANO_PROVA"))
    return read_items_silver(spark, path, silver)


def item_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map per (year, booklet) from renumbered item to its info struct."""
    silver = items_silver_build(spark, data_dir)
    return map_by_group(silver, ["ANO_PROVA", "CO_PROVA"], "CO_ITEM", "INFO_ITEM", "INFO_ITEM")


# ---------------------------------------------------------------------------------------------
# Summaries

def items_abandoned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items and abandoned items per edition and area."""
    items = read_table(spark, data_dir, "exam_items").select(file_year().alias("ano"), "SG_AREA", "CO_ITEM", "IN_ITEM_ABAN")
    return items.groupBy("ano", "SG_AREA").agg(
        F.count_distinct("CO_ITEM").alias("itens"),
        F.count_distinct(F.when(F.col("IN_ITEM_ABAN") == "1", F.col("CO_ITEM"))).alias("abandonados"),
    )


def item_reuse_across_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items used in two or more editions, with first and last use and booklets holding them."""
    items = read_table(spark, data_dir, "exam_items").select("CO_ITEM", file_year().alias("ano"), "CO_PROVA").distinct()
    per = items.groupBy("CO_ITEM").agg(
        F.count_distinct("ano").alias("edicoes"), F.min("ano").alias("primeira"), F.max("ano").alias("ultima"),
        F.count(F.lit(1)).alias("cadernos"),
    )
    return per.where(F.col("edicoes") >= 2)


# ---------------------------------------------------------------------------------------------
# Sheets and items

def sheet_index(area: Column, position: Column, language: Column) -> Column:
    """Sheet character index of a booklet position, NULL where the position has none."""
    lc = (
        F.when((position >= 1) & (position <= 5) & (language == "0"), position)
        .when((position >= 1) & (position <= 5) & (language == "1"), position + 5)
        .when((position >= 6) & (position <= 45), position + 5)
    )
    out = F.when(area == "LC", lc)
    for s in ("CH", "CN", "MT"):
        first = L.FIRST_POSITION[s]
        out = out.when((area == s) & (position >= first) & (position < first + 45), position - first + 1)
    return out


def position_area(position: Column) -> Column:
    """Subject of a booklet position (LC 1-45, CH 46-90, CN 91-135, MT 136-180)."""
    return (
        F.when((position >= 1) & (position <= 45), "LC")
        .when((position >= 46) & (position <= 90), "CH")
        .when((position >= 91) & (position <= 135), "CN")
        .when((position >= 136) & (position <= 180), "MT")
    )


def sheet_items(items: DataFrame) -> DataFrame:
    """Distinct item rows with ``area`` and ``idx``: the sheet subject and character they answer."""
    pos = digits_to_int("CO_POSICAO")
    return items.withColumn("area", position_area(pos)).withColumn("idx", sheet_index(F.col("area"), pos, F.col("TP_LINGUA")))


def _character_counts(rows: pa.Table, keys: Sequence[str], sums: Sequence[str]) -> pa.Table:
    """The rows of :func:`character_counts` for some sheets."""
    group = rows.select(keys).to_pandas().groupby(list(keys), sort=False, dropna=False).ngroup().to_numpy()
    sheets = rows["respostas"].to_numpy()
    size = np.fromiter(map(len, sheets), int, len(sheets))
    width = max(1, size.max())
    chars = sheets.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    seen = np.bincount(chars.ravel()) > 0
    letters, letter = np.flatnonzero(seen), np.cumsum(seen) - 1
    held = np.arange(width) < size[:, None]
    cell = ((group[:, None] * width + np.arange(width)) * len(letters) + letter[chars])[held]
    found, cell = np.unique(cell, return_inverse=True) if (group.max() + 1) * width * len(letters) > 4 * chars.size else (None, cell)
    n = np.bincount(cell)
    at = np.flatnonzero(n)
    totals = {c: np.bincount(cell, np.repeat(rows[c].to_numpy(), size))[at] for c in sums}
    place, which = np.divmod(at if found is None else found, len(letters))
    out = rows.select(keys).take(np.unique(group, return_index=True)[1][place // width])
    counted = {"idx": (place % width + 1).astype("int32"), "ch": np.array([*map(chr, letters)], object)[which], "n": n[at]} | totals
    return pa.table([*out.columns, *map(pa.array, counted.values())], [*keys, *counted])


def character_counts(sheets: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """``n`` sheets (and sums of double columns) for each ``keys``, place ``idx`` and character ``ch`` of the answers ``respostas``.

    Sheets of one group are brought together whole, as one row each, and their characters are counted there in arrays. Exploded to
    characters they would be some fifty times as many rows, of more kinds than a task can hold. Places that no item has are left out.
    """
    ship_package(sheets.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting, n = [*waiting, batch], n + batch.num_rows
            if n >= SHEETS_AT_ONCE:
                yield from _character_counts(pa.Table.from_batches(waiting), keys, sums).to_batches()
                waiting, n = [], 0
        if n:
            yield from _character_counts(pa.Table.from_batches(waiting), keys, sums).to_batches()

    rows = sheets.where("respostas is not null").select(*keys, *sums, F.substring("respostas", 1, LAST_PLACE).alias("respostas"))
    counted = {"idx": T.IntegerType(), "ch": T.StringType(), "n": T.LongType()} | {c: T.DoubleType() for c in sums}
    types = T.StructType([*rows.select(*keys).schema, *[T.StructField(name, kind) for name, kind in counted.items()]])
    # Sorted, so that the sheets counted in one go belong to few groups.
    parts = rows.hint("rebalance", *keys).sortWithinPartitions(*keys).mapInArrow(count, types)
    return parts.groupBy(*keys, "idx", "ch").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in sums])


def sheet_characters(sheets: DataFrame) -> DataFrame:
    """Explode answer sheets of attended tests to ``(NU_ANO, area, CO_PROVA, idx, ch)`` rows."""
    attended = spread_to_cores(sheets.where((F.col("presenca") == PRESENT) & F.col("respostas").isNotNull()))
    chars = attended.select("NU_ANO", "area", "CO_PROVA", F.posexplode(F.split("respostas", "")).alias("pos", "ch"))
    return chars.where(F.length("ch") == 1).select("NU_ANO", "area", "CO_PROVA", (F.col("pos") + 1).alias("idx"), "ch")


def item_correct_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, correct answers and their share for every item row of every booklet."""
    sheets = subject_sheets(exam_rows(spark, data_dir, sheet_columns(False)), with_scores=False)
    counts = sheet_characters(sheets).groupBy("NU_ANO", "area", "CO_PROVA", "idx", "ch").agg(F.count(F.lit(1)).alias("n"))
    items = sheet_items(bank(spark, data_dir))
    joined = items.join(
        counts.withColumnRenamed("NU_ANO", "ANO_PROVA"), on=["ANO_PROVA", "area", "CO_PROVA", "idx"], how="left"
    )
    out = joined.groupBy("ANO_PROVA", "CO_PROVA", "CO_POSICAO", "CO_ITEM", "TP_LINGUA").agg(
        F.coalesce(F.sum(F.when(F.col("ch") != "9", F.col("n"))), F.lit(0)).cast("bigint").alias("tentativas"),
        F.coalesce(F.sum(F.when((F.col("ch") != "9") & (F.col("ch") == F.col("TX_GABARITO")), F.col("n"))), F.lit(0)).cast("bigint").alias("acertos"),
    )
    return out.withColumn("taxa", F.when(F.col("tentativas") > 0, F.col("acertos") / F.col("tentativas")))


def booklet_keys(items: DataFrame) -> DataFrame:
    """Expected key string per (year, area, booklet): the items' keys in sheet order."""
    mapped = sheet_items(items).where(F.col("idx").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("idx", "TX_GABARITO")))
    return mapped.groupBy("ANO_PROVA", "area", "CO_PROVA").agg(
        F.array_join(F.transform(entries, lambda e: e["TX_GABARITO"]), "").alias("esperado")
    )


def answer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets per booklet and how many print a key that differs from the item bank's."""
    sheets = subject_sheets(exam_rows(spark, data_dir, sheet_columns(False)), with_scores=False)
    printed = sheets.where(F.col("gabarito").isNotNull() & F.col("CO_PROVA").isNotNull()).groupBy(
        "NU_ANO", "area", "CO_PROVA", "gabarito"
    ).agg(F.count(F.lit(1)).alias("n"))
    expected = booklet_keys(bank(spark, data_dir)).withColumnRenamed("ANO_PROVA", "NU_ANO")
    joined = printed.join(expected, on=["NU_ANO", "area", "CO_PROVA"], how="left")
    diverge = F.col("esperado").isNull() | (F.col("gabarito") != F.col("esperado"))
    return joined.groupBy("NU_ANO", "area", "CO_PROVA").agg(
        F.sum("n").cast("bigint").alias("folhas"),
        F.sum(F.when(diverge, F.col("n")).otherwise(0)).cast("bigint").alias("divergentes"),
    )


# ---------------------------------------------------------------------------------------------
# Ability (three-parameter logistic model)

THETA_GRID = np.round(np.arange(-400, 401) / 100.0, 2)


def booklet_parameters(items: DataFrame) -> DataFrame:
    """Per (year, area, booklet): parallel arrays over sheet index of key, usability and a, b, c.

    One booklet holds at most 50 sheet positions, so each row is small and bounded.
    """
    mapped = sheet_items(items).where(F.col("idx").isNotNull())
    usable = (F.col("IN_ITEM_ABAN") == "0") & F.col("NU_PARAM_A").isNotNull() & F.col("NU_PARAM_B").isNotNull() & F.col("NU_PARAM_C").isNotNull()
    one = mapped.select(
        "ANO_PROVA", "area", "CO_PROVA", "idx", "CO_ITEM", "TX_GABARITO", F.coalesce(usable, F.lit(False)).alias("ok"),
        "NU_PARAM_A", "NU_PARAM_B", "NU_PARAM_C",
    )
    one = keep_first(one, ["ANO_PROVA", "area", "CO_PROVA", "idx"], [F.col("CO_ITEM")])
    e = F.array_sort(F.collect_list(F.struct("idx", "TX_GABARITO", "ok", "NU_PARAM_A", "NU_PARAM_B", "NU_PARAM_C")))
    return one.groupBy("ANO_PROVA", "area", "CO_PROVA").agg(e.alias("itens"))


def _booklet_matrices(entries: list) -> tuple | None:
    """Usable items of one booklet as (0-based sheet positions, keys, ln P, ln(1 - P)) on the grid."""
    usable = [e for e in entries if e["ok"]]
    if not usable:
        return None
    pos = np.array([e["idx"] for e in usable], dtype=np.int64) - 1
    key = np.array([e["TX_GABARITO"] or "" for e in usable], dtype="U1")
    a = np.array([e["NU_PARAM_A"] for e in usable], dtype=float)[:, None]
    b = np.array([e["NU_PARAM_B"] for e in usable], dtype=float)[:, None]
    c = np.array([e["NU_PARAM_C"] for e in usable], dtype=float)[:, None]
    p = c + (1.0 - c) / (1.0 + np.exp(-a * (THETA_GRID[None, :] - b)))
    with np.errstate(divide="ignore"):
        lp, lq = np.log(p), np.log(1.0 - p)
    # ln 0 is minus infinity; a huge finite floor keeps 0 * ln 0 at 0 inside the matrix product.
    return pos, key, np.maximum(lp, -1e300), np.maximum(lq, -1e300)


def grid_theta(batch: pd.DataFrame, matrices: Callable[[tuple], tuple | None]) -> pd.DataFrame:
    """Grid maximum-likelihood ability for each row of a batch, one matrix product per booklet.

    The log-likelihood at every grid point is ``right @ ln P + wrong @ ln(1 - P)``, with ``right``
    and ``wrong`` the 0/1 matrices of used items answered correctly and incorrectly; the first
    (smallest) maximising grid point wins.
    """
    n = len(batch)
    itens = np.zeros(n, dtype=np.int32)
    prof = np.full(n, np.nan)
    groups = batch.groupby(["NU_ANO", "area", "CO_PROVA"], dropna=False, sort=False).indices
    for gkey, rows in groups.items():
        mats = matrices(gkey)
        if mats is None:
            continue
        pos, key, lp, lq = mats
        sheets = batch["respostas"].iloc[rows].tolist()
        width = max(int(pos.max()) + 1, max(len(x) for x in sheets))
        chars = np.array([x.ljust(width, "#") for x in sheets], dtype=f"U{width}").view("U1").reshape(len(sheets), width)
        padded = np.array([len(x) for x in sheets])[:, None] <= pos[None, :]
        picked = chars[:, pos]
        used = (picked != "9") & ~padded
        right = (used & (picked == key[None, :])).astype(float)
        wrong = used.astype(float) - right
        ll = right @ lp + wrong @ lq
        counts = used.sum(1).astype(np.int32)
        best = THETA_GRID[np.argmax(ll, axis=1)]
        itens[rows] = counts
        prof[rows] = np.where(counts > 0, 500.0 + 100.0 * best, np.nan)
    return pd.DataFrame(
        {
            "NU_INSCRICAO": batch["NU_INSCRICAO"].values,
            "NU_ANO": batch["NU_ANO"].values,
            "area": batch["area"].values,
            "itens": itens,
            "proficiencia": pd.array(prof, dtype="Float64"),
        }
    )


def irt_ability_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid maximum-likelihood ability (500 + 100 theta, theta on -4.00..4.00) per exam row and
    attended subject, from the sheet and the bank's three-parameter item model.

    The booklet parameters (one row of at most 50 items per booklet of the bank, however many candidates
    sat it) go to the Python workers, which prepare each booklet when they first meet it; the sheets
    themselves stream through Arrow batches and never leave the executors. Proficiency is NULL where
    no item is usable.
    """
    sheets = subject_sheets(exam_rows(spark, data_dir, sheet_columns(False)), with_scores=False)
    attended = sheets.where((F.col("presenca") == PRESENT) & F.col("respostas").isNotNull()).select(
        "NU_INSCRICAO", "NU_ANO", "area", "CO_PROVA", "respostas"
    )
    ship_package(spark)
    params = booklet_parameters(bank(spark, data_dir)).toLocalIterator()
    raw = spark.sparkContext.broadcast({(r["ANO_PROVA"], r["area"], r["CO_PROVA"]): [e.asDict() for e in r["itens"]] for r in params})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrices = cache(lambda booklet: _booklet_matrices(raw.value.get(booklet, [])))
        for batch in batches:
            yield grid_theta(batch, matrices)

    return spread_to_cores(attended).mapInPandas(run, "NU_INSCRICAO string, NU_ANO string, area string, itens int, proficiencia double")
