"""Candidates of an edition as people: their rank, how far their answers explain their scores, and who could be singled out."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.plans import layouts as L
from microlake.plans.exam import all_present, exam_rows
from microlake.plans.loads import FILE_ORDER, latest_delivery_state, split_conflicts, with_file_order
from microlake.plans.reports import eligible_candidates
from microlake.session import ship_package

ATTENDANCE_COLUMNS = [f"TP_PRESENCA_{s}" for s in L.SUBJECTS]
IDENTIFYING = (
    "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA", "TP_NACIONALIDADE", "TP_ST_CONCLUSAO",
    "TP_ANO_CONCLUIU", "TP_ESCOLA", "TP_ENSINO", "IN_TREINEIRO", "CO_MUNICIPIO_PROVA",
)


def places(df: DataFrame, by: Sequence[str], value: str, alias: str) -> DataFrame:
    """``by``, ``value`` and the place of that value in its group: one more than the rows with a higher one.

    Rows are counted by value first. The counts are then added up within whole numbers and over them, so no task sees a whole
    group, however many rows or values it has.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n")).withColumn("__whole", F.floor(value))
    above = lambda keys, order, n: F.coalesce(F.sum(n).over(Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wholes = counts.groupBy(*by, "__whole").agg(F.sum("__n").alias("__n")).select(*by, "__whole", above(by, "__whole", "__n").alias("__above"))
    placed = counts.join(wholes, [*by, "__whole"])
    return placed.select(*by, value, (F.col("__above") + above([*by, "__whole"], value, "__n") + 1).alias(alias))


def candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every candidate by mean score, in the edition and in the test state; equal scores share a place.

    A registration counts once, as its latest file has it, and not at all if that file contradicts itself.
    """
    columns = ["NU_ANO", "SG_UF_PROVA", *ATTENDANCE_COLUMNS, *L.SCORE_COLUMNS]
    rows = with_file_order(exam_rows(spark, data_dir, ["NU_INSCRICAO", *columns, "SOURCE_FILE"])).select("NU_INSCRICAO", *columns, FILE_ORDER)
    once, _ = split_conflicts(latest_delivery_state(None, rows, "NU_INSCRICAO"), "NU_INSCRICAO")
    # In decimal arithmetic, so that rounding at the fourth decimal is exact.
    total = sum((F.col(c).cast("decimal(12,4)") for c in L.SCORE_COLUMNS), F.lit(0).cast("decimal(12,4)"))
    ranked = once.where(all_present()).select("NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", F.round(total / 5, 4).cast("double").alias("nota")).where("nota is not null")
    nationwide, in_state = places(ranked, ["NU_ANO"], "nota", "posicao"), places(ranked, ["NU_ANO", "SG_UF_PROVA"], "nota", "posicao_uf")
    placed = ranked.join(nationwide, ["NU_ANO", "nota"]).join(in_state, ["NU_ANO", "SG_UF_PROVA", "nota"])
    return placed.select("NU_INSCRICAO", "NU_ANO", "SG_UF_PROVA", "nota", "posicao", "posicao_uf")


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose profile and test city nobody else in the edition has, with every column and with each one withheld.

    A profile is unique if its first and last candidate are the same, which needs no list of the candidates behind it. Full profiles
    are worked out first, and those with a column withheld from them. There a profile is two 64-bit sums of its columns' hashes, from
    which a withheld column is taken out again.
    """
    rows = exam_rows(spark, data_dir, ["NU_ANO", "NU_INSCRICAO", *IDENTIFYING])
    # Candidates as numbers, which partial aggregation keeps in place.
    full = rows.groupBy("NU_ANO", *IDENTIFYING).agg(F.min(F.xxhash64("NU_INSCRICAO")).alias("first"), F.max(F.xxhash64("NU_INSCRICAO")).alias("last"))
    marks = [[F.xxhash64(F.lit(half), F.lit(c), F.col(c).isNull(), F.col(c)) for c in IDENTIFYING] for half in (1, 2)]
    hashed = full.select("NU_ANO", "first", "last", *[F.array(*columns).alias(f"marks{half}") for half, columns in enumerate(marks)])
    whole = [F.aggregate(f"marks{half}", F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)).alias(f"all{half}") for half in (0, 1)]
    held = hashed.select("*", *whole)
    without = lambda half, k: F.col(f"all{half}").bitwiseXOR(F.col(f"marks{half}")[k - 1]) if k else F.col(f"all{half}")
    versions = F.array(*[F.struct(F.lit(k).alias("k"), without(0, k).alias("p"), without(1, k).alias("q")) for k in range(len(IDENTIFYING) + 1)])
    each = held.select("NU_ANO", "first", "last", F.inline(versions))
    profiles = each.groupBy("NU_ANO", "k", "p", "q").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    omitted = F.array(*[F.lit(name) for name in ("nenhuma", *IDENTIFYING)])[F.col("k")].alias("omitida")
    alone = profiles.groupBy("NU_ANO", "k").agg(F.count_distinct(F.when(F.col("first") == F.col("last"), F.col("first"))).alias("unicos")).select("NU_ANO", omitted, "unicos")
    candidates = rows.groupBy("NU_ANO").agg(F.count_distinct("NU_INSCRICAO").alias("candidatos"))
    return alone.join(candidates, "NU_ANO").select("NU_ANO", "omitida", "candidatos", "unicos")


def _answer_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each edition and pair of answers: how many rows hold both, and the sum of their scores."""
    for batch in batches:
        for year, rows in batch.groupby("NU_ANO", sort=False):
            levels, indicators = [], []
            for q in L.QUESTIONS:
                code, answers = pd.factorize(rows[q], use_na_sentinel=False)
                levels += [(q, None if pd.isna(a) else a) for a in answers]
                indicators.append(np.eye(len(answers))[code])
            held = np.concatenate(indicators, axis=1)
            counts, sums = held.T @ held, held.T @ (held * rows["y"].to_numpy()[:, None])
            a, b = np.nonzero(np.triu(counts))
            ends = {f"{name}{end}": [levels[i][k] for i in at] for end, at in (("1", a), ("2", b)) for k, name in enumerate("qa")}
            yield pd.DataFrame({"NU_ANO": year} | ends | {"n": counts[a, b].astype("int64"), "y": sums[a, b]})


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """Effects of one edition's answers from the counts and score sums of its answer pairs."""
    alone = pairs[(pairs.q1 == pairs.q2)]
    key = lambda q, a: [(x, None if pd.isna(y) else y) for x, y in zip(q, a)]
    levels = {level: i for i, level in enumerate(key(alone.q1, alone.a1))}
    gram = np.zeros((len(levels), len(levels)))
    i, j = ([levels[x] for x in key(pairs[f"q{end}"], pairs[f"a{end}"])] for end in "12")
    gram[i, j] = gram[j, i] = pairs.n
    held, score = alone.n.to_numpy(float), alone.y.to_numpy(float)
    rows, total = (x[(alone.q1 == L.QUESTIONS[0]).to_numpy()].sum() for x in (held, score))
    # Without the intercept: all answers less their mean.
    effects = np.linalg.solve(gram - np.outer(held, held) / rows + np.eye(len(levels)), score - held * total / rows)
    return pd.DataFrame({"NU_ANO": alone.NU_ANO, "pergunta": alone.q1, "resposta": alone.a1, "candidatos": alone.n, "efeito": effects.round(4) + 0.0})


def score_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score points that go with each questionnaire answer when all other answers are held equal, by edition.

    A ridge regression of the mean score on all answers. It needs only how often each two answers meet and the scores behind them,
    which tasks add up for their own rows, so what an edition's fit gathers doesn't grow with its candidates.
    """
    ship_package(spark)
    score = sum((F.col(c) for c in L.SCORE_COLUMNS), F.lit(0.0)) / 5
    rows = eligible_candidates(spark, data_dir, L.QUESTIONS).select("NU_ANO", score.alias("y"), *[F.col(q).cast("string") for q in L.QUESTIONS]).where("y is not null")
    pairs = rows.mapInPandas(_answer_pairs, "NU_ANO string, q1 string, a1 string, q2 string, a2 string, n long, y double")
    totals = pairs.groupBy("NU_ANO", "q1", "a1", "q2", "a2").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    return totals.groupBy("NU_ANO").applyInPandas(_solve, "NU_ANO string, pergunta string, resposta string, candidatos long, efeito double")
