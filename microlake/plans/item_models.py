"""Item statistics that need more of a candidate than the answer: score, sex, or number of correct answers.

The characters of answer sheets are counted by what an item's statistic needs before they are joined to the items, so an item gathers
counts, whose number doesn't grow with the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.scoring import answer_match_count
from microlake.plans.exam import PRESENT, exam_rows, sheet_columns, subject_sheets
from microlake.plans.items import bank, character_counts, sheet_items
from microlake.session import ship_package

ITEM = ["ANO_PROVA", "CO_PROVA", "CO_POSICAO", "CO_ITEM", "TP_LINGUA"]
_SHEET = ["ANO_PROVA", "area", "CO_PROVA", "idx"]

#: Limits of discrimination, difficulty and guessing.
LOWEST, HIGHEST = np.array([0.01, -10.0, 0.0]), np.array([10.0, 10.0, 0.5])


def item_answers(spark: SparkSession, data_dir: str, by: dict[str, Column], where: Column | str, sums: Sequence[str] = ()) -> DataFrame:
    """``n`` answers (and sums of numeric columns) per item of the bank, ``certo`` (whether they are right) and the columns ``by``.

    ``by`` and ``where`` may use ``TP_SEXO``, ``nota``, ``respostas`` and ``gabarito`` of an attended test. Items that nobody answered
    have one row with NULL in all of these. Characters ``9`` are no answers: the item belongs to the other language.
    """
    sheets = subject_sheets(exam_rows(spark, data_dir, [*sheet_columns(), "TP_SEXO"]), keep=["NU_ANO", "TP_SEXO"])
    attended = sheets.where((F.col("presenca") == PRESENT) & F.col("respostas").isNotNull()).where(where)
    sheet = attended.select(F.col("NU_ANO").alias("ANO_PROVA"), "area", "CO_PROVA", *[c.alias(name) for name, c in by.items()], *sums, "respostas")
    counts = character_counts(sheet, ["ANO_PROVA", "area", "CO_PROVA", *by], sums).where(F.col("ch") != "9")
    items = sheet_items(bank(spark, data_dir)).select(*_SHEET, "CO_POSICAO", "CO_ITEM", "TP_LINGUA", "TX_GABARITO")
    right = (F.col("ch") == F.col("TX_GABARITO")).alias("certo")
    return items.join(counts, _SHEET, "left").groupBy(*ITEM, *by, right).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in sums])


def item_bias_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mantel-Haenszel odds ratio of each item between men and women with equally many correct answers; above 1 it favours men."""
    by = {"sexo": F.col("TP_SEXO"), "acertos": answer_match_count("respostas", "gabarito")}
    counts = item_answers(spark, data_dir, by, F.col("TP_SEXO").isin("M", "F") & F.col("gabarito").isNotNull())
    cell = lambda sex, right: F.coalesce(F.sum(F.when((F.col("sexo") == sex) & (F.col("certo") == right), F.col("n"))), F.lit(0))
    tables = counts.groupBy(*ITEM, "acertos").agg(cell("M", True).alias("a"), cell("M", False).alias("b"), cell("F", True).alias("c"), cell("F", False).alias("d"))
    total = F.expr("nullif(a + b + c + d, 0)")
    for_men, for_women = F.sum(F.col("a") * F.col("d") / total), F.sum(F.col("b") * F.col("c") / total)
    return tables.groupBy(*ITEM).agg(F.sum(F.expr("a + b")).alias("homens"), F.sum(F.expr("c + d")).alias("mulheres"), F.try_divide(for_men, for_women).alias("razao"))


def log_likelihood(params: np.ndarray, theta: np.ndarray, right: np.ndarray, wrong: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean log-likelihood of each item, its gradient by (a, b, c), and the sum of the answers' squared gradients.

    One row of each array is an item; right and wrong are the shares of its answers at each theta.
    """
    a, b, c = (params[:, k : k + 1] for k in range(3))
    s = 1 / (1 + np.exp(-np.clip(a * (theta - b), -700, 700)))
    t = 1 / (1 + np.exp(np.clip(a * (theta - b), -700, 700)))  # 1 - s, exact where s is almost 1
    p, q = np.maximum(c + (1 - c) * s, 1e-300), np.maximum((1 - c) * t, 1e-300)
    value = (right * np.log(p) + wrong * np.log(q)).sum(1)
    slope = (1 - c) * s * t
    by_param = np.stack([slope * (theta - b), -slope * a, t], axis=2)
    score = (right / p - wrong / q)[:, :, None] * by_param
    weight = right / p**2 + wrong / q**2
    return value, score.sum(1), np.einsum("ij,ijk,ijl->ikl", np.minimum(weight, 1e12), by_param, by_param)


def _starts() -> np.ndarray:
    """A grid over all parameters, dense where abilities lie."""
    a = np.array([0.01, 0.15, 0.3, 0.5, 0.8, 1.2, 1.7, 2.4, 3.4, 5.0, 7.0, 10.0])
    b = np.concatenate([[-10, -8, -6.5], np.arange(-55, 56) / 10, [6.5, 8, 10]])
    return np.stack([x.ravel() for x in np.meshgrid(a, b, np.arange(0, 11) / 20, indexing="ij")], axis=1)


def fit_items(theta: np.ndarray, right: np.ndarray, wrong: np.ndarray, starts: int = 4, steps: int = 60) -> np.ndarray:
    """The (a, b, c) that maximise each item's mean log-likelihood within the limits; arrays as in :func:`log_likelihood`.

    The likelihood can have several peaks. Every point of a grid is tried on abilities rounded to 0.1, which is one matrix
    product for all items. The best points of different discrimination are then improved on the exact abilities by damped scoring
    steps that never go down, and the best of them wins.
    """
    grid, centres = _starts(), np.arange(-60, 61) / 10
    cell = np.clip(np.rint(theta * 10).astype(int) + 60, 0, 120)
    rough = np.zeros((2, len(theta), 121))
    rows = np.arange(len(theta))[:, None]
    np.add.at(rough[0], (rows, cell), right)
    np.add.at(rough[1], (rows, cell), wrong)
    a, b, c = (grid[:, k : k + 1] for k in range(3))
    s = 1 / (1 + np.exp(-np.clip(a * (centres - b), -700, 700)))
    log_p, log_q = np.log(np.maximum(c + (1 - c) * s, 1e-45)), np.log(np.maximum((1 - c) * (1 - s), 1e-45))
    value = (rough[0] @ log_p.T + rough[1] @ log_q.T).reshape(len(theta), 12, -1)
    peak = value.argmax(2) + np.arange(12) * value.shape[2]
    order = np.argsort(-value.max(2), axis=1)[:, :starts]
    params = grid[np.take_along_axis(peak, order, 1)].reshape(-1, 3)

    theta, right, wrong = (np.repeat(x, starts, axis=0) for x in (theta, right, wrong))
    damping = np.full(len(params), 1e-3)
    best, slope, curve = log_likelihood(params, theta, right, wrong)
    for _ in range(steps):
        # Parameters at a limit that the slope pushes against stay there.
        free = ~((params <= LOWEST) & (slope < 0) | (params >= HIGHEST) & (slope > 0))
        scale = np.einsum("ijj->ij", curve) + 1e-9
        system = curve * (free[:, :, None] & free[:, None, :]) + np.einsum("ij,jk->ijk", np.where(free, scale * damping[:, None], 1.0), np.eye(3))
        tried = np.clip(params + np.linalg.solve(system, (slope * free)[:, :, None])[:, :, 0], LOWEST, HIGHEST)
        new, new_slope, new_curve = log_likelihood(tried, theta, right, wrong)
        up = new >= best
        params[up], best[up], slope[up], curve[up] = tried[up], new[up], new_slope[up], new_curve[up]
        damping = np.clip(np.where(up, damping / 5, damping * 8), 1e-9, 1e9)
    winner = best.reshape(-1, starts).argmax(1) + np.arange(0, len(best), starts)
    return params[winner]


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 64):
            items = batch.iloc[first : first + 64].reset_index(drop=True)
            width = max(1, max(len(p) for p in items["points"]))
            theta, right, wrong = np.zeros((3, len(items), width))
            for i, points in enumerate(items["points"]):
                for j, p in enumerate(points):
                    theta[i, j], (right if p["certo"] else wrong)[i, j] = p["theta"], p["n"]
            answers = right.sum(1) + wrong.sum(1)
            share = np.maximum(answers, 1)[:, None]
            params = np.where(answers[:, None] > 0, fit_items(theta, right / share, wrong / share), np.nan)
            out = items[ITEM].assign(respostas=answers.astype("int64"))
            yield out.assign(**{f"NU_PARAM_{name}": pd.array(params[:, k], dtype="Float64") for k, name in enumerate("ABC")})


def item_parameter_calibration_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood discrimination, difficulty and guessing of every item, with ability taken from the candidate's own score.

    Answers are gathered by whole score points, right and wrong ones apart, each group at its mean ability. That leaves at most about
    2,000 points an item and moves the mean log-likelihood by less than 0.0004 even at the steepest discrimination.
    """
    ship_package(spark)
    counts = item_answers(spark, data_dir, {"ponto": F.floor("nota")}, "nota is not null", sums=["nota"])
    theta = (F.col("nota") / F.col("n") - 500) / 100
    point = F.when(F.col("n") > 0, F.struct(theta.alias("theta"), F.col("n").cast("double").alias("n"), "certo"))
    items = counts.groupBy(*ITEM).agg(F.sort_array(F.collect_list(point)).alias("points"))
    # Items are few, but each one's fit takes long.
    spread = items.repartition(spark.sparkContext.defaultParallelism, *ITEM)
    return spread.mapInPandas(_fit, ", ".join(f"{c} string" for c in ITEM) + ", respostas long, NU_PARAM_A double, NU_PARAM_B double, NU_PARAM_C double")
