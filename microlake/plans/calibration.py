"""Three-parameter item calibration from answer sheets.

Ability is taken from each candidate's own subject score on the published scale
(score = 500 + 100 theta) and rounded to a 0.1 grid. Spark counts attempts and correct answers
per item and ability bin, before the sheets' characters are joined to the items, so
every item arrives at its fit with at most 81 bins whatever the number of candidates. Each item
is then fitted by maximum a posteriori of the binomial bin counts under
``P(theta) = c + (1 - c) / (1 + exp(-a (theta - b)))`` with weak priors and a deterministic
gradient ascent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.plans.exam import PRESENT, exam_rows, sheet_columns, subject_sheets
from microlake.plans.items import bank, character_counts, sheet_items
from microlake.session import ship_package

GRID_STEP = 0.1
FIT_SCHEMA = (
    "ANO_PROVA string, CO_PROVA string, area string, CO_POSICAO string, CO_ITEM string, TP_LINGUA string, "
    "respostas long, acertos long, a double, b double, c double, NU_PARAM_A double, NU_PARAM_B double, NU_PARAM_C double"
)


def ability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and correct answers per (year, area, booklet, sheet index, ability bin, character)."""
    sheets = subject_sheets(exam_rows(spark, data_dir, sheet_columns(True)))
    ok = (F.col("presenca") == PRESENT) & F.col("respostas").isNotNull() & F.col("nota").isNotNull()
    theta = F.round(F.least(F.greatest((F.col("nota") - 500.0) / 100.0, F.lit(-4.0)), F.lit(4.0)) / GRID_STEP) * GRID_STEP
    sheet = sheets.where(ok).select("NU_ANO", "area", "CO_PROVA", theta.alias("theta"), "respostas")
    return character_counts(sheet, ["NU_ANO", "area", "CO_PROVA", "theta"]).where(F.col("ch") != "9")


# Weak priors (a maximum a posteriori fit, as item calibration commonly uses): log a ~ N(0, 0.5),
# b ~ N(0, 2), and logit(2c) ~ N(-1, 1), which centres the guessing rate near 0.13.
PRIOR_LOG_A = (0.0, 0.5)
PRIOR_B = (0.0, 2.0)
PRIOR_C_LOGIT = (-1.0, 1.0)


def fit_3pl(theta: np.ndarray, n: np.ndarray, r: np.ndarray, steps: int = 1500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximum a posteriori (a, b, c) per item for binomial counts, all items of a batch at once.

    ``theta``, ``n`` and ``r`` are (items x bins) arrays, padded with ``n = 0``. Parameters are
    fitted on unconstrained scales (a = exp(u), c = 0.5 * sigmoid(v)) by Adam with fixed
    settings, so a rerun gives the same numbers. Items without answers get NaN.
    """
    total_n, total_r = n.sum(1), r.sum(1)
    rate = (total_r + 0.5) / (total_n + 1.0)
    u = np.full(len(n), PRIOR_LOG_A[0])
    b = -np.log(rate / (1 - rate))
    w = np.full(len(n), PRIOR_C_LOGIT[0])
    params = np.stack([u, b, w], axis=1)
    m = np.zeros_like(params)
    v = np.zeros_like(params)
    lr, b1, b2, eps = 0.02, 0.9, 0.999, 1e-8
    for t in range(1, steps + 1):
        a = np.exp(params[:, 0:1])
        bb = params[:, 1:2]
        c = 0.5 / (1 + np.exp(-params[:, 2:3]))
        z = 1 / (1 + np.exp(-a * (theta - bb)))
        p = np.clip(c + (1 - c) * z, 1e-9, 1 - 1e-9)
        dl_dp = r / p - (n - r) / (1 - p)
        g = np.stack([
            np.sum(dl_dp * (1 - c) * z * (1 - z) * (theta - bb), 1) * a[:, 0] - (params[:, 0] - PRIOR_LOG_A[0]) / PRIOR_LOG_A[1] ** 2,
            np.sum(dl_dp * -(1 - c) * z * (1 - z) * a, 1) - (params[:, 1] - PRIOR_B[0]) / PRIOR_B[1] ** 2,
            np.sum(dl_dp * (1 - z), 1) * c[:, 0] * (1 - 2 * c[:, 0]) - (params[:, 2] - PRIOR_C_LOGIT[0]) / PRIOR_C_LOGIT[1] ** 2,
        ], axis=1)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        params = params + lr * (m / (1 - b1**t)) / (np.sqrt(v / (1 - b2**t)) + eps)
    a, bb, c = np.exp(params[:, 0]), params[:, 1], 0.5 / (1 + np.exp(-params[:, 2]))
    empty = total_n == 0
    return np.where(empty, np.nan, a), np.where(empty, np.nan, bb), np.where(empty, np.nan, c)


ITEM_KEYS = ["ANO_PROVA", "CO_PROVA", "area", "CO_POSICAO", "CO_ITEM", "TP_LINGUA", "NU_PARAM_A", "NU_PARAM_B", "NU_PARAM_C"]


def _fit_batches(batches):
    for pdf in batches:
        if pdf.empty:
            continue
        width = max(len(x) for x in pdf["bins"])
        theta = np.zeros((len(pdf), width))
        n = np.zeros((len(pdf), width))
        r = np.zeros((len(pdf), width))
        for i, entries in enumerate(pdf["bins"]):
            for j, e in enumerate(entries):
                theta[i, j], n[i, j], r[i, j] = e["theta"], e["n"], e["r"]
        a, b, c = fit_3pl(theta, n, r)
        out = pdf[ITEM_KEYS].copy()
        out["respostas"] = n.sum(1).astype("int64")
        out["acertos"] = r.sum(1).astype("int64")
        out["a"], out["b"], out["c"] = a, b, c
        yield out[["ANO_PROVA", "CO_PROVA", "area", "CO_POSICAO", "CO_ITEM", "TP_LINGUA", "respostas", "acertos", "a", "b", "c", "NU_PARAM_A", "NU_PARAM_B", "NU_PARAM_C"]]


def item_parameter_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted (a, b, c) per item of every booklet and edition, next to the bank's parameters.

    Each item's bins (at most 81, one per ability grid point) are gathered into one row, and
    Arrow batches of items are fitted together on every core. Items that nobody answered have no
    fitted parameters.
    """
    ship_package(spark)
    bins = ability_bins(spark, data_dir).withColumnRenamed("NU_ANO", "ANO_PROVA")
    item_rows = sheet_items(bank(spark, data_dir)).where(F.col("idx").isNotNull())
    joined = item_rows.join(bins, ["ANO_PROVA", "area", "CO_PROVA", "idx"], "left")
    per_bin = joined.groupBy(*ITEM_KEYS, "theta").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("ch") == F.col("TX_GABARITO"), F.col("n")).otherwise(0)).alias("r")
    )
    per_item = per_bin.groupBy(*ITEM_KEYS).agg(F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("theta", "n", "r")))).alias("bins"))
    # Item rows are few (bounded by the bank) but each fit is CPU-heavy: spread them over all cores.
    cores = spark.sparkContext.defaultParallelism
    return per_item.repartition(cores).mapInPandas(_fit_batches, FIT_SCHEMA)
