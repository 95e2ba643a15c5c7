"""Composite-score reports over eligible exam candidates.

A report groups eligible candidates by edition and one or two coded answers and returns one
composite score, ``nota``: the mean of the five per-subject medians (or means), each median
exact and skipping its own NULLs. The generic :func:`score_report` covers every preset.

The questionnaire dimension of the gold star carries the same answers, so a report can equally
run on ``star_join(fact, questionnaire)``; reading the exam rows directly saves that join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.codes import decode_codes
from microlake.operators.aggregates import approx_median_composite, mean_composite, median_composite
from microlake.plans import layouts as L
from microlake.plans.dictionary import codebooks
from microlake.plans.exam import eligible, exam_rows

INCOME_BANDS = {
    "A": "(A) Nenhuma renda", "B": "(B) Até 1000", "C": "(C) Entre 1000 e 1500", "D": "(D) Entre 1500 e 2000",
    "E": "(E) Entre 2000 e 2500", **{k: "(F) Acima 2500" for k in "FGHIJKLMNOPQ"},
}
COUNT_BANDS = {"A": "0", "B": "1", "C": "2", "D": "3", "E": "4"}
INTERNET_BANDS = {"A": "Não", "B": "Sim"}


def eligible_candidates(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Eligible rows of both exam tables with the five scores and the requested answers."""
    cols = ["NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + list(L.SCORE_COLUMNS)
    cols += [c for c in extra if c not in cols]
    return eligible(exam_rows(spark, data_dir, cols))


def score_report(
    candidates: DataFrame,
    year_alias: str,
    groups: Sequence[tuple[str, str, Mapping[str, str]]],
    metric: str = "median",
    drop_unmatched: bool = True,
    order: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Composite score by edition and coded answers.

    ``groups`` is ``[(source column, output name, code -> bucket)]``. With ``drop_unmatched``
    rows whose code is outside a bucket list are dropped (bucketed presets); without it an
    unknown code or NULL forms its own NULL group (the generic template). ``metric`` is
    ``median`` (exact), ``median_approx`` or ``mean``.
    """
    keyed = candidates.select(
        F.col("NU_ANO").alias(year_alias),
        *[decode_codes(src, codes).alias(name) for src, name, codes in groups],
        *L.SCORE_COLUMNS,
    )
    if drop_unmatched:
        for _, name, _ in groups:
            keyed = keyed.where(F.col(name).isNotNull())
    keys = [year_alias] + [name for _, name, _ in groups]
    if metric == "median":
        out = median_composite(keyed, keys, L.SCORE_COLUMNS)
    elif metric == "median_approx":
        out = approx_median_composite(keyed, keys, L.SCORE_COLUMNS, accuracy)
    elif metric == "mean":
        out = mean_composite(keyed, keys, L.SCORE_COLUMNS)
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if order else out


def report_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite by edition and mobile phones in the household (0 to 4 or more)."""
    return score_report(eligible_candidates(spark, data_dir, ["Q022"]), "ano_prova_celular", [("Q022", "celular", COUNT_BANDS)])


def report_phones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phones report with approximate medians (rank error about n / 10000 per median)."""
    return score_report(
        eligible_candidates(spark, data_dir, ["Q022"]), "ano_prova_celular", [("Q022", "celular", COUNT_BANDS)], metric="median_approx"
    )


def report_computers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite by edition and computers in the household."""
    return score_report(
        eligible_candidates(spark, data_dir, ["Q024"]), "ano_prova_computador", [("Q024", "computador", COUNT_BANDS)], metric="mean"
    )


def report_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite by edition and household internet access."""
    return score_report(eligible_candidates(spark, data_dir, ["Q025"]), "ano_prova_internet", [("Q025", "internet", INTERNET_BANDS)])


def report_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite by edition and family income, seventeen brackets folded into six."""
    return score_report(eligible_candidates(spark, data_dir, ["Q006"]), "ano_prova_salario", [("Q006", "salario", INCOME_BANDS)])


def report_template(
    spark: SparkSession, data_dir: str, dimension: str | None = "Q024", question: str = "Q025", metric: str = "median"
) -> DataFrame:
    """Generic report by edition, an optional extra dimension and one question, each decoded to
    its label and named as in the gold questionnaire; NULL and unknown codes form their own
    group. ``metric`` is ``median``, ``median_approx`` or ``mean``. Preset: computers by internet.

    Labels other than those of household assets are the data dictionary's for the layout from 2017 on."""
    cols = [c for c in (dimension, question) if c is not None]
    books = L.HOUSEHOLD_ASSETS if set(cols) <= set(L.HOUSEHOLD_ASSETS) else codebooks(spark, data_dir, "exam_entries") | L.HOUSEHOLD_ASSETS
    groups = [(c, L.QUESTION_NAMES.get(c, c).lower(), books[c]) for c in cols]
    return score_report(eligible_candidates(spark, data_dir, cols), "ano_prova", groups, metric, drop_unmatched=False)


def report_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite by edition and type of secondary school; unknown types form a NULL group."""
    return score_report(
        eligible_candidates(spark, data_dir, ["TP_ESCOLA"]), "ano_prova", [("TP_ESCOLA", "tipo_escola", L.SCHOOL_TYPE)],
        drop_unmatched=False, order=False,
    )


def report_by_school_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite and candidate count by edition and state of the candidate's school."""
    cands = eligible_candidates(spark, data_dir)
    meds = [F.percentile(F.col(c), F.lit(0.5)) for c in L.SCORE_COLUMNS]
    return cands.groupBy(F.col("NU_ANO").alias("ano_prova"), "SG_UF_ESC").agg(
        F.count(F.lit(1)).alias("candidatos"), ((meds[0] + meds[1] + meds[2] + meds[3] + meds[4]) / F.lit(5.0)).alias("nota")
    )


def report_by_race_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median composite by edition, declared race (decoded) and sex; unknown codes form a NULL group."""
    cands = eligible_candidates(spark, data_dir, ["TP_COR_RACA", "TP_SEXO"])
    keyed = cands.select(
        F.col("NU_ANO").alias("ano_prova"), decode_codes("TP_COR_RACA", L.RACE).alias("cor_raca"), F.col("TP_SEXO").alias("sexo"), *L.SCORE_COLUMNS
    )
    meds = [F.percentile(F.col(c), F.lit(0.5)) for c in L.SCORE_COLUMNS]
    return keyed.groupBy("ano_prova", "cor_raca", "sexo").agg(
        F.count(F.lit(1)).alias("candidatos"), ((meds[0] + meds[1] + meds[2] + meds[3] + meds[4]) / F.lit(5.0)).alias("nota")
    )
