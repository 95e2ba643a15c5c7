"""Exam editions: layout alignment, scoring, decoding, monitoring and distribution reports.

Both exam tables (the 2016 layout and the layout from 2017 on) are read together; columns are
matched by name, so the older layout's CH-before-CN score order cannot swap subjects. Readers
select only the columns a job needs, and Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.codes import decode_codes
from microlake.functions.scoring import answer_match_count
from microlake.operators.codes import one_hot
from microlake.plans import layouts as L
from microlake.session import read_table, run_folder
from microlake.sources.lake import store_by
from microlake.sources.text import align_layouts

EXAM_TABLES = ("exam_entries", "exam_entries_legacy")
PRESENT = "1"


def exam_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current-layout and 2016-layout exam tables."""
    return read_table(spark, data_dir, EXAM_TABLES[0]), read_table(spark, data_dir, EXAM_TABLES[1])


def exam_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of both exam tables, repeats kept, aligned by name to ``columns``.

    The default is the current layout plus ``SOURCE_FILE``. Columns only in the 2016 layout are
    dropped.
    """
    cols = list(columns) if columns is not None else list(L.EXAM_COLUMNS) + ["SOURCE_FILE"]
    return align_layouts(exam_tables(spark, data_dir), cols)


def file_year(col: Column | str = "SOURCE_FILE") -> Column:
    """The four-digit year in a file name, NULL if there is none."""
    c = F.col(col) if isinstance(col, str) else col
    y = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(y != F.lit(""), y)


def all_present() -> Column:
    """All four tests attended (codes compare exactly)."""
    return (
        (F.col("TP_PRESENCA_CN") == PRESENT)
        & (F.col("TP_PRESENCA_CH") == PRESENT)
        & (F.col("TP_PRESENCA_LC") == PRESENT)
        & (F.col("TP_PRESENCA_MT") == PRESENT)
    )


def eligible(df: DataFrame) -> DataFrame:
    """Candidates with a school city and state who sat all four tests."""
    return df.where(F.col("NO_MUNICIPIO_ESC").isNotNull() & F.col("SG_UF_ESC").isNotNull() & all_present())


# ---------------------------------------------------------------------------------------------
# Layout union

def exam_layout_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts in the current layout's shape, written as one table and read back."""
    union = exam_rows(spark, data_dir)
    path = f"{run_folder(spark, 'exam-layout-union')}/exam"
    union.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return out.select(
        "NU_INSCRICAO", "NU_ANO", "CO_PROVA_CN", "CO_PROVA_CH", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC",
        "NU_NOTA_MT", "NU_NOTA_REDACAO", "Q005", "Q027", "SOURCE_FILE",
    )


# ---------------------------------------------------------------------------------------------
# Scoring and decoding

def with_correct_counts(df: DataFrame, subjects: Sequence[str] = L.SUBJECTS) -> DataFrame:
    """Add ``ACERTOS_<S>``: matches between each answer sheet and its booklet key."""
    return df.withColumns({f"ACERTOS_{s}": answer_match_count(f"TX_RESPOSTAS_{s}", f"TX_GABARITO_{s}") for s in subjects})


def score_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct answers per subject for every exam row."""
    cols = ["NU_INSCRICAO", "NU_ANO"] + [f"TX_{k}_{s}" for s in L.SUBJECTS for k in ("RESPOSTAS", "GABARITO")]
    df = exam_rows(spark, data_dir, cols)
    return df.select(
        "NU_INSCRICAO", "NU_ANO", *[answer_match_count(f"TX_RESPOSTAS_{s}", f"TX_GABARITO_{s}").alias(f"ACERTOS_{s}") for s in L.SUBJECTS]
    )


def decode_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance, language and essay-status labels of every exam row."""
    cols = ["NU_INSCRICAO", "NU_ANO"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + ["TP_LINGUA", "TP_STATUS_REDACAO"]
    df = exam_rows(spark, data_dir, cols)
    return df.select(
        "NU_INSCRICAO", "NU_ANO",
        *[decode_codes(f"TP_PRESENCA_{s}", L.ATTENDANCE).alias(f"TP_PRESENCA_{s}") for s in L.SUBJECTS],
        decode_codes("TP_LINGUA", L.LANGUAGE).alias("TP_LINGUA"),
        decode_codes("TP_STATUS_REDACAO", L.ESSAY_STATUS).alias("TP_STATUS_REDACAO"),
    )


def decode_household_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-asset answers of every exam row decoded to their labels."""
    qs = [f"Q{i:03d}" for i in range(7, 26)]
    df = exam_rows(spark, data_dir, ["NU_INSCRICAO", "NU_ANO"] + qs)
    return df.select("NU_INSCRICAO", "NU_ANO", *[decode_codes(q, L.HOUSEHOLD_ASSETS[q]).alias(q) for q in qs])


# ---------------------------------------------------------------------------------------------
# Monitoring

def attendance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, full attendance, full absence and eliminations per edition and test state."""
    pres = [F.col(f"TP_PRESENCA_{s}") for s in L.SUBJECTS]
    df = exam_rows(spark, data_dir, ["NU_ANO", "SG_UF_PROVA"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS])

    def all_eq(v: str) -> Column:
        return (pres[0] == v) & (pres[1] == v) & (pres[2] == v) & (pres[3] == v)

    def any_eq(v: str) -> Column:
        return (pres[0] == v) | (pres[1] == v) | (pres[2] == v) | (pres[3] == v)

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return df.groupBy("NU_ANO", "SG_UF_PROVA").agg(
        F.count(F.lit(1)).alias("inscritos"),
        flag(all_eq("1")).alias("presentes"),
        flag(all_eq("0")).alias("ausentes"),
        flag(F.coalesce(any_eq("2"), F.lit(False))).alias("eliminados"),
    )


def essay_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Essays per status code and edition, with their mean essay score."""
    df = exam_rows(spark, data_dir, ["NU_ANO", "TP_STATUS_REDACAO", "NU_NOTA_REDACAO"])
    return df.groupBy("NU_ANO", "TP_STATUS_REDACAO").agg(
        F.count(F.lit(1)).alias("linhas"), F.avg("NU_NOTA_REDACAO").alias("media_redacao")
    )


def essay_competence_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition and essay status (decoded): essays, and the mean of each of the five
    competence scores and of the total, NULLs skipped. Rows without a status are left out."""
    comps = [f"NU_NOTA_COMP{i}" for i in range(1, 6)]
    df = exam_rows(spark, data_dir, ["NU_ANO", "TP_STATUS_REDACAO", "NU_NOTA_REDACAO"] + comps)
    df = df.where(F.col("TP_STATUS_REDACAO").isNotNull())
    return df.groupBy("NU_ANO", decode_codes("TP_STATUS_REDACAO", L.ESSAY_STATUS).alias("situacao")).agg(
        F.count(F.lit(1)).alias("redacoes"),
        *[F.avg(c).alias(f"media_comp{i}") for i, c in enumerate(comps, start=1)],
        F.avg("NU_NOTA_REDACAO").alias("media_redacao"),
    )


def subject_scores(df: DataFrame) -> DataFrame:
    """Unpivot the four test scores and the essay into ``(NU_ANO, area, nota)``, NULLs dropped."""
    areas = [(s, f"NU_NOTA_{s}") for s in L.SUBJECTS] + [("REDACAO", "NU_NOTA_REDACAO")]
    stack = F.expr(f"stack({len(areas)}, " + ", ".join(f"'{a}', `{c}`" for a, c in areas) + ") as (area, nota)")
    return df.select("NU_ANO", stack).where(F.col("nota").isNotNull())


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores in 50-point bins per edition and subject, essay included."""
    scores = subject_scores(exam_rows(spark, data_dir, ["NU_ANO"] + list(L.SCORE_COLUMNS)))
    faixa = (F.floor(F.col("nota") / 50) * 50).cast("int")
    return scores.groupBy("NU_ANO", "area", faixa.alias("faixa")).agg(F.count(F.lit(1)).alias("contagem"))


DECILES = tuple(round(0.1 * k, 1) for k in range(1, 10))


def score_deciles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles per edition and subject (rank error about n / accuracy)."""
    scores = subject_scores(exam_rows(spark, data_dir, ["NU_ANO"] + list(L.SCORE_COLUMNS)))
    qs = F.array(*[F.lit(q) for q in DECILES])
    agg = scores.groupBy("NU_ANO", "area").agg(F.percentile_approx("nota", list(DECILES), accuracy).alias("v"))
    return agg.select("NU_ANO", "area", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("valor"))))


def _profile(df: DataFrame) -> Column:
    return F.struct(*[F.col(q) for q in L.QUESTIONS])


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct questionnaire answer sets per edition among eligible candidates."""
    df = eligible(exam_rows(spark, data_dir, ["NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + list(L.QUESTIONS)))
    return df.groupBy("NU_ANO").agg(F.count_distinct(_profile(df)).alias("perfis"))


def distinct_profiles_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the same count, hashing the answer set's text form (NULL-aware)."""
    df = eligible(exam_rows(spark, data_dir, ["NU_ANO", "NO_MUNICIPIO_ESC", "SG_UF_ESC"] + [f"TP_PRESENCA_{s}" for s in L.SUBJECTS] + list(L.QUESTIONS)))
    return df.groupBy("NU_ANO").agg(F.approx_count_distinct(_profile(df).cast("string"), rsd).alias("perfis"))


def row_fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 of a row's JSON form: equal exactly when every listed column is equal (NULL equal
    to NULL). JSON escapes values and names fields, so unlike a plain text join no two different
    rows share a form; a 64-character digest stands in for the row in shuffles."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def duplicate_registration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations delivered more than once: rows, distinct contents and files spanned.

    Rows are first collapsed to distinct contents per registration and file (map-side, before
    the shuffle), so a registration's group holds its versions, not its copies, and contents
    travel as fingerprints. A registration seen in both layouts is compared on the shared
    columns only.
    """
    new, old = exam_tables(spark, data_dir)
    shared = [c for c in new.columns if c in set(old.columns)]
    extra = [c for c in old.columns if c not in set(new.columns)]

    def prep(df: DataFrame, legacy: bool) -> DataFrame:
        full = row_fingerprint(shared + extra) if legacy else row_fingerprint(shared)
        return df.select("NU_INSCRICAO", "SOURCE_FILE", F.lit(legacy).alias("legacy"), row_fingerprint(shared).alias("shared"), full.alias("full"))

    rows = prep(new, False).unionByName(prep(old, True))
    versions = rows.groupBy("NU_INSCRICAO", "SOURCE_FILE", "legacy", "shared", "full").agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("NU_INSCRICAO").agg(
        F.sum("n").alias("linhas"),
        F.count_distinct("shared").alias("v_shared"),
        F.count_distinct("full").alias("v_full"),
        F.count_distinct("SOURCE_FILE").alias("arquivos"),
        F.min("SOURCE_FILE").alias("primeiro"),
        F.max("SOURCE_FILE").alias("ultimo"),
        F.max(F.col("legacy").cast("int")).alias("in_old"),
        F.min(F.col("legacy").cast("int")).alias("only_old"),
    )
    both = (F.col("in_old") == 1) & (F.col("only_old") == 0)
    return per_key.where(F.col("linhas") > 1).select(
        "NU_INSCRICAO", F.col("linhas").cast("bigint").alias("linhas"),
        F.when(both, F.col("v_shared")).otherwise(F.col("v_full")).alias("versoes"),
        "arquivos", "primeiro", "ultimo",
    )


# ---------------------------------------------------------------------------------------------
# Validation

def _domain_violation(q: str) -> Column:
    letters = list(L.QUESTION_DOMAINS[q])
    return F.col(q).isNotNull() & ~F.col(q).isin(*letters)


def validation_reasons(df: DataFrame) -> Column:
    """Array of the rules a raw exam row fails (empty if none)."""
    score_cols = [c for c in df.columns if c.startswith("NU_NOTA_")]
    comps = [F.col(f"NU_NOTA_COMP{i}") for i in range(1, 6)]
    comp_sum = comps[0] + comps[1] + comps[2] + comps[3] + comps[4]
    essay_set = F.col("NU_NOTA_REDACAO").isNotNull()
    for c in comps:
        essay_set = essay_set & c.isNotNull()
    out_of_range = F.lit(False)
    for c in score_cols:
        out_of_range = out_of_range | F.coalesce((F.col(c) < 0) | (F.col(c) > 1000), F.lit(False))
    missing = F.lit(False)
    length = F.lit(False)
    for s in L.SUBJECTS:
        ans, key = F.col(f"TX_RESPOSTAS_{s}"), F.col(f"TX_GABARITO_{s}")
        missing = missing | ((F.col(f"TP_PRESENCA_{s}") == PRESENT) & (ans.isNull() | key.isNull()))
        length = length | F.coalesce(F.length(ans) != F.length(key), F.lit(False))
    bad = F.lit(False)
    for q in L.QUESTIONS:
        if q != "Q005":
            bad = bad | _domain_violation(q)
    rules = [
        ("late", F.coalesce(F.col("NU_ANO") != file_year(), F.lit(False))),
        ("essay_total", essay_set & (F.col("NU_NOTA_REDACAO") != comp_sum)),
        ("score_range", out_of_range),
        ("missing_sheet", F.coalesce(missing, F.lit(False))),
        ("sheet_length", length),
        ("bad_code", bad),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


REASONS = "motivos"


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``motivos``, the rules that each row fails."""
    return df if REASONS in df.columns else df.withColumn(REASONS, validation_reasons(df))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, unchanged; one quarantine row per failed rule with ``motivo``)."""
    tagged = with_reasons(df)
    passed = tagged.where(F.size(REASONS) == 0).drop(REASONS)
    return passed, tagged.select("NU_INSCRICAO", "SOURCE_FILE", F.explode(REASONS).alias("motivo"))


def exam_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw exam rows, store those of each layout apart by whether they pass, and return the quarantine of
    (registration, file, failed rule).

    Rules are checked once, in the one write of each layout: its partition ``aprovada=true`` holds the rows that go on, with every
    column as it was, and ``aprovada=false`` the failed ones with their reasons.
    """
    root, failed = run_folder(spark, "exam-validation"), []
    for name, df in zip(EXAM_TABLES, exam_tables(spark, data_dir), strict=True):
        checked = with_reasons(df).withColumn("aprovada", F.size(REASONS) == 0)
        stored = store_by(checked, f"{root}/{name}", "aprovada")
        failed.append(split_valid(stored.where("aprovada = 'false'"))[1])
    return failed[0].unionByName(failed[1])


# ---------------------------------------------------------------------------------------------
# Booklets

def subject_sheets(df: DataFrame, with_scores: bool = True, keep: Sequence[str] = ("NU_INSCRICAO", "NU_ANO")) -> DataFrame:
    """Unpivot per subject: the columns to keep, then ``area, presenca, CO_PROVA, nota, respostas, gabarito``."""
    parts = ", ".join(
        f"'{s}', TP_PRESENCA_{s}, CO_PROVA_{s}, " + (f"NU_NOTA_{s}, " if with_scores else "CAST(NULL AS DOUBLE), ")
        + f"TX_RESPOSTAS_{s}, TX_GABARITO_{s}"
        for s in L.SUBJECTS
    )
    stack = F.expr(f"stack({len(L.SUBJECTS)}, {parts}) as (area, presenca, CO_PROVA, nota, respostas, gabarito)")
    return df.select(*keep, stack)


def sheet_columns(with_scores: bool = True) -> list[str]:
    """Columns :func:`subject_sheets` needs from the exam tables."""
    cols = ["NU_INSCRICAO", "NU_ANO"]
    for s in L.SUBJECTS:
        cols += [f"TP_PRESENCA_{s}", f"CO_PROVA_{s}", f"TX_RESPOSTAS_{s}", f"TX_GABARITO_{s}"]
        if with_scores:
            cols.append(f"NU_NOTA_{s}")
    return cols


def booklet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, mean and spread of scores and mean correct answers per edition, subject and booklet."""
    sheets = subject_sheets(exam_rows(spark, data_dir, sheet_columns()))
    sheets = sheets.where((F.col("presenca") == PRESENT) & F.col("nota").isNotNull())
    return sheets.groupBy("NU_ANO", "area", "CO_PROVA").agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.avg("nota").alias("media_nota"),
        F.stddev_pop("nota").alias("desvio_nota"),
        F.avg(answer_match_count("respostas", "gabarito")).alias("media_acertos"),
    )


def one_hot_encode(spark: SparkSession, data_dir: str, column: str = "TP_COR_RACA") -> DataFrame:
    """Indicator columns for every distinct value of a coded exam column, source column kept."""
    df = read_table(spark, data_dir, "exam_entries").select("NU_INSCRICAO", "NU_ANO", column)
    return one_hot(df, column)
