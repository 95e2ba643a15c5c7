"""The school census: typing, cleaning, profiles, school registers and the city-year gold table.

The census is one row per school and year with 360 source leaves. Every step is a single wide
projection (never a ``withColumn`` loop), and wide per-year profiles are one aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.functions.codes import count_equal, sum_nullsafe
from microlake.functions.dates import parse_compact_date
from microlake.functions.keys import surrogate_key
from microlake.functions.numbers import digits_to_int
from microlake.functions.text import fold_accents
from microlake.operators.clean import cast_by_prefix, sentinel_to_max, sentinel_to_null
from microlake.operators.codes import apply_codebook
from microlake.operators.shape import nest_columns
from microlake.operators.windows import change_versions
from microlake.plans import layouts as L
from microlake.plans.dictionary import Codebooks, codebooks
from microlake.session import read_table, run_folder
from microlake.sources.lake import overwrite_table, partition_values, store_by

YEAR = L.CENSUS_YEAR
PREFIX_RULES = (("QT_", digits_to_int), ("DT_", parse_compact_date))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw school census table (every column a string)."""
    return read_table(spark, data_dir, "school_census")


def typed_census(df: DataFrame) -> DataFrame:
    """Type every column by its prefix: ``QT_`` to int, ``DT_`` to date, the rest unchanged."""
    return cast_by_prefix(df, PREFIX_RULES)


def census_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed census with every column in source order, then read a summary back."""
    path = f"{run_folder(spark, 'census-typed')}/censo-escolar-typed"
    typed_census(census(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        YEAR, "CO_ENTIDADE", "NO_ENTIDADE", "DT_ANO_LETIVO_INICIO", "DT_ANO_LETIVO_TERMINO", "QT_SALAS_EXISTENTES",
        "QT_COMPUTADOR", "QT_FUNCIONARIOS", "QT_MAT_BAS", "QT_DOC_BAS", "QT_TUR_BAS", "SOURCE_FILE",
    )


def census_school_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """School identity per census row: folded names, parsed dates, placeholder tax ids removed."""
    df = census(spark, data_dir)
    return df.select(
        YEAR, "CO_ENTIDADE", "SG_UF",
        fold_accents("NO_ENTIDADE").alias("NO_ENTIDADE"), fold_accents("NO_MUNICIPIO").alias("NO_MUNICIPIO"),
        parse_compact_date("DT_ANO_LETIVO_INICIO").alias("DT_ANO_LETIVO_INICIO"),
        parse_compact_date("DT_ANO_LETIVO_TERMINO").alias("DT_ANO_LETIVO_TERMINO"),
        *[F.nullif(F.col(c), F.lit(L.TAX_ID_PLACEHOLDER)).alias(c) for c in L.TAX_ID_COLUMNS],
    )


def repair_sentinels(df: DataFrame) -> DataFrame:
    """Replace 88888 in the staff and equipment counts by the per-year cap (columns already int)."""
    return sentinel_to_max(df, [c for c in L.CENSUS_SENTINEL_COLUMNS if c in df.columns], L.CENSUS_SENTINEL, by=YEAR)


def census_sentinel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 repaired counts per census row."""
    df = census(spark, data_dir).select(YEAR, "CO_ENTIDADE", *[digits_to_int(c).alias(c) for c in L.CENSUS_SENTINEL_COLUMNS])
    return repair_sentinels(df)


def census_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes, no and missing answers per year and yes/no flag.

    Each row is unpivoted in place to one (flag, value) pair per flag and pre-aggregated per
    (year, flag) before the shuffle, so the shuffle carries at most years x flags rows per task.
    (One 400-column aggregate over the wide row was three times slower: it leaves whole-stage
    code generation.)
    """
    df = census(spark, data_dir)
    flags = [c for c in df.columns if c.startswith("IN_") and c != "IN_ALIMENTACAO"]
    pairs = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).alias("v")) for c in flags])
    long = df.select(YEAR, F.inline(pairs))
    return long.groupBy(YEAR, "flag").agg(
        F.sum(F.when(F.col("v") == "1", 1).otherwise(0)).cast("bigint").alias("sim"),
        F.sum(F.when(F.col("v") == "0", 1).otherwise(0)).cast("bigint").alias("nao"),
        F.sum(F.when(F.col("v").isNull() | ~F.col("v").isin("0", "1"), 1).otherwise(0)).cast("bigint").alias("missing"),
    )


def _school_years(df: DataFrame, *cols: str) -> DataFrame:
    """One row per (school, year): rows equal in those two columns are copies of each other."""
    return df.select(YEAR, "CO_ENTIDADE", *cols).dropDuplicates([YEAR, "CO_ENTIDADE"])


def census_internet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of schools in operation reporting internet access, per state and year."""
    df = _school_years(census(spark, data_dir), "SG_UF", "TP_SITUACAO_FUNCIONAMENTO", "IN_INTERNET")
    active = F.col("TP_SITUACAO_FUNCIONAMENTO") == "1"
    out = df.groupBy(YEAR, "SG_UF").agg(
        F.sum(F.when(active, 1).otherwise(0)).cast("bigint").alias("ativas"),
        F.sum(F.when(active & (F.col("IN_INTERNET") == "1"), 1).otherwise(0)).cast("bigint").alias("com_internet"),
    )
    return out.withColumn("proporcao", F.when(F.col("ativas") > 0, F.col("com_internet") / F.col("ativas")))


def census_enrolment_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools, enrolments, teachers and classes per city and year."""
    df = _school_years(census(spark, data_dir), "CO_MUNICIPIO", "QT_MAT_BAS", "QT_DOC_BAS", "QT_TUR_BAS")
    return df.groupBy(YEAR, "CO_MUNICIPIO").agg(
        F.count(F.lit(1)).alias("escolas"),
        *[F.sum(digits_to_int(c)).cast("bigint").alias(a) for c, a in (("QT_MAT_BAS", "matriculas"), ("QT_DOC_BAS", "docentes"), ("QT_TUR_BAS", "turmas"))],
    )


def school_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools that appear and disappear between consecutive census years.

    Each school's own years are compared with their neighbours in a window over that school
    (a handful of rows), so no year is ever joined against another year's schools.
    """
    p = census(spark, data_dir).select(F.col(YEAR).cast("int").alias("y"), "CO_ENTIDADE").distinct()
    w = Window.partitionBy("CO_ENTIDADE").orderBy("y")
    p = p.withColumn("prev", F.lag("y").over(w)).withColumn("next", F.lead("y").over(w))
    events = p.select(
        F.explode(
            F.array(
                F.struct(F.col("y").alias("y"), F.when(F.col("prev").isNull() | (F.col("prev") != F.col("y") - 1), 1).otherwise(0).alias("novas"), F.lit(0).alias("fechadas")),
                F.struct((F.col("y") + 1).alias("y"), F.lit(0).alias("novas"), F.when(F.col("next").isNull() | (F.col("next") != F.col("y") + 1), 1).otherwise(0).alias("fechadas")),
            )
        ).alias("e")
    ).select("e.*")
    counts = events.groupBy("y").agg(F.sum("novas").cast("bigint").alias("novas"), F.sum("fechadas").cast("bigint").alias("fechadas"))
    years = p.select("y").distinct()
    valid = years.join(years.select((F.col("y") + 1).alias("y")), "y", "left_semi")
    return counts.join(valid, "y", "left_semi").select(F.col("y").cast("string").alias(YEAR), "novas", "fechadas")


# ---------------------------------------------------------------------------------------------
# School registers

SNAPSHOT_COLUMNS = ("NO_ENTIDADE", "CO_MUNICIPIO", "SG_UF", "TP_DEPENDENCIA", "TP_SITUACAO_FUNCIONAMENTO")


def upsert_latest(existing: DataFrame | None, updates: DataFrame, key: str, order: Column) -> DataFrame:
    """Upsert by key: for each key keep the row with the greatest ``order`` among both sides.

    Re-applying the same updates changes nothing. Ties are broken on all columns so the result
    is deterministic. Meant for inputs holding one row per key and order value (a school per
    census year), so a window partition never exceeds existing rows plus one update per key.
    """
    both = updates if existing is None else existing.unionByName(updates)
    w = Window.partitionBy(key).orderBy(order.desc(), *[F.col(c) for c in both.columns])
    return both.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def school_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes per school, built by upserting census years in order into a table."""
    df = census(spark, data_dir).select("CO_ENTIDADE", F.col(YEAR).alias("ultimo_ano"), *SNAPSHOT_COLUMNS)
    root = run_folder(spark, "school-snapshot")
    years = sorted(partition_values(df, "ultimo_ano"), key=int)
    table = None
    order = F.col("ultimo_ano").cast("int")
    for k, year in enumerate(years + years[-1:]):
        # The last year is applied twice: re-applying a year leaves the table unchanged.
        table = upsert_latest(table, df.where(F.col("ultimo_ano") == year).distinct(), "CO_ENTIDADE", order)
        table.write.mode("overwrite").parquet(f"{root}/v{k}")
        table = spark.read.parquet(f"{root}/v{k}")
    return table.select("CO_ENTIDADE", "ultimo_ano", *SNAPSHOT_COLUMNS)


HISTORY_ATTRS = ("NO_ENTIDADE", "TP_DEPENDENCIA", "TP_SITUACAO_FUNCIONAMENTO")


def merge_history(history: DataFrame | None, year_rows: DataFrame, year: str) -> DataFrame:
    """Merge one census year into a versioned school history.

    An open version whose attributes equal the year's (NULL equal to NULL) is extended to that
    year; otherwise it is closed and a new version opens. Schools absent from the year keep
    their versions as they are.
    """
    new = year_rows.select("CO_ENTIDADE", *[F.col(a).alias(f"n_{a}") for a in HISTORY_ATTRS])
    if history is None:
        return new.select(
            "CO_ENTIDADE", F.lit(year).alias("inicio"), F.lit(year).alias("fim"),
            *[F.col(f"n_{a}").alias(a) for a in HISTORY_ATTRS], F.lit(True).alias("atual"),
        )
    closed = history.where(~F.col("atual"))
    open_ = history.where(F.col("atual"))
    j = open_.join(new.withColumn("n_present", F.lit(1)), "CO_ENTIDADE", "full_outer")
    same = F.struct(*[F.col(a) for a in HISTORY_ATTRS]).eqNullSafe(F.struct(*[F.col(f"n_{a}").alias(a) for a in HISTORY_ATTRS]))
    has_open = F.col("inicio").isNotNull()
    has_new = F.col("n_present").isNotNull()
    kept_open = j.where(has_open & (~has_new | same)).select(
        "CO_ENTIDADE", "inicio", F.when(has_new, F.lit(year)).otherwise(F.col("fim")).alias("fim"),
        *HISTORY_ATTRS, F.lit(True).alias("atual"),
    )
    now_closed = j.where(has_open & has_new & ~same).select("CO_ENTIDADE", "inicio", "fim", *HISTORY_ATTRS, F.lit(False).alias("atual"))
    opened = j.where(has_new & (~has_open | ~same)).select(
        "CO_ENTIDADE", F.lit(year).alias("inicio"), F.lit(year).alias("fim"),
        *[F.col(f"n_{a}").alias(a) for a in HISTORY_ATTRS], F.lit(True).alias("atual"),
    )
    return closed.unionByName(kept_open).unionByName(now_closed).unionByName(opened)


def school_history_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of school name, administration and status, merged year by year."""
    df = census(spark, data_dir).select(YEAR, "CO_ENTIDADE", *HISTORY_ATTRS).dropDuplicates([YEAR, "CO_ENTIDADE"])
    root = run_folder(spark, "school-history")
    years = sorted(partition_values(df, YEAR), key=int)
    history = None
    for k, year in enumerate(years):
        history = merge_history(history, df.where(F.col(YEAR) == year), year)
        history.write.mode("overwrite").parquet(f"{root}/v{k}")
        history = spark.read.parquet(f"{root}/v{k}")
    return history.select("CO_ENTIDADE", "inicio", "fim", *HISTORY_ATTRS, "atual")


def school_history_batch(df: DataFrame) -> DataFrame:
    """The same history computed in one window pass over all years (for checks and rebuilds)."""
    rows = df.select(F.col(YEAR).cast("int").alias("__y"), YEAR, "CO_ENTIDADE", *HISTORY_ATTRS).dropDuplicates(["__y", "CO_ENTIDADE"])
    v = change_versions(rows, ["CO_ENTIDADE"], "__y", HISTORY_ATTRS)
    return v.select("CO_ENTIDADE", F.col("inicio").cast("string").alias("inicio"), F.col("fim").cast("string").alias("fim"), *HISTORY_ATTRS, "atual")


# ---------------------------------------------------------------------------------------------
# Silver and gold

def clean_census(df: DataFrame) -> DataFrame:
    """Fold names, type by prefix, repair sentinels and drop placeholder tax ids. Any subset of the census columns will do."""
    folded = df.withColumns({c: fold_accents(c) for c in L.CENSUS_FOLDED if c in df.columns})
    return sentinel_to_null(repair_sentinels(typed_census(folded)), [c for c in L.TAX_ID_COLUMNS if c in df.columns], L.TAX_ID_PLACEHOLDER)


def silver_census(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Clean the census, decode every coded column and nest the columns in groups; the year becomes ``ANO_CENSO``."""
    nested = nest_columns(apply_codebook(clean_census(df), codebooks), [YEAR], L.census_groups(df.columns))
    return nested.withColumnRenamed(YEAR, "ANO_CENSO")


def census_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested, decoded silver census by year and read it back."""
    silver = silver_census(census(spark, data_dir), codebooks(spark, data_dir, "school_census"))
    return store_by(silver, f"{run_folder(spark, 'census-silver')}/censo-escolar", "ANO_CENSO")


def city_year_sums(schools: DataFrame, yes: str, meals: str, salt: str = L.KEY_SALT, keep_natural_key: bool = False, rows_col: str | None = None) -> DataFrame:
    """Per city and year: schools by shift and with meals, internet, equipment and infrastructure
    totals, keyed by the conformed city-year hash. ``yes`` and ``meals`` are the flags' values that count.

    Measures are built per school in one projection and summed per (year, city, state) across
    one shuffle; the key is then hashed once per city-year, and natural keys whose concatenation
    coincides (and so share a hash) are merged, giving one row per key. With
    ``keep_natural_key`` the rows stay per natural key; ``rows_col`` names a column that counts the census rows behind each.
    """
    natural = ["ANO_CENSO", "NO_MUNICIPIO", "SG_UF"]
    per_school = schools.select(
        *natural, *[count_equal([c], yes).alias("QT_" + c[3:]) for c in L.SHIFT_FLAGS], count_equal([L.MEALS_FLAG], meals).alias("QT_ALIMENTACAO"),
        count_equal(L.INTERNET_USE_FLAGS, yes).alias("QT_INTERNET"), sum_nullsafe(L.EQUIPMENT_COUNTS).alias("QT_EQUIPAMENTOS"),
        count_equal(L.INFRASTRUCTURE_FLAGS, yes).alias("QT_INFRAESTRUTURA"), *([F.lit(1).alias(rows_col)] if rows_col else []),
    )
    measures = per_school.columns[len(natural) :]
    sums = per_school.groupBy(*natural).agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])
    keyed = sums.select(surrogate_key([F.col(c) for c in natural], salt).alias("ID_CIDADE_ANO"), *natural, *measures)
    if keep_natural_key:
        return keyed
    return keyed.groupBy("ID_CIDADE_ANO").agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])


def gold_city_year(silver: DataFrame, **options) -> DataFrame:
    """:func:`city_year_sums` of the silver census."""
    groups = [f"{g}.*" for g in ("turnos", "alimentacao", "uso_internet", "equipamentos", "infraestrutura")]
    return city_year_sums(silver.select("ANO_CENSO", "escola.NO_MUNICIPIO", "escola.SG_UF", *groups), L.CENSUS_YES, L.CENSUS_MEALS, **options)


def city_year_totals(df: DataFrame, **options) -> DataFrame:
    """:func:`city_year_sums` straight from census rows, cleaning only the columns it needs."""
    needed = [YEAR, "NO_MUNICIPIO", "SG_UF", *L.SHIFT_FLAGS, L.MEALS_FLAG, *L.INTERNET_USE_FLAGS, *L.EQUIPMENT_COUNTS, *L.INFRASTRUCTURE_FLAGS]
    return city_year_sums(clean_census(df.select(*needed)).withColumnRenamed(YEAR, "ANO_CENSO"), "1", "1", **options)


def census_city_year_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the city-year gold table from the census (whole table replaced) and read it back."""
    gold = city_year_totals(census(spark, data_dir))
    path = f"{run_folder(spark, 'census-gold')}/censo-escolar-dimension"
    overwrite_table(gold, path)
    return spark.read.parquet(path)
