"""Incremental loads: resumable multi-edition loads and registration upserts.

Parquet has no transaction log here, so every step writes a new version folder or replaces whole
partitions, and progress is recorded in small marker tables written after each commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.keys import row_hash
from microlake.plans.exam import file_year
from microlake.session import read_table, read_written, run_folder
from microlake.sources.lake import replace_partition, store, store_by


# ---------------------------------------------------------------------------------------------
# Resumable loads

def completed_editions(spark: SparkSession, log_path: str, editions: Sequence[str]) -> set[str]:
    """Those of the given editions that the load log records as completely written."""
    log = read_written(spark, log_path, "edition string")
    return set() if log is None else {r[0] for r in log.where(F.col("edition").isin(list(editions))).distinct().collect()}


def resumable_load(df: DataFrame, table_path: str, column: str, editions: Sequence[str], log_path: str) -> list[str]:
    """Load editions one by one into a table partitioned by ``column``, resuming after a stop.

    Editions already in the log are skipped. Any other edition is rewritten whole (a partition
    replace), so an edition left half-written by a stopped run is replaced, never appended to.
    Each edition is logged only after its write commits. Returns the editions loaded now.
    """
    spark = df.sparkSession
    done = completed_editions(spark, log_path, editions)
    loaded = []
    for edition in editions:
        if edition in done:
            continue
        replace_partition(df.where(F.col(column) == edition), table_path, column, edition)
        spark.createDataFrame([(edition,)], "edition string").withColumn("logged_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(log_path)
        loaded.append(edition)
    return loaded


def edition_counts(table: DataFrame, column: str, key: str) -> DataFrame:
    """Rows and distinct keys per edition of a loaded table."""
    return table.groupBy(F.col(column).alias("ANO_PROVA")).agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct(key).alias("inscricoes")
    )


# ---------------------------------------------------------------------------------------------
# Registration upserts

FILE_ORDER = "__file_year"
#: Whether a registration's latest file holds it in different versions.
CONFLICT = "conflito"
REPEATED = "__repeated"


def mark_repeats(df: DataFrame, key: str) -> DataFrame:
    """Mark every row whose key comes more than once, without moving the rows; a few others may be marked too.

    The hashes of repeated keys set bits in a table of at most 2**20 words of 64 bits, which goes to every task. Its size has that
    limit whatever the number of keys; with many millions of repeated ones, more of the other rows are marked.
    """
    word, bit = F.shiftrightunsigned("__hash", 44).alias("__word"), F.col("__hash").bitwiseAND(63).cast("int").alias("__bit")
    repeated = df.groupBy(F.xxhash64(key).alias("__hash")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(word, bit)
    words = repeated.groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    words = F.broadcast(store(words, f"{run_folder(df.sparkSession, 'repeated-keys')}/words"))
    placed = df.withColumn("__hash", F.xxhash64(key)).select(*df.columns, word, bit)
    return placed.join(words, "__word", "left").select(*df.columns, F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False)).alias(REPEATED))


def latest_delivery_state(state: DataFrame | None, delivery: DataFrame, key: str, order: str = FILE_ORDER) -> DataFrame:
    """Upsert a delivery into the state: per key, the distinct rows of its latest file, and whether these conflict.

    Rows of older files are replaced, rows of the same file accumulate (so two different rows of
    one file stay visible as a conflict) and exact repeats collapse. Applying the same delivery
    again changes nothing, and the order in which rows of one file arrive does not matter.

    Only keys that come more than once have anything to decide. The rows of all others stay in place, however wide they are and
    however many keys are repeated.
    """
    both = (delivery if state is None else state.drop(CONFLICT).unionByName(delivery)).where(F.col(key).isNotNull())
    marked = mark_repeats(both, key)
    once = marked.where(~F.col(REPEATED)).select(*both.columns, F.lit(False).alias(CONFLICT))
    hashed = marked.where(REPEATED).select(*both.columns, row_hash(both.columns).alias("__row"))
    # The greatest hash of the latest file and, by its complement, the least: they differ if the file's rows do.
    latest = hashed.groupBy(key).agg(F.max(F.struct(order, "__row")).alias("most"), F.max(F.struct(order, F.bitwise_not("__row").alias("row"))).alias("least"))
    decided = latest.select(key, F.col("most")[order].alias("__latest"), (F.col("most.__row") != F.bitwise_not("least.row")).alias(CONFLICT))
    kept = hashed.join(decided, key).where(F.col(order) == F.col("__latest")).dropDuplicates([key, "__row"])
    return once.unionByName(kept.select(*both.columns, CONFLICT))


def split_conflicts(state: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(one row per key whose latest file holds one version of it, the rows of all other keys)."""
    conflicts = F.col(CONFLICT).cast("boolean")
    return state.where(~conflicts).drop(CONFLICT, FILE_ORDER), state.where(conflicts).drop(CONFLICT)


def with_file_order(df: DataFrame) -> DataFrame:
    """Tag each delivery row with its file's year, the order in which files supersede each other; a file name without a year comes first."""
    return df if FILE_ORDER in df.columns else df.withColumn(FILE_ORDER, F.coalesce(file_year().cast("int"), F.lit(-1)))


REGISTRATION_COLUMNS = (
    "NU_INSCRICAO", "NU_ANO", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO",
    "TX_RESPOSTAS_MT", "Q005", "SOURCE_FILE",
)


def exam_registration_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yearly exam files into one table keyed by registration, latest file winning.

    The first file creates the table and the later ones are upserted into it in one step, which gives what applying them one by
    one gives, since each key keeps its latest file's rows. The final table (every exam column) and the quarantine of conflicting
    registrations are the two partitions of one write; the final table is returned.
    """
    deliveries, key = with_file_order(read_table(spark, data_dir, "exam_entries")), "NU_INSCRICAO"
    root, order = run_folder(spark, "exam-upsert"), F.col(FILE_ORDER)
    first = F.lit(deliveries.agg(F.min(order)).first()[0])
    state = store(latest_delivery_state(None, deliveries.where(order == first), key), f"{root}/state")
    resolved = store_by(latest_delivery_state(state, deliveries.where(order > first), key), f"{root}/resolved", CONFLICT)
    return split_conflicts(resolved, key)[0].select(*REGISTRATION_COLUMNS)
