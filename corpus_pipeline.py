"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns those that it keeps, with the same columns; the last one
returns where every document lies in the training sequences. `run` writes each stage's result as Parquet and reads it back, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.decontamination import find_contamination
from microlake.llm.language_id import UNDETERMINED, identify_language, language_profiles
from microlake.llm.near_duplicates import near_duplicate_groups
from microlake.llm.packing import pack_texts
from microlake.llm.substring_dedup import remove_repeats
from microlake.llm.tables import SharedTables, temporary_tables


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """docs with only the columns that a stage uses, and all others as one column, so that what the stage adds can't clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("others"))


def restored(found: DataFrame, docs: DataFrame, *used: str, **changed: Column) -> DataFrame:
    """The columns of docs from what `aside` has put together, some of them changed."""
    return found.select(*[changed.get(c, F.col(c) if c in used else F.col("others")[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled documents teach; those without text or letters go.

    A text farther from every language than any labelled document is from its nearest one counts as another language. Without
    labelled documents there is nothing to compare with, and all texts with letters stay.
    """
    profiles = language_profiles(docs.select("text", "lang"))
    if not profiles:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    # Compared twice, for the farthest distance and for the decision: storing the texts in between would take more disk than that takes time.
    determined = identify_language(aside(docs, "text", "lang"), profiles, distance_col="distance").where(F.col("lang_pred") != UNDETERMINED)
    farthest = determined.where("lang is not null").agg(F.max("distance")).first()[0]
    return restored(determined.where(F.col("distance") <= F.lit(1.0 if farthest is None else farthest)), docs, "text", "lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, on five-word shingles: the one with the smallest doc_id.

    Texts alone decide which rows belong together, so rows that share a doc_id stay if their texts differ. In a group, rows without
    a doc_id come last, and of rows with the same doc_id the first one stays.
    """
    # Written before it is used: a key that is computed again could fall to another row.
    keyed = SharedTables(spark, "keyed-documents").save(aside(docs, "doc_id", "text").withColumn("row_key", F.monotonically_increasing_id()), compression="zstd")
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("id"), "text")).select(F.col("id").alias("row_key"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component").agg(first.alias("first")).select("first.row_key")
    return restored(keyed.join(kept, "row_key", "left_semi"), docs, "doc_id", "text")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat across documents; documents that held nothing else go. n_chars follows the text."""
    cut = remove_repeats(aside(docs, "text")).where("n_words > n_removed")
    return restored(cut, docs, "text", **{c: F.length("text").cast(t) for c, t in docs.dtypes if c == "n_chars"})


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in which no passage of the benchmark stands."""
    found = find_contamination(aside(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return restored(found.where("n_hit = 0"), docs, "text")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 512 to 8,192 tokens.

    doc_row tells rows apart that share a doc_id or have none. It is counted over the rows in the order of their partitions.
    """
    keyed = SharedTables(spark, "packed-documents").save(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("doc_row")))
    packed = pack_texts(keyed.select(F.col("doc_row").alias("id"), "text")).withColumnRenamed("id", "doc_row")
    return keyed.select("doc_id", "doc_row").join(packed, "doc_row").select("doc_id", *packed.columns)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table under sf_dir. What a stage writes on its way goes once its result is stored."""
    store = SharedTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = store.save(stage(spark, docs, sf_dir))
    return docs
