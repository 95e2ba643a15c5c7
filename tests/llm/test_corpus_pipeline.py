"""Stages of the corpus pipeline on small documents.

All texts are invented for these tests.
"""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10000)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], "doc_id long, text string, n_chars long")


def test_one_row_of_each_group_survives_both_deduplications(spark):
    near = prose(4).rsplit(" ", 1)[0] + " changed"
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3)), (7, prose(4)), (5, near), (8, prose(5)), (8, prose(6)), (9, prose(6)), (None, near), (10, None)]
    docs = documents(spark, rows)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    want = [(1, prose(1)), (None, prose(2)), (None, prose(3)), (5, near), (8, prose(5)), (8, prose(6)), (10, None)]
    order = lambda found: sorted(found, key=str)
    assert order((r.doc_id, r.text) for r in kept.collect()) == order(want)
    left = corpus_pipeline.without_repeats(spark, kept, "")
    assert order((r.doc_id, r.text) for r in left.collect()) == order(want[:-1])


def test_texts_in_an_unlearned_language_go(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("length(text) > 100").select("doc_id", "text", "lang")
    unlabelled = (F.col("lang") == "fr") | (F.col("doc_id") % 5 == 0)
    some = docs.withColumn("true_lang", F.col("lang")).withColumn("lang", F.when(~unlabelled, F.col("lang")))
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, some, "").collect()}
    assert kept == {r.doc_id for r in docs.where("lang != 'fr'").collect()}


def test_without_labels_all_texts_with_letters_stay(spark):
    rows = [(1, "some words"), (2, "12 --"), (3, None), (4, "漢字")]
    docs = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_no_column_name_clashes_with_what_a_stage_adds(spark, scratch):
    """Extra columns under the names that operators use themselves come out as they went in."""
    spark.createDataFrame([("1", prose(90, 12))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    names = ["score", "lang_pred", "distance", "row_key", "n_words", "n_removed", "single_windows", "n_hit", "item_ids", "hit_words", "others", "key", "id", "a.b"]
    docs = documents(spark, [(i, prose(i)) for i in range(5)]).withColumn("lang", F.lit("en"))
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    want = sorted(map(str, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns and sorted(map(str, found.collect())) == want
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_packed_rows_with_one_id_stay_apart(spark):
    docs = documents(spark, [(1, prose(1, 40)), (1, prose(2, 400)), (None, prose(3)), (None, prose(3))])
    found = corpus_pipeline.training_sequences(spark, docs, "").collect()
    assert len({r.doc_row for r in found}) == 4 and sorted(str(r.doc_id) for r in found) == ["1", "1", "None", "None"]


def test_run_leaves_only_its_results(spark, mid_dir):
    import os

    from microlake.llm import tables

    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before, made = set(os.listdir(folder)), len(tables._made)
    assert corpus_pipeline.run(spark, mid_dir).count() > 500
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["corpus"] and len(tables._made) == made + 1
