import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from microlake.plans.loads import latest_delivery_state
from microlake.streaming.exam_counts import start_year_counts, year_counts
from microlake.streaming.sources import delivery_stream
from microlake.testing import diff_rows, duckdb_rows, spark_rows


def _stage(small_dir, folder, files):
    """Re-deliver the exam table as one Parquet file per source file (real rows, split by file)."""
    os.makedirs(folder, exist_ok=True)
    ex = pd.read_parquet(f"{small_dir}/exam_entries.parquet")
    for name in files:
        ex[ex.SOURCE_FILE == name].to_parquet(os.path.join(folder, f"delivery_{name}.parquet"), index=False)


def test_stream_year_counts_restart(spark, small_dir, scratch):
    files = sorted(pd.read_parquet(f"{small_dir}/exam_entries.parquet").SOURCE_FILE.unique())
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "counts")
    _stage(small_dir, landing, files[:1])
    stream = lambda: delivery_stream(spark, landing, "delivery_*.parquet")
    start_year_counts(stream(), f"{root}/p", f"{root}/c").awaitTermination()
    _stage(small_dir, landing, files[1:])
    start_year_counts(stream(), f"{root}/p", f"{root}/c").awaitTermination()
    start_year_counts(stream(), f"{root}/p", f"{root}/c").awaitTermination()
    got = spark_rows(year_counts(spark, f"{root}/p"))
    _, want = duckdb_rows(small_dir, "SELECT NU_ANO, SG_UF_PROVA, count(*), count(DISTINCT NU_INSCRICAO) FROM exam_entries GROUP BY 1, 2")
    assert diff_rows(got, want) is None


def test_stream_reads_a_table_of_part_files(spark, small_dir, scratch):
    from microlake.streaming.exam_counts import exam_stream_year_counts

    for table in ("exam_entries", "exam_entries_legacy"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert sorted(exam_stream_year_counts(spark, scratch).collect()) == sorted(exam_stream_year_counts(spark, small_dir).collect())


def test_upsert_moves_only_rows_of_repeated_keys(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("id as k", "spark_partition_id() as part", "1 as year")
    later = spark.createDataFrame([(7, 0, 2), (7, 0, 2), (9, 3, 1), (11, 0, 0)], "k long, part int, year int")
    state = latest_delivery_state(rows.withColumn("conflito", F.lit(False)), later, "k", "year")
    found = state.withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.k, r.year, r.conflito) for r in found if r.k in (7, 9, 11)) == [(7, 2, False), (9, 1, True), (9, 1, True), (11, 1, False)]
    alone = [r for r in found if r.k not in (7, 9, 11)]
    assert len(alone) == 397 and all(r.now == r.part for r in alone)


def test_upsert_leaves_rows_in_place_however_many_keys_repeat(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    # As if the repeated keys were too many to send to every task.
    spark.conf.set(setting, -1)
    try:
        rows = spark.range(0, 400, 1, 4).selectExpr("id as k", "spark_partition_id() as part", "1 as year")
        later = spark.createDataFrame([(7, 0, 2), (9, 3, 1)], "k long, part int, year int")
        found = latest_delivery_state(rows, later, "k", "year").withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.k, r.year, r.conflito) for r in found if r.k in (7, 9)) == [(7, 2, False), (9, 1, True), (9, 1, True)]
    alone = [r for r in found if r.k not in (7, 9)]
    assert len(alone) == 398 and all(r.now == r.part for r in alone)
