"""Running counts of exam rows and distinct registrations per edition and test state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from microlake.session import run_folder
from microlake.streaming.sources import delivery_stream

KEYS = ["NU_ANO", "SG_UF_PROVA"]


def count_batch(batch: DataFrame, batch_id: int, partials: str) -> None:
    """Pre-aggregate one micro-batch to (edition, state, registration) row counts and write it
    to ``partials/batch=<id>``; a replayed batch overwrites its own folder."""
    agg = batch.groupBy(*KEYS, "NU_INSCRICAO").agg(F.count(F.lit(1)).alias("linhas"))
    agg.write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")


def start_year_counts(stream: DataFrame, partials: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the counting query: each micro-batch goes through :func:`count_batch`."""
    writer = (
        stream.select(*KEYS, "NU_INSCRICAO").writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, partials))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def year_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Current result: rows and distinct registrations per edition and state over all batches."""
    return spark.read.parquet(partials).groupBy(*KEYS).agg(
        F.sum("linhas").cast("bigint").alias("linhas"), F.count_distinct("NU_INSCRICAO").alias("inscricoes")
    )


def exam_stream_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both exam tables, stop, restart on the same checkpoint, and return the counts."""
    root = run_folder(spark, "exam-stream-counts")
    stream = delivery_stream(spark, data_dir, "exam_entries.parquet").select(*KEYS, "NU_INSCRICAO").unionByName(
        delivery_stream(spark, data_dir, "exam_entries_legacy.parquet").select(*KEYS, "NU_INSCRICAO")
    )
    for _ in range(2):
        start_year_counts(stream, f"{root}/partials", f"{root}/checkpoint").awaitTermination()
    return year_counts(spark, f"{root}/partials")
