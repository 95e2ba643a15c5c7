"""Quality grades of texts by ordinal cumulative-link regression on hashed words.

One weight for each hashed feature is shared by all grades; ordered thresholds cut the resulting score into grades: the chance of
a grade of at most k is logistic(threshold k - score). That gives an expected grade to rank by and a tail probability to select by.

The model is fitted on a bounded sample of the rated texts and then scores every text in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm import words

#: Weights in the model, and the most rated texts that it is fitted on, chosen by a hash of their text.
FEATURES = 1 << 18
SAMPLE_ROWS = 8000


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """(text, k): the chance that the grade is over k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, back to back, and where each text's begin.

    Features are hashes of the words without signs, of the first four and last three bytes of each run between white space, and
    of how often a text repeats its words.
    """
    plain, raw = words.find_words(texts, words.SYMBOLS, lower=True), words.find_words(texts, words.SPACES)
    found = [(plain, words.hash_words(plain, 11))]
    found.append((raw, words.hash_words(raw._replace(end=np.minimum(raw.end, raw.start + 4)), 12)))
    found.append((raw, words.hash_words(raw._replace(start=np.maximum(raw.start, raw.end - 3)), 13)))
    text = [np.repeat(np.arange(len(texts)), np.diff(w.offsets)) for w, _ in found]
    keys = np.concatenate([t << 18 | (h >> np.uint64(46)).astype(np.int64) for t, (_, h) in zip(text, found, strict=True)])
    keys = np.unique(keys)
    distinct, total = np.bincount(keys >> 18, minlength=len(texts)), 3 * np.diff(raw.offsets)
    repeats = np.minimum(15, 8 * np.log2(np.maximum(1, total / np.maximum(1, distinct)))).astype(np.int64)
    keys = np.sort(np.concatenate([keys, np.arange(len(texts)) << 18 | repeats]))
    return keys & FEATURES - 1, np.searchsorted(keys, np.arange(len(texts) + 1) << 18)


def rated_sample(docs: DataFrame, grades: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """text and grade of at most `rows` rated texts: those whose text hashes lowest, each once for each grade that it has.

    docs has id and text, grades has id and grade; rows with a null teach nothing. Only ids and hashes are joined and sorted. The
    chosen texts are then picked out where they lie, so no other text leaves its partition.
    """
    hashed = docs.select("id", "text", F.xxhash64("text").alias("key")).where("text is not null")
    keys = hashed.select("id", "key").join(grades.select("id", F.col("grade").cast("int")).dropna(), "id").groupBy("key", "grade").agg(F.min("id").alias("id"))
    chosen = keys.orderBy("key", "grade").limit(rows)
    return hashed.join(F.broadcast(chosen), ["id", "key"]).groupBy("key", "grade").agg(F.first("text").alias("text")).select("text", "grade")


def fit_grades(sample: DataFrame, steps: int = 150, penalty: float = 2e-4) -> GradeModel:
    """Fits the model to a bounded sample of rated texts: columns text and grade (0, 1, 2, ...).

    With no rated text, or a single grade, every text later gets equal chances or that grade's.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                keys, offsets = text_features(batch["text"][first:last])
                yield pa.RecordBatch.from_arrays([batch["grade"][first:last], pa.array([keys[a:b].astype(np.int32).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())], ["grade", "features"])

    rows = sample.select("text", F.col("grade").cast("int")).dropna().mapInArrow(features, "grade int, features binary").collect()
    grade = np.array([r.grade for r in rows], np.int64)
    top = int(grade.max(initial=1))
    if not rows:
        return GradeModel(np.zeros(FEATURES), np.zeros(1))
    sizes = np.array([len(r.features) // 4 for r in rows])
    column = np.concatenate([np.frombuffer(r.features, np.int32) for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    # A feature of very few texts says more about them than about grades.
    common = np.bincount(column, minlength=FEATURES)[column] >= 5
    column, row = column[common], row[common]

    share = np.clip(np.array([(grade > k).mean() for k in range(top)]), 1e-3, 1 - 1e-3)
    thresholds, weights = -np.log(share / (1 - share)), np.zeros(FEATURES)
    above = (grade[:, None] > np.arange(top)).astype(float)
    first, second = np.zeros(FEATURES + top), np.zeros(FEATURES + top)
    for step in range(1, steps + 1):
        scores = np.bincount(row, weights[column], len(rows))
        error = GradeModel(weights, thresholds).tails(scores) - above
        slope = np.concatenate([np.bincount(column, error.sum(1)[row], FEATURES) / len(rows) + penalty * weights, -error.mean(0)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        weights -= move[:FEATURES]
        thresholds = np.maximum.accumulate(thresholds - move[FEATURES:])
    return GradeModel(weights, thresholds)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """docs with expected_grade and tail_probability, the chance of the highest grade, added; docs has a text column.

    A null text is graded as an empty one. Columns with the new names are replaced; rows are never dropped.
    """
    docs = docs.drop("expected_grade", "tail_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                rows = batch.slice(first, last - first)
                keys, offsets = text_features(rows["text"])
                sums = np.concatenate([[0.0], np.cumsum(shared.value.weights[keys])])
                tails = shared.value.tails(sums[offsets[1:]] - sums[offsets[:-1]])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])], [*rows.schema.names, "expected_grade", "tail_probability"])

    schema = docs.select("*", F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("tail_probability")).schema
    return docs.mapInArrow(grade, schema)


def label_grade() -> Column:
    """Grade of a labelled document: 0 if toxic, 1 if of low quality, 2 if neither."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("toxic") == 0) & (F.col("quality") == 1), 2)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of every document, the chance that it is clean and good, and whether it is kept for that."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    grades = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("id"), label_grade().alias("grade"))
    model = fit_grades(rated_sample(docs.withColumnRenamed("doc_id", "id"), grades))
    return grade_texts(docs, model).select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))
