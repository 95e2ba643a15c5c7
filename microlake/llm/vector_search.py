"""Exact top-k search by integer inner product over a bit-sliced index.

The index cuts the quantised components of a block of vectors into slices: bitmap (i, b) tells which vectors have bit b of
component i set. A query's scores come out as bit slices too: each set bit of a query component adds that component's slices,
shifted, and carry-save adders on whole bitmaps sum them. The best rows are then selected from the most significant score
slice downward, and the rows that tie at the boundary are resolved by id. No score is estimated, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, the most queries that meet it in one task, and those whose scores are summed at once.
BLOCK_ROWS = 4096
TASK_QUERIES = 32768
BATCH_QUERIES = 16


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """id and q: each component times `scale`, rounded down. Vectors that are null or hold a null or non-finite component go."""
    x = F.col(vector_col)
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("q"))


def _matrix(column: pd.Series, dims: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *column]).astype(np.int64).reshape(-1, dims)


def slice_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Bit slices (component, bit, word) of values less each component's minimum, those minima, and the number of bits."""
    low = values.min(0)
    shifted = (values - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = shifted
    out = np.empty((values.shape[1], bits, len(padded) // 64), np.uint64)
    for b in range(bits):
        bit = np.ascontiguousarray((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8).T)
        out[:, b] = np.packbits(bit, axis=1, bitorder="little").view(np.uint64)
    return out, low, bits


def score_slices(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bit slices (query, bit, word) of each query's weighted sum of components; weights are not negative.

    slices: (component, bit, word), of which the last component is all zeros; weights: (query, component without that last).
    """
    dims, bits, _ = slices.shape
    queries, out = len(weights), []
    carried = np.zeros((queries, 0, slices.shape[2]), np.uint64)
    weight_bits = int(weights.max(initial=0)).bit_length()
    place = 0
    while place < weight_bits + bits - 1 or carried.shape[1]:
        picks = []  # of this place value: (query, component) -> component or the one of zeros, with the bit to take
        for t in range(max(0, place - bits + 1), min(place + 1, weight_bits)):
            has = weights >> t & 1 == 1
            most = int(has.sum(1).max(initial=0))
            order = np.argsort(~has, axis=1, kind="stable")[:, :most]
            picks.append(slices[np.where(np.take_along_axis(has, order, 1), order, dims - 1), place - t])
        rows, carries = np.concatenate([carried, *picks], axis=1), []
        while rows.shape[1] > 1:
            third = rows.shape[1] // 3
            if third:
                a, b, c, rest = rows[:, :third], rows[:, third : 2 * third], rows[:, 2 * third : 3 * third], rows[:, 3 * third :]
                half = a ^ b
                carries.append(a & b | half & c)
                rows = np.concatenate([half ^ c, rest], axis=1)
            else:
                carries.append(rows[:, :1] & rows[:, 1:])
                rows = rows[:, :1] ^ rows[:, 1:]
        out.append(rows[:, 0] if rows.shape[1] else np.zeros((queries, slices.shape[2]), np.uint64))
        carried = np.concatenate(carries, axis=1) if carries else carried[:, :0]
        place += 1
    return np.stack(out, axis=1) if out else np.zeros((queries, 1, slices.shape[2]), np.uint64)


def top_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of one query's k best rows, best first; equal scores go to the smaller row number.

    scores: (bit, word); allowed: bitmap of the rows that take part.
    """
    sure, open_rows = np.zeros_like(allowed), allowed.copy()
    for s in scores[::-1]:
        upper = open_rows & s
        n = int(np.bitwise_count(sure | upper).sum())
        if n > k:
            open_rows = upper
        else:
            sure |= upper
            open_rows &= ~s
            if n == k:
                open_rows[:] = 0
                break
    bit = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    rows = bit(sure)
    rows = np.concatenate([rows, bit(open_rows)[: k - len(rows)]])  # the boundary: all of them have the same score
    value = np.zeros(len(rows), np.int64)
    for b, s in enumerate(scores):
        value += (s[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << b
    order = np.lexsort([rows, -value])
    return rows[order], value[order]


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block. ids ascend, so that the smaller row number is the smaller id."""
    slices, low, bits = slice_block(values)
    # A negative weight w times x is -w times (top - x), less a constant; top - x has the complemented slices.
    both = np.concatenate([slices, ~slices, np.zeros((1, *slices.shape[1:]), np.uint64)])
    weights = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], axis=1)
    constant = queries @ low + np.minimum(queries, 0).sum(1) * ((1 << bits) - 1)
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for start in range(0, len(queries), BATCH_QUERIES):
        part = slice(start, start + BATCH_QUERIES)
        for q, scores, add in zip(query_ids[part], score_slices(both, weights[part]), constant[part], strict=True):
            allowed = everyone.copy()
            for row in range(*np.searchsorted(ids, [q, q + 1])):
                allowed[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
            rows, value = top_rows(scores, allowed, k)
            found.append(pd.DataFrame({"query_id": q, "id": ids[rows], "score": value + add}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), id and score of the k vectors with the highest inner product with each query.

    Both inputs have id (long) and q (array of long), as `quantised` returns them; scores must fit 64 bits. A query never finds
    vectors with its own id. Equal scores rank by id. Fewer than k candidates are all returned; without queries or vectors the
    result is empty. Rows repeated under one id count as one vector, the largest. Vectors of different length never meet.

    Vectors are dealt into blocks of about BLOCK_ROWS by a hash of their id. Every block meets the whole query set, in spans of
    at most about TASK_QUERIES; each pair returns its own k best, of which a last step keeps the best.
    """
    one_each = lambda df: df.groupBy("id").agg(F.max("q").alias("q")).withColumn("dims", F.size("q"))
    vectors, queries = one_each(vectors), one_each(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    # The grid cell of a block and a span of queries is one key; few blocks are met by more spans, for more tasks at once.
    spans = max(-(-queries.count() // TASK_QUERIES), -(-32 // blocks))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    candidates = vectors.withColumn("block", deal(blocks)).withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
    asked = queries.withColumn("span", deal(spans).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty or not key[2]:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        left = left.sort_values("id")
        return search_block(left["id"].to_numpy(), _matrix(left["q"], key[2]), right["id"].to_numpy(), _matrix(right["q"], key[2]), k)

    keys = ["block", "span", "dims"]
    best = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings that score highest with each embedding whose id is divisible by 100."""
    vectors = quantised(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
