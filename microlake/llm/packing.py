"""Packing of documents into training sequences of several permitted lengths.

Documents go in from the longest to the shortest. Each takes the open sequence that it fills best, of whatever length; if none has
room, a new one opens at the length with the least cost for each token that can still fill it, which depends on the tokens to come.
At the end each sequence shrinks to the shortest permitted length that holds its contents. Documents longer than the longest
sequence are cut: all their pieces but the last fill a sequence each.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm import words
from microlake.llm.tables import SharedTables
from microlake.llm.token_shards import encoder

#: Permitted sequence lengths.
CAPACITIES = (512, 1024, 2048, 4096, 8192)

#: Cost of a sequence of n places: n * (1 + n / ATTENTION_LENGTH) + SEQUENCE_COST, for attention's square and each sequence's own.
ATTENTION_LENGTH = 65536
SEQUENCE_COST = 32

#: Pieces that one task packs together; more would fill the last few sequences no better.
GROUP_ROWS = 50_000


def sequence_cost(length: int) -> float:
    return length * (1 + length / ATTENTION_LENGTH) + SEQUENCE_COST


def pack(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, its offset there, and the length of each sequence. No piece is longer than the largest."""
    capacities = sorted(capacities)
    costs = [sequence_cost(c) for c in capacities]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: list[int] = []  # distinct free spaces of open sequences, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # free space to (sequence, capacity)
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            chosen, capacity = open_at[free].pop()
            if not open_at[free]:
                del room[at], open_at[free]
        else:
            fits = range(bisect_left(capacities, size), len(capacities))
            k = min(fits, key=lambda k: costs[k] / max(1, min(capacities[k], left)))
            chosen, capacity = len(filled), capacities[k]
            free = capacity
            filled.append(0)
        sequence[i], offset[i] = chosen, filled[chosen]
        filled[chosen] += size
        left -= size
        if free > size:
            if free - size not in open_at:
                insort(room, free - size)
            open_at.setdefault(free - size, []).append((chosen, capacity))
    return sequence, offset, np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)


def pack_documents(docs: DataFrame, length: Column, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row for each piece of each document: id, first, size, sequence, offset and capacity.

    docs has a column id; `length` gives a document's places, such as its tokens with an end mark. A piece takes the places
    first to first + size of its document and lies at offset in its sequence, whose id is unique and whose length is capacity.
    Null and zero lengths take no place and return no row. Equal lengths go in by id; rows that share an id or have none are packed
    each.

    Documents are dealt at random into groups of about GROUP_ROWS, which are packed side by side; only ids and lengths move.
    """
    largest = max(capacities)
    sized = docs.select(F.col("id").cast("long"), length.cast("long").alias("length")).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(largest).cast("long")))
    pieces = sized.select("id", "length", starts.alias("first")).select("id", "first", F.least(F.lit(largest), F.col("length") - F.col("first")).alias("size"))
    full = pieces.where(F.col("size") == largest)
    rest = pieces.where(F.col("size") < largest)
    groups = max(1, -(-rest.count() // GROUP_ROWS))

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.select(["id", "first", "size"]).sort_by([("id", "ascending"), ("size", "ascending")])
        sequence, offset, lengths = pack(rows["size"].to_numpy(), capacities)
        names = pa.array([f"{key[0].as_py()}-{s}" for s in sequence], pa.string())
        return pa.table([*rows.columns, names, pa.array(offset), pa.array(lengths[sequence])], [*rows.column_names, "sequence", "offset", "capacity"])

    schema = "id long, first long, size long, sequence string, offset long, capacity long"
    packed = rest.withColumn("group", F.pmod(F.xxhash64("id", "size"), F.lit(groups))).groupBy("group").applyInArrow(pack_group, schema)
    alone = full.select("id", "first", F.col("size").cast("long"), F.concat_ws("-", F.lit("full"), F.monotonically_increasing_id()).alias("sequence"), F.lit(0).cast("long").alias("offset"), F.lit(largest).cast("long").alias("capacity"))
    return packed.unionByName(alone)


def token_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """id and length of every row of docs (id, text): the text's tokens and one place for an end mark; a null text has no length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"], 4 << 20):
                rows = batch.slice(first, last - first)
                lengths = pa.array(encoder(tokenizer_file).count(rows["text"]) + 1, pa.int64(), mask=rows["text"].is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([rows["id"], lengths], ["id", "length"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(count, "id long, length long")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs docs (id, text) by their lengths in tokens; each text is read once. Columns as in pack_documents."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lengths = SharedTables(docs.sparkSession, "token-lengths").save(token_lengths(docs, file))
    return pack_documents(lengths, F.col("length"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and place of every document, with lengths in tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return pack_texts(docs).withColumnRenamed("id", "doc_id")
