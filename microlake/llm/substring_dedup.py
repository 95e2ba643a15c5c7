"""Removal of passages that repeat anywhere in a corpus, found by a count-min prefilter and an exact second pass.

A window is a run of `width` consecutive words. Every task sketches the windows of its texts in count-min rows; merged, the
sketches overestimate each window's count and never underestimate it. The second pass groups exactly the windows that the
sketch takes for repeated and returns those that turn out to stand only once. What is left repeats, and every word that such a
window covers goes.

The sketch is the only thing that is broadcast. It has about one cell for each four bytes of text and at most `max_cells` cells;
a corpus too large for it still gets the same result, from a larger second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm import words

#: Words in a window.
WIDTH = 35
#: Independent rows of the sketch, and the most cells in each: one bit a cell once merged.
ROWS = 2
MAX_CELLS = 1 << 30
#: Cells in a segment, the unit in which sketches are merged.
SEGMENT = 1 << 20
#: Windows that a task gathers before it sends their cells or fingerprints on.
FLUSH = 4 << 20


def _windows(texts: pa.Array, width: int, second: bool = False):
    """Words, the index of each window's first word, and one or two 64-bit hashes of each window."""
    found = words.find_words(texts, words.SPACES)
    hashes = words.hash_words(found)
    one, first = words.hash_windows(hashes, found.offsets, width, seed=2)
    if not second:
        return found, first, one
    return found, first, one, words.hash_windows(hashes, found.offsets, width, seed=3)[0]


def _cells(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (hashes >> np.uint64(32 * row)).astype(np.uint32) & np.uint32(cells - 1)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending distinct numbers as one byte for each gap; a byte 255 only moves on."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    out = np.full(len(gaps) + int((gaps // 255).sum()), 255, np.uint8)
    out[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return out.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def window_sketch(texts: DataFrame, width: int, cells: int) -> np.ndarray:
    """Bitmaps (sketch row, cell // 8) of the cells that two or more windows of the corpus fall into."""
    segment = min(SEGMENT, cells)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def send() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(gathered)
            for row in range(ROWS):
                found, counts = np.unique(_cells(hashes, row, cells), return_counts=True)
                bounds = np.searchsorted(found, np.arange(0, cells + 1, segment))
                rows = []
                for k in np.flatnonzero(np.diff(bounds)):
                    own = slice(bounds[k], bounds[k + 1])
                    rows.append((row, int(k), pack_sorted(found[own] - k * segment), pack_sorted(found[own][counts[own] > 1] - k * segment)))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["row", "segment", "seen", "again"]).astype({"row": "int32", "segment": "int32"}), preserve_index=False)
            gathered.clear()

        for batch in batches:
            for first, last in words.slices(batch["text"]):
                gathered.append(_windows(batch["text"][first:last], width)[2])
                if sum(map(len, gathered)) >= FLUSH:
                    yield from send()
        if sum(map(len, gathered)):
            yield from send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, counts = None, np.zeros(segment, np.uint8)
        result = lambda: pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], ["row", "segment", "bits"])
        for batch in batches:
            for row, part, seen, again in zip(*(batch[c].to_pylist() for c in ("row", "segment", "seen", "again")), strict=True):
                if key != (row, part):
                    if key:
                        yield result()
                    key = (row, part)
                    counts[:] = 0
                at = unpack_sorted(seen)
                counts[at] = np.minimum(counts[at] + 1, 2)
                counts[unpack_sorted(again)] = 2
        if key:
            yield result()

    sketches = texts.select("text").mapInArrow(sketch, "row int, segment int, seen binary, again binary")
    merged = sketches.repartition("row", "segment").sortWithinPartitions("row", "segment").mapInArrow(merge, "row int, segment int, bits binary")
    out = np.zeros((ROWS, max(1, cells // 8)), np.uint8)
    for r in merged.toLocalIterator():
        out[r.row, r.segment * segment // 8 :][: len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _estimated_repeated(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    out = np.ones(len(hashes), bool)
    for row, bits in enumerate(sketch):
        cell = _cells(hashes, row, len(bits) * 8)
        out &= bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1 == 1
    return out


def _single_windows(texts: DataFrame, width: int, sketch, parts: int) -> DataFrame:
    """key and first: the windows that the sketch takes for repeated although they stand only once."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, ...]] = []

        def send() -> pa.RecordBatch:
            one, two, key, first = (np.concatenate(x) for x in zip(*gathered, strict=True))
            gathered.clear()
            part = one % np.uint64(parts)
            order = np.lexsort([two, one, part])
            one, two, key, first, part = one[order], two[order], key[order], first[order], part[order]
            new = np.ones(len(one), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            start = np.flatnonzero(new)
            first = np.where(np.diff(start, append=len(one)) > 1, -1, first[start])  # -1: known to repeat
            columns = one[start], two[start], key[start], first.astype(np.int32)
            bounds = np.searchsorted(part[start], np.arange(parts + 1))
            rows = [(int(k), *(c[bounds[k] : bounds[k + 1]].tobytes() for c in columns)) for k in np.flatnonzero(np.diff(bounds))]
            return pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "one", "two", "key", "first"]).astype({"part": "int32"}), preserve_index=False)

        for batch in batches:
            for start, end in words.slices(batch["text"]):
                found, first, one, two = _windows(batch["text"][start:end], width, second=True)
                kept = _estimated_repeated(one, sketch.value)
                first = first[kept]
                text = np.searchsorted(found.offsets, first, "right") - 1
                gathered.append((one[kept], two[kept], batch["key"].to_numpy()[start:end][text], first - found.offsets[text]))
                if sum(len(x[0]) for x in gathered) >= FLUSH:
                    yield send()
        if sum(len(x[0]) for x in gathered):
            yield send()

    def singles(part: pd.DataFrame) -> pd.DataFrame:
        one, two, key, first = (np.frombuffer(b"".join(part[c]), t) for c, t in (("one", np.uint64), ("two", np.uint64), ("key", np.int64), ("first", np.int32)))
        order = np.lexsort([two, one])
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
        alone = order[new[1:] & new[:-1]]
        alone = alone[first[alone] >= 0]
        return pd.DataFrame({"key": key[alone], "first": first[alone]})

    found = texts.mapInArrow(suspects, "part int, one binary, two binary, key binary, first binary")
    return found.groupBy("part").applyInPandas(singles, "key long, first int")


def remove_repeats(docs: DataFrame, width: int = WIDTH, max_cells: int = MAX_CELLS) -> DataFrame:
    """Cuts every word that a repeated window covers out of the text column; adds n_words and n_removed (long).

    A window repeats if its word sequence starts at another place too, in the same text or another one. Words are parted by
    blanks and the control characters tab to carriage return, and compared as they are. Every place of a repeated passage goes,
    the first one as well; windows are judged on the input. Kept words keep the white space between them. Null stays null and
    has no words; a text shorter than a window stays as it is. Rows are never dropped, and other columns stay, except that
    columns named n_words or n_removed are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    columns = docs.columns
    # Rows with equal columns get equal keys: their windows all repeat, so none is returned as single for either.
    key = F.xxhash64("text", *[F.col(f"`{c}`").cast("string") for c in columns if c != "text"])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(max_cells, 1 << max(10, (size // 4).bit_length()))
    texts = docs.select(key.alias("key"), "text").where("text is not null")
    sketch = spark.sparkContext.broadcast(window_sketch(texts, width, cells))
    alone = _single_windows(texts, width, sketch, max(32, size >> 24)).groupBy("key").agg(F.collect_list("first").alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.slices(batch["text"]):
                rows = batch.slice(start, end - start)
                found, first, one = _windows(rows["text"], width)
                repeated = _estimated_repeated(one, sketch.value)
                lists = rows["single_windows"]
                places = lists.flatten().to_numpy() + np.repeat(found.offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
                repeated[np.searchsorted(first, places)] = False
                gone = words.covered(first[repeated], width, len(found.start))
                lost = np.concatenate([[0], np.cumsum(gone)])[found.offsets]
                text = rows["text"]
                if gone.any():
                    text = pa.array(_without(text, found, gone, np.diff(lost)), text.type)
                out = [text if name == "text" else rows[name] for name in columns]
                yield pa.RecordBatch.from_arrays([*out, pa.array(np.diff(found.offsets)), pa.array(np.diff(lost))], [*columns, "n_words", "n_removed"])

    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    joined = docs.withColumn("single_windows_key", key).join(alone.select(F.col("key").alias("single_windows_key"), F.col("first").alias("single_windows")), "single_windows_key", "left")
    return joined.drop("single_windows_key").mapInArrow(cut, schema)


def _without(texts: pa.Array, found: words.Words, gone: np.ndarray, lost: np.ndarray) -> list[str | None]:
    """The texts less the words marked as gone, each with the white space up to the next word."""
    out = texts.to_pylist()
    _, bounds = words.text_bytes(texts)
    for i in np.flatnonzero(lost):
        own = slice(found.offsets[i], found.offsets[i + 1])
        marks = np.diff(gone[own].astype(np.int8), prepend=0, append=0)
        starts = np.append(found.start[own], bounds[i + 1])
        pieces, at = [], bounds[i]
        for a, b in zip(starts[marks == 1], starts[marks == -1], strict=True):
            pieces.append(found.data[at:a])
            at = b
        pieces.append(found.data[at : bounds[i + 1]])
        out[i] = np.concatenate(pieces).tobytes().decode()
    return out


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word count, how many words stand in repeated passages, and a checksum of the words that stay."""
    docs = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
