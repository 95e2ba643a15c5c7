"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Items and documents are normalised alike: A-Z in lower case, words of ASCII letters, digits and all characters beyond ASCII. Each
word of the items gets a number, and every window of an item's words is a pattern of such numbers. The automaton reads the numbers
of each document once and reports all windows in it, however they overlap. Matches lie at word positions, which lead back to the
original text. Numbers instead of letters keep the automaton small: about 130 times the size of the items' text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm import words

#: Words in a window.
WIDTH = 10
#: Bytes of item texts that one automaton holds; a larger benchmark is read in several automata, one after the other.
AUTOMATON_BYTES = 4 << 20


class Windows(NamedTuple):
    """The automaton and what its matches stand for: match k is `sizes[k]` words long and belongs to the items `holders[k]`."""

    automaton: ahocorasick.Automaton
    known: np.ndarray
    sizes: np.ndarray
    holders: list[list[int]]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0)


def item_windows(texts: list[str | None], width: int = WIDTH) -> Windows:
    """All windows of the items' texts. An item of fewer words than `width`, but not none, is one window."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    found = words.find_words(pa.array(texts, pa.string()), words.SYMBOLS, lower=True)
    known, number = np.unique(words.hash_words(found), return_inverse=True)
    sizes, holders = [], []
    for item, (a, b) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
        own = (number[a:b] + 1).tolist()
        for first in range(max(1, len(own) - width + 1) if own else 0):
            window = tuple(own[first : first + width])
            k = automaton.get(window, len(sizes))
            if k == len(sizes):
                automaton.add_word(window, k)
                sizes.append(len(window))
                holders.append([])
            if holders[k][-1:] != [item]:
                holders[k].append(item)
    automaton.make_automaton()
    return Windows(automaton, known, np.array(sizes, np.int64), holders)


_built: dict[str, Windows] = {}


def _windows_of(key: str, texts: list[str | None], width: int) -> Windows:
    """This Python worker's windows, built by its first task; those of earlier items are dropped."""
    if key not in _built:
        _built.clear()
        _built[key] = item_windows(texts, width)
    return _built[key]


def _long_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Positions of the runs of at least `least` known words, each with the 0 after it; no window fits in a shorter run."""
    edges = np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False)).reshape(-1, 2)
    first, size = edges[:, 0], edges[:, 1] - edges[:, 0]
    first, size = first[size >= least], size[size >= least] + 1
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _scan(docs: DataFrame, items: list[tuple[object, str | None]], width: int) -> DataFrame:
    """docs with what these items hit added to the columns n_words, n_hit, item_ids and hit_words (a bitmap of words)."""
    shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows_of(key, [text for _, text in shared.value], width)
        names = [str(i) for i, _ in shared.value]
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                rows = batch.slice(first, last - first)
                found = words.find_words(rows["text"], words.SYMBOLS, lower=True)
                # A 0 after each text, so that no window reaches into the next one.
                numbers = np.insert(windows.numbers(words.hash_words(found)), found.offsets[1:], 0)
                at = _long_runs(numbers, int(windows.sizes.min(initial=1)))
                matches = list(windows.automaton.iter(tuple(numbers[at].tolist()))) if len(windows.sizes) else []
                end, match = np.array(matches, np.int64).reshape(-1, 2).T
                end = at[end]
                text = np.searchsorted(found.offsets[1:] + np.arange(len(rows)), end, "right")
                size = windows.sizes[match]
                hit = words.covered(end - text + 1 - size, size, len(found.start))
                ids: list[set[str]] = [set(x or ()) for x in rows["item_ids"].to_pylist()]
                for i, k in np.unique(np.stack([text, match]), axis=1).T.tolist():
                    ids[i].update(names[item] for item in windows.holders[k])
                bitmaps = [np.packbits(hit[a:b]) for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
                bitmaps = [x | np.frombuffer(before, np.uint8) if before else x for x, before in zip(bitmaps, rows["hit_words"].to_pylist(), strict=True)]
                changed = {
                    "n_words": pa.array(np.diff(found.offsets)),
                    "n_hit": pa.array([int(np.bitwise_count(x).sum()) for x in bitmaps], pa.int64()),
                    "item_ids": pa.array([sorted(x) for x in ids], pa.list_(pa.string())),
                    "hit_words": pa.array([x.tobytes() for x in bitmaps], pa.binary()),
                }
                yield pa.RecordBatch.from_arrays([changed[c] if c in changed else rows[c] for c in rows.schema.names], rows.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def find_contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """docs with n_words, n_hit (long) and item_ids (sorted strings) added.

    docs has a text column, items has item_id and text. n_hit counts the words inside any occurrence of a window, that is `width`
    consecutive words of one item, or a whole item that has fewer. item_ids names the items with a window in the text. Null texts
    and texts without words hit nothing, in either table; equal items are both named. Rows are never dropped; columns with the
    names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "hit_words")
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("array<string>").alias("item_ids"), F.lit(None).cast("binary").alias("hit_words"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _scan(found, [tuple(r) for r in own.select("item_id", "text").collect()], width)
    return found.drop("hit_words")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a checksum of the items found in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    ids = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
