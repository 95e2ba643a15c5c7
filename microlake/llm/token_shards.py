"""Token ids of a corpus in files of grammar-compressed shards.

A shard holds the ids of consecutive documents. Re-Pair replaces frequent pairs of neighbouring symbols by new ones and repeats
that on the result; rule k stands for symbol `vocabulary + k`. A shard stores its rules, how many ids each symbol expands to,
and the remaining symbols. The expansion lengths tell where any id lies, so `decode_range` expands only the symbols it needs.
Shards are rows of a Parquet table, which every Spark file system can hold and whose rows executors write on their own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from microlake.llm import words
from microlake.llm.tables import SharedTables

#: Ids that close a shard, passes of pair replacement over it, and how often a pair must occur to become a rule.
SHARD_IDS = 2 << 20
PASSES = 4
LEAST_COUNT = 32

#: Word parts whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED = 2_000_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, lower-cases and never joins a letter to punctuation after it.

    Under these conditions the ids of a text are those of its parts, cut at white space and between an ASCII letter and a
    following ASCII sign or digit. Each distinct part is encoded once and remembered. Texts with one of the tokenizer's special
    strings, which could span a cut, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.start = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        ids, counts = [self.ids], []
        for i in range(0, len(parts), 4096):
            batch = [p.decode() for p in parts[i : i + 4096]]
            encoded = self.tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, self.ids.dtype))
            counts.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch)))
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.ids = np.concatenate(ids)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(counts))])

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The known part at each cut, where each text's parts begin, and the texts that must be encoded whole."""
        data, bounds = words.text_bytes(texts)
        data = words.lower_table()[data]
        found = words.find_words(texts, words.SPACES)
        letter = (data >= 97) & (data <= 122)
        sign = (data > 32) & (data < 128) & ~letter
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = letter[:-1] & sign[1:]
        cut[found.start] = True
        cuts = np.flatnonzero(cut[:-1])
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        part = np.fromiter((self.known[p] for p in distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)
        return part, np.searchsorted(cuts, bounds), np.flatnonzero(whole)

    def _whole(self, text: pa.Scalar) -> list[int]:
        return self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of each text's; null is an empty text."""
        part, first, whole = self._parts(texts)
        size = (self.start[part + 1] - self.start[part]).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[part] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = ends[first]
        if len(whole):
            own = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            for i in whole:
                own[i] = np.array(self._whole(texts[int(i)]), ids.dtype)
            ids, offsets = np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])
        return ids, offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids `encode` gives each text."""
        part, first, whole = self._parts(texts)
        counts = np.diff(np.concatenate([[0], np.cumsum(self.start[part + 1] - self.start[part])])[first])
        for i in whole:
            counts[i] = len(self._whole(texts[int(i)]))
        return counts


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file, with what it has learnt in earlier tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def compress(ids: np.ndarray, vocabulary: int, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Rules (rule, 2) and remaining symbols. Symbols stay below 65,536 as long as the vocabulary does."""
    symbols, rules, size = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], vocabulary
    for _ in range(passes):
        room = (65536 if vocabulary < 65536 else vocabulary + 65536) - size
        if len(symbols) < 2 or room <= 0:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:] if size >= 65536 else symbols[:-1] << np.uint32(16) | symbols[1:]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(first, append=len(ordered))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][: min(room, 4096)]
        if not len(often):
            break
        chosen = ordered[first[often]]
        by_pair = np.argsort(chosen)
        sorted_pairs = chosen[by_pair]
        half = np.uint64(32) if chosen.dtype == np.uint64 else np.uint32(16)
        left, right = (chosen >> half).astype(np.uint32), (chosen & chosen.dtype.type((1 << int(half)) - 1)).astype(np.uint32)
        begins, ends = np.zeros(size, bool), np.zeros(size, bool)
        begins[left], ends[right] = True, True
        at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]])
        place = np.minimum(np.searchsorted(sorted_pairs, pairs[at]), len(chosen) - 1)
        hit = sorted_pairs[place] == pairs[at]
        at, rank = at[hit], by_pair[place[hit]]
        # Of overlapping pairs the more frequent one is replaced, of equal ones the first.
        near = np.diff(at) == 1
        keep = np.ones(len(at), bool)
        keep[1:] &= ~near | (rank[1:] < rank[:-1])
        keep[:-1] &= ~near | (rank[:-1] <= rank[1:])
        at, rank = at[keep], rank[keep]
        symbols[at] = (size + rank).astype(np.uint32)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        rules.append(np.stack([left, right], axis=1))
        size += len(chosen)
    return np.concatenate(rules), symbols


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for k, (left, right) in enumerate(rules.tolist(), vocabulary):
        lengths[k] = lengths[left] + lengths[right]
    return lengths


def decode_range(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, vocabulary: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a shard, from the symbols that hold them alone."""
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    part, before = symbols[first : last + 1].astype(np.int64), int(ends[first - 1]) if first else 0
    while (composed := part >= vocabulary).any():
        out = np.repeat(part, 1 + composed)
        at = np.flatnonzero(composed) + np.arange(int(composed.sum()))
        out[at], out[at + 1] = rules[part[composed] - vocabulary].T
        part = out
    return part[start - before : stop - before].astype(np.uint32)


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int, store: SharedTables) -> DataFrame:
    """Encodes docs (id, text) in ascending order of id and returns the written shards.

    Each text is followed by end_id; a null or empty text has that id alone. Equal ids follow each other by text, null ids come
    first. A shard's columns: shard (ascending), ids, sizes (ids of each document with the end), vocabulary, rules, lengths and
    symbols (little-endian arrays of 32, 32 and 16 bits; symbols of 32 bits if the vocabulary needs them).
    """
    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    kind = np.uint16 if vocabulary < 65536 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        number, ids, sizes, doc_ids = (task.partitionId() if task else 0) << 32, [], [], []

        def shard() -> pa.RecordBatch:
            rules, symbols = compress(np.concatenate(ids), vocabulary)
            lengths = expansion_lengths(rules, vocabulary)[vocabulary:]
            row = {"shard": number, "ids": [x for part in doc_ids for x in part], "sizes": np.concatenate(sizes), "vocabulary": vocabulary}
            row |= {"rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype(kind).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for first, last in words.slices(batch["text"], 4 << 20):
                own, offsets = encoder(tokenizer_file).encode(batch["text"][first:last])
                ids.append(np.insert(own, offsets[1:], own.dtype.type(end_id)))
                sizes.append(np.diff(offsets) + 1)
                doc_ids.append(batch["id"][first:last].to_pylist())
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield shard()
                    number, ids, sizes, doc_ids = number + 1, [], [], []
        if ids:
            yield shard()

    fields = [("shard", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("vocabulary", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())]
    schema = pa.schema(fields)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select(F.col("id").cast("long"), "text").repartitionByRange(max(8, size >> 24), "id").sortWithinPartitions("id", "text")
    rows = ordered.mapInArrow(encode, "shard long, ids array<long>, sizes array<long>, vocabulary int, rules binary, lengths binary, symbols binary")
    return store.save(rows, compression="zstd")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """id, start (ids of all documents before), n_tokens and crc32 of each document's ids as little-endian 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, rules = row["vocabulary"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                symbols = np.frombuffer(row["symbols"], "<u2" if vocabulary < 65536 else "<u4")
                lengths = np.concatenate([np.ones(vocabulary, np.int64), np.frombuffer(row["lengths"], "<u4")])
                ends = np.cumsum(row["sizes"])
                ids = decode_range(rules, lengths, symbols, vocabulary, 0, int(ends[-1])).astype("<u4")
                data, sums, start = memoryview(ids).cast("B"), [], 0
                for end in ends.tolist():
                    sums.append(zlib.crc32(data[4 * start : 4 * end]))
                    start = end
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * len(ends)), pa.array(row["ids"], pa.int64()), pa.array(np.concatenate([[0], ends[:-1]])), pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64())], ["shard", "id", "start", "n_tokens", "crc32"])

    # One small row for each shard: what all shards before it hold.
    totals = shards.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("shard"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    found = shards.mapInArrow(decode, "shard long, id long, start long, n_tokens long, crc32 long")
    return found.join(bases, "shard").select("id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "crc32")


def document_token_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the written corpus, how many they are, and their checksum, as read back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    shards = write_token_shards(docs, file, 2, SharedTables(spark, "token-shards"))
    return read_token_shards(shards).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))
