"""Which tokens of two tokenizers stand for the same pieces of text.

Both token sequences of a text cover the same bytes. A byte offset at which a token of each ends cuts the sequences into groups,
the smallest units that can be carried over from one vocabulary to the other. Groups come from pointer jumping: every token points
to the token of the other side that overlaps it and reaches farthest right, and each round doubles how far the pointers go, until
all tokens of a group point to the one that closes it.

Texts are cut at blanks that no token of either vocabulary spans. Each distinct part is encoded and aligned once, and its groups
and links are reused wherever it stands.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from microlake.llm import words
from microlake.llm.tables import SharedTables

#: Parts and links that a Python worker remembers; beyond either it starts afresh.
REMEMBERED = 500_000
REMEMBERED_LINKS = 16_000_000

#: The most frequent id pairs, at most this many, are sent to every worker; all others are joined.
SENT_PAIRS = 1 << 22

_BLANK = 0x20


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def closing_tokens(first_end: np.ndarray, second_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side the first-side token that closes its group.

    The arguments are the byte offsets at which the tokens end. Both sides begin at 0, leave no gap and end at the same offset.
    """
    n = len(first_end)
    first_start, second_start = (np.concatenate([[0], e[:-1]]) for e in (first_end, second_end))
    across = np.searchsorted(second_start, first_end) - 1
    back = np.searchsorted(first_start, second_end) - 1
    successor = np.concatenate([np.where(second_end[across] > first_end, n + across, np.arange(n)), back])
    while (farther := successor[successor]).tobytes() != successor.tobytes():
        successor = farther
    return successor[:n], successor[n:]


class Parts(NamedTuple):
    """What is known of aligned parts: part i owns links[start[i]:start[i + 1]]."""

    sizes: np.ndarray  # first tokens, second tokens and groups of each part; -1 if a tokenizer doesn't give its bytes back
    groups: pa.BinaryArray
    links: np.ndarray
    start: np.ndarray


class Aligner:
    """Encodes texts with a byte-level vocabulary and a piece vocabulary and aligns their tokens."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first, self.second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        byte_of = byte_level_bytes()
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece spans a blank after a letter, so texts can't be cut at blanks")
        self.first_bytes = pa.array([bytes(byte_of.get(c, 0) for c in t) for t in tokens], pa.large_binary())
        self.second_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary())
        self.second_size = len(pieces)
        self.numbers = pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(max(len(tokens), len(pieces)))], pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.parts = Parts(np.zeros((0, 3), np.int64), pa.array([], pa.large_binary()), np.zeros(0, np.uint64), np.zeros(1, np.int64))

    def _side(self, ids: list[list[int]], table: pa.Array, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the part and the byte length of each, and which parts their bytes restore."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        joined = table.take(pa.array(flat))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(flat) + 1)
        bounds, data = ends[np.concatenate([[0], np.cumsum(counts)])], memoryview(joined.buffers()[2] or b"").cast("B")
        restored = np.fromiter((data[a:b] == p for a, b, p in zip(bounds[:-1], bounds[1:], parts, strict=True)), bool, len(parts))
        return flat, np.repeat(np.arange(len(ids)), counts), np.diff(ends), restored

    def _learn(self, parts: list[bytes]) -> None:
        texts = [p.decode() for p in parts]
        first = self._side([e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)], self.first_bytes, parts)
        pieces = self.second.encode([t[1:] for t in texts], num_threads=1)  # which puts a blank before all texts but an empty one
        second = self._side([p or [self.second.piece_to_id("▁")] for p in pieces], self.second_bytes, parts)
        good = first[3] & second[3]
        (a, a_part, a_size), (b, b_part, b_size) = ([x[good[side[1]]] for x in side[:3]] for side in (first, second))
        sizes, links, link_part, groups = np.full((len(parts), 3), -1), np.zeros(0, np.uint64), np.zeros(0, np.int64), self.numbers[:0]
        sizes[good] = 0
        group_bounds = np.zeros(len(parts) + 1, np.int64)
        if len(a):
            a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
            a_close, b_close = closing_tokens(a_end, b_end)
            closes = a_close == np.arange(len(a))
            for k, part in enumerate((a_part, b_part, a_part[closes])):
                sizes[:, k] += np.bincount(part, minlength=len(parts))
            # Every pair of overlapping tokens.
            low = np.searchsorted(b_end, a_end - a_size, "right")
            overlaps = np.searchsorted(b_end - b_size, a_end) - low
            before = np.cumsum(overlaps) - overlaps
            partner = np.repeat(low - before, overlaps) + np.arange(overlaps.sum())
            links = np.repeat(a, overlaps).astype(np.uint64) * np.uint64(self.second_size) + b[partner].astype(np.uint64)
            link_part = np.repeat(a_part, overlaps)
            # A group's first tokens stand before its second ones; the sign after a number tells what follows.
            group, b_group = np.cumsum(closes) - closes, (np.cumsum(closes) - 1)[b_close]
            a_before, b_before = np.searchsorted(group, b_group, "right"), np.searchsorted(b_group, group)
            text = np.empty(len(a) + len(b), np.int64)
            b_closes = np.append(np.diff(b_group) > 0, True)
            text[np.arange(len(a)) + b_before] = a + closes * (len(self.numbers) // 3)
            text[np.arange(len(b)) + a_before] = b + b_closes * 2 * (len(self.numbers) // 3)
            groups = self.numbers.take(pa.array(text))
            group_bounds = np.frombuffer(groups.buffers()[1], np.int64, len(text) + 1)[np.concatenate([[0], np.cumsum(np.maximum(sizes[:, :2], 0).sum(axis=1))])]
        own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(group_bounds), groups.buffers()[2] or pa.py_buffer(b"")])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        old = self.parts
        start = np.concatenate([old.start, old.start[-1] + np.cumsum(np.bincount(link_part, minlength=len(parts)))])
        self.parts = Parts(np.concatenate([old.sizes, sizes]), pa.concat_arrays([old.groups, own]), np.concatenate([old.links, links]), start)

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The known part at each cut and where each text's parts begin. A blank is put before every text."""
        data, bounds = words.text_bytes(texts)
        data, bounds = np.insert(data, bounds[:-1], _BLANK), bounds + np.arange(len(bounds))
        # A run of white space is one unit, so no cut follows a character that may be white space beyond ASCII.
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == _BLANK) & (data[:-1] > _BLANK) & (data[:-1] != 0x7F)
        cut[2:] &= ~((data[:-2] == 0xC2) & (data[1:-1] >= 0x80))
        cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (data[1:-2] >= 0x80))
        cut[bounds[:-1]] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED or len(self.parts.links) > REMEMBERED_LINKS:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        part = np.fromiter((self.known[p] for p in distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        return part, np.searchsorted(cuts, bounds)

    def align(self, texts: pa.Array, keep_groups: bool = False) -> dict[str, pa.Array]:
        """Columns of the aligned texts, as `align_tokens` describes them."""
        part, first = self._cut(texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
        restored = total(self.parts.sizes[part, 0] < 0) == 0
        restored &= np.diff(words.text_bytes(texts)[1]) > 0
        part, text_of = part[restored[text_of]], text_of[restored[text_of]]
        first = np.searchsorted(text_of, np.arange(len(texts) + 1))

        written = self.parts.groups.take(pa.array(part))
        ends = np.frombuffer(written.buffers()[1], np.int64, len(part) + 1)[first] if len(part) else np.zeros(len(texts) + 1, np.int64)
        data = memoryview(written.buffers()[2] or b"")
        groups = [data[a : b - 1] if a < b else None for a, b in zip(ends[:-1], ends[1:], strict=True)]

        # Links of a part that stands several times in a text are expanded once.
        once, times = np.unique(text_of * len(self.known) + part, return_counts=True)
        once_text, once_part = np.divmod(once, max(1, len(self.known)))
        count = self.parts.start[once_part + 1] - self.parts.start[once_part]
        at = np.repeat(self.parts.start[once_part] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pair = np.repeat(once_text, count).astype(np.uint64) << np.uint64(48) | self.parts.links[at]
        pair, inverse = np.unique(pair, return_inverse=True)
        times = np.bincount(inverse, np.repeat(times, count), len(pair)).astype("<u4")
        bounds = np.searchsorted(pair >> np.uint64(48), np.arange(len(texts) + 1)).astype(np.int32)
        pair = (pair & np.uint64((1 << 48) - 1)).astype("<u8")
        packed = lambda values: pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)])
        out = {name: pa.array(total(self.parts.sizes[part, k])) for k, name in enumerate(("n_first", "n_second", "n_groups"))}
        out |= {"n_links": pa.array(np.diff(np.concatenate([[0], np.cumsum(times, dtype=np.int64)])[bounds]))}
        out |= {"groups_sha256": pa.array(["" if g is None else hashlib.sha256(g).hexdigest() for g in groups])}
        out |= {"groups": pa.array([None if g is None else str(g, "ascii") for g in groups], pa.string())} if keep_groups else {}
        return out | {"pairs": packed(pair), "times": packed(times)}


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """This Python worker's aligner for two tokenizer files, with what it has learnt in earlier tasks."""
    if (byte_file, piece_file) not in _aligners:
        _aligners[byte_file, piece_file] = Aligner(byte_file, piece_file)
    return _aligners[byte_file, piece_file]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, store: SharedTables, keep_groups: bool = False) -> DataFrame:
    """One row for each row of docs (id, text), saved in the store, whose tokens of both vocabularies are aligned.

    row (its own key), id, n_first, n_second, n_groups, n_links (pairs of overlapping tokens), groups_sha256 of the text that
    keep_groups adds as groups (`a1,a2|b1;a3|b2,b3`: the ids of each group), and the distinct linked id pairs: pairs (first id
    times the second vocabulary's size plus second id, ascending, 64 bits) and times (how often each is linked, 32 bits).

    A text without tokens has zeros, no groups and an empty sum: null, empty, or one that a vocabulary can't give back byte for
    byte. Rows are never merged, whatever their ids.
    """
    columns = "id long, row long, n_first long, n_second long, n_groups long, n_links long, groups_sha256 string" + ", groups string" * keep_groups + ", pairs binary, times binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"], 4 << 20):
                part = batch.slice(first, last - first)
                found = aligner(byte_file, piece_file).align(part["text"], keep_groups)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "row": part["row"]} | found)

    rows = docs.select(F.col("id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    return store.save(rows.mapInArrow(align, columns), compression="zstd")


def link_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How many rows of `align_tokens` hold each id pair linked: pair, first_id, second_id, docs, and whether no pair of first_id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        out = lambda: pa.RecordBatch.from_arrays([pa.array(held[0].astype(np.int64)), pa.array(held[1])], ["pair", "docs"])
        for batch in batches:
            for first, last in words.slices(batch["pairs"].cast(pa.large_binary()).view(pa.large_string()), 32 << 20):
                new = np.frombuffer(b"".join(batch["pairs"][first:last].to_pylist()), "<u8")
                pairs, inverse = np.unique(np.concatenate([held[0], new]), return_inverse=True)
                held = pairs, np.bincount(inverse, np.concatenate([held[1], np.ones(len(new), np.int64)]), len(pairs)).astype(np.int64)
                if len(pairs) > SENT_PAIRS:
                    yield out()
                    held = (held[0][:0], held[1][:0])
        yield out()

    counted = aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    ids = counted.select("pair", F.expr(f"pair div {second_size}").alias("first_id"), (F.col("pair") % second_size).alias("second_id"), "docs")
    # A first id has no more pairs than the second vocabulary has ids.
    return ids.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("first_id")))


def weigh_links(aligned: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """aligned without its packed columns, with n_best (links whose pair is among its first id's most frequent) and count_sum (docs of all links).

    counts is the written result of `link_counts`. Its most frequent pairs, at most sent_pairs, go to every worker; the links of all
    other pairs, which are many but rare, are joined.
    """
    level = F.floor(F.log2("docs"))
    by_level, least, sent = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), None, 0
    for r in by_level:  # one row for each power of two
        if (sent := sent + r["count"]) > sent_pairs:
            break
        least = r["level"]
    frequent = counts.where(level >= least) if least is not None else counts.limit(0)
    table = frequent.select("pair", "docs", "best").toArrow()
    order = np.argsort(table["pair"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy()[order] for c in ("pair", "docs", "best")))

    def look_up(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        pair, _, _ = shared.value
        for i, (own, times) in enumerate(zip(batch["pairs"], batch["times"], strict=True)):
            own, times = np.frombuffer(own.as_buffer(), "<i8"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(pair, own), max(0, len(pair) - 1))
            yield i, own, times, at, pair[at] == own if len(pair) else np.zeros(len(own), bool)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, docs, best = shared.value
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for i, _, times, at, hit in look_up(batch):
                sums[:, i] = (times[hit] * best[at[hit]]).sum(), (times[hit] * docs[at[hit]]).sum()
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in kept} | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own, times, _, hit in look_up(batch):
                yield pa.RecordBatch.from_pydict({"row": pa.array(np.full((~hit).sum(), batch["row"][i].as_py())), "pair": pa.array(own[~hit]), "times": pa.array(times[~hit])})

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    weighed = aligned.mapInArrow(weigh, ", ".join(f"{c} {t}" for c, t in aligned.dtypes if c in kept) + ", n_best long, count_sum long")
    if sent <= sent_pairs:
        return weighed
    rare = aligned.select("row", "pairs", "times").mapInArrow(others, "row long, pair long, times long").join(counts, "pair")
    more = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum"))
    total = {a: F.col(a) + F.coalesce(b, F.lit(0)) for a, b in (("n_best", "more_best"), ("count_sum", "more_sum"))}
    return weighed.join(more, "row", "left").withColumns(total).drop("more_best", "more_sum")


def document_token_groups(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's byte-level tokens and pieces group and link, and how common its links are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    store = SharedTables(spark, "token-alignment")
    aligned = align_tokens(docs, *files, store)
    counts = store.save(link_counts(aligned, SentencePieceProcessor(model_file=files[1]).vocab_size()), compression="zstd")
    names = {"id": "doc_id", "n_first": "n_a", "n_second": "n_b"}
    return weigh_links(aligned, counts).withColumnsRenamed(names).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
