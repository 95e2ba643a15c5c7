"""Aligned tokens against a version that compares every pair of tokens.

All texts are invented for these tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from microlake.llm import token_alignment
from microlake.llm.tables import SharedTables

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Plain words, it's 12,000.5 of them…", "", None, " ", "  two  blanks  ", "tabs\tand\n\n lines \n", "café déjà vu é", "漢字 かな 한국어 текст в строке",
    "no break   here", "wide　  blank   x", "lower ▁ block", "▁", "a\x00b \x7f c", "<s> </s> <unk> <|endoftext|> <0x0A>", "🙂🙂 🙂 👩‍👩‍👧", "x" * 3000, "one one one one", "one one one one",
]


@cache
def tokenizers():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=FILES[1])


def tokens(text):
    """(id, bytes) of both tokenizers, or nothing if either loses a byte."""
    first, second = tokenizers()
    byte_of = token_alignment.byte_level_bytes()
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    return (a, b) if all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b)) else ([], [])


def spans(side):
    at = 0
    for i, t in side:
        yield i, at, at + len(t)
        at += len(t)


def expected(texts):
    rows, held = [], Counter()
    for text in texts:
        a, b = map(list, map(spans, tokens(text) if text else ([], [])))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))
        held.update(set(links))
        rows.append((len(a), len(b), len(ends), links, groups))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(a, b, n, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), groups) for a, b, n, links, groups in rows]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 40, 0])
def test_groups_links_and_counts_match_brute_force(spark, sent_pairs):
    rng = random.Random(3)
    syllables = ["ka", "lo", "ier", "é", "ung", "X", ".", "'s", " ", " ", " ", "\n", "字", "7"]
    texts = TEXTS + ["".join(rng.choices(syllables, k=rng.randrange(1, 60))) for _ in range(60)]
    store = SharedTables(spark, "token-alignment-test")
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "id long, text string").repartition(3)
    aligned = token_alignment.align_tokens(docs, *FILES, store, keep_groups=True)
    counts = store.save(token_alignment.link_counts(aligned, 32000))
    got = token_alignment.weigh_links(aligned, counts, sent_pairs).collect()
    want = expected(texts)
    row = lambda r: (r.n_first, r.n_second, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups or "")
    assert sorted((r.id, row(r)) for r in got) == sorted((i // 2, w) for i, w in enumerate(want))
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in got)
    assert sum(w[0] > 0 for w in want) > 70 and want[10][0] == 0


def test_no_documents(spark):
    store = SharedTables(spark, "token-alignment-test")
    aligned = token_alignment.align_tokens(spark.createDataFrame([], "id long, text string"), *FILES, store)
    counts = store.save(token_alignment.link_counts(aligned, 32000))
    assert token_alignment.weigh_links(aligned, counts).count() == 0


def test_pointers_reach_the_token_that_closes_a_group():
    first, second = token_alignment.closing_tokens(np.array([2, 4, 6, 7, 9]), np.array([1, 3, 5, 7, 8, 9]))
    assert first.tolist() == [3, 3, 3, 3, 4] and second.tolist() == [3, 3, 3, 3, 4, 4]
