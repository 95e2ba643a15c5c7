"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy, on small rows made up here.

All texts are invented for these tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from microlake.llm import decontamination, language_id, licenses, near_duplicates, packing, quality, substring_dedup, token_shards, url_reputation, vector_search
from microlake.llm.tables import SharedTables

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mi", "é", "ru", "ta") for b in ("n", "r.", "s", "ßo", "ve")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    base = prose(150).split()
    rows = [prose(rng.randrange(1, 200)) for _ in range(30)]
    rows += [f"{prose(20)}\n{passage}\t {prose(15)}" for _ in range(4)]
    for k in range(12):  # near copies, each with a few words changed
        copy = list(base)
        for _ in range(k):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
        rows.append(" ".join(copy))
    rows += [rows[0], rows[0], None, "", "  \n", "one", "one", "a" * 30000, f"{prose(3000)} {passage}", "é 漢字  x", "x\x00y"]
    return list(enumerate(rows))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.2, (300, 5)).round(1)  # rounded, so that many scores tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)] + [(900, None), (1000, [1.0, None, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 5), (1200, [float("inf")] * 5)]
    vectors = vector_search.quantised(frame(spark, rows, "id long, v array<double>"), "id", "v")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in vector_search.top_k(vectors, vectors.where("id % 100 = 0"), 10).collect()}
    q = np.floor(values * 1024).astype(int)
    want = {}
    for i in (0, 100, 200):
        ranked = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:10]
        want |= {(i, k): (j, -s) for k, (s, j) in enumerate(ranked, 1)}
    assert got == want
    assert vector_search.top_k(vectors.where("id < 3"), vectors.where("id = 0"), 10).count() == 2
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(spark, texts):
    found = substring_dedup.remove_repeats(frame(spark, texts).withColumn("n_words", F.lit("clash")))
    windows = Counter(tuple(w[i : i + 35]) for _, t in texts for w in [SPACED.findall(t or "")] for i in range(len(w) - 34))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in texts:
        own = SPACED.findall(text or "")
        gone = {j for k in range(len(own) - 34) if windows[tuple(own[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert SPACED.findall(got[i].text or "") == [w for k, w in enumerate(own) if k not in gone]
    assert sum(r.n_removed > 0 for r in got.values()) >= 17 and got[48].text is None
    # A saturated sketch takes every window for repeated; the exact pass must still sort them out.
    tiny = substring_dedup.remove_repeats(frame(spark, texts), max_cells=1024)
    assert {r.doc_id: r.n_removed for r in tiny.collect()} == {i: r.n_removed for i, r in got.items()}
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, texts):
    sets = {}
    for i, text in texts:
        own = SPACED.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 2]) for k in range(max(1, len(own) - 1))} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts, "id long, text string"), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(frame(spark, [], "id long, text string")).count() == 0


def test_wide_bitmaps_refuse_texts_of_one_template_and_no_link(spark):
    """Long texts that share most of their words: pairs under the threshold end before their full sets are compared."""
    rng, rows = random.Random(6), []
    for group, (length, changed) in enumerate([(3000, 60), (3000, 20), (740, 12), (20000, 300), (1500, 30)]):
        template = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(12):
            own = template[: length - rng.randrange(length // 8)]
            for at in rng.sample(range(len(own)), changed):
                own[at] = f"x{rng.randrange(10**9)}"
            rows.append((group * 100 + len(rows), " ".join(own)))
    signed = near_duplicates._signatures(frame(spark, rows, "id long, text string"), 5).select("id", "packed")
    pairs = signed.join(signed.select(F.col("id").alias("other"), F.col("packed").alias("packed_b")), F.col("id") < F.col("other"))
    passed = {(r.id, r.other) for r in pairs.where(near_duplicates._worth_confirming("packed", "packed_b", 80)).collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, text in rows for w in [text.split()]}
    similarity = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert {p for p, s in similarity.items() if s >= 0.8} <= passed
    low = {p for p, s in similarity.items() if 0.58 < s < 0.72}
    assert len(low) > 60 and len(low & passed) < len(low) / 20


def test_estimate_refuses_fewer_links_than_the_bands_miss():
    lanes, chance = near_duplicates.BANDS * near_duplicates.BAND_ROWS, 2.0**-near_duplicates.BITS
    differ = 0.2 * (1 - chance)
    most = math.floor((0.2 + near_duplicates.MARGIN) * (1 - chance) * lanes + 1e-9)
    refused = sum(math.comb(lanes, k) * differ**k * (1 - differ) ** (lanes - k) for k in range(most + 1, lanes + 1))
    assert refused < (1 - 0.8**near_duplicates.BAND_ROWS) ** near_duplicates.BANDS


def test_contamination_matches_brute_force(spark, texts):
    source = plain_words(texts[54][1])
    items = [(1, " ".join(texts[30][1].split()[22:45])), (2, "ONE"), (3, None), (10, "!!"), (11, " ".join(source[50:70])), (12, " ".join(source[50:70]))]
    patterns = {}
    for item, text in items:
        own = plain_words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            patterns.setdefault(tuple(own[k : k + 10]), set()).add(str(item))
    found = decontamination.find_contamination(frame(spark, texts), frame(spark, items, "item_id long, text string"))
    for r in found.collect():
        own, hit, names = plain_words(texts[r.doc_id][1]), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(own) - size + 1):
                if match := patterns.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= match
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(names))
    assert found.where("n_hit > 0").count() >= 3


def test_license_places(spark):
    notice = licenses.NOTICES[1][0].replace("except in", "other than in")
    rows = [(0, "Under the MIT License, under the MIT license."), (1, "CC-BY-NC 4.0 " * 50), (2, notice), (3, "the mit license"), (4, None), (5, ""), (6, "Apache License\nversion 2"), (7, "cc by, nc by cc")]
    found = {r.id: r for r in licenses.find_licenses(frame(spark, rows, "id long, text string")).collect()}
    exact = lambda i: [(p.label, p.first_word) for p in found[i].places if p.exact]
    assert exact(0) == [("mit", 0), ("mit", 4)]
    assert exact(1) == [("cc-by-nc", 5 * k) for k in range(50)]
    assert {p.label for p in found[2].places} == {"apache-2"} and 0.8 <= max(p.agreement for p in found[2].places if not p.exact) < 1
    assert exact(6) == [("apache-2", 0)] and exact(7) == [("cc-by-nc", 0)]
    assert [found[i].score for i in (3, 4, 5)] == [0, 0, 0] and len(found) == len(rows)


def test_url_rules_and_reputation(spark):
    rows = [(0, "HTTP://A.Example.ORG/es/1?x"), (1, "https://x.org/"), (2, "http://x.org"), (3, None), (4, "no scheme"), (5, "http://u.com?q=/fr/"), (6, "http://other.net/a#b")]
    rows += [(100 + k, f"http://bad.com/{'de' if k else 'fr'}/{k}") for k in range(40)] + [(200, "http://bad.com/x")]
    found = {r.page_id: r for r in url_reputation.filter_urls(frame(spark, rows, "page_id long, url string")).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1].rule == "org/" and found[2].rule is None and found[2].path == ""
    assert (found[3].host, found[4].host, found[5].host, found[5].path) == ("", "", "u.com", "")
    assert found[200].verdict == "block" and found[6].verdict == "allow" and len(found) == len(rows)


def test_token_shards_round_trip(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*texts, (100, "it's a.b <|endoftext|> 'tis 5th"), (101, "<|ENDOFTEXT|> ΣΑΣ don't")]
    shards = token_shards.write_token_shards(frame(spark, rows[::-1], "id long, text string"), file, 2, SharedTables(spark, "tokens"))
    tokenizer, start = token_shards.encoder(file).tokenizer, 0
    got = {r.id: (r.start, r.n_tokens, r.crc32) for r in token_shards.read_token_shards(shards).collect()}
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_compression_and_random_access():
    rng = np.random.default_rng(3)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 200), rng.integers(0, 50, 3000), np.full(1001, 7)]).astype(np.uint16)
    rules, symbols = token_shards.compress(ids, 50)
    lengths = token_shards.expansion_lengths(rules, 50)
    assert len(symbols) < len(ids) / 2 and lengths[symbols].sum() == len(ids)
    for start, stop in ((0, len(ids)), (0, 1), (777, 1234), (len(ids) - 3, len(ids))):
        assert np.array_equal(token_shards.decode_range(rules, lengths, symbols, 50, start, stop), ids[start:stop])


def test_packing_places_every_word_once(spark):
    rng = random.Random(2)
    sizes = {i: rng.choice([0, 1, 100, 511, 512, 700, 3000, 8192, 20000]) for i in range(300)}
    rows = packing.pack_documents(frame(spark, list(sizes.items()), "id long, n long"), F.col("n")).collect()
    placed, sequences = Counter(), {}
    for r in rows:
        placed[r.id] += r["size"]
        sequences.setdefault((r.sequence, r.capacity), []).append((r.offset, r["size"]))
    assert placed == {i: n for i, n in sizes.items() if n}
    for (_, capacity), parts in sequences.items():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False))
        used = sum(parts[-1])
        assert used <= capacity == min(c for c in packing.CAPACITIES if c >= used)
    assert sum(sizes.values()) / sum(c for _, c in sequences) > 0.9


def test_packed_sequences_hold_their_tokens(spark, texts):
    tokenizer = token_shards.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    unbroken = "".join(random.Random(3).choices("abcdefghij.,;", k=60000))
    rows = [*texts, (100, unbroken), (100, unbroken), (None, unbroken), (None, "a.b <|endoftext|> c"), (2**60 + 1, "x")]
    want, placed, sequences = Counter(), Counter(), {}
    for i, text in rows:
        if text is not None:
            want[i] += len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    for r in packing.pack_texts(frame(spark, rows, "id long, text string")).collect():
        placed[r.id] += r["size"]
        sequences.setdefault(r.sequence, []).append((r["size"], r.capacity))
    assert placed == want and want[100] > 2 * 8192
    assert all(sum(n for n, _ in parts) <= parts[0][1] for parts in sequences.values())


def test_languages_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language_id.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = frame(spark, [(0, None), (1, ""), (2, "123 --"), (3, "Der die und ist nicht")]).withColumn("score", F.lit("clash"))
    profiles = language_id.language_profiles(docs)
    assert [r.lang_pred for r in language_id.identify_language(odd, profiles).orderBy("doc_id").collect()] == ["und", "und", "und", "de"]


def test_grades_on_held_out_documents(spark, data_root):
    # The largest table: the smaller ones hold too few rated texts to learn from half of them.
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    grades = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), quality.label_grade().alias("grade"))
    half = F.crc32(F.col("text").cast("binary")) % 2 == 0
    model = quality.fit_grades(quality.rated_sample(docs.where(half), grades))
    graded = quality.grade_texts(docs.where(~half).join(grades, "id"), model).toPandas()
    assert ((graded["grade"] == 2) == (graded["tail_probability"] >= 0.5)).mean() > 0.9
    untaught = quality.fit_grades(quality.rated_sample(docs, grades.limit(0)))
    assert quality.grade_texts(frame(spark, [(0, None), (1, "")]), untaught).count() == 2


def test_rated_sample_takes_each_text_once(spark):
    docs = frame(spark, [(i, f"text {i % 30}") for i in range(90)] + [(7, "text 7"), (200, None), (None, "no id")], "id long, text string")
    grades = frame(spark, [(i, int(i >= 60)) for i in range(90)] + [(200, 1), (300, 1), (5, None), (None, 0)], "id long, grade int")
    every = [(r.text, r.grade) for r in quality.rated_sample(docs, grades).collect()]
    assert sorted(every) == sorted((f"text {i}", g) for i in range(30) for g in (0, 1))
    assert len(quality.rated_sample(docs, grades, 10).collect()) == 10 and quality.rated_sample(docs.limit(0), grades).count() == 0


def test_grades_follow_the_cumulative_model(spark):
    """Chances worked out one text at a time from the same weights."""
    rng = np.random.default_rng(8)
    model = quality.GradeModel(rng.normal(0, 0.2, quality.FEATURES), np.array([-0.5, 0.25, 1.5]))
    rows = [(0, "Some words, some more."), (1, ""), (2, None), (3, "é 漢字 x " * 50)]
    got = {r.doc_id: (r.expected_grade, r.tail_probability) for r in quality.grade_texts(frame(spark, rows), model).collect()}
    for i, text in rows:
        features, _ = quality.text_features(pa.array([text], pa.string()))
        score = sum(model.weights[k] for k in features)
        at_most = [1 / (1 + math.exp(-(t - score))) for t in model.thresholds]
        chances = [b - a for a, b in zip([0.0, *at_most], [*at_most, 1.0])]
        assert got[i] == (pytest.approx(sum(k * p for k, p in enumerate(chances))), pytest.approx(chances[-1]))


def test_checksum_of_kept_words(spark, mid_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()}
    for r in substring_dedup.documents_without_repeats(spark, mid_dir).where("n_removed = 0").limit(50).collect():
        assert r.kept_sha256 == hashlib.sha256(" ".join(SPACED.findall(docs[r.doc_id])).encode()).hexdigest()
