"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A text's own most frequent n-grams are ranked the same way and
compared by the out-of-place distance: for each n-gram, how many ranks it lies from its place in the profile, or the largest
possible distance if the profile lacks it. The language with the smallest sum wins.

Counting runs in tasks on Arrow batches; only the finished profiles, `size` rows for each language, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.llm import words

#: Lengths of n-grams in symbols, at most 3, and ranks kept in a profile.
LENGTHS = (1, 2, 3)
PROFILE_SIZE = 400

#: Prediction for a text without any letter.
UNDETERMINED = "und"

#: Bits of an n-gram: five for each symbol.
_BITS = 15
_BLANK = 31


def _symbols() -> np.ndarray:
    """Byte to symbol: 1 to 26 for letters in either case, 27 to 30 for bytes of other alphabets, 31 for all else."""
    table = np.full(256, _BLANK, np.uint8)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 4
    return table


def _grams(texts: pa.Array, lengths: tuple[int, ...]) -> np.ndarray:
    """Every n-gram of every text as a sorted array of text number << 15 | symbols.

    A run of anything but letters counts as one blank. No n-gram spans two texts.
    """
    data, offsets = words.text_bytes(texts)
    symbol = _symbols()[data]
    kept = symbol != _BLANK
    kept[1:] |= kept[:-1].copy()
    symbol = symbol[kept].astype(np.uint32)
    before = np.concatenate([[0], np.cumsum(kept)])[offsets]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32) << np.uint32(_BITS), np.diff(before))
    found, code = [], symbol
    for n in range(1, max(lengths) + 1):
        if n > 1:
            code = code[:-1] << np.uint32(5) | symbol[n - 1 :]
        if n in lengths and len(code):
            valid = text[: len(code)] == text[n - 1 :]
            if n == 1:
                valid &= code != _BLANK
            found.append((text[: len(code)] | code)[valid])
    return np.sort(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return values[first], np.diff(first, append=len(values))


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, lengths: tuple[int, ...] = LENGTHS) -> dict[str, np.ndarray]:
    """Each language's `size` most frequent n-grams, most frequent first and equal counts by n-gram.

    labelled: columns text and lang, all rows of which are counted. Rows whose text or lang is null teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, index = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(index, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                for first, last in words.slices(rows["text"]):
                    parts = totals.setdefault(lang, [])
                    parts.append(_runs(np.sort(_grams(rows["text"][first:last], lengths) & (1 << _BITS) - 1)))
                    if len(parts) >= 16:
                        totals[lang] = [merged(parts)]
        for lang, parts in totals.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def _distances(texts: pa.Array, profiles: dict[str, np.ndarray], size: int, lengths: tuple[int, ...]) -> np.ndarray:
    """Out-of-place distance of each text (row) to each profile (column), from 0 to 1; 1 for a text without letters."""
    keys, counts = _runs(_grams(texts, lengths))
    text, gram = keys >> _BITS, keys & (1 << _BITS) - 1
    order = np.argsort(text << 32 | (1 << 31) - np.minimum(counts, (1 << 31) - 1), kind="stable")
    text, gram = text[order], gram[order]
    rank = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    top = rank < size
    text, gram, rank = text[top], gram[top], rank[top]
    used = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    out = np.ones((len(texts), len(profiles)))
    has = np.isin(np.arange(len(texts)), text)
    for k, profile in enumerate(profiles.values()):
        by_gram = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, gram, sorter=by_gram), len(profile) - 1)
        place = by_gram[at]
        off = np.where(profile[place] == gram, np.minimum(np.abs(place - rank), size), size)
        out[has, k] = (np.bincount(text, off, len(texts)) / (used * size))[has]
    return out


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE, lengths: tuple[int, ...] = LENGTHS, distance_col: str | None = None) -> DataFrame:
    """Adds lang_pred and score to documents that have a text column.

    lang_pred is the language of the nearest profile, ties to the name that sorts first, and `und` for a null text, a text
    without a letter, or where there is no profile at all. score is the share of the distance that the runner-up has more
    than the winner, from 0 (undecided) to 1; with a single profile it is 1 less the distance. Columns named lang_pred or
    score are replaced; rows are never dropped. Whole texts count, however long. With distance_col, a column of that name gets the
    distance to the nearest profile, from 0 to 1, which is 1 where lang_pred is `und`.
    """
    names = sorted(profiles)
    ordered = {name: profiles[name] for name in names}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                rows = batch.slice(first, last - first)
                text = rows["text"].fill_null("")
                known = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
                lang, score = np.full(len(text), UNDETERMINED, object), np.zeros(len(text))
                least = np.ones(len(text))
                if names:
                    distance = _distances(text, ordered, size, lengths)
                    best = distance.argmin(1)
                    least = distance[np.arange(len(text)), best]
                    distance[np.arange(len(text)), best] = np.inf
                    next_best = distance.min(1) if len(names) > 1 else np.ones(len(text))
                    lang = np.where(known, np.array(names, object)[best], UNDETERMINED)
                    score = np.where(known, np.clip((next_best - least) / np.maximum(next_best, 1e-9), 0, 1), 0.0)
                added = [pa.array(lang, pa.string()), pa.array(score), pa.array(np.where(known, least, 1.0))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added[: len(names_added)]], [*rows.schema.names, *names_added])

    names_added = ["lang_pred", "score", *([distance_col] if distance_col else [])]
    docs = docs.drop(*names_added)
    schema = docs.select("*", *[F.lit("" if name == "lang_pred" else 0.0).alias(name) for name in names_added]).schema
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that no profile learns from, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, from profiles learned on the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = language_profiles(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
