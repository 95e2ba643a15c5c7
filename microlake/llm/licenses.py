"""Licence phrases and notices in texts, found by diagonal voting.

Every run of GRAM consecutive words of a text is joined by its hash with the places where it stands in a phrase or notice. A hit
votes for the diagonal, the place in the text less the place in the notice. Neighbouring diagonals of a notice are merged, since
a word more or less shifts the rest, and the words of each span that gathered enough votes are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.llm import words

#: Phrases that must stand word by word, with the label each gives.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: Customary licence notices, which may stand with a few words changed.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License", "apache-2"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("licensed under the GNU General Public License, version 3", "gpl-3"),
    ("it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
)

#: Words in a hashed run; phrases and notices have at least as many.
GRAM = 3
#: Words that may be missing or added between two diagonals of one place.
SHIFT = 3
#: Share of a notice's runs that a span must hit to be compared, and share of its words that must then stand in order.
VOTES = 0.4
AGREEMENT = 0.8


def _words(text: str) -> list[str]:
    found = words.find_words(pa.array([text]), words.SYMBOLS, lower=True)
    return [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end, strict=True)]


def _runs(texts: pa.Array) -> tuple[words.Words, np.ndarray, np.ndarray]:
    found = words.find_words(texts, words.SYMBOLS, lower=True)
    hashes, first = words.hash_windows(words.hash_words(found), found.offsets, GRAM)
    return found, hashes.view(np.int64), first


def find_licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """id, n_words, places and score for every row of docs, which has the columns id (long) and text.

    places is an array of (label, exact, first_word, n_words, agreement), one entry for each place of a phrase (exact) or notice,
    by first word; score is the best agreement, 0 without any. Words are parted as for benchmark windows, A-Z in lower case. Null
    and empty texts have no words and no places. Rows with the same id and different texts get the places of both compared
    with each text. Every place counts, also in texts that repeat a line thousands of times.
    """
    spark = docs.sparkSession
    entries = [(_words(text), label, exact) for group, exact in ((phrases, True), (notices, False)) for text, label in group]
    if min(len(own) for own, _, _ in entries) < GRAM:
        raise ValueError(f"phrases and notices must have at least {GRAM} words")
    _, hashes, first = _runs(pa.array([" ".join(own)]) if len(entries) == 1 else pa.array([" ".join(own) for own, _, _ in entries]))
    starts = np.cumsum([0, *(len(own) for own, _, _ in entries)])
    entry = np.searchsorted(starts, first, "right") - 1
    table = [(int(h), int(e), int(f - starts[e])) for h, e, f in zip(hashes, entry, first, strict=True)]
    templates = spark.createDataFrame(table, "run long, entry int, place int")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.slices(batch["text"]):
                found, hashes, first = _runs(batch["text"][start:end])
                text = np.searchsorted(found.offsets, first, "right") - 1
                ids = batch["id"][start:end].take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array((first - found.offsets[text]).astype(np.int32)), pa.array(hashes)], ["id", "word", "run"])

    # The templates are a few hundred rows, set by the arguments.
    hits = docs.select("id", "text").where("id is not null").mapInArrow(runs, "id long, word int, run long").join(F.broadcast(templates), "run")
    votes = hits.groupBy("id", "entry", (F.col("word") - F.col("place")).alias("diagonal")).agg(F.count_distinct("place").alias("votes"))
    sizes = F.array(*[F.lit(len(own)) for own, _, _ in entries])[F.col("entry")]
    exact = F.array(*[F.lit(exact) for _, _, exact in entries])[F.col("entry")]
    order = Window.partitionBy("id", "entry").orderBy("diagonal")
    shifted = F.col("diagonal") - F.lag("diagonal", 1).over(order) > F.when(exact, 0).otherwise(SHIFT)
    spans = votes.withColumn("span", F.coalesce(shifted, F.lit(True)).cast("int")).withColumn("span", F.sum("span").over(order))
    merged = spans.groupBy("id", "entry", "span").agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("first"), F.max("diagonal").alias("last"))
    likely = merged.where(F.col("votes") >= F.when(exact, 1.0).otherwise(VOTES) * (sizes - GRAM + 1))
    spans = likely.groupBy("id").agg(F.collect_list(F.struct("entry", "first", "last")).alias("spans"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.slices(batch["text"]):
                rows = batch.slice(start, end - start)
                found = words.find_words(rows["text"], words.SYMBOLS, lower=True)
                places = []
                for i, spans in enumerate(rows["spans"].to_pylist()):
                    own, confirmed = range(found.offsets[i], found.offsets[i + 1]), []
                    for span in spans or ():
                        expected, label, exact = entries[span["entry"]]
                        at = own[max(0, span["first"]) : span["last"] + len(expected)]
                        there = [found.data[found.start[w] : found.end[w]].tobytes().decode() for w in at]
                        blocks = SequenceMatcher(None, expected, there, autojunk=False).get_matching_blocks()
                        agreement = sum(b.size for b in blocks) / len(expected)
                        if agreement >= (1.0 if exact else AGREEMENT) and (not exact or there == expected):
                            confirmed.append({"label": label, "exact": exact, "first_word": max(0, span["first"]) + blocks[0].b, "n_words": len(expected), "agreement": agreement})
                    places.append(sorted(confirmed, key=lambda p: (p["first_word"], not p["exact"], p["label"])))
                kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("agreement", pa.float64())]))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(np.diff(found.offsets)), pa.array(places, kind)], ["id", "n_words", "places"])

    place = "array<struct<label: string, exact: boolean, first_word: long, n_words: long, agreement: double>>"
    found = docs.select("id", "text").join(spans, "id", "left").mapInArrow(verify, f"id long, n_words long, places {place}")
    return found.withColumn("score", F.coalesce(F.array_max(F.col("places.agreement")), F.lit(0.0)))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names a licence by phrase, and all licences it carries."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = find_licenses(docs).withColumn("base", F.filter("places", lambda p: p["exact"]))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        "score",
    )
