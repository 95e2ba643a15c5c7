"""Near-duplicate groups of texts by b-bit MinHash.

A text's set holds its distinct shingles, runs of consecutive words. Of every text come the minima of many hash functions over
that set. Texts that agree on all minima of a band are candidates. Only the low bits of each minimum are kept beside the bands,
packed into a few integers: the share of equal lanes, less what chance collisions add, estimates the Jaccard similarity with
one population count. Pairs well below the threshold end there; all others are confirmed on the full sets.

Large groups never expand into all pairs. Texts with equal sets first collapse into one. Then each text is compared with the hub
of each of its bands, confirmed links join texts into components, and only texts that are still in different components of one
band are compared with each other. Links inside a component can't change the result, so leaving them out loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm import words
from microlake.llm.tables import SharedTables

#: Bands of minima. A pair at the default threshold shares none with probability (1 - 0.8 ** 5) ** 40, about 1 in 8 million.
BANDS = 40
BAND_ROWS = 5
#: Low bits kept of each minimum, and lanes of that many bits in an integer.
BITS = 2
LANES = 32
#: How far the estimate may lie under the threshold before a pair is given up: 6.5 standard errors at the default sizes. A pair at
#: the default threshold is given up wrongly with a chance of about 1 in 800 million, far less than its bands miss it.
MARGIN = 0.22

#: Bits of the parity bitmap that every set has. Sets with more shingles have a second one of at least WIDE bits a shingle, since a
#: full bitmap can't tell how much two sets differ. At that size it refuses pairs with a similarity of 0.7, as texts from one template have.
PARITY = 1024
WIDE = 1.4

_HASHES = BANDS * BAND_ROWS
_PACKED = -(-_HASHES // LANES)
_SKETCH = _PACKED + PARITY // 64 + 1


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, back to back, and where each text's begin.

    Words are parted by blanks and the control characters tab to carriage return; A-Z count as a-z. A text with fewer words than
    a shingle has one shingle, the whole sequence, and a text without words has none.
    """
    found = words.find_words(texts, words.SPACES, lower=True)
    hashes = words.hash_words(found)
    shingles, first = words.hash_windows(hashes, found.offsets, size)
    text = np.searchsorted(found.offsets, first, "right") - 1
    counts = np.diff(found.offsets)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = found.offsets[short]
            whole = np.full(len(short), n, np.uint64)
            for k in range(n):
                whole = words.mix(whole + hashes[at + k])
            shingles, text = np.concatenate([shingles, whole]), np.concatenate([text, short])
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each set; an empty set has the greatest possible value everywhere."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    out = np.full((len(a), len(offsets) - 1), 0xFFFFFFFF, np.uint32)
    value = np.empty_like(low)
    for k in range(len(a) if len(low) else 0):
        np.multiply(np.bitwise_xor(low, b[k], out=value), a[k], out=value)
        out[k, filled] = np.minimum.reduceat(value, offsets[filled])
    return out.T


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    """id, n, set_a and set_b (which together name the set), bands and packed for each text.

    packed holds the low bits of the minima, then the parity bitmap, then n, then the wide parity bitmap of a large set.
    """
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 1 << 31, _HASHES, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, _HASHES, np.uint32)
    fold = rng.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = (np.arange(LANES) * BITS).astype(np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                shingles, offsets = shingle_sets(batch["text"][first:last], size)
                n = np.diff(offsets)
                minima = signatures(shingles, offsets, a, b)
                bands = words.mix((minima.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS) * fold).sum(2) + np.arange(BANDS, dtype=np.uint64))
                low = np.zeros((len(n), _PACKED * LANES), np.uint64)
                low[:, :_HASHES] = (minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                packed = (low.reshape(-1, _PACKED, LANES) << shifts).sum(2)
                counts = [np.bincount(shingles[i:j] & np.uint64(PARITY - 1), minlength=PARITY) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                parity = np.packbits(np.stack(counts).astype(np.uint8) & 1, axis=1).view(np.uint64)
                packed = np.concatenate([packed, parity, n.astype(np.uint64)[:, None]], axis=1)
                bits = np.where(n * WIDE > PARITY, 1 << np.ceil(np.log2(np.maximum(n, 1) * WIDE)).astype(np.int64), 0)
                starts = np.concatenate([[0], np.cumsum(_SKETCH + bits // 64)])
                sketch = np.empty(starts[-1], np.uint64)
                sketch[starts[:-1, None] + np.arange(_SKETCH)] = packed
                for i in np.flatnonzero(bits):
                    count = np.bincount((shingles[offsets[i] : offsets[i + 1]] & np.uint64(bits[i] - 1)).astype(np.int64), minlength=bits[i])
                    sketch[starts[i] + _SKETCH : starts[i + 1]] = np.packbits(count.astype(np.uint8) & 1).view(np.uint64)
                sketches = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(sketch.view(np.int64)))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (shingles, words.mix(shingles))]
                keys = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                lists = lambda x, width: pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, width), pa.int32()), pa.array(x.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"][first:last], pa.array(n), *map(pa.array, keys), lists(bands, BANDS), sketches], ["id", "n", "set_a", "set_b", "bands", "packed"])

    return texts.mapInArrow(sign, "id long, n long, set_a long, set_b long, bands array<long>, packed array<long>")


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity estimated from two packed signatures: equal lanes, corrected for lanes that are equal by chance."""
    mask = F.lit(sum(1 << BITS * k for k in range(LANES)) if BITS > 1 else -1).cast("long")

    def unequal(x: Column, y: Column) -> Column:
        x = x.bitwiseXOR(y)
        for shift in range(1, BITS):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(mask))

    # Functions over arrays keep the generated code of a join condition small enough to be compiled.
    lanes = F.zip_with(F.slice(left, 1, _PACKED), F.slice(right, 1, _PACKED), unequal)
    differ = F.aggregate(lanes, F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    return (1 - differ / _HASHES - chance) / (1 - chance)


def may_be_linked(left: str, right: str, percent: int) -> Column:
    """False only if two packed signatures prove that their sets differ in too many shingles for a link."""
    apart = F.lit(0)
    for k in range(_PACKED, _SKETCH - 1):
        apart = apart + F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k]))
    return apart * (100 + percent) <= (F.col(left)[_SKETCH - 1] + F.col(right)[_SKETCH - 1]) * (100 - percent)


def large_may_be_linked(left: str, right: str, percent: int) -> Column:
    """`may_be_linked` by the wide bitmaps, true where a set has none.

    Of two sizes the larger is folded to the smaller, half over half. Sets whose bitmaps differ by more than that are too unequal in
    size for a link.
    """
    wide = [F.slice(c, _SKETCH + 1, F.greatest(F.size(c) - _SKETCH, F.lit(1))) for c in (left, right)]
    shorter = F.least(*map(F.size, wide))
    half = lambda x: F.zip_with(F.slice(x, F.lit(1), shorter), F.slice(x, shorter + 1, shorter), lambda a, b: a.bitwiseXOR(b))
    a, b = (F.when(F.size(x) > shorter, half(x)).otherwise(x) for x in wide)
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    fits = apart * (100 + percent) <= (F.col(left)[_SKETCH - 1] + F.col(right)[_SKETCH - 1]) * (100 - percent)
    return (F.least(F.size(left), F.size(right)) == _SKETCH) | F.coalesce(fits, F.lit(False))


def _worth_confirming(left: str, right: str, percent: int) -> Column:
    """Whether two packed signatures leave a link possible, by parity first, which refuses most pairs, then by the estimate, then by the wide bitmaps."""
    return may_be_linked(left, right, percent) & (estimated_similarity(left, right) >= percent / 100 - MARGIN) & large_may_be_linked(left, right, percent)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b and further columns) whose full sets have a Jaccard similarity of at least `percent` hundredths."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch["text"]):
                shingles, offsets = shingle_sets(batch["text"][first:last], size)
                sets = [shingles[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"][first:last], pa.array(sets, pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(pairs_columns).filter(pa.array(linked, pa.bool_()))

    pairs_columns, schema = pairs.columns, pairs.schema
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(needed, "id", "left_semi").mapInArrow(full, "id long, shingles binary")
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return joined.select(*pairs_columns, "set_a", "set_b").mapInArrow(compare, schema)


def connected_components(links: DataFrame, store: SharedTables) -> DataFrame:
    """id and component for every id in the links (a, b): the smallest id that it is connected with.

    Each round takes the least label of an id and its neighbours, hands it to the id that the old label names as well, and
    follows labels one step further, so the number of rounds grows with the logarithm of the longest chain.
    """
    both = store.save(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = store.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        named = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        least = both.join(named, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        seen = labels.join(least, "id").select("id", "component", F.least("component", "near").alias("least"))
        hooks = seen.groupBy(F.col("component").alias("id")).agg(F.min("least").alias("hook"))
        new = seen.join(hooks, "id", "left").select("id", F.col("component").alias("old"), F.least("least", F.coalesce("hook", "least")).alias("component"))
        step = new.select(F.col("id").alias("component"), F.col("component").alias("next"))
        new = store.save(new.join(step, "component", "left").select("id", "old", F.least("component", F.coalesce("next", "component")).alias("component")))
        labels = new.select("id", "component")
        if not new.where("old != component").limit(1).count():
            return labels


def _merged(pairs: DataFrame, confirm: Callable[[DataFrame], DataFrame], store: SharedTables) -> DataFrame:
    """id and component for every component that the links among the pairs (a, b, group_a, group_b, similarity) join with another.

    Each text's most similar partner comes first. That joins most groups, so that few pairs are left between different ones; all of
    these are confirmed in a second round.
    """
    best = pairs.groupBy("a").agg(F.max(F.struct("similarity", "b", "group_a", "group_b")).alias("best")).select("a", "best.*")
    links = store.save(confirm(best)).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected_components(links, store)
    label = lambda end: merged.select(F.col("id").alias(f"group_{end}"), F.col("component").alias(f"new_{end}"))
    apart = pairs.join(label("a"), "group_a", "left").join(label("b"), "group_b", "left").where(F.coalesce("new_a", "group_a") != F.coalesce("new_b", "group_b"))
    more = store.save(confirm(apart.select(pairs.columns).join(best.select("a", "b"), ["a", "b"], "left_anti")))
    if more.isEmpty():
        return merged
    return connected_components(links.union(more.select("group_a", "group_b")), store)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles and component of every row of docs, which has the columns id (long) and text.

    component is the smallest id reachable over links, itself included; texts are linked if 100 times the size of their sets'
    intersection is at least `percent` times that of their union. Null and empty texts are linked with nothing. An id on several
    rows comes back once, with its largest set and its smallest component; rows without an id share one row without a component.
    Thresholds under 80 need more bands than the defaults to find every link.
    """
    store = SharedTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("id").cast("long"), F.col("text").cast("string"))
    signed = store.save(_signatures(texts, shingle_words))
    filled = signed.where("n > 0 and id is not null")
    sets = filled.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("first"))
    members = store.save(filled.join(sets, ["set_a", "set_b", "n"]).select("id", "first"))
    firsts = filled.join(sets.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    entries = firsts.select("id", "packed", F.posexplode("bands").alias("band", "value"))
    # Of each band's texts one is the hub: the same few texts lead most bands of a large group, so trees there are few and wide.
    order = F.xxhash64("id")
    busy = store.save(entries.groupBy("band", "value").agg(F.count("id").alias("n"), F.min_by("id", order).alias("hub")).where("n > 1").drop("n"))
    shared = store.save(entries.join(busy, ["band", "value"]).select("value", "id", "hub"))
    packed = firsts.select("id", "packed")

    hubs = shared.where("id != hub").select("id", "hub").distinct()
    compared = hubs.join(packed, "id").join(packed.select(F.col("id").alias("hub"), F.col("packed").alias("hub_packed")), "hub")
    near = compared.where(_worth_confirming("packed", "hub_packed", percent)).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    confirm = lambda pairs: _confirmed(store.save(pairs), texts, shingle_words, percent)
    components = connected_components(confirm(near), store)

    # Texts of one band that are in different components: the largest component of a band needs no comparison within.
    labelled = shared.join(components, "id", "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    sizes = labelled.groupBy("value", "component").agg(F.count("id").alias("n")).groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("component").alias("parts")).where("parts > 1").drop("parts")
    open_bands = store.save(labelled.join(sizes, "value").join(firsts.select("id", "packed", "bands"), "id"))
    outside = open_bands.where("component != main").select("value", F.col("id").alias("a"), F.col("component").alias("group_a"), F.col("packed").alias("packed_a"), F.col("bands").alias("bands_a"))
    others = open_bands.select("value", F.col("id").alias("b"), F.col("component").alias("group_b"), "main", F.col("packed").alias("packed_b"), F.col("bands").alias("bands_b"))
    different = (F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("main")) | (F.col("a") < F.col("b")))
    # Similar texts share many bands; only the least of these brings the pair.
    once = F.array_min(F.array_intersect("bands_a", "bands_b")) == outside["value"]
    left = outside.join(others, (outside["value"] == others["value"]) & different & _worth_confirming("packed_a", "packed_b", percent) & once)
    left = left.select("a", "b", "group_a", "group_b", estimated_similarity("packed_a", "packed_b").alias("similarity")).distinct()
    merged = _merged(store.save(left), confirm, store).select(F.col("id").alias("part"), F.col("component").alias("whole"))

    parts = members.join(components.select(F.col("id").alias("first"), "component"), "first", "left").select("id", F.coalesce("component", "first").alias("part"))
    grouped = parts.join(merged, "part", "left").groupBy("id").agg(F.min(F.coalesce("whole", "part")).alias("component"))
    counts = signed.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return counts.join(grouped, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's near-duplicate group on two-word shingles, and whether it is the one of its group that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    groups = near_duplicate_groups(docs, shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
