"""Finds faults in conversations and repairs each one with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn. Turns may be kept, deleted, given
another role, or inserted without text. What an edit does depends only on the role that the last turn ended up with, so each turn
is a small min-plus matrix from the state before it to the state after it, and a run of turns is the product of their matrices.

Most conversations repeat a few patterns of roles and faults. Re-Pair turns all sequences of a batch into one grammar: frequent
pairs of neighbouring symbols become rules. Each rule's matrix is worked out once, from the two below it, and serves every
conversation that holds the rule. Beside each cost the matrix has the edits themselves as a rope, which joins in constant time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.llm.tables import SharedTables

DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, TO_USER, TO_ASSISTANT = "012345"
#: What the audit calls each edit. The order of the edits above is that of these letters.
AUDIT = dict(zip("012345", "DIIKRR", strict=True))
#: Costs of edits; a truncated turn that isn't deleted costs TRUNCATED more.
DELETING, INSERTING, REROLING, TRUNCATED = 4, 3, 3, 3

#: Roles by their first letter, then any other; faults of a turn. A turn's symbol is the hexadecimal digit 4 * role + fault.
ROLES = "sua"
SOUND, CUT_OFF, BLANK, DUPLICATE = range(4)

#: States: no turn yet, then after a system, user or assistant turn. A conversation may end in the first and the last.
_STATES, _ENDS = range(4), (0, 3)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}

_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_SHORT = 64


class Rope(NamedTuple):
    """A string that is joined without being copied. Equal strings have equal marks."""

    size: int
    mark: int
    text: str | None
    left: Rope | None = None
    right: Rope | None = None


def rope(text: str) -> Rope:
    return Rope(len(text), reduce(lambda mark, c: (mark * _BASE + ord(c)) % _PRIME, text, 0), text)


def join(left: Rope, right: Rope) -> Rope:
    size, mark = left.size + right.size, (left.mark * pow(_BASE, right.size, _PRIME) + right.mark) % _PRIME
    return Rope(size, mark, left.text + right.text) if size <= _SHORT else Rope(size, mark, None, left, right)


def written(whole: Rope) -> str:
    out, left = [], [whole]
    while left:
        if (r := left.pop()).text is None:
            left += (r.right, r.left)
        else:
            out.append(r.text)
    return "".join(out)


def precedes(x: Rope, y: Rope) -> bool:
    """Whether x comes before y in ASCII order. Equal stretches are skipped by their marks."""
    xs, ys = [x], [y]
    while xs and ys:
        a, b = xs.pop(), ys.pop()
        if (a.size, a.mark) == (b.size, b.mark):
            continue
        if a.text is None and (b.text is not None or a.size >= b.size):
            xs += (a.right, a.left)
            ys.append(b)
        elif b.text is None:
            xs.append(a)
            ys += (b.right, b.left)
        else:
            n = min(a.size, b.size)
            if a.text[:n] != b.text[:n]:
                return a.text < b.text
            xs += [rope(a.text[n:])] if a.size > n else []
            ys += [rope(b.text[n:])] if b.size > n else []
    return not xs and bool(ys)


#: (state before, state after): least cost and, of the edits with that cost, the first in ASCII order.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """Edits of two runs of turns, one after the other."""
    out: Matrix = {}
    for (i, k), (cost, edits) in first.items():
        for j in _STATES:
            if (more := second.get((k, j))) is None:
                continue
            total, old = cost + more[0], out.get((i, j))
            if old is None or total < old[0] or total == old[0] and precedes(join(edits, more[1]), old[1]):
                out[i, j] = total, join(edits, more[1])
    return out


@cache
def inserted() -> Matrix:
    """Turns put in between: none, or as many as lead to another state."""
    out: Matrix = {(i, i): (0, rope("")) for i in _STATES}
    for i in _STATES:
        state, edits = i, ""
        for _ in range(2):
            role = "a" if state == 2 else "u"
            state, edits = _NEXT[state, role], edits + (INSERT_ASSISTANT if role == "a" else INSERT_USER)
            out.setdefault((i, state), (INSERTING * len(edits), rope(edits)))
    return out


@cache
def of_turn(symbol: int) -> Matrix:
    """Edits of one turn and of what is inserted before it."""
    role, fault = divmod(symbol, 4)
    out: Matrix = {(i, i): (DELETING, rope(DELETE)) for i in _STATES}
    if fault in (SOUND, CUT_OFF):
        more = TRUNCATED if fault == CUT_OFF else 0
        for (i, r), j in _NEXT.items():
            if role < len(ROLES) and ROLES[role] == r:
                out[i, j] = more, rope(KEEP)
            elif r != "s":
                out[i, j] = REROLING + more, rope(TO_USER if r == "u" else TO_ASSISTANT)
    return product(inserted(), out)


def grammar(symbols: np.ndarray, last: np.ndarray, terminals: int) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Re-Pair over sequences that lie back to back; last marks the end of each. Rule k is symbol terminals + k.

    Each pass replaces all pairs that occur at least twice. Of overlapping ones the more frequent goes first, and in a run of one
    symbol every other pair, so that a pass shortens long sequences by a fixed share. No rule crosses the end of a sequence.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        size = terminals + len(rules)
        at = np.flatnonzero(~last[:-1])
        pairs, pair, counts = np.unique(symbols[at] * size + symbols[at + 1], return_inverse=True, return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(pairs))
        at, pair = at[counts[pair] > 1], pair[counts[pair] > 1]
        if not len(at):
            break
        follows = np.concatenate([[False], (np.diff(at) == 1) & (np.diff(pair) == 0)])
        run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
        even = (np.arange(len(at)) - run) % 2 == 0
        at, pair = at[even], pair[even]
        near, mine = np.diff(at) == 1, rank[pair]
        keep = np.ones(len(at), bool)
        keep[1:] &= ~near | (mine[1:] < mine[:-1])
        keep[:-1] &= ~near | (mine[:-1] < mine[1:])
        at, (used, pair) = at[keep], np.unique(pair[keep], return_inverse=True)
        rules += [divmod(p, size) for p in pairs[used].tolist()]
        symbols = symbols.copy()
        symbols[at] = size + pair
        last = last.copy()
        last[at] |= last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
    return rules, symbols, last


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each sequence of symbols; of equally cheap edits those whose audit comes first in ASCII order."""
    distinct = sorted(set(sequences))
    filled = [s for s in distinct if s]
    table = np.array([int(chr(c), 16) if chr(c) in "0123456789ABCDEF" else 0 for c in range(128)])
    symbols = table[np.frombuffer("".join(filled).encode(), np.uint8)]
    symbols = np.where(symbols % 4 >= BLANK, BLANK, symbols)  # turns that must go are alike, whatever their role
    last = np.zeros(len(symbols), bool)
    last[np.cumsum([len(s) for s in filled], dtype=np.int64) - 1] = True
    rules, symbols, last = grammar(symbols, last, 16)
    matrices = [of_turn(k) for k in range(16)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    found = {"": (0, "")}
    for text, own in zip(filled, np.split(symbols, np.flatnonzero(last)[:-1] + 1), strict=True) if filled else ():
        level = [matrices[k] for k in own.tolist()]
        while len(level) > 1:  # as a balanced tree, which keeps ropes shallow
            level = [product(*level[k : k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        whole = product(level[0], inserted())
        (cost, edits), *others = (whole[0, end] for end in _ENDS if (0, end) in whole)
        for other, more in others:
            if other < cost or other == cost and precedes(more, edits):
                cost, edits = other, more
        found[text] = cost, written(edits)
    return [found[s] for s in sequences]


class Repaired(NamedTuple):
    """conversations: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit. turns: conv_id, place, step, role, text in the order of place and step."""

    conversations: DataFrame
    turns: DataFrame


def _symbols(turns: DataFrame) -> DataFrame:
    """turns (with place) and each one's symbol."""
    kind = ["conv_id", "role", F.md5(F.col("text").cast("binary"))]
    # The first place of each text in a conversation; a place is unique, so no join below has a hot key.
    first = turns.groupBy(*kind).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    said = F.rtrim(F.translate(F.coalesce("text", F.lit("")), "\t\n\v\f\r", "     "))
    ended = F.substring(said, -1, 1).isin(".", "!", "?")
    fault = F.when(said == "", BLANK).when(F.col("new").isNull(), DUPLICATE).when(ended, SOUND).otherwise(CUT_OFF)
    initial = F.substring("role", 1, 1)
    role = reduce(lambda when, i: when.when(initial == ROLES[i], i), (1, 2), F.when(initial == ROLES[0], 0)).otherwise(len(ROLES))
    return turns.join(first, "place", "left").select("conv_id", "turn", "place", F.hex(role * 4 + fault).alias("symbol"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        sequences = ["".join(p["symbols"] for p in r["pieces"]) for r in rows]
        out = []
        for row, symbols, (cost, edits) in zip(rows, sequences, cheapest_edits(sequences), strict=True):
            pieces = row["pieces"]
            met = sum(a["high"] is not None and a["high"] == b["low"] for a, b in zip(pieces, pieces[1:]))  # a turn number in two pieces
            numbered = [p for p in pieces if p["low"] is not None]
            gaps = max(p["high"] for p in numbered) - min(p["low"] for p in numbered) + 1 - sum(p["turns"] for p in pieces) + met if numbered else 0
            roles = [int(c, 16) // 4 for c in symbols]
            faults = {name: sum(symbols.count(f"{4 * r + fault:X}") for r in range(4)) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT_OFF))}
            illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
            # Each piece gets the edits of its own turns; what is inserted at the very end stays with the last.
            ends, bounds = [i + 1 for i, c in enumerate(edits) if c not in (INSERT_USER, INSERT_ASSISTANT)], [0]
            for p in pieces:
                bounds.append(bounds[-1] + len(p["symbols"]))
            cuts = [0, *(ends[b - 1] for b in bounds[1:-1]), len(edits)]
            own = [{"first": p["first"], "edits": edits[a:b]} for p, a, b in zip(pieces, cuts[:-1], cuts[1:], strict=True)]
            out.append({"conv_id": row["conv_id"], "gaps": gaps} | faults | {"illegal": illegal, "cost": cost, "audit": edits.translate(str.maketrans(AUDIT)), "pieces": own})
        if out:
            yield pa.RecordBatch.from_pylist(out, _REPAIRED)


_REPAIRED = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("pieces", pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())])))])


def repair_conversations(turns: DataFrame, store: SharedTables) -> Repaired:
    """Judges and repairs the conversations of turns (conv_id, turn, role, text); tables in between go to the store.

    Turns follow each other by number, those without one first, and at the same number by role and text. A turn has at most one
    fault: blank (null, empty or only white space), duplicate (role and text stood earlier in the conversation) or truncated (its
    last character ends no sentence). gaps counts the turn numbers missing between the first and the last, illegal the neighbours
    whose roles may not follow each other. Null roles are unknown roles, a null conv_id is a conversation of its own, and a
    conversation may lose all its turns.

    A conversation of any length is spread over tasks by the order of its turns. Only its symbols, one character a turn, come
    together, as its audit does.
    """
    number = F.col("turn").asc_nulls_first()
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.monotonically_increasing_id().alias("copy"))
    # Equal rows part by copy, and long texts by their beginning, so that any conversation can be cut anywhere.
    spread = rows.repartitionByRange("conv_id", number, "role", F.substring("text", 1, 64), "copy")
    ordered = spread.sortWithinPartitions("conv_id", number, "role", "text", "copy").drop("copy")
    ordered = store.save(ordered.withColumn("place", F.monotonically_increasing_id()), compression="zstd")

    # The upper bits of a place tell the partition, whose turns of one conversation make a piece.
    in_order = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda r: r["symbol"]), "")
    pieces = _symbols(ordered).groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.min("place").alias("first"), in_order.alias("symbols"), F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "symbols", "turns", "low", "high"))).alias("pieces"))
    counts = ", ".join(f"{c} long" for c in _REPAIRED.names[1:-2])
    repaired = store.save(whole.mapInArrow(_repair, f"conv_id long, {counts}, audit string, pieces array<struct<first: long, edits: string>>"), compression="zstd")

    piece = repaired.select(F.explode("pieces").alias("piece")).select("piece.*")
    edits = piece.select("first", F.posexplode(F.regexp_extract_all("edits", F.lit("[12]*[0345](?:[12]+$)?"), F.lit(0))).alias("k", "edits"))
    edited = ordered.join(edits.select((F.col("first") + F.col("k")).alias("place"), "edits"), "place")
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    user, assistant, text, empty = F.lit("user"), F.lit("assistant"), F.col("text"), F.lit("")
    result = {INSERT_USER: turn(user, empty), INSERT_ASSISTANT: turn(assistant, empty), KEEP: turn(F.col("role"), text), TO_USER: turn(user, text), TO_ASSISTANT: turn(assistant, text)}
    becomes = lambda edit: reduce(lambda when, e: when.when(edit == e, result[e]), list(result)[1:], F.when(edit == INSERT_USER, result[INSERT_USER]))
    left = F.filter(F.transform(F.regexp_extract_all("edits", F.lit("."), F.lit(0)), becomes), lambda t: t.isNotNull())
    out = edited.select("conv_id", "place", F.posexplode(left).alias("step", "now")).select("conv_id", "place", "step", "now.role", "now.text")
    return Repaired(repaired.drop("pieces"), out)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation of repaired turns, written as `role:text` lines. Turns pass by in order; none are gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sha = None
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
        for batch in batches:
            ended = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), pc.binary_join_element_wise(batch["role"], batch["text"], ":").to_pylist(), strict=True):
                if sha is None or conv_id != own:
                    ended += [(own, sha.hexdigest())] if sha else []
                    own, sha = conv_id, hashlib.sha256(line.encode())
                else:
                    sha.update(f"\n{line}".encode())
            yield out(ended)
        if sha:
            yield out([(own, sha.hexdigest())])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(digest, "conv_id long, sha256 string")
