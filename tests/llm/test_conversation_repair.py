"""Repaired conversations against a search through all edits, on small conversations.

All turns are invented for these tests, many of them faulty on purpose.
"""

import hashlib
import random
import re

import pytest

from microlake.llm import conversation_repair
from microlake.llm.tables import SharedTables

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
WHITE = " \t\n\v\f\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        left = (text or "").rstrip(WHITE)
        out.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired turns), by keeping the best edits for each state, with up to two turns inserted anywhere."""
    def insert(best):
        for _ in range(2):
            for state, (cost, audit, turns) in list(best.items()):
                role = "a" if state == "u" else "u"
                new = (cost + 3, audit + "I", [*turns, ({"u": "user", "a": "assistant"}[role], "")])
                best[role] = min(best.get(role, new), new, key=lambda x: x[:2])
        return best

    best = insert({"": (0, "", [])})
    for (role, text), fault in zip(rows, faults(rows)):
        after = {}
        for state, (cost, audit, turns) in best.items():
            edits = [(state, cost + 4, "D", turns)]
            if fault in ("", "truncated"):
                more = cost + 3 * (fault == "truncated")
                if (state, (role or "-")[:1]) in NEXT:
                    edits.append((NEXT[state, role[:1]], more, "K", [*turns, (role, text)]))
                edits += [(NEXT[state, to[0]], more + 3, "R", [*turns, (to, text)]) for to in ("user", "assistant") if (state, to[0]) in NEXT]
            for to, total, letter, left in edits:
                new = (total, audit + letter, left)
                after[to] = min(after.get(to, new), new, key=lambda x: x[:2])
        best = insert(after)
    return min((best[s] for s in ("", "a") if s in best), key=lambda x: x[:2])


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Done. ", "é", "a:b\nc."]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "a"]
    rows = [(c, rng.choice([k, k, k, 3, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}.") for c in range(150) for k in range(rng.randrange(1, 9))]
    rows += [(500, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(400)]  # one long conversation
    rows += [(501, 7, "user", "Again.")] * 300
    return rows


def test_repairs_match_a_search_through_all_edits(spark, turns):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    found = conversation_repair.repair_conversations(frame, SharedTables(spark, "repair-test"))
    left = {}
    for r in found.turns.orderBy("conv_id", "place", "step").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = {r.conv_id: r.sha256 for r in conversation_repair.conversation_hashes(found.turns).collect()}
    got = {r.conv_id: r for r in found.conversations.collect()}
    assert got.keys() == {r[0] for r in turns}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    for conv_id, r in got.items():
        rows = sorted((t for t in turns if t[0] == conv_id), key=order)
        numbers = {t[1] for t in rows} - {None}
        own, kinds = [(t[2], t[3]) for t in rows], faults([(t[2], t[3]) for t in rows])
        cost, audit, repaired = cheapest(own)
        initials = [(role or "-")[:1] for role, _ in own]
        assert (r.gaps, r.cost, r.audit) == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert left.get(conv_id, []) == repaired
        assert hashes.get(conv_id) == (hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest() if repaired else None)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = conversation_repair.repair_conversations(frame, SharedTables(spark, "repair-test"))
    assert found.conversations.count() == found.turns.count() == conversation_repair.conversation_hashes(found.turns).count() == 0


def test_grammar_gives_its_sequences_back():
    import numpy as np

    rng = random.Random(2)
    sequences = [[rng.randrange(3) for _ in range(rng.randrange(1, 40))] for _ in range(50)] + [[1] * 5000]
    symbols = np.array([x for s in sequences for x in s])
    last = np.zeros(len(symbols), bool)
    last[np.cumsum([len(s) for s in sequences]) - 1] = True
    rules, short, ends = conversation_repair.grammar(symbols, last, 3)
    spelt = [[0], [1], [2]]
    for left, right in rules:
        spelt.append(spelt[left] + spelt[right])
    parts = np.split(short, np.flatnonzero(ends)[:-1] + 1)
    assert [[x for k in part for x in spelt[k]] for part in parts] == sequences
    assert len(short) < len(symbols) / 8


def test_ropes_compare_like_strings():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", [9, 1], k=rng.randrange(1, 300))) for _ in range(60)]
    def build(text):
        if len(text) < 50:
            return conversation_repair.rope(text)
        cut = rng.randrange(1, len(text))
        return conversation_repair.join(build(text[:cut]), build(text[cut:]))
    ropes = [build(t) for t in texts]
    assert [conversation_repair.written(r) for r in ropes] == texts
    assert all(conversation_repair.precedes(x, y) == (a < b) for a, x in zip(texts, ropes) for b, y in zip(texts, ropes))
