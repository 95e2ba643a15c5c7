"""Item bias and calibration against plain Python over the same sheets."""

from collections import defaultdict

import numpy as np
import pytest

from microlake.plans import item_models, items
from microlake.plans.exam import exam_rows
from microlake.plans.items import item_correct_rates

FIRST = {"LC": 1, "CH": 46, "CN": 91, "MT": 136}


def sheet_place(position: int, language: str | None) -> tuple[str, int]:
    """Subject of an item and its character in the answer sheet, from 0."""
    area = max((a for a in FIRST if FIRST[a] <= position), key=FIRST.get)
    if area != "LC":
        return area, position - FIRST[area]
    return area, position - 1 + (5 if position > 5 or language == "1" else 0)


@pytest.fixture(scope="module")
def answers(spark, small_dir):
    """For each item row: (sex, score, correct answers, right) of everybody who answered it."""
    sheets = defaultdict(list)
    for r in exam_rows(spark, small_dir).collect():
        for s in FIRST:
            if r[f"TP_PRESENCA_{s}"] == "1" and r[f"TX_RESPOSTAS_{s}"] is not None:
                sheet, key = r[f"TX_RESPOSTAS_{s}"], r[f"TX_GABARITO_{s}"]
                right = sum(a == b for a, b in zip(sheet, key)) if key is not None else None
                sheets[r.NU_ANO, r[f"CO_PROVA_{s}"], s].append((r.TP_SEXO, r[f"NU_NOTA_{s}"], right, sheet))
    found = {}
    for r in spark.read.parquet(f"{small_dir}/exam_items.parquet").distinct().collect():
        area, at = sheet_place(int(r.CO_POSICAO), r.TP_LINGUA)
        year = "".join(c for c in r.SOURCE_FILE if c.isdigit())[:4]
        own = sheets.get((year, r.CO_PROVA, area), ())
        found[year, r.CO_PROVA, r.CO_POSICAO, r.CO_ITEM, r.TP_LINGUA] = [(sex, score, n, sheet[at] == r.TX_GABARITO) for sex, score, n, sheet in own if sheet[at : at + 1] not in ("", "9")]
    return found


def test_bias_matches_two_by_two_tables(spark, small_dir, answers):
    got = {tuple(r[:5]): r for r in item_models.item_bias_by_sex(spark, small_dir).collect()}
    assert got.keys() == answers.keys() == {tuple(r[:5]) for r in item_correct_rates(spark, small_dir).collect()}
    inverted = 0
    for key, rows in answers.items():
        tables = defaultdict(lambda: np.zeros((2, 2)))
        for sex, _, n, right in rows:
            if sex in ("M", "F") and n is not None:
                tables[n][int(sex == "F"), int(not right)] += 1
        ratio = lambda men, women: (sum(t[men, 0] * t[women, 1] / t.sum() for t in tables.values()), sum(t[men, 1] * t[women, 0] / t.sum() for t in tables.values()))
        up, down = ratio(0, 1)
        r = got[key]
        assert (r.homens, r.mulheres) == tuple(int(sum(t[k].sum() for t in tables.values())) for k in (0, 1))
        assert r.razao == (pytest.approx(up / down) if down else None)
        if up and down:
            swapped = ratio(1, 0)
            assert swapped[0] / swapped[1] == pytest.approx(1 / r.razao)
            inverted += 1
    assert inverted > 100


def test_characters_are_counted_by_group_and_place(spark, monkeypatch):
    monkeypatch.setattr(items, "SHEETS_AT_ONCE", 3)
    # Made up for this test: marks outside ASCII, empty and missing sheets, a sheet longer than any booklet, and a group without a name.
    sheets = [("a", "AB9é", 1.0), ("a", "ABC", 2.5), (None, "A", 4.0), ("a", "", 8.0), ("b", None, 16.0), ("b", "😀A" * 40, 0.5), (None, "A", 1.0)]
    want = defaultdict(lambda: [0, 0.0])
    for group, sheet, score in sheets:
        for place, ch in enumerate((sheet or "")[: items.LAST_PLACE], 1):
            want[group, place, ch][0] += 1
            want[group, place, ch][1] += score
    found = items.character_counts(spark.createDataFrame(sheets, "g string, respostas string, nota double"), ["g"], ["nota"])
    assert {(r.g, r.idx, r.ch): [r.n, r.nota] for r in found.collect()} == want


def mean_log_likelihood(a, b, c, theta, right):
    """For arrays of parameters, over all answers."""
    p = c[:, None] + (1 - c[:, None]) / (1 + np.exp(-a[:, None] * (theta - b[:, None])))
    with np.errstate(divide="ignore"):
        return np.where(right, np.log(p), np.log1p(-p)).mean(1)


def searched(theta, right, rng):
    """The highest likelihood that a random search finds, closing in on its best points again and again."""
    low, high = np.array([0.01, -10, 0]), np.array([10, 10, 0.5])
    points = rng.uniform(low, high, (20000, 3))
    points[::2, 0] = np.exp(rng.uniform(np.log(0.01), np.log(10), 10000))
    points[::3, 1] = rng.uniform(-4, 4, len(points[::3]))
    for spread in (1, 0.3, 0.1, 0.03, 0.01, 0.003):
        value = mean_log_likelihood(*points.T, theta, right)
        best = points[np.argsort(-value)[:20]]
        near = np.repeat(best, 60, axis=0)
        points = np.concatenate([best, np.clip(near + rng.normal(0, spread, near.shape) * [3, 1, 0.2], low, high)])
    return mean_log_likelihood(*points.T, theta, right).max()


def test_calibration_is_as_likely_as_a_wide_search(spark, small_dir, answers):
    rng = np.random.default_rng(5)
    got = {tuple(r[:5]): r for r in item_models.item_parameter_calibration_fixed(spark, small_dir).collect()}
    assert got.keys() == answers.keys()
    checked = 0
    for key, rows in answers.items():
        scored = [(score, right) for _, score, _, right in rows if score is not None]
        r = got[key]
        assert r.respostas == len(scored)
        params = (r.NU_PARAM_A, r.NU_PARAM_B, r.NU_PARAM_C)
        if not scored:
            assert params == (None, None, None)
        elif rng.random() < 0.03:
            theta, right = np.array([(s - 500) / 100 for s, _ in scored]), np.array([x for _, x in scored])
            own = mean_log_likelihood(*(np.array([x]) for x in params), theta, right)[0]
            assert 0.01 <= params[0] <= 10 and -10 <= params[1] <= 10 and 0 <= params[2] <= 0.5
            assert own >= searched(theta, right, rng) - 0.001, (key, params, len(scored))
            checked += 1
    assert checked > 50


def test_calibration_finds_the_parameters_of_many_answers():
    rng = np.random.default_rng(3)
    true = np.array([[1.2, 0.3, 0.2], [2.5, 1.0, 0.1], [0.6, -1.0, 0.0]])
    theta = np.tile(np.arange(-400, 401) / 100, (3, 1))
    p = true[:, 2:] + (1 - true[:, 2:]) / (1 + np.exp(-true[:, :1] * (theta - true[:, 1:2])))
    people = np.exp(-theta**2 / 2)
    people /= people.sum(1, keepdims=True)
    found = item_models.fit_items(np.concatenate([theta, theta], axis=1), np.concatenate([people * p, 0 * p], axis=1), np.concatenate([0 * p, people * (1 - p)], axis=1))
    assert np.abs(found - true).max() < 0.01
