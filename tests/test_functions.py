import hashlib
import unicodedata

import pytest
from pyspark.sql import functions as F

from microlake.functions import (
    answer_match_count,
    decode_codes,
    digits_to_int,
    fold_accents,
    parse_compact_date,
    plain_decimal,
    struct_key,
    surrogate_key,
)
from microlake.functions.text import fold_python


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_fold_accents_cases(spark):
    rows = [("São João d'Aliança",), ("Nº 1ª",), ("Straße",), ("Ø",), (None,), ("Goiânia ",), ("½",)]
    got = one(spark, fold_accents("s"), "s string", rows)
    assert got == ["SAO JOAO D'ALIANCA", "NO 1A", "STRASSE", "Ø", None, "GOIANIA ", "1⁄2"]


def test_fold_accents_matches_unicode_definition_on_latin1(spark):
    text = "".join(chr(c) for c in range(0x20, 0x180) if unicodedata.category(chr(c))[0] != "C")
    got = one(spark, fold_accents("s"), "s string", [(text,)])[0]
    assert got == fold_python(text)


def test_fold_is_idempotent_and_ignores_case(spark):
    rows = [("Morro Béãreca",), ("MORRO BEAReca",)]
    df = spark.createDataFrame(rows, "s string").select(fold_accents("s").alias("f"))
    df = df.select("f", fold_accents("f").alias("ff"))
    got = df.collect()
    assert got[0]["f"] == got[1]["f"] == "MORRO BEARECA"
    assert all(r["f"] == r["ff"] for r in got)


def test_parse_compact_date(spark):
    import datetime as dt

    rows = [("05FEB2018:00:00:00",), ("31FEB2018",), ("05FEV2018",), ("0",), (None,), ("12DEC2020",)]
    got = one(spark, parse_compact_date("s"), "s string", rows)
    assert got == [dt.date(2018, 2, 5), None, None, None, None, dt.date(2020, 12, 12)]


@pytest.mark.parametrize(
    "a,b,expected",
    [("ABCD", "ABX", 2), ("A.*", "A.*", 3), ("", "", 0), (None, "A", None), ("A", None, None), ("", "ABC", 0), ("99999", "99999", 5)],
)
def test_answer_match_count(spark, a, b, expected):
    assert one(spark, answer_match_count("a", "b"), "a string, b string", [(a, b)]) == [expected]


def test_answer_match_count_random_against_python(spark):
    import random

    rng = random.Random(3)
    rows = []
    for _ in range(500):
        rows.append(("".join(rng.choice("AB.*9") for _ in range(rng.randint(0, 8))), "".join(rng.choice("AB") for _ in range(rng.randint(0, 8)))))
    got = one(spark, answer_match_count("a", "b"), "a string, b string", rows)
    assert got == [sum(x == y for x, y in zip(a, b)) for a, b in rows]


def test_surrogate_key_modes(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "a"), ("", "a")], "x string, y string")
    plain = [r[0] for r in df.select(surrogate_key(["x", "y"], "s")).collect()]
    prefixed = [r[0] for r in df.select(surrogate_key(["x", "y"], "s", length_prefixed=True)).collect()]
    assert plain[0] == plain[1] == hashlib.sha256(b"abcs").hexdigest()
    assert plain[2] == plain[3]
    assert len(set(prefixed)) == 4


def test_struct_key_uses_struct_text(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int").select(F.struct("x", "y", "z").alias("s"))
    assert df.select(struct_key("s", "s")).first()[0] == hashlib.sha256("{a, null, 3}s".encode()).hexdigest()


def test_decode_codes(spark):
    codes = {"1": "Sim", "2": "d'Água"}
    got = one(spark, decode_codes("c", codes), "c string", [("1",), ("2",), ("9",), (None,), (" 1",)])
    assert got == ["Sim", "d'Água", None, None, None]
    ordered = decode_codes("c", {"5": "high", "2": "mid"}, operator=">=")
    assert one(spark, ordered, "c string", [("7",), ("3",), ("1",)]) == ["high", "mid", None]


def test_number_parsing(spark):
    got = one(spark, digits_to_int("s"), "s string", [("12",), ("1.5",), ("x",), ("",), (" 7",), ("99999999999",), (None,), ("12\n",)])
    assert got == [12, None, None, None, None, None, None, None]
    got = one(spark, plain_decimal("s"), "s string", [("1.25",), ("1,25",), ("n/d",), ("x",), ("-0.5",), ("",), (".5",), ("3e-05",), ("1e",)])
    assert got == [1.25, None, None, None, -0.5, None, 0.5, 3e-05, None]
