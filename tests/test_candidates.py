"""Effects of questionnaire answers against a direct least-squares fit, and places in groups of any size."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from microlake.plans import candidates


def test_places_count_all_higher_values(spark):
    values = [(g, v) for g in ("a", "b") for v in [3.25, 3.25, 3.5, 7.0, 0.1, 2.999, 3.0, -1.5] * (1 + (g == "b"))]
    found = candidates.places(spark.createDataFrame(values, "g string, v double"), ["g"], "v", "place")
    want = {(g, v, 1 + sum(w > v for h, w in values if h == g)) for g, v in values}
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert found.where(F.col("place") == 1).count() == 2


def test_profiles_that_differ_in_the_place_of_a_missing_value_stay_apart(spark, small_dir, scratch):
    # Made up for this test: five candidates with one profile, but for the school's kind and type.
    kinds = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(a).alias("a"), F.lit(b).alias("b")) for i, a, b in (("1", "1", None), ("2", None, "1"), ("3", "2", "2"), ("4", "2", "2"), ("5", "2", "1"))])
    for table, n in (("exam_entries", 1), ("exam_entries_legacy", 0)):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        made = df.limit(n).withColumn("kind", F.explode(kinds)).withColumns({"NU_INSCRICAO": F.col("kind.id"), "TP_ESCOLA": F.col("kind.a").cast(df.schema["TP_ESCOLA"].dataType), "TP_ENSINO": F.col("kind.b").cast(df.schema["TP_ENSINO"].dataType)})
        made.drop("kind").write.parquet(f"{scratch}/{table}.parquet")
    found = {r.omitida: (r.candidatos, r.unicos) for r in candidates.reidentification_risk(spark, scratch).collect()}
    assert found == {c: (5, {"TP_ESCOLA": 1, "TP_ENSINO": 2}.get(c, 3)) for c in ("nenhuma", *candidates.IDENTIFYING)}
