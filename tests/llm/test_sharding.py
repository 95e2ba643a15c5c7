"""Rows keep their shards when others change, and every shard numbers its rows without gaps."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from microlake.llm import sharding
from microlake.llm.sharding import SHARDS, Shard
from microlake.llm.tables import SharedTables


def placed(spark, shards, n=20000):
    return {r.id: r.shard for r in spark.range(n).select("id", sharding.shard_of(F.col("id"), shards).alias("shard")).collect()}


def test_rows_spread_by_weight(spark):
    found = Counter(placed(spark, SHARDS).values())
    assert set(found) == set(range(8)) and all(abs(n - 2500) < 250 for n in found.values())
    uneven = (Shard("a", "a1", 0, 1.0), Shard("a", "a2", 1, 2.0), Shard("b", "b1", 2, 5.0))
    found = Counter(placed(spark, uneven).values())
    assert [round(found[s] / 20000, 1) for s in range(3)] == [0.1, 0.2, 0.6]


def test_a_shard_in_its_own_region_takes_rows_only_into_itself(spark):
    before, shards = placed(spark, SHARDS), SHARDS
    for number in (8, 9, 10):
        shards = sharding.with_own_region(shards)
        after = placed(spark, shards)
        moved = {i for i in after if after[i] != before[i]}
        assert {after[i] for i in moved} == {number} and abs(len(moved) - 20000 / (number + 1)) < 250
        before = after


def test_a_new_weight_moves_rows_only_between_its_subtree_and_the_others(spark):
    heavier = tuple(s._replace(weight=3.0) if s.shard == 1 else s for s in SHARDS)
    before, after = placed(spark, SHARDS), placed(spark, heavier)
    rack, region = {s.shard: s.rack for s in SHARDS}, {s.shard: s.region for s in SHARDS}
    for i in before:
        if before[i] != after[i]:  # into the region, else into the rack, else into the shard that grew
            assert region[after[i]] == region[1]
            assert region[before[i]] != region[1] or rack[after[i]] == rack[1]
            assert rack[before[i]] != rack[1] or after[i] == 1


def test_slots_have_no_gaps(spark):
    ids = [*range(300), *[7] * 500, *[None] * 200]
    rows = spark.createDataFrame([(i, "x", 5) for i in ids], "`a.id` long, slot string, part int").repartition(7)
    found = sharding.assign_shards(rows, "a.id", SharedTables(spark, "shards-test"))
    assert found.columns == ["a.id", "part", "shard", "slot"]
    by_shard = {}
    for r in found.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, by_shard.values())) == 1000
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len({(r[0], r.shard) for r in found.collect()}) == 301
    assert sharding.assign_shards(rows.limit(0), "a.id", SharedTables(spark, "shards-test")).count() == 0


def test_shards_need_weights_and_numbers(spark):
    for shards in ((), (Shard("a", "b", 0, 0.0),), (Shard("a", "b", 0), Shard("a", "c", 0))):
        with pytest.raises(ValueError):
            sharding.shard_tree(shards)
