"""Assigns rows to weighted shards that lie in racks and regions.

A row descends the tree from the top: at each level every child makes a draw, a hash of the row's key and the child's name weighted
by the shards below the child, and the highest draw takes the row. A child's draw depends on nothing but its own weight, so when
weights change, rows move only into subtrees that have grown and out of subtrees that have shrunk; all others keep their rows. A
shard that opens a region of its own therefore takes rows only into itself.

All steps are DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.llm.tables import SharedTables


class Shard(NamedTuple):
    """A place for rows. Its weight is its share of them beside the other shards' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


#: Two regions of two racks with two shards each.
SHARDS = tuple(Shard(f"region {i // 4}", f"rack {i // 2}", i) for i in range(8))


def with_own_region(shards: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """One more shard, numbered after the others, in a new region: it takes rows from all of them, and they from none."""
    number = max((s.shard for s in shards), default=-1) + 1
    return (*shards, Shard(f"region of {number}", f"rack of {number}", number, weight))


def shard_tree(shards: tuple[Shard, ...]) -> Column:
    """The tree as a literal: regions (name, weight, below), whose racks have the same fields, whose shards have name, weight and shard."""

    def level(members: list[Shard], fields: tuple[str, ...]) -> Column:
        nodes = []
        for name in sorted({getattr(s, fields[0]) for s in members}):
            own = [s for s in members if getattr(s, fields[0]) == name]
            inner = level(own, fields[1:]).alias("below") if fields[1:] else F.lit(name).alias("shard")
            nodes.append(F.struct(F.lit(f"{fields[0]} {name}").alias("name"), F.lit(float(sum(s.weight for s in own))).alias("weight"), inner))
        return F.array(*nodes)

    if not shards or any(s.weight <= 0 for s in shards) or len({s.shard for s in shards}) < len(shards):
        raise ValueError("shards need numbers of their own and weights above zero")
    return level(list(shards), ("region", "rack", "shard"))


def _highest_draw(key: Column, nodes: Column) -> Column:
    """The node with the highest draw. A draw is ln(u) / weight, u from the hash and even in (0, 1), so each node wins in proportion to its weight."""

    def draw(node: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((F.ln(u) / node["weight"]).alias("draw"), node.alias("node"))

    return F.array_max(F.transform(nodes, draw))["node"]


def shard_of(key: Column, shards: tuple[Shard, ...] = SHARDS) -> Column:
    """The number of the shard that a key falls to. Equal keys fall together; null is a key like any other."""
    region = _highest_draw(key, shard_tree(shards))
    rack = _highest_draw(key, region["below"])
    return _highest_draw(key, rack["below"])["shard"]


def assign_shards(rows: DataFrame, key: str, store: SharedTables, shards: tuple[Shard, ...] = SHARDS, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """rows with the shard of each and its slot there, from 0 without gaps; columns of these names are replaced.

    Slots follow the order of the input's partitions and, inside one, of the key. A row's shard depends on its key and the shards
    alone. The result is written to the store first, as slots could change if the input were read again in another order.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (shard_col, slot_col)]
    placed = rows.select(F.struct(*kept).alias("row"), shard_of(F.col(f"`{key}`"), shards).alias("shard"), F.monotonically_increasing_id().alias("place"))
    # The upper bits of a place tell the input partition. Its rows are numbered by themselves, however many have the same key.
    saved = store.save(placed, compression="zstd").withColumn("part", F.shiftright("place", 33))
    parts = saved.groupBy("shard", "part").agg(F.count("part").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = parts.select("shard", "part", before.alias("start"))
    numbered = saved.withColumn("own", F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.col("row")[key], "place")))
    slot = F.col("start") + F.col("own") - 1
    return numbered.join(starts, ["shard", "part"]).select("row.*", F.col("shard").alias(shard_col), slot.alias(slot_col))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of each document, and where it would go with one more shard."""
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id")
    digest = [doc_id, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*digest, shard_of(doc_id, with_own_region(SHARDS)).alias("grown_shard"))
    found = assign_shards(docs, "doc_id", SharedTables(spark, "shards"))
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
