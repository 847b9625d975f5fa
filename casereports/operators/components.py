"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_HUB_PARTS = 64
_MAX_HUBS = 1000
_HUB_LINKS = 1000


def _hubs(links: DataFrame, n_links: int) -> DataFrame:
    """Nodes with at least a thousandth of all links from larger nodes, so at most ``_MAX_HUBS`` of them."""
    counts = links.groupBy(F.col("low").alias("hub")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= max(_HUB_LINKS, -(-n_links // _MAX_HUBS))).select("hub")


def _to_smallest(links: DataFrame, all_ways: bool, hubs: DataFrame | None = None) -> DataFrame:
    """Link the neighbours of each node to the smallest of them instead.

    Links point from the larger node to the smaller. With ``all_ways`` a node's
    larger neighbours are linked to its smallest one, else its smaller ones. The
    links of each of the few ``hubs`` are dealt over many tasks.
    """
    near = links
    if all_ways:
        near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("least", "high").alias("least"))
    same = near["high"] == least["node"]
    if hubs is not None:
        near = near.join(F.broadcast(hubs), near["high"] == hubs["hub"], "left").select(
            "high", "low", F.when(F.col("hub").isNotNull(), F.pmod(F.xxhash64("low"), F.lit(_HUB_PARTS))).otherwise(0).alias("part"))
        parts = F.when(F.col("hub").isNotNull(), F.sequence(F.lit(0), F.lit(_HUB_PARTS - 1))).otherwise(F.array(F.lit(0)))
        least = least.join(F.broadcast(hubs), least["node"] == hubs["hub"], "left").select(
            "node", "least", F.explode(parts).alias("of_part"))
        same = (F.col("high") == F.col("node")) & (F.col("part") == F.col("of_part"))
    moved = near.join(least, same).where("low != least")
    if all_ways:
        return moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
        least.select(F.col("node").alias("high"), F.col("least").alias("low")))


def connected_components(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node with a link.

    ``links`` has the columns ``a`` and ``b`` of one sortable type, such as numbers
    or structs. Each round links nodes to smaller ones until every component is a
    star around its smallest node, which takes few rounds even for long chains.
    Only sums and minima are taken of a node's links, so a node may have any
    number of them. Each round is written below ``path``.
    """
    now = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    schema, before = now.schema, None
    for turn in range(1000):
        now.write.parquet(f"{path}/{turn}")
        now = spark.read.schema(schema).parquet(f"{path}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = _to_smallest(_to_smallest(now, True, _hubs(now, state[0])), False).distinct()
    nodes = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(now.select("low", "low").distinct())
