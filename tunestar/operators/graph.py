"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Nodes and edges stay distributed; the driver only steers the loop with one
small aggregate per round (a change count or a rank delta). Lineage is cut by a
reliable checkpoint in spark.checkpoint.dir every round, so a lost executor
recomputes at most one round and plans do not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.sources.warehouse import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest node id reachable from the node.

    `nodes` has a column `id`; `edges` has `src` and `dst` and is read as
    undirected. Each round points every neighbour of a node at the smallest id
    around that node, first for larger neighbours and then for smaller ones, so
    long chains shrink to stars in a number of rounds that grows with the
    logarithm of their length. The loop ends when a round changes no edge.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    state = _edge_state(links)
    while state[0]:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        outer = (
            both.where(F.col("dst") > F.col("src"))
            .join(least, "src")
            .select(F.col("dst").alias("src"), F.least("low", "src").alias("dst"))
            .distinct()
        )
        least = outer.groupBy("src").agg(F.min("dst").alias("low"))
        inner = outer.join(least, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        links = inner.where(F.col("src") != F.col("dst")).distinct().checkpoint()
        before, state = state, _edge_state(links)
        if state == before:
            break
    ids = nodes.select("id").distinct()
    return ids.join(links.withColumnRenamed("src", "id"), "id", "left").select("id", F.coalesce("dst", "id").alias("label"))


def _edge_state(links: DataFrame) -> tuple:
    """Number of edges and a checksum over them, equal for equal sets of edges."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 500
) -> DataFrame:
    """(id, rank) of the weighted PageRank with uniform teleport and dangling mass spread evenly.

    Solves r(b) = (1-d)/N + d * (sum_a r(a) w(a,b) / W(a) + D/N), with D the rank
    held by nodes without outgoing weight; iterates until the L1 change is
    below `tol`.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    ids = nodes.select("id").distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    )
    dangling = ids.join(out_weight.select(F.col("src").alias("id")), "id", "left_anti").select(
        "id", F.lit(True).alias("dangling")
    )
    ranks = ids.join(dangling, "id", "left").select(
        "id", F.coalesce("dangling", F.lit(False)).alias("dangling"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        flow = (
            trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            ranks.join(flow, "id", "left")
            .select(
                "id", "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint()
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dmass"),
        ).first()
        ranks = updated.drop("old")
        dangling_mass = stats["dmass"]
        if stats["delta"] < tol:
            break
    return ranks.select("id", "rank")
