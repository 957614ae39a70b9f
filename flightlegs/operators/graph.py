"""Graph algorithms as iterative DataFrame jobs.

* ``connected_components``: alternating large-star and small-star steps, which
  need a few dozen rounds at most even on long, badly numbered chains.
* ``pagerank``: power iteration with uniform redistribution of the score of
  nodes without out-edges.
* ``bfs_hops``: frontier expansion from one start node.

Each round's result is written as a Parquet table in the shared folder and
read back (``StagedTables``), which cuts the lineage so plans stay small and
a lost executor never recomputes earlier rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.operators.staging import StagedTables

#: Scores of this many nodes are small enough to send to every task.
MAX_BROADCAST_ROWS = 1_000_000


def star_edges(groups: DataFrame, group: str, member: str) -> DataFrame:
    """Undirected edges linking each member of a group to the group's
    smallest member: k - 1 edges per group of k, never all pairs."""
    hub = groups.groupBy(group).agg(F.min(member).alias("_hub"))
    edges = (groups.select(group, member).distinct().join(hub, group)
             .where(F.col(member) != F.col("_hub"))
             .select(F.col(member).alias("src"), F.col("_hub").alias("dst")))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex id reachable from each vertex.

    ``vertices`` has column ``vertex``; ``edges`` has ``src, dst`` in either or
    both directions. Two steps alternate until the links stop changing:

    * large star: every vertex links its larger neighbours to its smallest
      neighbour (or itself);
    * small star: every vertex links its smaller neighbours and itself to the
      smallest of them.

    Both keep the components as they are and pull each one towards a star
    around its smallest vertex, in O(log^2 n) steps whatever the numbering. A
    step never holds more links than the one before, and a vertex's
    neighbours are only aggregated and joined, never gathered in one place.
    """
    stage = StagedTables(edges.sparkSession, "components", keep_last=3)
    links = stage.write(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                        .distinct(), rolling=True)
    state = _links_state(links)
    while state[0] > 0:
        links = stage.write(_small_star(_large_star(links)), rolling=True)
        previous, state = state, _links_state(links)
        if state == previous:
            break
    return (vertices.select("vertex").distinct().join(links, F.col("vertex") == F.col("high"), "left")
            .select("vertex", F.coalesce("low", "vertex").alias("component")))


def _links_state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, which change whenever a link does."""
    digest = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        links.select(F.col("low").alias("u"), F.col("high").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Only larger neighbours move, and those are the links with u as their low end.
    return (links.join(smallest, F.col("low") == F.col("u"))
            .select("high", F.col("m").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("high").alias("u")).agg(F.min("low").alias("m"))
    moved = (links.join(smallest, F.col("high") == F.col("u")).where(F.col("low") != F.col("m"))
             .select(F.col("low").alias("high"), F.col("m").alias("low")))
    return smallest.select(F.col("u").alias("high"), F.col("m").alias("low")).unionByName(moved).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             rounds_per_check: int = 10) -> DataFrame:
    """``node, score`` for a weighted directed graph ``src, dst, weight``.

    ``score(v) = (1 - d) / n + d * (sum over u->v of score(u) * w(u,v) / out(u)
    + sum of scores of nodes without out-edges / n)``; scores sum to 1.

    A node without out-edges gets one link with a null target; the mass sent
    along null links is the dangling mass, spread over all nodes with a window
    total. Every node also gets a zero-weight link to itself, so every node
    appears in a round's aggregated inflow and no join back to the node list
    is needed: a round is a broadcast join, one aggregation and one window
    over the (bounded) node set. Each round reads the previous scores once,
    so ``rounds_per_check`` rounds chain into one job; the result is then
    written as a staged table, and iteration stops once the L1 change per
    round is below ``tol``. The change shrinks by the factor ``damping`` each
    round, so a ``damping`` below 1 always gets there.
    """
    spark = edges.sparkSession
    stage = StagedTables(spark, "pagerank", keep_last=3)
    nodes = stage.write(edges.select(F.col("src").alias("node"))
                        .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    real = (edges.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")))
    dangling = (nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti")
                .select(F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"),
                        F.lit(1.0).alias("share")))
    present = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"))
    links = stage.write(real.unionByName(dangling).unionByName(present))
    everyone = Window.partitionBy(F.lit(0))

    def step(scores: DataFrame) -> DataFrame:
        sent = (links.join(F.broadcast(scores) if n <= MAX_BROADCAST_ROWS else scores,
                           links.src == scores.node)
                .groupBy("dst").agg(F.sum(F.col("score") * F.col("share")).alias("_in")))
        spread = sent.withColumn("_dmass", F.sum(F.when(F.col("dst").isNull(), F.col("_in"))).over(everyone))
        return spread.where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("node"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (
                F.col("_in") + F.coalesce("_dmass", F.lit(0.0)) / F.lit(n))).alias("score"))

    scores = stage.write(nodes.select("node", F.lit(1.0 / n).alias("score")), rolling=True)
    while True:
        previous = scores
        chained = scores
        for _ in range(rounds_per_check):
            chained = step(chained)
        scores = stage.write(chained, rolling=True)
        delta = (scores.join(previous.withColumnRenamed("score", "_old"), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
        if delta is None or delta < tol * rounds_per_check:
            return scores


def bfs_hops(edges: DataFrame, start: str) -> DataFrame:
    """``node, hops``: fewest edges from ``start`` to every reachable node."""
    spark = edges.sparkSession
    stage = StagedTables(spark, "bfs", keep_last=4)
    edges = stage.write(edges.select("src", "dst").distinct())
    visited = stage.write(spark.createDataFrame([(start, 0)], "node string, hops int"))
    frontier = visited
    for hops in count(1):
        reached = stage.write(edges.join(frontier.select(F.col("node").alias("src")), "src")
                              .select(F.col("dst").alias("node")).distinct()
                              .join(visited, "node", "left_anti")
                              .select("node", F.lit(hops).alias("hops")), rolling=True)
        if reached.isEmpty():
            return visited
        visited = stage.write(visited.unionByName(reached), rolling=True)
        frontier = reached
