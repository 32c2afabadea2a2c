"""Connected components of a large graph, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``edges`` has long columns ``u`` and ``v``, in any direction and order;
    loops and repeats do no harm.  Returns ``node`` and ``root``, one row for
    each node with a link to another one (none for an empty table).

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until only stars are left.  That takes a
    number of rounds that grows with the logarithm of the graph, also for
    long chains.  Every step is a minimum per node and a join, so a node with
    many neighbours is never gathered in one task.  Joins ask for a merge, since
    a table to broadcast would pass through the driver's memory in every round.
    """
    stars = save(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = save(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()
