"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(id, component) for every vertex of ``edges`` (a long, b long).

    Each round, every vertex takes the least neighbour as its parent, follows
    that parent's own choice once, and the graph shrinks to the chosen vertices.
    As parents are never above their children and at most half of the vertices
    have no lower neighbour, few rounds are left to do. All steps are grouped
    minima, which are combined before the shuffle, and joins, whose hot keys
    Spark splits; no neighbour list is ever gathered. Vertex ids should be
    hashes. A loop or a repeated edge changes nothing; a null end drops the edge.
    Components are named by one of their vertices.
    """
    maps: list[DataFrame] = []
    rest = work.land(_simple(edges.select("a", "b")), "edges")
    while not rest.isEmpty():
        salt = F.lit(len(maps) * 0x2545F4914F6CDD1D & (2**63 - 1))  # another order each round
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(salt)).alias("m"))
        parents = least.select(F.col("a").alias("id"), F.least("m", F.col("a").bitwiseXOR(salt)).bitwiseXOR(salt).alias("parent"))
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        maps.append(work.land(parents.join(above, "parent").select("id", "root"), "roots"))
        ends = [maps[-1].select(F.col("id").alias(end), F.col("root").alias(f"new_{end}")) for end in "ab"]
        moved = rest.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        used, rest = rest, work.land(_simple(moved), "edges")
        work.drop(used)
    if not maps:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = maps[0].select("id", F.col("root").alias("component"))
    for later in maps[1:]:
        step = later.select(F.col("id").alias("component"), "root")
        found = found.join(step, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
    return work.land(found, "components")


def _simple(edges: DataFrame) -> DataFrame:
    ends = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ends.distinct()
