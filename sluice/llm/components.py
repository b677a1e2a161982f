"""Connected components of link tables that are too large for one machine.

Joins inside the loops are merge joins: a broadcast per turn would pile up in
the main process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def star_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (id, component).

    ``links`` has columns a and b (long); loops, repeats and either direction
    are fine. Large-star and small-star take turns until nothing changes: the
    large star hangs each id's larger neighbours under its smallest one, the
    small star does so with the id itself and its smaller neighbours. Ids
    without links are not returned. Each turn is written to the checkpoint
    folder; only a count and a checksum reach the driver.
    """
    scratch, turn = Scratch(links.sparkSession, "components"), 0
    edges = scratch.save("0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = _state(edges)
    while state[0]:
        # large star: neighbours on both sides count, only larger ones move
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = scratch.save(f"{turn}-large", both.filter("b > a").join(least.hint("merge"), "a")
                             .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").distinct())
        # small star: edges point from the larger to the smaller id
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least.hint("merge"), "a")
        edges = scratch.save(f"{turn + 1}", moved.select("b", "m").filter("b > m").toDF("a", "b")
                             .union(least.select("a", F.col("m").alias("b"))).distinct())
        scratch.drop(f"{turn}", f"{turn}-large")
        turn += 1
        new = _state(edges)
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _follow(parents: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by their parents, where they have one."""
    up = parents.select(F.col("id").alias(column), F.col("parent").alias("_up"))
    return table.join(up.hint("merge"), column, "left").withColumn(column, F.coalesce("_up", column)).drop("_up")


def union_find(links: DataFrame) -> DataFrame:
    """The same result by a distributed union-find: (id, component).

    In each turn every id that has a smaller neighbour hangs itself under the
    smallest one. Ids then take their parent's parent until all point at
    roots, eight steps in one pass. Links move to the roots of their ends and
    vanish once both are the same, so the table shrinks from turn to turn.
    """
    scratch, turns = Scratch(links.sparkSession, "union-find"), []
    links = scratch.save("links-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    ids = scratch.save("ids", links.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    while not links.isEmpty():
        turn, jumps = len(turns), 0
        parents = scratch.save(f"parents-{turn}", links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("parent")))
        while not parents.select(F.col("parent").alias("id")).join(parents.hint("merge"), "id", "left_semi").isEmpty():
            jumps += 1
            for _ in range(3):
                parents = _follow(parents, "parent", parents)
            parents = scratch.save(f"parents-{turn}-{jumps}", parents)
            scratch.drop(f"parents-{turn}" if jumps == 1 else f"parents-{turn}-{jumps - 1}")
        moved = _follow(parents, "b", _follow(parents, "a", links))
        links = scratch.save(f"links-{turn + 1}", moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .filter("a > b").distinct())
        scratch.drop(f"links-{turn}")
        turns.append(parents)
    found = ids.withColumn("component", F.col("id"))
    for parents in turns:
        found = _follow(parents, "component", found)
    return scratch.save("components", found.select("id", "component"))
