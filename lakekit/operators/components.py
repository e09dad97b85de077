"""Connected components of an undirected graph held as a table of links.

Each step replaces links by links to smaller neighbours (the alternating large-star and small-star
steps), which needs a number of steps logarithmic in the size of a component, moves no more rows than
there are links, and never gathers a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import shared_root


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over ``(u, v)`` links: tie the larger (or the smaller) neighbours of u to its smallest one."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = both if large else both.where("v < u")
    lowest = seen.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    tied = seen.join(lowest, "u")
    moved = tied.where("v > u") if large else tied.where("v > m")
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (out if large else out.union(lowest.select("u", F.col("m").alias("v")))).where("u <> v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of the links ``a`` - ``b`` as ``(node, component)``, the component being its smallest node.

    Links to a null or from a node to itself are ignored; without links the result is empty. Steps are
    cut by ``checkpoint()`` in the session's shared folder, so a lost executor costs one step at most.
    """
    shared_root(links.sparkSession)
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()
