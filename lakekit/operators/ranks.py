"""Exact quantile scores of a column, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def quantile_score(df: DataFrame, column: str, groups: int = 5) -> Column:
    """1 plus the whole part of ``groups`` x (rows with a lower value) / (all rows); null is lowest.

    Values are counted, then dealt to tasks by range, so each task ranks its own range after the row
    count of the ranges before it. Only the first value of each score, ``groups`` at most, reaches the
    driver. ``df`` is read once for the count: checkpoint it if it is costly.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(F.asc_nulls_first("value")).withColumn("part", F.spark_partition_id()).checkpoint()
    everything = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n")).select("part", everything.alias("total"), F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, -1))
    lower = ranged.withColumn("within", F.coalesce(within, F.lit(0))).join(parts, "part")
    score = F.expr(f"cast(1 + {groups} * (before + within) div total as int)")
    starts = lower.groupBy(score.alias("score")).agg(F.min("value").alias("start")).where("score > 1").collect()
    one = F.lit(1)
    return F.greatest(one, one, *[F.when(F.col(column) >= F.lit(r["start"]), F.lit(r["score"])) for r in starts])
