"""How many baskets hold both of two items, for all pairs of items that meet in one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one basket that a single row pairs with each other.
CHUNK = 256


def item_chunks(df: DataFrame, basket: str, item: str, chunk: int = CHUNK) -> DataFrame:
    """Each basket's distinct items as ``left`` and ``right``, arrays of ``chunk`` items at most that between them hold every pair.

    Baskets with one chunk stay where they are; every two chunks of a larger one may go to another task.
    """
    held = df.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
    sets = held.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items")).where("size(items) > 1")
    small = sets.where(f"size(items) <= {chunk}").select(F.col("items").alias("left"), F.col("items").alias("right"))
    chunks = F.expr(f"transform(sequence(0, (size(items) - 1) div {chunk}), i -> slice(items, cast(i * {chunk} + 1 as int), {chunk}))")
    cut = sets.where(f"size(items) > {chunk}").select(basket, chunks.alias("chunks"))
    firsts = cut.select(basket, "chunks", F.posexplode("chunks").alias("i", "left"))
    large = firsts.select(basket, "i", "left", F.posexplode(F.expr("slice(chunks, i + 1, size(chunks))")).alias("j", "right"))
    return small.union(large.repartition(basket, "i", "j").select("left", "right"))


def shared_baskets(df: DataFrame, basket: str, item: str, chunk: int = CHUNK) -> DataFrame:
    """Pairs ``a`` < ``b`` of items with ``shared``, the baskets that hold both.

    Repeated rows count once; rows without a basket or an item are left out. A basket's pairs are counted
    where they arise, so the shuffle carries each pair once per task.
    """
    chunks = item_chunks(df, basket, item, chunk)
    pairs = chunks.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
