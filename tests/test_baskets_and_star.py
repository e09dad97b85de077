"""Shared baskets against a count of all pairs, and the laws of the star schema. All orders are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from lakekit.operators import baskets


@pytest.mark.parametrize("chunk", [2, 3, 256])
def test_shared_baskets_equal_a_count_of_all_pairs(spark, chunk):
    draw = random.Random(chunk)
    rows = [(draw.choice([None, 1, 1, 1, *range(2, 12)]), draw.choice([None, *range(15)])) for _ in range(300)]
    held = {}
    for basket, item in rows:
        if None not in (basket, item):
            held.setdefault(basket, set()).add(item)
    expected = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    found = baskets.shared_baskets(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", chunk).collect()
    assert {(r.a, r.b): r.shared for r in found} == expected and len(found) == len(expected)


def test_pairs_of_a_large_basket_are_dealt_to_many_tasks(spark):
    df = spark.range(600).select(F.lit(1).alias("basket"), F.col("id").alias("item"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = baskets.item_chunks(df, "basket", "item", chunk=50).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in rows) == 12 * 13 // 2 and max(r["count"] for r in rows) < 26
