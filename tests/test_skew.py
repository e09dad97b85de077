"""A key that holds a third of all rows: joins split it, aggregates pre-combine it, results stay whole."""

import contextlib

from pyspark.sql import functions as F

from lakekit.plans import logs, shop

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_inputs(spark, n=30000):
    # Made-up orders: customer 1 places a third of them; product 7 is listed twice.
    orders = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("customer_id"),
        (F.col("id") % 50).alias("product_id"),
        F.lit(1).alias("quantity"),
        (F.col("id") % 100 + 0.25).alias("amount"),
        F.lit(None).cast("date").alias("order_date"),
    )
    customers = spark.range(1, 502).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("c"), F.col("id")).alias("name"),
        F.lit("City").alias("city"),
        (F.col("id") % 5).cast("string").alias("region"),
        F.lit("Consumer").alias("segment"),
    )
    products = spark.range(0, 50).select(
        F.col("id").alias("product_id"),
        F.lit("p").alias("product"),
        (F.col("id") % 4).cast("string").alias("category"),
        F.lit(1.0).alias("base_price"),
        F.lit("s").alias("supplier"),
        F.lit("2026-01-01").cast("timestamp").alias("updated_at"),
    )
    return orders, customers, products


def test_hot_customer_partition_is_split(spark):
    orders, customers, products = skewed_inputs(spark)
    expected = shop.sales_by(shop.enrich_orders(orders, customers, products), "region").collect()
    with session_conf(spark, SKEW_CONF):
        report = shop.sales_by(shop.enrich_orders(orders.repartition(8), customers, products), "region")
        rows = report.collect()
        plan = report._jdf.queryExecution().executedPlan().toString()
    assert rows == expected
    assert sum(r.order_count for r in rows) == 30000
    assert "skew=true" in plan


def test_only_heavy_orders_are_spread_and_copied(spark):
    # Made-up log: order 7 has a third of all warnings.
    lines = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 10).alias("order_id"), F.lit("WARN").alias("level"), F.lit("E").alias("event"), F.col("id").alias("line")
    )
    orders = spark.range(9100).select(F.col("id").alias("order_id"), (F.col("id") * 2).alias("product_id"))
    assert 7 in logs.heavy_orders(lines) and len(logs.heavy_orders(lines)) <= 100
    with session_conf(spark, SKEW_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false", "spark.sql.shuffle.partitions": "16"}):
        joined = logs.events_with_order(lines, orders, "WARN", "product_id")
        rows = joined.groupBy("order_id", "product_id", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 9000 and all(r.product_id == 2 * r.order_id for r in rows)
    hot = [r["count"] for r in rows if r.order_id == 7]
    assert len(hot) > 6 and max(hot) < 1500
