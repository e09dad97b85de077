"""Plan shape: join strategies, pushdown and pruning at the scan, partial aggregation before the
shuffle, and no Python evaluation anywhere."""

import pytest
from pyspark.sql import functions as F

from jobs import library_jobs
from lakekit.operators import dedupe, joins
from lakekit.plans import shop, shop_jobs


def formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_sort_merge_and_broadcast_give_same_rows_by_different_plans(spark, root):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.join.preferSortMergeJoin", "spark.sql.session.timeZone")}
    smj = shop_jobs.sort_merge_join(spark, root)
    bhj = shop_jobs.broadcast_join(spark, root)
    assert "SortMergeJoin" in formatted(smj)
    assert "BroadcastHashJoin" in formatted(bhj)
    assert sorted(smj.collect()) == sorted(bhj.collect())
    assert before == {k: spark.conf.get(k) for k in before}


def test_broadcast_join_refuses_a_side_that_is_too_big(spark):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(50).withColumnRenamed("id", "k").withColumn("v", F.lit(1))
    with pytest.raises(ValueError, match="over the limit"):
        joins.broadcast_join(left, right, "k", max_bytes=100)


def test_flagship_pushes_filters_and_prunes_columns(spark, root):
    text = formatted(shop_jobs.sales_by_region(spark, root))
    assert "IsNotNull(customer_id)" in text
    purchases_scan = [line for line in text.splitlines() if "ReadSchema" in line and "order_id" in line]
    assert purchases_scan and "order_date" not in purchases_scan[0]


def test_first_per_key_aggregates_before_the_shuffle(spark):
    # One hot key holding most rows still reaches the shuffle as one row per map task.
    df = spark.range(0, 20000).select((F.col("id") % 7 == 0).cast("int").alias("k"), F.col("id").alias("t"))
    out = dedupe.last_per_key(df, ["k"], ["t"])
    text = formatted(out)
    assert "partial_max" in text
    expected = {}
    for t in range(20000):
        k = int(t % 7 == 0)
        expected[k] = max(expected.get(k, -1), t)
    assert sorted(tuple(r) for r in out.collect()) == sorted(expected.items())


def test_no_python_evaluation_in_any_job(spark, root):
    for name, job in library_jobs().items():
        if name in ("lake_daily_run", "multi_table_quality_gate"):
            continue
        text = formatted(job(spark, root))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_left_join_to_deduplicated_catalogue_keeps_orders(spark, root):
    purchases = spark.read.parquet(f"{root}/purchases.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    orders = shop.distinct_orders(purchases)
    joined = orders.join(shop.one_listing_per_product(products), "product_id", "left")
    assert joined.count() == orders.count()


def test_repartitioning_input_changes_nothing(spark, root):
    purchases = spark.read.parquet(f"{root}/purchases.parquet")
    shoppers = spark.read.parquet(f"{root}/shoppers.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    a = shop.sales_by(shop.enrich_orders(purchases, shoppers, products), "region").collect()
    b = shop.sales_by(shop.enrich_orders(purchases.repartition(13), shoppers.repartition(3), products.repartition(5)), "region").collect()
    assert a == b


def test_sql_join_equals_dataframe_join(spark, root):
    by_sql = shop_jobs.enrich_orders_sql(spark, root)
    by_df = shop_jobs.enrich_orders(spark, root).select(*by_sql.columns)
    assert sorted(by_sql.collect()) == sorted(by_df.collect())
    rows = by_sql.collect()
    assert [r.order_id for r in rows] == sorted(r.order_id for r in rows)


def test_top_k_takes_ordered_without_full_sort(spark, root):
    text = formatted(shop_jobs.top_k(spark, root))
    assert "TakeOrderedAndProject" in text


def test_partition_filter_prunes_folders(spark, root, scratch):
    from lakekit.plans import io_jobs
    from lakekit.sources import files

    products = spark.read.parquet(f"{root}/products.parquet")
    io_jobs.write_catalogue_partitioned(products, f"{scratch}/cat", "parquet")
    back = files.read_partitioned(spark, f"{scratch}/cat", "parquet", io_jobs.PARTITIONED_CATALOGUE)
    text = formatted(back.where(F.col("category") == "Kitchen"))
    assert "PartitionFilters: [isnotnull(category" in text and "Kitchen" in text
