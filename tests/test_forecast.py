"""The sales forecast: its rows, and its error against repeating the last four weeks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.plans import shop, shop_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_four_weeks(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = shop_jobs.category_sales_forecast(spark, root).collect()
    last = max(r.day for r in rows if r.actual is not None)
    assert len({(r.category, r.day) for r in rows}) == len(rows) == 56 * len({r.category for r in rows})
    assert all((r.actual is None) == (r.day > last) and math.isfinite(r.forecast) for r in rows)
    purchases, products = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("purchases", "products"))
    orders = purchases.distinct().join(shop.one_listing_per_product(products).select("product_id", "category"), "product_id")
    sales = {(r[0], r[1]): r[2] or 0 for r in orders.groupBy("category", "order_date").agg(F.sum("amount")).collect()}
    trial = [r for r in rows if r.day <= last]
    assert all(r.actual == pytest.approx(sales.get((r.category, r.day), 0)) for r in trial)
    repeated = sum(abs(sales.get((r.category, r.day - dt.timedelta(28)), 0) - r.actual) for r in trial)
    assert sum(abs(r.forecast - r.actual) for r in trial) < repeated


def test_forecast_of_a_young_shop_is_finite(spark):
    # One made-up order: nothing is known before the trial begins.
    purchases = spark.createDataFrame([(1, 1, 10, 1, 5.0, dt.date(2026, 1, 5))], schemas.PURCHASES)
    products = spark.createDataFrame([(10, "Cup", None, 1.0, "S", dt.datetime(2026, 1, 1))], schemas.PRODUCTS)
    rows = {r.day: (r.forecast, r.actual) for r in shop.sales_forecast(purchases, products).collect()}
    assert rows[dt.date(2026, 1, 5)] == (0.0, 5.0) and rows[dt.date(2026, 1, 12)] == (5.0, None) and len(rows) == 56
    assert shop.sales_forecast(purchases.limit(0), products).count() == 0
