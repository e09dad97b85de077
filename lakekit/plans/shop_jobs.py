"""Shop jobs over a lake root holding the ``purchases``, ``shoppers`` and ``products`` tables.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; nothing runs until it is consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit import session
from lakekit.functions import dates, numbers, text
from lakekit.operators import dedupe, joins, quality
from lakekit.plans import shop, star
from lakekit.plans.cdc_jobs import warehouse_target
from lakekit.sources import files, warehouse
from lakekit.sources.tables import table

# Parameters of the filter and label jobs.
SEGMENT = "Corporate"
AMOUNT_THRESHOLD = 1000
COMPOUND_MIN_AMOUNT = 200
COMPOUND_REGIONS = ("Southeast", "South")
PRODUCT_PATTERN = "%kettle%"
DISCOUNT_RATE = "0.10"
AS_OF = dt.date(2026, 7, 1)
TOP_K = 10
SAMPLE_ROWS = 20


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    session.use_utc(spark)
    return [table(spark, root, n) for n in names]


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers, products = _tables(spark, root, "purchases", "shoppers", "products")
    return shop.enrich_orders(purchases, shoppers, products)


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a known customer and product, joined to both dimensions."""
    return _enriched(spark, root)


ENRICH_ORDERS_SQL = """
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, product_id, amount
  FROM shop_purchases
  WHERE customer_id IS NOT NULL
),
listing AS (
  SELECT product_id, product, category
  FROM (
    SELECT product_id, product, category,
           row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) AS listing_rank
    FROM shop_products
  ) ranked
  WHERE listing_rank = 1
)
SELECT o.order_id, c.name, c.city, l.product, l.category, o.amount
FROM orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN listing l ON o.product_id = l.product_id
ORDER BY o.order_id
"""


def enrich_orders_sql(spark: SparkSession, root: str) -> DataFrame:
    """The three-table join in SQL over named session views: id, name, city, product, category, amount."""
    purchases, shoppers, products = _tables(spark, root, "purchases", "shoppers", "products")
    views = {"shop_purchases": purchases, "shop_customers": shoppers, "shop_products": products}
    return files.sql_on_views(spark, views, ENRICH_ORDERS_SQL)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers scored 1 to 5 on how recently, how often and for how much they ordered."""
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return shop.customer_scores(purchases, shoppers)


def split_orders(spark: SparkSession, checked: DataFrame, clean: str, quarantine: str) -> DataFrame:
    """Write sound orders to ``clean`` and the others with their reasons to ``quarantine``, replacing both.

    Returns, from what was written, each order's id, whether it was accepted, and the reasons.
    """
    session.shared_root(spark)
    checked = checked.checkpoint()
    sound = F.size("reasons") == 0
    files.write_parquet(checked.where(sound).drop("reasons"), clean)
    files.write_parquet(checked.where(~sound), quarantine)
    accepted = files.read_parquet(spark, clean).select("order_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons"))
    return accepted.union(files.read_parquet(spark, quarantine).select("order_id", F.lit(False), "reasons"))


def order_export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Check every exported order; sound ones go to a clean layer, the others with their reasons to quarantine."""
    folder = session.run_folder(spark, "order-checks")
    checked = shop.checked_orders(*_tables(spark, root, "purchases", "shoppers", "products"))
    return split_orders(spark, checked, f"{folder}/clean", f"{folder}/quarantine")


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales total, average order value and order count per customer city."""
    return shop.sales_by(_enriched(spark, root), "city")


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales total, average order value and order count per customer region (Parquet inputs)."""
    return shop.sales_by(_enriched(spark, root), "region")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales total, average order value and order count per calendar month of the order date."""
    purchases, shoppers, products = _tables(spark, root, "purchases", "shoppers", "products")
    return shop.sales_by_month(shop.enrich_orders(purchases, shoppers, products, extra=["order_date"]))


def sales_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Sales total per customer segment."""
    return shop.total_sales_by(_enriched(spark, root), "segment")


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales total per category, joining the catalogue only."""
    purchases, products = _tables(spark, root, "purchases", "products")
    return shop.sales_by_category(purchases, products)


def avg_order_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Average order value per city, joining customers only."""
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return shop.avg_order_by_city(purchases, shoppers)


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """The best-selling known category."""
    return shop.top_one(sales_by_category(spark, root), "total_sales", "category")


def top_city(spark: SparkSession, root: str) -> DataFrame:
    """The city with the highest average order value."""
    best = shop.top_one(avg_order_by_city(spark, root), "avg_order_value", "city")
    return best.select("city", F.col("avg_order_value").alias("value"))


def counts_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Order counts by category, region and segment from one pass over the enriched orders."""
    return shop.counts_by_dimensions(_enriched(spark, root))


def filter_compound(spark: SparkSession, root: str) -> DataFrame:
    """Enriched orders above an amount and in one of two regions."""
    e = _enriched(spark, root)
    return e.where((F.col("amount") > COMPOUND_MIN_AMOUNT) & F.col("region").isin(*COMPOUND_REGIONS))


def order_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its category and customer name."""
    purchases, products, shoppers = _tables(spark, root, "purchases", "products", "shoppers")
    return shop.order_lookup(purchases, products, shoppers)


def left_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The naive left join of orders to every catalogue row."""
    purchases, products = _tables(spark, root, "purchases", "products")
    return shop.left_join_fanout(purchases, products)


def join_cardinality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after the order-to-catalogue joins."""
    purchases, products = _tables(spark, root, "purchases", "products")
    return shop.join_cardinality_audit(purchases, products)


def _order_products(spark: SparkSession, root: str):
    # No time arithmetic here, so the session is left exactly as the caller configured it.
    purchases, products = table(spark, root, "purchases"), table(spark, root, "products")
    orders = shop.distinct_orders(purchases).select("order_id", "product_id")
    listing = shop.one_listing_per_product(products).select("product_id", "category")
    return orders, listing


def sort_merge_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to the deduplicated catalogue with a shuffle sort-merge join forced for this join."""
    orders, listing = _order_products(spark, root)
    return joins.sort_merge_join(orders, listing, "product_id").select("order_id", "product_id", "category")


def broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to the deduplicated catalogue, which is copied to every executor after a size check."""
    orders, listing = _order_products(spark, root)
    return joins.broadcast_join(orders, listing, "product_id").select("order_id", "product_id", "category")


def surplus_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Order rows surplus to their order id."""
    (purchases,) = _tables(spark, root, "purchases")
    return quality.surplus_key_count(purchases, "order_id")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product ids listed more than once in the catalogue."""
    (products,) = _tables(spark, root, "products")
    return dedupe.duplicate_keys(products.select("product_id"), ["product_id"])


def purchases_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order export rows before and after dropping orders without a customer."""
    (purchases,) = _tables(spark, root, "purchases")
    return quality.row_counts(purchases, "customer_id")


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Typed summary statistics of quantity and amount."""
    (purchases,) = _tables(spark, root, "purchases")
    return quality.describe_columns(purchases, ["quantity", "amount"])


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with one whole row per product id, the earliest listing."""
    (products,) = _tables(spark, root, "products")
    return shop.one_listing_per_product(products).select(*products.columns)


def also_bought_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others that most of its buyers also bought."""
    return shop.also_bought(*_tables(spark, root, "purchases", "products"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later one."""
    return shop.retention_cohorts(*_tables(spark, root, "purchases"))


def category_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per category for the next four weeks, and a trial over the last four."""
    return shop.sales_forecast(*_tables(spark, root, "purchases", "products"))


def sales_star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the sales fact table and its three dimensions in the warehouse together; return the fact table read back."""
    tables = star.star_schema(*_tables(spark, root, "purchases", "shoppers", "products"))
    url, props = warehouse_target(spark, session.run_folder(spark, "star-schema"))
    warehouse.replace_tables(tables, url, props)
    return warehouse.read_table(spark, url, "fact_sales", props, partition_column="order_id")


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest orders by amount, ties to the smaller order id."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases).where(F.col("amount").isNotNull()).select("order_id", "amount")
    ranked = shop.top_k(orders, [F.desc("amount"), F.asc("order_id")], TOP_K)
    return ranked.select("rank", "order_id", "amount").orderBy("rank")


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any twenty rows of the order export, to try logic on a small slice."""
    (purchases,) = _tables(spark, root, "purchases")
    return purchases.limit(SAMPLE_ROWS)


def orders_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders sorted by order date (NULL first), then order id."""
    (purchases,) = _tables(spark, root, "purchases")
    return shop.distinct_orders(purchases).orderBy(F.asc_nulls_first("order_date"), F.asc("order_id"))


def fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders with a missing customer id replaced by the sentinel -1."""
    (purchases,) = _tables(spark, root, "purchases")
    return shop.distinct_orders(purchases).fillna({"customer_id": -1})


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Customers of one segment, matched exactly."""
    (shoppers,) = _tables(spark, root, "shoppers")
    return shoppers.where(F.col("segment") == SEGMENT)


def filter_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders whose amount is strictly above the threshold."""
    (purchases,) = _tables(spark, root, "purchases")
    return shop.distinct_orders(purchases.where(F.col("amount") > AMOUNT_THRESHOLD))


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders that have no customer id."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.where(F.col("customer_id").isNull()))
    return orders.select("order_id", "product_id", "amount")


def filter_ilike(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue listings whose name contains a word, ignoring case."""
    (products,) = _tables(spark, root, "products")
    return products.where(F.col("product").ilike(PRODUCT_PATTERN)).select("product_id", "product", "category")


def amount_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order labelled low, medium or high by amount."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.select("order_id", "amount"))
    return orders.select("order_id", "amount", numbers.amount_band("amount").alias("band"))


def quantity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order labelled single, small lot or large lot by quantity."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.select("order_id", "quantity"))
    return orders.select("order_id", "quantity", numbers.quantity_band("quantity").alias("lot"))


def customer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased name and "name - city" label for every customer."""
    (shoppers,) = _tables(spark, root, "shoppers")
    return shoppers.select(
        "customer_id",
        F.upper("name").alias("name_upper"),
        text.name_with_city("name", "city").alias("name_and_city"),
    ).orderBy("customer_id")


def unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Amount over quantity for each distinct order, to two places."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.select("order_id", "amount", "quantity"))
    return orders.select("order_id", numbers.unit_price("amount", "quantity").alias("unit_price"))


def discounted_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order's amount less ten percent, to two places."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.select("order_id", "amount"))
    return orders.select("order_id", "amount", numbers.discounted_amount("amount", DISCOUNT_RATE).alias("discounted"))


def order_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and age in days of each distinct order against a fixed reference date."""
    (purchases,) = _tables(spark, root, "purchases")
    orders = shop.distinct_orders(purchases.select("order_id", "order_date"))
    return orders.select(
        "order_id",
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        dates.age_days("order_date", AS_OF).alias("age_days"),
    )


SEGMENT_COUNTS_SQL = """
SELECT segment, count(*) AS customers
FROM parquet.`{path}`
GROUP BY segment
ORDER BY customers DESC, segment ASC
"""


def sql_on_files(spark: SparkSession, root: str) -> DataFrame:
    """Customers per segment, by SQL that names the shoppers Parquet path directly (no catalog)."""
    session.use_utc(spark)
    path = f"{root.rstrip('/')}/shoppers.parquet"
    return files.sql_on_files(spark, SEGMENT_COUNTS_SQL.format(path=path))


def sales_report_from_exports(spark: SparkSession, orders_csv: str, customers_csv: str, catalogue_jsonl: str) -> DataFrame:
    """The flagship sales report per region, reading the raw exports as the shop delivers them:
    orders and customers as headered CSV and the catalogue as JSON Lines, all with declared schemas."""
    from lakekit import schemas

    session.use_utc(spark)
    purchases = files.read_csv(spark, orders_csv, schemas.PURCHASES)
    shoppers = files.read_csv(spark, customers_csv, schemas.SHOPPERS)
    products = files.read_jsonl(spark, catalogue_jsonl, schemas.PRODUCTS)
    return shop.sales_by(shop.enrich_orders(purchases, shoppers, products), "region")
