"""Shop analytics: cleaning and joining orders, customers and the catalogue into sales reports.

Orders are the fact table. Rows of the order export that share an order id are copies, so each order
counts once. The catalogue can list a product twice; every report joins it only after keeping one
listing per product (the earliest export), so a duplicated listing never multiplies an order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.functions import numbers
from lakekit.operators import baskets, dedupe, ranks
from lakekit.session import shared_root

ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "name",
    "city",
    "region",
    "segment",
    "product_id",
    "product",
    "category",
    "quantity",
    "amount",
]


def distinct_orders(purchases: DataFrame) -> DataFrame:
    """One row per order id (rows sharing an id are identical copies)."""
    return dedupe.drop_duplicate_keys(purchases, ["order_id"])


def one_listing_per_product(products: DataFrame) -> DataFrame:
    """The catalogue with one whole row per product: the earliest listing, ties by lower price, then supplier."""
    return dedupe.first_per_key(products, ["product_id"], ["updated_at", "base_price", "supplier"])


def orders_with_customer(purchases: DataFrame) -> DataFrame:
    """Distinct orders that name a customer."""
    return distinct_orders(purchases.where(F.col("customer_id").isNotNull()))


def enrich_orders(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Orders with a known customer and a known product, joined to both, in the reports' eleven columns
    (plus any ``extra`` order columns).

    The fact table is deduplicated and filtered before either join; each dimension is reduced to the
    columns the reports use, so the scans read only those columns.
    """
    orders = orders_with_customer(purchases).select("order_id", "customer_id", "product_id", "quantity", "amount", *extra)
    customers = shoppers.select("customer_id", "name", "city", "region", "segment")
    listing = one_listing_per_product(products.select("product_id", "product", "category", "base_price", "supplier", "updated_at"))
    listing = listing.select("product_id", "product", "category")
    return orders.join(customers, "customer_id", "inner").join(listing, "product_id", "inner").select(*ENRICHED_COLUMNS, *extra)


def sales_by(enriched: DataFrame, by: str) -> DataFrame:
    """Sales total, average order value and order count per ``by``, largest total first."""
    return (
        enriched.groupBy(by)
        .agg(
            numbers.money_sum("amount").alias("total_sales"),
            numbers.money_avg("amount").alias("avg_order_value"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first(by))
    )


def sales_by_month(enriched: DataFrame) -> DataFrame:
    """Sales total, average order value and order count per calendar month of the order date,
    oldest first (orders without a date form their own group, listed first)."""
    monthly = enriched.withColumn("month", F.trunc("order_date", "month"))
    return (
        monthly.groupBy("month")
        .agg(
            numbers.money_sum("amount").alias("total_sales"),
            numbers.money_avg("amount").alias("avg_order_value"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


def total_sales_by(df: DataFrame, by: str) -> DataFrame:
    """Sales total per ``by``, largest first."""
    return df.groupBy(by).agg(numbers.money_sum("amount").alias("total_sales")).orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_first(by)
    )


def sales_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per category joining the catalogue only: orders without a customer count too."""
    listing = one_listing_per_product(products).select("product_id", "category")
    orders = distinct_orders(purchases).select("order_id", "product_id", "amount")
    return total_sales_by(orders.join(listing, "product_id", "inner"), "category")


def avg_order_by_city(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Average order value per city joining customers only: orders for unknown products count too."""
    orders = distinct_orders(purchases).select("order_id", "customer_id", "amount")
    joined = orders.join(shoppers.select("customer_id", "city"), "customer_id", "inner")
    return (
        joined.groupBy("city")
        .agg(numbers.money_avg("amount").alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("avg_order_value"), F.asc_nulls_first("city"))
    )


def top_one(df: DataFrame, value: str, label: str) -> DataFrame:
    """The row with the largest ``value`` (ties to the smallest ``label``), ignoring NULLs in either."""
    return (
        df.where(F.col(value).isNotNull() & F.col(label).isNotNull())
        .orderBy(F.desc(value), F.asc(label))
        .limit(1)
    )


def counts_by_dimensions(enriched: DataFrame, dims: Sequence[str] = ("category", "region", "segment")) -> DataFrame:
    """Row counts by each dimension in turn, from one pass over the enriched orders.

    The enriched set is scanned and joined once; grouping sets expand each row into one row per
    dimension before a single partial-then-final aggregation, so nothing needs caching or releasing.
    """
    dims = list(dims)
    grouped = enriched.select(*dims).groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    # grouping_id sets bit (len-1-i) for every dimension i left out of the grouping set.
    full = (1 << len(dims)) - 1
    dimension = None
    value = None
    for i, d in enumerate(dims):
        gid = full ^ (1 << (len(dims) - 1 - i))
        cond = F.col("gid") == gid
        dimension = F.when(cond, F.lit(d)) if dimension is None else dimension.when(cond, F.lit(d))
        value = F.when(cond, F.col(d).cast("string")) if value is None else value.when(cond, F.col(d).cast("string"))
    return grouped.select(dimension.alias("dimension"), value.alias("value"), F.col("n"))


def join_cardinality_audit(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts around the order-to-catalogue join, separating rows gained from duplicated
    listings from rows lost to unknown products.

    One aggregate over a join to listings-per-product: rows_naive counts every listing,
    rows_deduped one per order, rows_inner only orders whose product is listed.
    """
    listings = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("listings"))
    orders = orders_with_customer(purchases).select("order_id", "product_id")
    joined = orders.join(listings, "product_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.sum(F.coalesce(F.col("listings"), F.lit(1))).cast("bigint").alias("rows_naive"),
        F.count(F.lit(1)).alias("rows_deduped"),
        F.count(F.col("listings")).alias("rows_inner"),
    )


def left_join_fanout(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a customer, left-joined to every catalogue row: a twice-listed product doubles its orders."""
    orders = orders_with_customer(purchases).select("order_id", "product_id")
    listing = products.select("product_id", "category", "supplier", "base_price")
    return orders.join(listing, "product_id", "left").select("order_id", "product_id", "category", "supplier", "base_price")


def order_lookup(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every distinct order with its product category and customer name (NULL when unknown)."""
    orders = distinct_orders(purchases).select("order_id", "customer_id", "product_id")
    listing = one_listing_per_product(products).select("product_id", "category")
    return (
        orders.join(listing, "product_id", "left")
        .join(shoppers.select("customer_id", "name"), "customer_id", "left")
        .select("order_id", "category", "name")
    )


def order_categories(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order with its product's category (NULL when the product is unknown)."""
    orders = distinct_orders(purchases).select("order_id", "product_id")
    listing = one_listing_per_product(products).select("product_id", "category")
    return orders.join(listing, "product_id", "left").select("order_id", "category")


def customer_scores(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per known customer with orders: latest order date, orders and total amount, each also scored 1 to 5.

    Orders are reduced to one row per customer before the join, so a customer with a third of them costs
    one row per task.
    """
    shared_root(purchases.sparkSession)
    bought = orders_with_customer(purchases).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        numbers.money_sum("amount").alias("total_amount"),
    )
    buyers = bought.join(shoppers.select("customer_id"), "customer_id", "left_semi").checkpoint()
    return buyers.select(
        "*",
        ranks.quantile_score(buyers, "last_order_date").alias("recency_score"),
        ranks.quantile_score(buyers, "order_count").alias("frequency_score"),
        ranks.quantile_score(buyers, "total_amount").alias("monetary_score"),
    )


def also_bought(purchases: DataFrame, products: DataFrame, partners: int = 10) -> DataFrame:
    """Per listed product, the ``partners`` other products that most of its buyers also bought, ranked from 1."""
    bought = purchases.select("customer_id", "product_id").join(products.select("product_id").distinct(), "product_id", "left_semi")
    pairs = baskets.shared_baskets(bought, "customer_id", "product_id")
    ways = F.inline(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("also_product_id"), F.col("shared").alias("shared_buyers")) for x, y in ("ab", "ba")]))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "also_product_id")
    ranked = pairs.select(ways).withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= partners).select("product_id", "rank", "also_product_id", "shared_buyers")


def retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Per month of the first order, how many of its customers ordered in each later month.

    A customer is reduced to the set of months with orders before anything is counted.
    """
    placed = purchases.where("customer_id is not null and order_date is not null")
    customers = placed.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    sized = active.select("cohort_month", since.alias("months_since"), size.alias("cohort_size"), "active_customers")
    return sized.withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def sales_forecast(purchases: DataFrame, products: DataFrame, days: int = 28, weeks: int = 8) -> DataFrame:
    """Daily sales per category for the next ``days``, and a trial over as many days before, learned from orders before them.

    A day's forecast is the category's mean on that weekday over the last ``weeks``, days without sales included.
    """
    listing = one_listing_per_product(products).select("product_id", "category")
    orders = distinct_orders(purchases.where("order_date is not null")).join(listing, "product_id")
    daily = orders.groupBy("category", F.col("order_date").alias("day")).agg(F.coalesce(numbers.money_sum("amount"), F.lit(0.0)).alias("sales"))
    first, last = (F.lit(d).cast("date") for d in orders.agg(F.min("order_date"), F.max("order_date")).first())
    day, start = F.col("day"), F.date_sub(last, days - 1)
    rows = daily.select("category").distinct().select("category", F.explode(F.sequence(start, F.date_add(last, days))).alias("day"))
    # The day itself, and the same weekday in the weeks before the trial or before today.
    cutoff = F.when(day <= last, start).otherwise(F.date_add(last, 1))
    weeks_ahead = F.floor(F.datediff(day, cutoff) / 7) + 1
    past = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.date_sub(day, ((weeks_ahead + week) * 7).cast("int")))
    looked_up = rows.select("category", "day", F.explode(F.concat(F.array(day), F.filter(past, lambda d: d >= first))).alias("then"))
    known = daily.select(F.col("category").alias("of"), day.alias("on"), "sales")
    sales, own = F.coalesce("sales", F.lit(0.0)), F.col("then") == day
    return (
        looked_up.join(known, F.expr("category <=> of and then = on"), "left")
        .groupBy("category", "day")
        .agg(F.coalesce(F.avg(F.when(~own, sales)), F.lit(0.0)).alias("forecast"), F.max(F.when(own & (day <= last), sales)).alias("actual"))
    )


def checked_orders(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order with ``reasons``: the rules that it breaks in alphabetical order, empty for a sound order."""
    customers = shoppers.select("customer_id", F.lit(True).alias("customer_known")).distinct()
    listed = products.select("product_id", F.lit(True).alias("product_known")).distinct()
    orders = distinct_orders(purchases).join(customers, "customer_id", "left").join(listed, "product_id", "left")
    broken = {
        "amount_invalid": F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") < 0),
        "customer_missing": F.col("customer_id").isNull(),
        "customer_unknown": F.col("customer_id").isNotNull() & F.col("customer_known").isNull(),
        "date_missing": F.col("order_date").isNull(),
        "product_unknown": F.col("product_known").isNull(),
        "quantity_invalid": F.col("quantity").isNull() | (F.col("quantity") < 1),
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return orders.select(*purchases.columns, reasons.alias("reasons"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given total order, numbered from 1.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by one merge of at most ``k``
    rows per partition, so no full sort happens; the numbering then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
