"""The application log: parsing raw lines and summarising events per order.

A well-formed line reads ``yyyy-MM-dd HH:mm:ss LEVEL order_id=<digits> event=<WORD> message="<text>"``
with the level padded to five characters. Parsing uses only native expressions (regular expressions,
``try_`` casts), so a malformed line never raises: it stays as a row whose unreadable fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.functions import numbers, text

# Join keys that the log lines of one heavy order are spread over, and the share of lines that makes it heavy.
SPREAD = 16
HEAVY_SHARE = 0.01

# Patterns of the log line's fields.
LEVEL_PATTERN = r"^\S+ \S+ (\S+)\s+order_id="
ORDER_ID_PATTERN = r"order_id=(\d+)"
EVENT_PATTERN = r"event=([A-Za-z0-9_]*)"
MESSAGE_PATTERN = r'(?s)message="(.*)"'
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_fields(value) -> list:
    """Expressions for ts, level, order_id, event and message of a raw log line column."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.try_to_timestamp(F.substring(v, 1, 19), F.lit(TIME_FORMAT)).alias("ts"),
        text.regex_capture(v, LEVEL_PATTERN, 1).alias("level"),
        F.regexp_extract(v, ORDER_ID_PATTERN, 1).try_cast("bigint").alias("order_id"),
        text.regex_capture(v, EVENT_PATTERN, 1).alias("event"),
        text.regex_capture(v, MESSAGE_PATTERN, 1).alias("message"),
    ]


def parse_order_log(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "arrived_at")) -> DataFrame:
    """One row per line: ts, level, order_id, event, message, plus the listed columns copied through.

    Works on batch and streaming DataFrames alike; it holds no state.
    """
    kept = [c for c in keep if c in lines.columns]
    return lines.select(*parse_fields("value"), *kept)


def token_parse(lines: DataFrame) -> DataFrame:
    """Split each line on whitespace and take level, order id and event by position, all as text.

    Tabs and padding do not break this parse; ``order_id=N/A`` gives the text ``N/A``.
    """
    return lines.select(
        text.nth_token("value", 3).alias("level"),
        text.nth_token_value("value", 4).alias("order_id"),
        text.nth_token_value("value", 5).alias("event"),
    )


def order_log_summary(parsed: DataFrame) -> DataFrame:
    """Per order id seen in the log: its line count and 1 if any line is an ERROR, else 0.

    Partial aggregation runs before the shuffle, so an order that floods the log costs one row per task.
    """
    return (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.max(F.when(F.col("level") == "ERROR", 1).otherwise(0)).cast("int").alias("had_error"),
        )
    )


def heavy_orders(lines: DataFrame, share: float = HEAVY_SHARE) -> list[int]:
    """All orders that have more than ``share`` of the lines, and maybe some others: 1 / ``share`` at most.

    Found by a frequent-items sketch, so that no task counts all orders.
    """
    return lines.freqItems(["order_id"], share).first()[0] or []


def events_with_order(parsed: DataFrame, orders: DataFrame, level: str, attribute: str) -> DataFrame:
    """Lines of one level (exact match) joined to their order; lines of unknown orders vanish.

    ``orders`` must hold one row per order id. One order may flood the log, so the lines of heavy orders are
    spread over ``SPREAD`` join keys by a hash of the line, which a retried task repeats. Only these few
    orders are copied to match.
    """
    lines = parsed.where((F.col("level") == level) & F.col("order_id").isNotNull())
    heavy = F.col("order_id").isin(heavy_orders(lines.select("order_id")))
    part = F.when(heavy, F.pmod(F.xxhash64(*parsed.columns), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = F.when(heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    spread = orders.select("order_id", attribute, F.explode(parts).alias("part"))
    return lines.select("order_id", "event", part.alias("part")).join(spread, ["order_id", "part"], "inner").drop("part")


def status_marks(parsed: DataFrame) -> DataFrame:
    """What each sound line says of its order: the ``latest`` time and event, and the time ``first_seen_at``.

    Lines cut short or malformed say nothing.
    """
    sound = parsed.dropna(subset=["ts", "level", "order_id", "event", "message"])
    return sound.select("order_id", F.struct("ts", "event").alias("latest"), F.col("ts").alias("first_seen_at"))


def merge_status_marks(marks: DataFrame) -> DataFrame:
    """One mark per order, whatever order the marks come in and however often."""
    return marks.groupBy("order_id").agg(F.max("latest").alias("latest"), F.min("first_seen_at").alias("first_seen_at"))


def order_status(marks: DataFrame) -> DataFrame:
    """Each order's current status from its merged mark."""
    return marks.select("order_id", F.col("latest.event").alias("status"), F.col("latest.ts").alias("status_at"), "first_seen_at")


# Outcome of an order's lifecycle, by the first of these events it has (in this order of precedence).
OUTCOME_EVENTS = [
    ("DELIVERED", "delivered"),
    ("PAYMENT_DECLINED", "payment_declined"),
    ("OUT_OF_STOCK", "out_of_stock"),
    ("CANCELLED", "cancelled"),
]
OPEN_OUTCOME = "open"


def order_outcomes(parsed: DataFrame) -> DataFrame:
    """Per order id seen in the log, the outcome of its lifecycle: delivered if any event says so,
    else payment declined, else out of stock, else cancelled, else still open.

    One aggregate with a flag per outcome, partial before the shuffle.
    """
    flags = [F.max((F.col("event") == e).cast("int")).alias(name) for e, name in OUTCOME_EVENTS]
    per_order = parsed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*flags)
    outcome = None
    for _, name in OUTCOME_EVENTS:
        cond = F.col(name) == 1
        outcome = F.when(cond, F.lit(name)) if outcome is None else outcome.when(cond, F.lit(name))
    return per_order.select("order_id", outcome.otherwise(F.lit(OPEN_OUTCOME)).alias("outcome"))


def outcomes_by_category(outcomes: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders per product category and lifecycle outcome; unknown orders fall under a NULL category."""
    return (
        outcomes.join(categories, "order_id", "left")
        .groupBy("category", "outcome")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.asc_nulls_first("category"), "outcome")
    )


def delivery_times(parsed: DataFrame) -> DataFrame:
    """Per delivered order, the ``seconds`` from its first CREATED line to its first DELIVERED line at or after that."""
    lines = parsed.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    created = lines.where("event = 'CREATED'").groupBy("order_id").agg(F.min("ts").alias("created"))
    delivered = lines.where("event = 'DELIVERED'").select("order_id", "ts").distinct()
    seconds = F.unix_seconds(F.min("ts")) - F.unix_seconds(F.min("created"))
    return delivered.join(created, "order_id").where("ts >= created").groupBy("order_id").agg(seconds.alias("seconds"))


def delivery_times_by(times: DataFrame, by: str) -> DataFrame:
    """Deliveries, median and 90th percentile in minutes per ``by``: the smallest time that so many orders do not exceed.

    Equal times are counted first, so a group with a third of all orders is ranked over its different times only.
    """
    group = Window.partitionBy(by)
    reached = F.sum("n").over(group.orderBy("seconds"))
    ranked = times.groupBy(by, "seconds").agg(F.count(F.lit(1)).alias("n")).select(by, "seconds", reached.alias("reached"), F.sum("n").over(group).alias("deliveries"))

    def minutes(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("deliveries") * percent, F.col("seconds"))) / 60

    return ranked.groupBy(by).agg(F.max("deliveries").alias("deliveries"), minutes(50).alias("median_minutes"), minutes(90).alias("p90_minutes"))


def stockouts(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """When each product was out of stock, and the orders lost meanwhile.

    A stock-out lasts from an OUT_OF_STOCK line to the product's next SHIPPED line at a later time. ``orders``
    holds one row per order id. Lines are ordered day by day, so that a product with a third of them is
    spread over many tasks.
    """
    lines = parsed.where("ts is not null and order_id is not null and event in ('OUT_OF_STOCK', 'SHIPPED')").select("order_id", "event", "ts").distinct()
    sold = lines.join(orders.select("order_id", "product_id", "amount"), "order_id").withColumn("second", F.unix_seconds("ts")).withColumn("day", F.expr("second div 86400"))
    shipped = F.min(F.when(F.col("event") == "SHIPPED", F.col("ts")))
    following = Window.partitionBy("product_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    later = sold.groupBy("product_id", "day").agg(shipped.alias("first")).withColumn("later", F.min("first").over(following)).drop("first")
    same_day = shipped.over(Window.partitionBy("product_id", "day").orderBy("second").rangeBetween(1, Window.unboundedFollowing))
    ended = sold.withColumn("same_day", same_day).where("event = 'OUT_OF_STOCK'").join(later, ["product_id", "day"])
    lost = ended.groupBy("product_id", F.coalesce("same_day", "later").alias("ended_at"), "order_id").agg(F.min("ts").alias("ts"), F.first("amount").alias("amount"))
    found = lost.groupBy("product_id", "ended_at").agg(F.min("ts").alias("started_at"), F.count("*").alias("lost_orders"), numbers.money_sum("amount").alias("lost_amount"))
    return found.select("product_id", "started_at", "ended_at", "lost_orders", "lost_amount")


# How long after its payment an order must be shipped.
SHIPPING_TIME = "45 minutes"


def shipping_marks(parsed: DataFrame) -> DataFrame:
    """Every payment and shipping line's order, ``event`` and time ``at``, and for every line the ``latest`` time under a null order."""
    lines = parsed.where("ts is not null and order_id is not null")
    clock = F.struct(F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("string").alias("event"), F.lit(None).cast("timestamp").alias("at"), F.col("ts").alias("latest"))
    own = F.struct("order_id", "event", F.col("ts").alias("at"), F.col("ts").alias("latest"))
    counts = F.col("event").isin("PAYMENT_APPROVED", "SHIPPED")
    return lines.select(F.inline(F.when(counts, F.array(clock, own)).otherwise(F.array(clock))))


def merge_shipping_marks(marks: DataFrame) -> DataFrame:
    """Each mark once, and the latest time of all lines."""
    return marks.groupBy("order_id", "event", "at").agg(F.max("latest").alias("latest"))


def unshipped_orders(marks: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments without a shipping line in time, once that time is over by the clock of the log."""
    now = marks.agg(F.max("latest")).first()[0]
    due = F.col("paid_at") + F.expr(f"interval {SHIPPING_TIME}")
    paid = marks.where("event = 'PAYMENT_APPROVED'").select("order_id", F.col("at").alias("paid_at")).where(due < F.lit(now))
    shipped = marks.where("event = 'SHIPPED'").select(F.col("order_id").alias("of"), F.col("at").alias("shipped_at"))
    in_time = (F.col("order_id") == F.col("of")) & (F.col("shipped_at") >= F.col("paid_at")) & (F.col("shipped_at") <= due)
    return paid.join(shipped, in_time, "left_anti").join(orders.select("order_id", "customer_id", "amount"), "order_id", "left")


# Length of the period each log file covers.
LOG_PERIOD_SECONDS = 2 * 60 * 60


def file_period_start(arrived_at) -> Column:
    """Start of the two-hour period a log file covers: files arrive minutes after their period
    ends, so the period is the one ending at the last two-hour boundary before arrival."""
    a = F.col(arrived_at) if isinstance(arrived_at, str) else arrived_at
    seconds = F.unix_seconds(a)
    end = seconds - F.pmod(seconds, F.lit(LOG_PERIOD_SECONDS))
    return F.timestamp_seconds(end - LOG_PERIOD_SECONDS)


def late_lines_per_file(parsed: DataFrame) -> DataFrame:
    """Per log file (name and arrival): its period, its lines, how many carry a time before the
    period (they were shipped late) and the oldest line time.

    Malformed lines count as lines but never as late. One aggregate, partial before the shuffle;
    the period follows from the arrival time, so it adds no groups.
    """
    return (
        parsed.withColumn("period_start", file_period_start("arrived_at"))
        .groupBy("source_file", "arrived_at", "period_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("ts") < F.col("period_start"), 1)).alias("late_lines"),
            F.min("ts").alias("oldest_line"),
        )
    )
