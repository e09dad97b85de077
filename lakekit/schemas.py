"""Declared schemas of the shop's exports, log and change feed.

Known inputs are read with these schemas rather than by inference: inference costs a full pass over
the data and guesses differently from batch to batch (an all-NULL column becomes a string).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order export: one row per order line as the shop system exports it.
PURCHASES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("order_date", T.DateType()),
    ]
)

# Customer export.
SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Catalogue export (JSON Lines); a product may be listed more than once.
PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Application log lines with the file they arrived in.
ORDER_LOG = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Records of the change topics as a message broker holds them.
CHANGE_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Row image of the customers table in the operational database.
CUSTOMER_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

# Row image of the products table in the operational database.
PRODUCT_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Source block of a change envelope; the commit position ``lsn`` orders changes with equal ``ts_ms``.
CHANGE_SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
    ]
)


def change_envelope(row: T.StructType) -> T.StructType:
    """Schema of a change envelope whose ``before`` and ``after`` images have the given row type."""
    return T.StructType(
        [
            T.StructField("before", row),
            T.StructField("after", row),
            T.StructField("source", CHANGE_SOURCE),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
