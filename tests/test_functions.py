"""Column expressions on hand-built rows, including odd ones (NULLs, empty text, boundaries)."""

import datetime as dt

from pyspark.sql import functions as F

from lakekit.functions import numbers, text


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_name(spark):
    got = one_col(spark, ["  INÊS   sá ", "ana-maria", "D'ÁVILA", None, "", "   "], "string", text.normalize_name)
    assert got == ["Inês Sá", "Ana-maria", "D'ávila", None, "", ""]


def test_normalize_name_is_idempotent(spark):
    values = ["  INÊS   sá ", "mary  JO", "\tÉmile\t", "x y  z"]
    once = one_col(spark, values, "string", text.normalize_name)
    twice = one_col(spark, once, "string", text.normalize_name)
    assert once == twice


def test_normalize_email(spark):
    got = one_col(spark, [" Pat @EXAMPLE.COM ", "  ", None, "a\tb@C.org"], "string", text.normalize_email)
    assert got == ["pat@example.com", "", None, "ab@c.org"]


def test_email_domain(spark):
    got = one_col(spark, ["a@b@c", "none", "", None, "x@"], "string", text.email_domain)
    assert got == ["b@c", "", "", None, ""]


def test_label_missing(spark):
    got = one_col(spark, [7, None], "bigint", text.label_missing)
    assert got == ["7", "(sem cliente_id cadastrado)"]


def test_unit_price(spark):
    df = spark.createDataFrame([(10.0, 3), (10.0, 0), (None, 2), (10.0, None), (10.01, 2), (-10.01, 2)], "a double, q int")
    got = [r[0] for r in df.select(numbers.unit_price("a", "q")).collect()]
    assert got == [3.33, None, None, None, 5.01, -5.01]


def test_discounted_amount(spark):
    got = one_col(spark, [100.0, 1.05, None, -1.05, 0.05], "double", lambda c: numbers.discounted_amount(c, "0.10"))
    assert got == [90.0, 0.95, None, -0.95, 0.05]


def test_amount_bands(spark):
    got = one_col(spark, [199.99, 200.0, 999.99, 1000.0, None, -5.0], "double", numbers.amount_band)
    assert got == ["low", "medium", "medium", "high", "high", "low"]


def test_quantity_bands(spark):
    got = one_col(spark, [1, 3, 4, 0, None], "int", numbers.quantity_band)
    assert got == ["single", "small lot", "large lot", "small lot", "large lot"]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "a double")
    assert df.agg(numbers.money_sum("a")).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(numbers.money_sum("a"), numbers.money_avg("a")).first() == (None, None)


def test_tokens(spark):
    df = spark.createDataFrame([("  a b\tc  k=v   e=",), ("",), ("x",), (None,), ("a b c d==x",)], "v string")
    got = [tuple(r) for r in df.select(text.nth_token("v", 3), text.nth_token_value("v", 4), text.nth_token_value("v", 5)).collect()]
    assert got == [("c", "v", None), (None, None, None), (None, None, None), (None, None, None), ("c", "=x", None)]
