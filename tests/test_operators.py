"""Operators on small hand-built tables with awkward rows."""

import datetime as dt

from lakekit import schemas
from lakekit.operators import dedupe, joins
from lakekit.plans import logs, shop

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)


def catalogue(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.PURCHASES)


def test_one_listing_per_product_breaks_ties(spark):
    rows = [
        (1, "a", "X", 20.0, "S2", T1),
        (1, "b", "Y", 10.0, "S1", T0),
        (2, "c", "Z", 5.0, "Sb", T0),
        (2, "d", "Z", 5.0, "Sa", T0),
        (3, "e", None, 1.0, "S", T0),
    ]
    got = {r.product_id: r.product for r in shop.one_listing_per_product(catalogue(spark, rows)).collect()}
    assert got == {1: "b", 2: "d", 3: "e"}


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    got = sorted((tuple(r) for r in dedupe.duplicate_keys(df, ["k"]).collect()), key=str)
    assert got == sorted([(None, 2), (1, 2)], key=str)


def test_join_audit_example(spark):
    # Three orders: a normal product, a twice-listed product and an unknown product.
    cat = catalogue(spark, [(10, "n", "A", 1.0, "S", T0), (20, "d", "B", 1.0, "S", T0), (20, "d", "B", 1.1, "S2", T1)])
    ords = orders(spark, [(1, 7, 10, 1, 1.0, None), (2, 7, 20, 1, 1.0, None), (3, 7, 99, 1, 1.0, None), (3, 7, 99, 1, 1.0, None)])
    got = shop.join_cardinality_audit(ords, cat).first()
    assert tuple(got) == (3, 4, 3, 2)
    assert shop.left_join_fanout(ords, cat).count() == 4


def test_left_join_on_differently_named_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "order_id bigint, x string")
    right = spark.createDataFrame([(1, 5)], "pedido bigint, n bigint")
    out = joins.left_join_on(left, right, "order_id", "pedido")
    assert out.columns == ["order_id", "x", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 5), (2, "b", None)]


def test_counts_by_dimensions_keeps_null_values(spark):
    enriched = spark.createDataFrame(
        [("A", "R1", "S"), (None, "R1", "S"), ("A", None, "S")], "category string, region string, segment string"
    )
    got = sorted((tuple(r) for r in shop.counts_by_dimensions(enriched).collect()), key=str)
    want = sorted(
        [("category", "A", 2), ("category", None, 1), ("region", "R1", 2), ("region", None, 1), ("segment", "S", 3)], key=str
    )
    assert got == want
