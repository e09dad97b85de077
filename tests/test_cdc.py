"""Change-data-capture: snapshots against hand-worked histories and a brute-force replay, staging,
and the quality gate in front of the warehouse."""

import json
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakekit import schemas, session
from lakekit.operators import quality
from lakekit.plans import cdc, cdc_jobs
from lakekit.sources import files


def envelope(op, key, ts, lsn, name=None, email="e@x.org"):
    row = {"id": key, "first_name": name, "last_name": "L", "email": email}
    after = None if op == "d" else row
    before = None if op in ("c", "r") else {**row, "first_name": "old"}
    return json.dumps({"before": before, "after": after, "source": {"ts_ms": ts, "lsn": lsn, "table": "customers"}, "op": op, "ts_ms": ts})


def records(spark, events, topic="shopdb.public.customers"):
    rows = [(topic, 0, i, json.dumps({"id": e[1]}), envelope(*e), None) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, schemas.CHANGE_RECORDS)


def snapshot_names(spark, events, deletes):
    changes = cdc.parse_records(records(spark, events), cdc.CUSTOMERS)
    return {r["id"]: r["first_name"] for r in cdc.snapshot(changes, cdc.CUSTOMERS, deletes).collect()}


# Each history: events (op, key, ts_ms, lsn, name) in commit order; expected name with deletes
# ignored and applied (None = absent).
HISTORIES = [
    ([("c", 1, 1, 1, "A"), ("u", 1, 2, 2, "B")], "B", "B"),
    ([("c", 1, 1, 1, "A"), ("d", 1, 2, 2)], "A", None),
    ([("c", 1, 1, 1, "A"), ("d", 1, 2, 2), ("c", 1, 3, 3, "C")], "C", "C"),
    ([("u", 1, 5, 1, "A"), ("u", 1, 5, 2, "B")], "B", "B"),
    ([("u", 1, 9, 1, "A"), ("u", 1, 4, 2, "B")], "A", "A"),
    ([("d", 1, 1, 1)], None, None),
    ([("r", 1, 1, 1, "A")], "A", "A"),
]


@pytest.mark.parametrize("events,ignored,applied", HISTORIES)
def test_histories(spark, events, ignored, applied):
    assert snapshot_names(spark, events, "ignore").get(1) == ignored
    assert snapshot_names(spark, events, "apply").get(1) == applied


def replay(events):
    """Brute force: apply changes in (ts_ms, lsn) order to a dict; a delete removes the key."""
    state = {}
    for op, key, ts, lsn, *rest in sorted(events, key=lambda e: (e[2], e[3])):
        if op == "d":
            state.pop(key, None)
        else:
            state[key] = rest[0]
    return state


event = st.tuples(
    st.sampled_from(["c", "u", "d", "r"]),
    st.integers(1, 4),
    st.integers(0, 5),
    st.just(0),
    st.sampled_from(["A", "B", "C"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12))
def test_snapshot_equals_replay(spark, raw_events):
    events = [(op, k, ts, lsn_i, name) if op != "d" else (op, k, ts, lsn_i) for lsn_i, (op, k, ts, _, name) in enumerate(raw_events)]
    assert snapshot_names(spark, events, "apply") == replay(events)


def test_redelivered_records_change_nothing(spark):
    events = [("c", 1, 1, 1, "A"), ("u", 1, 2, 2, "B"), ("u", 1, 2, 2, "B")]
    assert snapshot_names(spark, events, "apply") == {1: "B"}


def test_stage_keeps_fields_and_types_row_images(spark, scratch):
    # An insert-only batch: every before is NULL, which inference alone would type as a string.
    df = records(spark, [("c", 1, 1, 1, "A"), ("r", 2, 1, 2, "B")])
    cdc.land_raw(df, f"{scratch}/raw")
    staged = cdc.stage(spark, f"{scratch}/raw/topic=shopdb.public.customers", schemas.CUSTOMER_ROW)
    types = {f.name: f.dataType for f in staged.schema.fields}
    assert types["before"] == schemas.CUSTOMER_ROW and types["after"] == schemas.CUSTOMER_ROW
    assert "table" in types["source"].fieldNames()
    assert staged.count() == 2


def test_stage_types_do_not_depend_on_the_batch(spark, scratch):
    # Made-up envelopes: no transaction id, no log position, and a new column in the row image.
    row = {"id": 1, "first_name": "A", "last_name": "B", "email": None, "phone": None, "address": "X"}
    value = json.dumps({"before": None, "after": row, "source": {"txId": None, "ts_ms": 1}, "op": "c", "ts_ms": 1})
    rows = [("shopdb.public.customers", 0, 0, '{"id":1}', value, None)]
    cdc.land_raw(spark.createDataFrame(rows, schemas.CHANGE_RECORDS), f"{scratch}/raw")
    staged = cdc.stage(spark, f"{scratch}/raw/topic=shopdb.public.customers", schemas.CUSTOMER_ROW)
    source = dict(staged.select("source.*").dtypes)
    assert source["txId"] == source["lsn"] == "bigint"
    assert staged.select("after.address", "after.id").collect() == [("X", 1)]


def test_land_raw_skips_tombstones(spark, scratch):
    rows = [
        ("shopdb.public.customers", 1, 0, '{"id":1}', envelope("d", 1, 1, 1), None),
        ("shopdb.public.customers", 1, 1, '{"id":1}', None, None),
    ]
    cdc.land_raw(spark.createDataFrame(rows, schemas.CHANGE_RECORDS), f"{scratch}/raw")
    back = cdc.read_landed(spark, f"{scratch}/raw").collect()
    assert [(r.topic, r.partition) for r in back] == [("shopdb.public.customers", 1)]
    assert json.loads(back[0].value)["op"] == "d"


def test_quality_report_edge_cases(spark):
    def report(rows):
        df = spark.createDataFrame(rows, "id bigint, email string")
        return {r.rule: (r.observed, r.passed) for r in quality.quality_report(df).collect()}

    assert report([])["not_empty"] == (0, False)
    assert report([(1, None)])["email_not_null"] == (1, False)
    assert report([(1, "a"), (1, "b")])["id_unique"] == (1, False)
    assert report([(1, "a"), (None, "b")])["id_unique"] == (1, False)
    assert report([(1, "")]) == {"not_empty": (1, True), "email_not_null": (0, True), "id_unique": (0, True)}


def test_completeness_counts_empty(spark):
    df = spark.createDataFrame([("", "x", "a"), (None, "y", "b"), ("  ", "z", "c")], "first_name string, last_name string, email string")
    got = {r.column_name: r.violations for r in quality.completeness(df, ["first_name", "last_name", "email"]).collect()}
    assert got == {"first_name": 2, "last_name": 0, "email": 0}


def test_blocked_runs_need_no_warehouse(spark, scratch, monkeypatch):
    product = json.dumps({"before": None, "after": {"id": 1, "name": "Lamp", "weight": 1.5}, "source": {"ts_ms": 1, "lsn": 1, "table": "products"}, "op": "c", "ts_ms": 1})
    products = records(spark, [("c", 1, 1, 1)], "shopdb.public.products").withColumn("value", F.lit(product))
    customers = records(spark, [("c", 7, 1, 1, "Z", None)])
    customers.unionByName(products).write.parquet(f"{scratch}/change_feed.parquet")
    session.shared_root(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    for job in (cdc_jobs.lake_daily_run, cdc_jobs.multi_table_quality_gate):
        assert [r.rule for r in job(spark, scratch).collect() if not r.passed] == ["email_not_null"]
    with pytest.raises(RuntimeError, match="warehouse.url"):
        cdc_jobs.customer_dimension_load(spark, scratch)
