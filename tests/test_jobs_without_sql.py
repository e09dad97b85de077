"""Jobs whose answer has no reference SQL, checked against brute-force computations."""

import json
from collections import Counter
import math
import statistics

import pytest

from lakekit.plans import cdc_jobs, shop_jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_describe_columns(spark, root):
    rows = spark.read.parquet(f"{root}/purchases.parquet").select("quantity", "amount").collect()
    got = {r.column_name: r for r in shop_jobs.describe_columns(spark, root).collect()}
    for col in ("quantity", "amount"):
        xs = [float(r[col]) for r in rows if r[col] is not None]
        g = got[col]
        assert g.n == len(xs)
        assert math.isclose(g.mean, statistics.fmean(xs), rel_tol=1e-12)
        assert math.isclose(g.stddev, statistics.stdev(xs), rel_tol=1e-9)
        assert (g.min_value, g.max_value) == (min(xs), max(xs))


def test_limit_rows(spark, root):
    purchases = spark.read.parquet(f"{root}/purchases.parquet")
    got = shop_jobs.limit_rows(spark, root).collect()
    assert len(got) == 20
    assert got[0].__fields__ == purchases.columns
    every = set(map(tuple, purchases.collect()))
    assert all(tuple(r) in every for r in got)


def test_stage_customers_copies_every_record(spark, root):
    feed = spark.read.parquet(f"{root}/change_feed.parquet")
    values = [r.value for r in feed.where("topic = 'shopdb.public.customers' AND value IS NOT NULL").collect()]
    staged = cdc_jobs.cdc_stage_customers(spark, root)
    assert staged.columns[:5] == ["before", "after", "source", "op", "ts_ms"]
    got = staged.collect()
    assert len(got) == len(values)

    def image(d):
        return None if d is None else (d["id"], d["first_name"], d["last_name"], d["email"], d.get("phone"))

    expected = Counter(repr((image(e["after"]), image(e["before"]), e["op"], e["ts_ms"], e["source"]["lsn"])) for e in map(json.loads, values))
    actual = Counter(
        repr((
            None if r.after is None else tuple(r.after),
            None if r.before is None else tuple(r.before),
            r.op,
            r.ts_ms,
            r.source.lsn,
        ))
        for r in got
    )
    assert actual == expected
