"""Round trips through every file layout and the warehouse, with awkward values."""

import datetime as dt
import os

import pytest

from lakekit import schemas
from lakekit.plans import io_jobs
from lakekit.sources import files

PRODUCTS = [
    (1, "Kettle " + "x" * 900, "Cozinha & Lar", 10.5, "Sup A", dt.datetime(2026, 1, 1, 0, 0, 0, 123000)),
    (1, "Kettle", "Cozinha & Lar", 12.07, "Sup B", dt.datetime(2026, 1, 2, 0, 0, 0, 456000)),
    (2, "Cadeira ção", None, 3.0, "Sup A", dt.datetime(2026, 1, 3)),
    (3, "Plain", "Électronique/Som", 0.1, "Sup C", dt.datetime(2026, 1, 4)),
]


def test_csv_round_trip_with_nulls(spark, scratch):
    rows = [(1, None, 5, 2, 10.25, dt.date(2026, 1, 1)), (1, None, 5, 2, 10.25, dt.date(2026, 1, 1)), (2, 3, 4, None, None, None), (3, 1, 1, 0, 1e17, dt.date(2026, 6, 30))]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schemas.PURCHASES)
    assert sorted(back.collect()) == sorted(df.collect())
    pos = files.read_positional_csv(spark, f"{scratch}/csv", [1, 2], ["key", "value"])
    assert sorted(tuple(r) for r in pos.collect()) == [("1", None), ("1", None), ("2", "3"), ("3", "1")]


def test_jsonl_round_trip(spark, scratch):
    df = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    files.write_jsonl(df, f"{scratch}/json")
    back = files.read_jsonl(spark, f"{scratch}/json", schemas.PRODUCTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_partitioned_round_trips_keep_accents_and_null(spark, scratch):
    df = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    for fmt in ("parquet", "json"):
        path = f"{scratch}/{fmt}"
        files.write_parquet(spark.range(1), path)  # something to replace
        io_jobs.write_catalogue_partitioned(df, path, fmt)
        back = files.read_partitioned(spark, path, fmt, io_jobs.PARTITIONED_CATALOGUE).select(*schemas.PRODUCTS.fieldNames())
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
        folders = sorted(d for d in os.listdir(path) if d.startswith("category="))
        assert len(folders) == 3


def test_text_round_trip_keeps_whitespace(spark, scratch):
    # Lines made up for the test: empty, tabs, padding, accents and a long line.
    lines = ["", "\tindented", "  padded  ", "ação", "y" * 5000, ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    files.write_text(df, f"{scratch}/text")
    assert sorted(r.value for r in files.read_text(spark, f"{scratch}/text").collect()) == sorted(lines)


def test_log_files_carry_name_and_arrival(spark, scratch):
    folder = f"{scratch}/logs/web-01"
    os.makedirs(folder)
    with open(f"{folder}/app-1.log", "w") as f:
        f.write("line one\nline two\n")
    os.utime(f"{folder}/app-1.log", (1767225600, 1767225600))
    got = files.read_log_files(spark, f"{scratch}/logs").collect()
    assert sorted(r.value for r in got) == ["line one", "line two"]
    assert {r.source_file for r in got} == {"web-01/app-1.log"}
    assert {r.arrived_at for r in got} == {dt.datetime(2026, 1, 1)}


def test_sql_on_views_and_files(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, seg string")
    files.write_parquet(df, f"{scratch}/t.parquet")
    by_file = files.sql_on_files(spark, f"SELECT seg, count(*) AS n FROM parquet.`{scratch}/t.parquet` GROUP BY seg ORDER BY seg")
    by_view = files.sql_on_views(spark, {"t": df}, "SELECT seg, count(*) AS n FROM t GROUP BY seg ORDER BY seg")
    assert by_file.collect() == by_view.collect() == [("a", 2), ("b", 1)]


def test_csv_keeps_padding_quotes_and_line_breaks(spark, scratch):
    rows = [(1, "  Ana "), (2, "two\nlines"), (3, 'a "quoted", name')]
    files.write_csv(spark.createDataFrame(rows, "id long, name string"), f"{scratch}/names")
    assert sorted(files.read_csv(spark, f"{scratch}/names", "id long, name string").collect()) == rows


def test_a_large_csv_file_without_text_is_read_by_many_tasks(spark, scratch):
    rows = spark.range(20_000).selectExpr("id", "id / 7 AS amount")
    files.write_csv(rows.coalesce(1), f"{scratch}/orders")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = files.read_csv(spark, f"{scratch}/orders", rows.schema)
        assert read.rdd.getNumPartitions() > 4
        assert sorted(read.collect()) == rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
