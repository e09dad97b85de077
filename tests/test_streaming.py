"""Streams over log folders and change records: restarts, file identity, tombstones, late lines."""

import time
import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.plans import cdc
from lakekit.streaming import cdc as cdc_stream
from lakekit.streaming import logs as log_stream
from lakekit.streaming import jobs, results, sinks

# Log lines made up for the test.
LINE = '2026-01-01 00:0{m}:05 {lvl} order_id={oid} event=E message="m"'


def write_file(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def category_query(spark, watch, lookup, out, ck):
    lines = log_stream.log_line_stream(spark, watch)
    enriched = log_stream.enrich_with_lookup(log_stream.parsed_log_stream(lines), lookup)
    return results.start_versions(log_stream.category_counts(enriched), out, ck)


def counts(spark, out):
    return {r.category: (r.event_count, r.error_count) for r in results.read_version(spark, out).collect()}


def test_restart_counts_only_new_files(spark, scratch):
    watch, out, ck = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(watch)
    lookup = spark.createDataFrame([(1, "A"), (2, None)], "order_id bigint, category string")
    write_file(watch, "a.log", [LINE.format(m=1, lvl="INFO ", oid=1), LINE.format(m=2, lvl="ERROR", oid=1), LINE.format(m=3, lvl="INFO ", oid=99), "junk"])
    q = category_query(spark, watch, lookup, out, ck)
    sinks.drain(q)
    assert counts(spark, out) == {"A": (2, 1), None: (2, 0)}
    # A file rewritten under a name already read is ignored; a new file is counted once.
    write_file(watch, "a.log", [LINE.format(m=4, lvl="ERROR", oid=1)] * 5)
    write_file(watch, "b.log", [LINE.format(m=5, lvl="ERROR", oid=2)])
    q = category_query(spark, watch, lookup, out, ck)
    sinks.drain(q)
    assert counts(spark, out) == {"A": (2, 1), None: (3, 1)}
    q = category_query(spark, watch, lookup, out, ck)
    sinks.drain(q)
    assert counts(spark, out) == {"A": (2, 1), None: (3, 1)}


def test_window_counts_keep_late_lines_without_state(spark, scratch):
    watch, out, ck = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(watch)
    lookup = spark.createDataFrame([(1, "A")], "order_id bigint, category string")
    # Lines made up for the test: the second file is an hour ahead, later ones bring lines of the first minute again.
    files = [
        [LINE.format(m=1, lvl="INFO ", oid=1), LINE.format(m=9, lvl="INFO ", oid=1)],
        ['2026-01-01 01:00:05 INFO  order_id=1 event=E message="m"', "2026-01-01 bad"],
        *[[LINE.format(m=1, lvl="INFO ", oid=1)] for _ in range(5)],
    ]
    for i, lines in enumerate(files):
        write_file(watch, f"{i}.log", lines)
        enriched = log_stream.enrich_with_lookup(log_stream.parsed_log_stream(log_stream.log_line_stream(spark, watch)), lookup)
        query = results.start_merged(log_stream.windowed_lines(enriched), log_stream.merge_window_counts, out, ck, compact_every=2)
        sinks.drain(query)
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    got = {(r.window_start, r.category): r.n for r in results.read_merged(spark, out, log_stream.merge_window_counts).collect()}
    assert got == {(dt.datetime(2026, 1, 1, 0, 1), "A"): 6, (dt.datetime(2026, 1, 1, 0, 9), "A"): 1, (dt.datetime(2026, 1, 1, 1, 0), "A"): 1}
    assert os.listdir(f"{out}/merged")


def test_order_status_whatever_the_order_of_files(spark, scratch):
    """Shuffled files, repeated lines and restarts end in the statuses that the lines' own times give."""
    draw = random.Random(3)
    lines = [(draw.randrange(60), draw.choice("ABC"), draw.randrange(4)) for _ in range(120)]  # minute, event, order
    text = ['2026-01-01 00:{:02d}:00 INFO  order_id={} event={} message="m"'.format(m, o, e) for m, e, o in lines]
    text += text[:30] + ["2026-01-02 00:00:00 INFO  order_id=1 event=CUT", '2026-01-02 00:00:00 INFO  order_id=N/A event=X message="m"']
    draw.shuffle(text)
    expected = {o: (max((m, e) for m, e, x in lines if x == o), min(m for m, _, x in lines if x == o)) for o in range(4)}
    watch, out, ck = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(watch)
    for part in range(3):
        for i in range(part * 4, part * 4 + 4):
            write_file(watch, f"{i}.log", text[i::12])
        jobs.order_status(spark, watch, out, ck, available_now=True, max_files_per_trigger=2).awaitTermination()
    found = {r.order_id: ((r.status_at.minute, r.status), r.first_seen_at.minute) for r in jobs.read_order_status(spark, out).collect()}
    assert found == expected


def test_readers_never_see_half_a_result(spark, scratch):
    first, merge = spark.range(3), lambda df: df.distinct()
    results._write(first, f"{scratch}/counts", 0)
    results._write(first, f"{scratch}/kept/parts", 0)
    for name in ("counts", "kept/parts"):  # a batch whose write was cut off: data, but no mark of success
        spark.range(9).write.parquet(f"{scratch}/{name}/1-cut")
        os.remove(f"{scratch}/{name}/1-cut/_SUCCESS")
    assert results.read_version(spark, f"{scratch}/counts").count() == 3
    assert results.read_merged(spark, f"{scratch}/kept", merge).count() == 3


def test_only_the_lines_move_to_join_the_frozen_lookup(spark, scratch):
    lookup = log_stream.freeze_lookup(spark, spark.range(1000).select(F.col("id").alias("order_id"), F.lit("A").alias("category")), f"{scratch}/lookup")
    watch, plans = f"{scratch}/watch", []
    os.makedirs(watch)
    write_file(watch, "1.log", [LINE.format(m=1, lvl="INFO ", oid=7)])
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        enriched = log_stream.enrich_with_lookup(log_stream.parsed_log_stream(log_stream.log_line_stream(spark, watch)), lookup)
        query = sinks.start_append(enriched, f"{scratch}/out", f"{scratch}/ck", available_now=True)
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))
    finally:
        for name in settings:
            spark.conf.unset(name)
    plan = plans[0].split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and "SortMergeJoin" in plan
    assert [r.category for r in spark.read.parquet(f"{scratch}/out").collect()] == ["A"]


def test_landing_skips_tombstones_and_lands_once(spark, scratch):
    feed, raw, ck = f"{scratch}/feed", f"{scratch}/raw", f"{scratch}/ck"
    env = json.dumps({"before": {"id": 1}, "after": None, "op": "d", "ts_ms": 5})
    rows = [
        ("shopdb.public.customers", 0, 0, '{"id":1}', env, dt.datetime(2026, 1, 1)),
        ("shopdb.public.customers", 0, 1, '{"id":1}', None, dt.datetime(2026, 1, 1)),
        ("shopdb.public.orders", 0, 0, '{"id":1}', "{}", dt.datetime(2026, 1, 1)),
    ]
    spark.createDataFrame(rows, schemas.CHANGE_RECORDS).write.parquet(feed)
    for _ in range(2):
        stream = cdc_stream.file_change_stream(spark, feed, ["customers", "products"])
        q = cdc_stream.start_landing(stream, raw, ck, available_now=True)
        q.awaitTermination()
    landed = cdc.read_landed(spark, raw).collect()
    assert [(r.topic, r.partition, r.value) for r in landed] == [("shopdb.public.customers", 0, env)]


def test_stream_source_filters_topics(spark, scratch):
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    rows = [
        ("shopdb.public.customers", 0, 0, "k", None, dt.datetime(2026, 1, 1)),
        ("shopdb.public.products", 1, 0, "k", "{}", dt.datetime(2026, 1, 1)),
        ("other.public.customers", 0, 0, "k", "{}", dt.datetime(2026, 1, 1)),
    ]
    spark.createDataFrame(rows, schemas.CHANGE_RECORDS).write.parquet(feed)
    q = sinks.start_append(cdc_stream.file_change_stream(spark, feed, ["customers", "products"]), out, ck, available_now=True)
    q.awaitTermination()
    got = sorted((r.topic, r.value) for r in spark.read.parquet(out).collect())
    assert got == [("shopdb.public.customers", None), ("shopdb.public.products", "{}")]


def test_streamed_parse_equals_batch_parse(spark, scratch, data_dir):
    from lakekit.plans import logs

    watch, out, ck = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ck"
    lines = spark.read.parquet(f"{data_dir}/odd/order_log.parquet").select("value")
    lines.write.text(watch)
    q = sinks.start_append(log_stream.parsed_log_stream(log_stream.log_line_stream(spark, watch)), out, ck, available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(out).collect()
    batch = logs.parse_order_log(lines, keep=()).collect()
    assert sorted(map(repr, streamed)) == sorted(map(repr, batch))


def test_landing_rotates_files_every_500_records(spark, scratch):
    feed, raw, ck = f"{scratch}/feed", f"{scratch}/raw", f"{scratch}/ck"
    rows = [("shopdb.public.products", 0, i, "k", '{"op":"c"}', dt.datetime(2026, 1, 1)) for i in range(1201)]
    spark.createDataFrame(rows, schemas.CHANGE_RECORDS).coalesce(1).write.parquet(feed)
    q = cdc_stream.start_landing(cdc_stream.file_change_stream(spark, feed, ["products"]), raw, ck, available_now=True)
    q.awaitTermination()
    folder = f"{raw}/topic=shopdb.public.products/partition=0"
    sizes = sorted(sum(1 for _ in open(os.path.join(folder, f))) for f in os.listdir(folder) if f.startswith("part-"))
    assert sum(sizes) == 1201 and max(sizes) <= 500


def test_lookup_is_frozen_anew_at_every_start(spark, scratch):
    path = f"{scratch}/lookup"
    first = spark.createDataFrame([(1, "A")], "order_id bigint, category string")
    second = spark.createDataFrame([(1, "B"), (2, "C")], "order_id bigint, category string")
    assert log_stream.freeze_lookup(spark, first, path).collect() == [(1, "A")]
    assert sorted(log_stream.freeze_lookup(spark, second, path).collect()) == [(1, "B"), (2, "C")]


def test_streams_read_files_dated_long_before_the_newest(spark, scratch):
    watch, out, ck = f"{scratch}/late", f"{scratch}/late-out", f"{scratch}/late-ck"
    os.makedirs(watch)
    for name, days in (("new", 0), ("old", 8)):
        with open(f"{watch}/{name}.log", "w") as file:
            file.write(name + "\n")
        then = time.time() - days * 86400
        os.utime(f"{watch}/{name}.log", (then, then))
        sinks.start_append(log_stream.log_line_stream(spark, watch), out, ck, available_now=True).awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["new", "old"]
