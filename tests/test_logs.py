"""Log parsing on hand-written lines. The lines are made up for the test, including the broken ones."""

import datetime as dt

from lakekit.plans import logs

GOOD = '2026-01-05 11:08:39 INFO  order_id=100005563 event=SHIPPED message="Handed over to carrier"'
CASES = [
    (GOOD, (dt.datetime(2026, 1, 5, 11, 8, 39), "INFO", 100005563, "SHIPPED", "Handed over to carrier")),
    ("", (None, None, None, None, None)),
    ("#### healthcheck ok ####", (None, None, None, None, None)),
    ("2026-01-05 18:55:24 INFO  order_id=100000255 event=SHIPPED mes", (dt.datetime(2026, 1, 5, 18, 55, 24), "INFO", 100000255, "SHIPPED", None)),
    ('2026-01-07 12:46:26 info  order_id=1 event=DELIVERED message="x"', (dt.datetime(2026, 1, 7, 12, 46, 26), "info", 1, "DELIVERED", "x")),
    ('2026-01-22 20:26:17 WARN  order_id=N/A event=OUT_OF_STOCK message="y"', (dt.datetime(2026, 1, 22, 20, 26, 17), "WARN", None, "OUT_OF_STOCK", "y")),
    ('2026-01-10\t17:43:22\tWARN\t order_id=42 event=PAYMENT_RETRY message="z"', (None, None, 42, "PAYMENT_RETRY", "z")),
    ('  2026-01-11 19:49:03 INFO  order_id=5 event=CREATED message="m"   ', (None, None, 5, "CREATED", "m")),
    ('2026-02-30 10:00:00 ERROR order_id=99999999999999999999 event= message="say "hi" ok"', (None, "ERROR", None, None, 'say "hi" ok')),
    ('2026-03-01 10:00:00 ERROR order_id=7 event=PAYMENT_DECLINED message=""', (dt.datetime(2026, 3, 1, 10, 0, 0), "ERROR", 7, "PAYMENT_DECLINED", None)),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(v, "f.log", None) for v, _ in CASES], "value string, source_file string, arrived_at timestamp")
    got = [tuple(r)[:5] for r in logs.parse_order_log(df).collect()]
    assert got == [want for _, want in CASES]


def test_parse_keeps_every_line_and_file_columns(spark):
    df = spark.createDataFrame([(v, "a/b.log", dt.datetime(2026, 1, 1)) for v, _ in CASES], "value string, source_file string, arrived_at timestamp")
    out = logs.parse_order_log(df)
    assert out.columns == ["ts", "level", "order_id", "event", "message", "source_file", "arrived_at"]
    assert out.where("source_file = 'a/b.log'").count() == len(CASES)


def test_token_parse(spark):
    lines = [GOOD, "", '2026-01-10\t17:43:22\tWARN\t order_id=N/A event=X message="z"', "a b c", "  a b c d=1 e=   "]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in logs.token_parse(df).collect()]
    assert got == [("INFO", "100005563", "SHIPPED"), (None, None, None), ("WARN", "N/A", "X"), ("c", None, None), ("c", "1", None)]


def test_summary(spark):
    lines = [
        ('2026-01-01 00:00:00 INFO  order_id=1 event=CREATED message="a"',),
        ('2026-01-01 00:00:00 INFO  order_id=1 event=CREATED message="a"',),
        ('2026-01-01 00:01:00 ERROR order_id=1 event=PAYMENT_DECLINED message="b"',),
        ('2026-01-01 00:01:00 error order_id=2 event=PAYMENT_DECLINED message="b"',),
        ("junk",),
    ]
    parsed = logs.parse_order_log(spark.createDataFrame(lines, "value string"))
    got = sorted(tuple(r) for r in logs.order_log_summary(parsed).collect())
    assert got == [(1, 3, 1), (2, 1, 0)]


def test_parse_never_fails_and_never_gives_empty_fields(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up lines: fragments of well-formed lines glued to arbitrary text.
    pieces = st.sampled_from(["2026-01-01 00:00:00 ", "INFO  ", "ERROR ", "order_id=", "12", "event=", "X_1", 'message="', '"', " ", "\t", "é", "="])
    line = st.one_of(st.text(max_size=40), st.lists(pieces, max_size=12).map("".join))

    @settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(line, min_size=1, max_size=30))
    def check(lines):
        df = spark.createDataFrame([(v,) for v in lines], "value string")
        rows = logs.parse_order_log(df).collect()
        assert len(rows) == len(lines)
        for r in rows:
            assert all(v != "" for v in (r.level, r.event, r.message))
        toks = logs.token_parse(df).collect()
        assert all(v != "" for r in toks for v in r)

    check()


def test_late_lines_per_file(spark):
    # Made-up files: one covering 10:00-12:00 that arrived at 12:07, one covering 12:00-14:00.
    first = dt.datetime(2026, 1, 5, 12, 7, 30)
    second = dt.datetime(2026, 1, 5, 14, 3)
    rows = [
        ("2026-01-05 10:00:00 INFO  order_id=1 event=CREATED message=\"a\"", "f1.log", first),  # period start: on time
        ("2026-01-05 09:59:59 INFO  order_id=2 event=CREATED message=\"b\"", "f1.log", first),  # one second early
        ("2026-01-02 23:15:00 WARN  order_id=3 event=CANCELLED message=\"c\"", "f1.log", first),  # days late
        ("2026-01-02 23:15:00 WARN  order_id=3 event=CANCELLED message=\"c\"", "f1.log", first),  # repeated line
        ("#### junk ####", "f1.log", first),  # malformed: a line, never late
        ("", "f2.log", second),
        ("2026-01-05 13:59:59 INFO  order_id=4 event=SHIPPED message=\"d\"", "f2.log", second),
    ]
    df = spark.createDataFrame(rows, "value string, source_file string, arrived_at timestamp")
    out = logs.late_lines_per_file(logs.parse_order_log(df))
    assert out.columns == ["source_file", "arrived_at", "period_start", "lines", "late_lines", "oldest_line"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("f1.log", first, dt.datetime(2026, 1, 5, 10), 5, 3, dt.datetime(2026, 1, 2, 23, 15)),
        ("f2.log", second, dt.datetime(2026, 1, 5, 12), 2, 0, dt.datetime(2026, 1, 5, 13, 59, 59)),
    ]


def test_late_lines_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    epoch = dt.datetime(1970, 1, 1)
    period = logs.LOG_PERIOD_SECONDS
    # Made-up files: an arrival time and lines up to five days before it (some malformed).
    arrival = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(lambda d: d.replace(microsecond=0))
    offsets = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=5 * 24 * 3600)), min_size=1, max_size=8)
    files = st.lists(st.tuples(arrival, offsets), min_size=1, max_size=5)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(files)
    def check(generated):
        rows, expected = [], []
        for i, (arrived, offs) in enumerate(generated):
            name = f"f{i}.log"
            seconds = int((arrived - epoch).total_seconds())
            start = epoch + dt.timedelta(seconds=seconds - seconds % period - period)
            times = [arrived - dt.timedelta(seconds=o) for o in offs if o is not None]
            for o in offs:
                value = "junk" if o is None else f"{(arrived - dt.timedelta(seconds=o)):%Y-%m-%d %H:%M:%S} INFO  order_id=1 event=E message=\"m\""
                rows.append((value, name, arrived))
            expected.append((name, arrived, start, len(offs), sum(t < start for t in times), min(times) if times else None))
        df = spark.createDataFrame(rows, "value string, source_file string, arrived_at timestamp")
        got = sorted(tuple(r) for r in logs.late_lines_per_file(logs.parse_order_log(df)).collect())
        assert got == sorted(expected)

    check()
