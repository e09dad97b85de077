"""Hand-worked cases of the change audit, stock-outs and shipping alerts. All rows are made up."""

import datetime as dt
import json
from lakekit.plans import logs

TOPIC = "shopdb.public.customers"


def change(offset: int, op: str, before: dict | None, after: dict | None, lsn: int | None = None) -> tuple:
    value = json.dumps({"before": before, "after": after, "op": op, "source": {"ts_ms": 1_000 * offset, "lsn": lsn or offset}})
    return TOPIC, 0, offset, "{}", value, dt.datetime(2026, 1, 1)


def row(name: str | None, **more) -> dict:
    return {"id": 1, "first_name": name, **more}


def at(day: int, second: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, 10, 0, second)


def test_stockouts_end_with_the_next_shipment_at_a_later_time(spark):
    lines = [
        (at(1, 0), 1, "SHIPPED"), (at(1, 5), 1, "OUT_OF_STOCK"), (at(1, 5), 2, "SHIPPED"), (at(2, 0), 2, "OUT_OF_STOCK"), (at(2, 0), 2, "OUT_OF_STOCK"),
        (at(4, 0), 3, "SHIPPED"), (at(4, 0), 3, "OUT_OF_STOCK"), (at(9, 0), 4, "SHIPPED"), (None, 1, "SHIPPED"), (at(3, 0), 99, "SHIPPED"),
    ]
    orders = [(1, 7, 1.1), (2, 7, None), (3, 7, 2.2), (4, 8, 9.0)]
    found = logs.stockouts(spark.createDataFrame(lines, "ts timestamp, order_id long, event string"), spark.createDataFrame(orders, "order_id long, product_id long, amount double"))
    assert sorted(map(tuple, found.collect())) == [(7, at(1, 5), at(4, 0), 2, 1.1), (7, at(4, 0), None, 1, 2.2)]


def test_late_shipping_lines_withdraw_alerts(spark):
    paid, limit = dt.datetime(2026, 1, 1, 10), dt.timedelta(minutes=45)
    lines = [(paid, o, "PAYMENT_APPROVED") for o in (1, 2, 3, 3)] + [(paid + limit, 2, "SHIPPED"), (paid - limit, 3, "SHIPPED"), (paid + limit, 4, "PAYMENT_APPROVED")]
    orders = spark.createDataFrame([(1, 5, 2.5)], "order_id long, customer_id long, amount double")

    def alerts(rows):
        parsed = spark.createDataFrame(rows, "ts timestamp, order_id long, event string")
        return sorted(map(tuple, logs.unshipped_orders(logs.merge_shipping_marks(logs.shipping_marks(parsed)), orders).collect()))

    assert alerts(lines) == []  # no line is later than the time allowed
    lines.append((paid + limit + dt.timedelta(seconds=1), 9, "CREATED"))
    assert alerts(lines) == [(1, paid, 5, 2.5), (3, paid, None, None)]
    assert alerts([*lines, (paid, 1, "SHIPPED")]) == [(3, paid, None, None)]
