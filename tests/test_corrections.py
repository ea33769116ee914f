"""Cases worked out by hand: days that clocks cross, orders without lines, composite keys, open windows."""

import datetime as dt
from decimal import Decimal

from tallybook.operators.joins import window_days
from tallybook.operators.keys import primary_key_violations
from tallybook.plans import flights, quality, retail
from tallybook.sources.schemas import SCHEMAS
from pyspark.sql import functions as F


def _rows(spark, table, *rows):
    names = spark.createDataFrame([], SCHEMAS[table]).columns
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_departures_over_midnight_count_to_the_nearer_day(spark):
    f = _rows(spark, "flights", *[{"airline": "AA", "cancelled": 0, "sched_dep_time": s, "dep_time": d}
                                  for s, d in ((5, 2353), (10, 30), (2355, 10))])
    found = {r["sched_hour"]: r["avg_delay"] for r in flights.departure_delay_by_hour(f).collect()}
    assert found == {0: 4.0, 23: 15.0}  # (-12 + 20) / 2 and 15


def test_orders_without_lines_stay(spark):
    at = dt.datetime(2025, 1, 1)
    o = _rows(spark, "shop_orders", *[{"order_id": i, "order_date": at.date(), "order_status": "completed",
                                       "total_amount": Decimal("12.00"), "updated_at": at} for i in (1, 2)])
    i = _rows(spark, "order_items", {"order_item_id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal("5.00")})
    found = {r["order_id"]: (r["n_lines"], r["lines_net"], r["difference"]) for r in quality.order_total_reconciliation(o, i).collect()}
    assert found == {1: (1, 10, 2), 2: (0, 0, 12)}


def test_composite_text_keys_are_told_apart(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("x", "y"), ("x", "y"), (None, "y"), ("z", None)], "k string, l string")
    found = sorted((r["violation"], r["key_value"], r["n_rows"]) for r in primary_key_violations(df, "t", ["k", "l"]).collect())
    assert found == [("duplicate", "x|y", 2), ("null", None, 2)]


def test_open_windows_end_with_the_data(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1), dt.date(9999, 12, 31)), (2, dt.date(2025, 2, 1), dt.date(2025, 2, 2))], "id int, s date, e date")
    assert [r["id"] for r in window_days(df, "s", "e", F.lit(dt.date(2025, 1, 3))).collect()] == [1, 1, 1]


def test_regions_as_of_a_date(spark):
    versions = ((1, "North", 2023), (1, "South", 2024), (1, "West", 2025), (2, None, 2024), (3, "East", 2025), (1, "South", 2024))
    c = _rows(spark, "customers", *[{"customer_id": i, "last_name": "x", "region": r, "updated_at": dt.datetime(y, 6, 1)} for i, r, y in versions])
    assert {r["region"]: r["customer_count"] for r in retail.customers_by_region_as_of(c).collect()} == {"South": 1, None: 1}
