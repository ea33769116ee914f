"""Small hand-made tables with the declared schemas, for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallybook.sources.schemas import SCHEMAS

D = Decimal


def frame(spark, table: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def shop(spark):
    """Three customers, three products, three orders, four lines, three promotions."""
    ts = dt.datetime(2025, 1, 1)
    c = frame(spark, "customers", [
        (1, "Ana", "Lee", "North", None, ts), (2, "Bo", "Kim", "South", None, ts),
        (3, "Cy", "Ng", "South", None, ts)])
    p = frame(spark, "products", [
        (10, "Electronics", "a", D("100.00")), (11, "Sports", "b", D("20.00")),
        (12, "Sports", "b", D("30.00"))])
    o = frame(spark, "shop_orders", [
        (100, 1, dt.date(2025, 1, 5), D("200.00"), "completed", ts),
        (101, 1, dt.date(2025, 2, 10), D("130.00"), "completed", ts),
        (102, 2, dt.date(2025, 2, 14), D("90.00"), "completed", ts)])
    i = frame(spark, "order_items", [
        (1, 100, 10, 2, D("100.00"), D("0.00")), (2, 101, 10, 1, D("90.00"), D("0.10")),
        (3, 101, 11, 2, D("20.00"), D("0.00")), (4, 102, 10, 1, D("90.00"), D("0.10"))])
    pr = frame(spark, "promotions", [
        (1, 10, dt.date(2025, 2, 10), dt.date(2025, 2, 14), D("10.00")),
        (2, 10, dt.date(2025, 2, 14), dt.date(2025, 2, 15), D("10.00")),
        (3, 11, dt.date(2025, 2, 1), dt.date(2025, 2, 28), D("5.00"))])
    return c, p, o, i, pr
