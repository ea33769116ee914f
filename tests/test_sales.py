"""Sales lines, month ends and histories on versions worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from tallybook import jobs
from tallybook.operators.ranks import share_below
from tallybook.plans import promotions, sales
from tests.frames import frame


def at(*day, hour=0):
    return dt.datetime(*day, hour)


def _customer(key, region, updated):
    return key, None, "x", region, None, updated


def test_sales_can_be_loaded_twice_into_one_place(spark, sf001, scratch_dir):
    first = jobs.sales_fact_load(spark, sf001, scratch_dir).count()
    again = jobs.sales_fact_load(spark, sf001, scratch_dir)
    assert again.count() == again.select("order_item_id").distinct().count() == first


def test_orders_changed_after_their_month_closed(spark):
    jan, feb, late = at(2025, 1, 20), at(2025, 2, 10), at(2025, 3, 15)
    rows = [(1, dt.date(2025, 1, 5), D(10), jan), (1, dt.date(2025, 1, 5), D(0), late), (1, dt.date(2025, 1, 5), D(0), late),  # cancelled late
            (2, dt.date(2025, 1, 31), D(20), jan), (2, dt.date(2025, 2, 1), D(25), feb),  # moved to February before that closed
            (3, dt.date(2025, 1, 9), D(5), jan), (3, dt.date(2025, 1, 9), D(6), at(2025, 1, 31, hour=23)),  # changed in time
            (4, dt.date(2025, 1, 9), None, at(2025, 2, 1))]  # came at the moment of closing
    o = frame(spark, "shop_orders", [(k, 1, d, amount, "completed", t) for k, d, amount, t in rows])
    found = {r["month"].month: tuple(r)[1:] for r in sales.month_close_revenue_changes(o).collect()}
    assert found == {1: (D(36), D(6), D(-30), 3), 2: (D(25), D(25), D(0), 0)}


def test_region_runs_start_anew(spark):
    regions = ["North", "North", None, None, "North", "north"]
    c = frame(spark, "customers", [_customer(1, r, at(2024, m, 1)) for m, r in enumerate(regions, 1) for _ in range(m % 2 + 1)])
    rows = sales.customer_region_history(c).orderBy("valid_from").collect()
    assert [(r["region"], r["region_since"].month, r["valid_to"] and r["valid_to"].month) for r in rows] == [
        ("North", 1, 2), ("North", 1, 3), (None, 3, 4), (None, 3, 5), ("North", 5, 6), ("north", 6, None)]


def test_shares_below_equal_plain_counting(spark):
    values = [k * k % 23 for k in range(200)] + [5] * 90
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(4)
    for groups in (1, 5, 7):
        found = df.select("v", share_below(df, "v", groups).alias("g")).distinct().collect()
        assert {r["v"]: r["g"] for r in found} == {v: groups * sum(x < v for x in values) // len(values) for v in values}
    assert df.limit(0).select(share_below(df.limit(0), "v", 5)).collect() == []


def test_products_outside_the_catalogue_are_not_promoted(spark):
    day = dt.date(2025, 1, 1)
    c = frame(spark, "customers", [_customer(1, "North", at(2024, 1, 1))])
    o = frame(spark, "shop_orders", [(k, 1, day, D(1), "completed", at(2025, 1, 1)) for k in (1, 2)])
    i = frame(spark, "order_items", [(1, 1, 7, 2, D(1), None), (2, 2, 8, 1, D(1), None)])
    p = frame(spark, "products", [(7, "Home", "y", D("3.00"))])
    pr = frame(spark, "promotions", [(1, 7, day, day, D(5)), (2, 8, day, day, D(5))])
    assert [tuple(r) for r in promotions.promotion_spend_per_order(c, o, i, p, pr).collect()] == [(1, 1, D("6.00"))]
