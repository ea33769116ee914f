"""Laws between queries, and results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallybook.plans import flights as fl
from tallybook.plans import quality as qu
from tallybook.plans import retail as rt
from tallybook.sources.tables import read_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def test_monthly_revenue_views_agree(spark, sf001):
    (o,) = _t(spark, sf001, "shop_orders")
    a = {(r[0].year, r[0].month): r[1] for r in rt.monthly_revenue(o).collect()}
    b = {(r[0], r[1]): r[2] for r in rt.monthly_revenue_parts(o).collect()}
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    c = {(r[0], names.index(r[1]) + 1): r[2] for r in rt.monthly_revenue_named(o).collect()}
    assert a == b == c


def test_histograms_and_causes_cover_every_flight(spark, sf001):
    f, a = _t(spark, sf001, "flights", "airports")
    total = fl.utc_mismatch_rate(f, a).first()["total_flights"]
    assert fl.utc_diff_histogram(f, a).agg(F.sum("num_flights")).first()[0] == total
    assert fl.mismatch_causes(f, a).agg(F.sum("num_flights")).first()[0] == total
    assert fl.airline_mismatch_rate(f, a).agg(F.sum("total_flights")).first()[0] == total
    local_total = fl.local_mismatch_rate(f).first()["total_flights"]
    assert fl.local_diff_histogram(f).agg(F.sum("num_flights")).first()[0] == local_total


def test_sold_and_unsold_products_partition_the_catalogue(spark, sf001):
    p, i = _t(spark, sf001, "products", "order_items")
    catalogue = {r[0] for r in p.select("product_id").collect()}
    sold = {r[0] for r in rt.orders_per_product(i).collect()} & catalogue
    never = {r[0] for r in rt.never_sold_products(p, i).collect()}
    assert sold | never == catalogue and not sold & never


def test_results_do_not_depend_on_partitioning(spark, sf001):
    o, c, i, p = _t(spark, sf001, "shop_orders", "customers", "order_items", "products")
    base = sorted(map(tuple, rt.avg_price_by_region_category(p, i, o, c).collect()), key=repr)
    again = sorted(map(tuple, rt.avg_price_by_region_category(
        p.repartition(3), i.repartition(11, "order_id"), o.repartition(5), c.repartition(7)).collect()),
        key=repr)
    assert base == again


def test_key_checks_agree_with_summary(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in qu.SHOP_TABLES}
    summary = {r["table_name"]: r for r in qu.shop_key_summary(tables).collect()}
    orphans = qu.foreign_key_orphans(tables).groupBy(
        F.split("relation", r"\.")[0].alias("t")).agg(F.sum("n_rows").alias("n")).collect()
    for r in orphans:
        assert summary[r["t"]]["n_orphans"] == r["n"]
    dups = qu.key_violations(tables, (("order_items", "order_item_id"),))
    assert summary["order_items"]["n_duplicate_keys"] == dups.count()
