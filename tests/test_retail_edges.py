"""Hand-computed retail and promotion cases, including overlaps, ties and thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallybook.plans import promotions as pm
from tallybook.plans import retail as rt
from tests.frames import frame, shop


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_strict_discount_threshold(spark):
    c, p, o, i, pr = shop(spark)
    # Discounted lines average exactly 0.10, and the test is strictly above.
    assert rt.high_discount_categories(p, i).count() == 0
    assert rt.high_discount_categories(p, i, above=0.09).collect()[0]["avg_order_disc"] == D("0.10")


def test_above_average_customers(spark):
    c, p, o, i, pr = shop(spark)
    rows = rt.above_average_customers(c, o).collect()
    assert [(r["customer_id"], r["avg_value"]) for r in rows] == [(1, D("165.00"))]


def test_never_sold_and_orders_per_product_partition_catalogue(spark):
    c, p, o, i, pr = shop(spark)
    never = {r["product_id"] for r in rt.never_sold_products(p, i).collect()}
    sold = {r["product_id"] for r in rt.orders_per_product(i).collect()}
    assert never == {12}
    assert never | sold == {10, 11, 12} and not never & sold


def test_promotion_spenders_with_overlap(spark):
    c, p, o, i, pr = shop(spark)
    assert as_dict(pm.top_promotion_spenders(c, o, i, p, pr), "customer_id", "total_spent") == {
        2: D("200.00"), 1: D("140.00")}
    deduped = pm.top_promotion_spenders(c, o, i, p, pr, dedupe=True)
    assert as_dict(deduped, "customer_id", "total_spent")[2] == D("100.00")


def test_promotion_revenue_baseline_and_lift(spark):
    c, p, o, i, pr = shop(spark)
    assert as_dict(pm.promotion_revenue(pr, p, i, o), "promotion_id", "promo_revenue") == {
        1: D("200.00"), 2: D("100.00"), 3: D("40.00")}
    assert as_dict(pm.promotion_baseline(pr, p, i, o), "promotion_id", "avg_daily_revenue") == {
        1: 200.0, 2: 150.0}
    assert as_dict(pm.promotion_incremental_revenue(pr, p, i, o), "promotion_id",
                   "incremental_revenue") == {1: -800.0, 2: -200.0}
    # Per day: promotion 1 has 200 of earlier revenue over 2025-01-05 .. 2025-02-09 (36 days).
    per_day = as_dict(pm.promotion_baseline(pr, p, i, o, per="day"), "promotion_id",
                      "avg_daily_revenue")
    assert abs(per_day[1] - 200.0 / 36) < 1e-9


def test_underperforming_discounted_products(spark):
    c, p, o, i, pr = shop(spark)
    rows = pm.underperforming_discounted_products(i, p).collect()
    assert [(r["product_id"], r["sales"], r["avg_sales"]) for r in rows] == [
        (10, D("180.00"), D("380.00"))]


def test_customers_buying_all(spark):
    c, p, o, i, pr = shop(spark)
    assert [r[0] for r in rt.customers_buying_all(o, i, p).collect()] == [1]


def test_orders_during_promotion_fans_out(spark):
    c, p, o, i, pr = shop(spark)
    rows = sorted(tuple(r) for r in pm.orders_during_promotion(c, o, i, pr).collect())
    assert rows == [(1, 101, 1, D("130.00")), (1, 101, 3, D("130.00")),
                    (2, 102, 1, D("90.00")), (2, 102, 2, D("90.00"))]


def test_promotion_overlaps(spark):
    pr = frame(spark, "promotions", [
        (1, 10, dt.date(2025, 2, 10), dt.date(2025, 2, 14), None),
        (2, 10, dt.date(2025, 2, 14), dt.date(2025, 2, 15), None),
        (3, 10, dt.date(2025, 2, 1), dt.date(2025, 2, 28), None),
        (4, 11, dt.date(2025, 3, 1), None, None),
        (5, 11, dt.date(2025, 3, 5), dt.date(2025, 3, 1), None),
        (6, 10, dt.date(2025, 2, 10), dt.date(2025, 2, 10), None)])
    got = sorted((r["promotion_a"], r["promotion_b"] or 0, r["overlap_days"] or 0, r["issue"])
                 for r in pm.promotion_overlaps(pr).collect())
    assert got == [(1, 2, 1, "overlap"), (1, 3, 5, "overlap"), (1, 6, 1, "overlap"),
                   (2, 3, 2, "overlap"), (3, 6, 1, "overlap"), (4, 0, 0, "bad_window"),
                   (5, 0, 0, "bad_window")]


def test_repeated_customer_rows_multiply_joined_sums(spark):
    c, p, o, i, pr = shop(spark)
    doubled = c.unionByName(c.where("customer_id = 1"))
    by_region = as_dict(rt.regions_above_target(doubled, o, above=0), "region", "total_sales")
    assert by_region == {"North": D("660.00"), "South": D("90.00")}
    # The mean is unchanged by the repeat.
    assert as_dict(rt.avg_order_value_by_region(o, doubled), "region", "avg_order_total") == {
        "North": D("165.00"), "South": D("90.00")}


def test_empty_input_gives_one_row(spark):
    c, p, o, i, pr = shop(spark)
    none = o.where("false")
    assert rt.large_order_count(none).collect()[0][0] == 0
    summary = rt.order_value_summary(none).collect()
    assert len(summary) == 1 and tuple(summary[0]) == (None, None, None)


def test_more_top_pairs_equal_full_count(spark, sf001):
    from tests.compare import check_against_sql
    from tallybook.sources.tables import read_table
    i = read_table(spark, sf001, "order_items")
    for n in (1, 200, 100_000):  # the last asks for more pairs than there are
        check_against_sql(rt.top_product_pairs(i, n=n),
                          rt.TOP_PRODUCT_PAIRS_SQL.replace("LIMIT 10", f"LIMIT {n}"), sf001)


def test_top_pairs_single_huge_basket(spark):
    # One made-up order holds every product; two small orders repeat one pair.
    rows = [(k, 1, p, 1, None, None) for k, p in enumerate(range(100, 160))]
    rows += [(1000, 2, 101, 1, None, None), (1001, 2, 150, 1, None, None),
             (1002, 3, 101, 1, None, None), (1003, 3, 150, 1, None, None)]
    i = frame(spark, "order_items", rows)
    got = [tuple(r) for r in rt.top_product_pairs(i, n=3).collect()]
    assert got == [(101, 150, 3), (100, 101, 1), (100, 102, 1)]


def _brute_top_pairs(rows, n):
    from collections import Counter
    from itertools import combinations
    baskets: dict = {}
    for _, order, product, *_ in rows:
        if order is not None and product is not None:
            baskets.setdefault(order, set()).add(product)
    counts = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    return sorted(((a, b, k) for (a, b), k in counts.items()), key=lambda t: (-t[2], t[0], t[1]))[:n]


def test_top_pairs_match_brute_force_on_tied_and_disjoint_baskets(spark):
    import random

    rng = random.Random(7)
    cases = []
    # Made-up baskets: large ones sharing no product, so every pair ties at 1.
    disjoint = [(o, p) for o in range(6) for p in range(o * 20, o * 20 + 8 + o)]
    cases.append(disjoint)
    # Large baskets overlapping on a few products, plus small baskets and repeats.
    mixed = [(o, p) for o in range(8) for p in rng.sample(range(40), rng.randint(2, 15))]
    mixed += [(100 + o, p) for o in range(30) for p in rng.sample(range(40), rng.randint(1, 3))]
    mixed += mixed[:10]
    cases.append(mixed)
    # Every product in the same number of large baskets: ties at the bar.
    even = [(o, (o + d) % 12) for o in range(12) for d in range(6)]
    cases.append(even)
    for pairs in cases:
        rows = [(k, o, p, 1, None, None) for k, (o, p) in enumerate(pairs)]
        rows.append((len(rows), None, 3, 1, None, None))
        rows.append((len(rows) + 1, 2, None, 1, None, None))
        i = frame(spark, "order_items", rows)
        for n in (1, 4, 10, 60, 1000):
            got = [tuple(r) for r in rt.top_product_pairs(i, n=n).collect()]
            assert got == _brute_top_pairs(rows, n), n
