"""Recommendations: they find made-up tastes, and never fall behind the best sellers."""

import datetime as dt
import random
from decimal import Decimal

from tallybook.plans import recommendations as rec
from tests.frames import frame


def _shop(spark, tastes):
    """Invented purchases: 400 customers, 60 products, each customer buying mostly from one of six shelves if `tastes`."""
    made, orders, lines = random.Random(4), [], []
    for customer in range(400):
        for n in range(8):
            key = customer * 10 + n
            orders.append((key, customer, dt.date(2025, 1, 1) + dt.timedelta(days=40 * n + made.randrange(30)), Decimal(1), "completed", dt.datetime(2025, 12, 1)))
            for k in range(2):
                liked = 10 * (customer % 6) + made.randrange(10)
                lines.append((key * 10 + k, key, liked if tastes and made.random() < 0.8 else int(60 * made.random() ** 2), 1, Decimal(1), None))
    products = [(k, "Home", "x", Decimal(1)) for k in range(60)]
    return frame(spark, "shop_orders", orders), frame(spark, "order_items", lines), frame(spark, "products", products)


def test_tastes_beat_the_best_sellers_on_later_purchases(spark):
    customers, products = rec.histories(rec.first_purchases(*_shop(spark, tastes=True)), 60)
    hits = rec.held_out_hits(customers, len(products), dt.date(2025, 9, 1), 5)
    assert max(hits.values()) > 1.5 * hits[0.0] > 0


def test_offers_are_new_ranked_and_for_everyone(spark):
    o, i, p = _shop(spark, tastes=True)
    bought = {(r["customer_id"], r["product_id"]) for r in rec.first_purchases(o, i, p).collect()}
    rows = rec.product_recommendations(o, i, p, top=5).collect()
    assert len(rows) == 2000 and not bought & {(r["customer_id"], r["product_id"]) for r in rows}
    liked = sum(r["product_id"] // 10 == r["customer_id"] % 6 for r in rows if r["rank"] == 1)
    assert liked > 200
    assert rec.product_recommendations(o.limit(0), i, p).count() == 0


def test_without_tastes_the_best_sellers_stay(spark):
    customers, products = rec.histories(rec.first_purchases(*_shop(spark, tastes=False)), 60)
    hits = rec.held_out_hits(customers, len(products), dt.date(2025, 9, 1), 5)
    assert max(hits.values()) < 1.1 * hits[0.0]
