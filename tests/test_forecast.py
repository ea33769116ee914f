"""Demand forecast: weeks and means by hand, and its error beside plain guesses."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallybook.plans import forecast
from tallybook.sources.tables import read_table
from tests.conftest import sf_dir
from tests.frames import frame


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_error_is_below_both_plain_guesses(spark, sf):
    p, i, o = (read_table(spark, sf_dir(sf), t) for t in ("products", "order_items", "shop_orders"))
    units, first, last = forecast.weekly_units(i, o)
    # The rate is chosen on the weeks before, so the compared weeks are unseen.
    before = forecast.held_out_errors(units, p, first, last - 4, 4)
    chosen = min(forecast.FADES, key=before.__getitem__)
    errors = forecast.held_out_errors(units, p, first, last, 4)
    assert errors[chosen] < min(errors["zero"], errors["repeat"])


def test_weeks_follow_the_last_full_one(spark):
    monday = dt.date(2025, 1, 6)
    at = dt.datetime(2025, 3, 1)
    days = [0, 7, 14, 21, 28, 35, 41, 43]  # six full weeks, then one with two days
    o = frame(spark, "shop_orders", [(k, 1, monday + dt.timedelta(days=d), D(1), "completed", at) for k, d in enumerate(days)])
    i = frame(spark, "order_items", [(k, k, 1, 3 if d < 41 else 0, D(1), None) for k, d in enumerate(days)] + [(99, 0, 2, -5, D(1), None), (98, 77, 3, 5, D(1), None)])
    p = frame(spark, "products", [(k, "Home", "x", D(1)) for k in (1, 2, 3)])
    rows = forecast.product_demand_forecast(p, i, o, weeks=2).orderBy("product_id", "week_start").collect()
    assert [(r["product_id"], r["week_start"]) for r in rows] == [(k, dt.date(2025, 2, d)) for k in (1, 2, 3) for d in (17, 24)]
    assert [r["expected_units"] for r in rows] == pytest.approx([3, 3, 0, 0, 0, 0])
    assert forecast.product_demand_forecast(p, i, o.limit(0)).count() == 0
