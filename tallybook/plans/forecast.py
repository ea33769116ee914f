"""How many units of each product will sell in the coming weeks, to plan stock.

A product's forecast is its mean weekly sales, recent weeks counting more. How fast older
weeks fade is learned: of several rates the one that would have forecast the last full weeks best
is used. Lines are added up to one row per product and week first; every rate is then
one more sum in the same aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.plans.quality import current_orders, dedup_order_items

#: What a week counts compared with the week after it; 1 is the plain mean.
FADES = (1.0, 0.97, 0.93, 0.87, 0.75, 0.5)

#: Weeks run from Monday to Sunday and are numbered from this one.
FIRST_MONDAY = dt.date(1970, 1, 5)


def weekly_units(i: DataFrame, o: DataFrame) -> tuple[DataFrame, int | None, int | None]:
    """product_id, week and units sold, with the first week of all and the last full one (None without orders)."""
    orders = current_orders(o).select("order_id", "order_date").where(F.col("order_date").isNotNull())
    low, high = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if low is None:
        first = last = None
    else:
        first, last = (low - FIRST_MONDAY).days // 7, ((high - FIRST_MONDAY).days + 1) // 7 - 1
    week = F.floor(F.datediff("order_date", F.lit(FIRST_MONDAY)) / 7).cast("int")
    units = (dedup_order_items(i).where(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity").join(orders, "order_id")
             .groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units")))
    return units, first, last


def _level(fade: float, first: int, last: int) -> Column:
    """Mean weekly units up to week `last`, never negative."""
    weight = sum(fade ** k for k in range(last - first + 1))
    faded = F.col("units") * F.pow(F.lit(fade), F.lit(last) - F.col("week"))
    return F.greatest(F.coalesce(F.sum(F.when(F.col("week") <= last, faded)), F.lit(0.0)) / weight, F.lit(0.0))


def held_out_errors(units: DataFrame, p: DataFrame, first: int, last: int, weeks: int) -> dict[str | float, float]:
    """Squared error over the `weeks` weeks up to `last`, all products together.

    Keys: each of FADES learned from the weeks before, "zero" for expecting no sales, "repeat" for
    expecting those of the same number of weeks before, week by week.
    """
    cut = last - weeks
    sold = [F.coalesce(F.sum(F.when(F.col("week") == cut + k, F.col("units"))), F.lit(0)) for k in range(1 - weeks, weeks + 1)]
    per = (units.join(p.select("product_id"), "product_id", "left_semi").groupBy("product_id")
           .agg(F.array(*sold).alias("sold"), *[_level(fade, first, cut).alias(f"level_{k}") for k, fade in enumerate(FADES)]))
    guesses = {fade: [F.col(f"level_{k}")] * weeks for k, fade in enumerate(FADES)}
    guesses |= {"zero": [F.lit(0.0)] * weeks, "repeat": [F.col("sold")[k] for k in range(weeks)]}
    errors = [F.sum(sum(((F.col("sold")[weeks + k] - guess) ** 2 for k, guess in enumerate(of_weeks)), F.lit(0.0))) for of_weeks in guesses.values()]
    return dict(zip(guesses, (e or 0.0 for e in per.agg(*errors).first()), strict=True))


def product_demand_forecast(p: DataFrame, i: DataFrame, o: DataFrame, weeks: int = 4) -> DataFrame:
    """product_id, week_start (a Monday) and expected_units for each of the `weeks` weeks after the last full one.

    Every product of the catalogue has its rows, with 0 units if it never sold. Orders of any status count.
    Without a full week of orders there is nothing to follow, and the result is empty.
    """
    units, first, last = weekly_units(i, o)
    if last is None or last < first:
        return p.select("product_id", F.lit(None).cast("date").alias("week_start"), F.lit(0.0).alias("expected_units")).limit(0)
    fade = FADES[0]
    if last - weeks >= first:
        errors = held_out_errors(units, p, first, last, weeks)
        fade = min(FADES, key=errors.__getitem__)
    levels = units.groupBy("product_id").agg(_level(fade, first, last).alias("level"))
    mondays = F.array(*[F.lit(FIRST_MONDAY + dt.timedelta(weeks=last + k)) for k in range(1, weeks + 1)])
    return (p.select("product_id").join(levels, "product_id", "left")
            .select("product_id", F.explode(mondays).alias("week_start"), F.coalesce("level", F.lit(0.0)).alias("expected_units")))
