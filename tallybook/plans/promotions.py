"""Promotion effectiveness: lines bought during promotions, baselines, lift and overlaps.

A line is inside a promotion when its product is promoted and its order date
lies in the promotion's inclusive window. Windows with a NULL end or an end
before the start match nothing. Overlapping promotions of one product each
match the line, as a join over the raw tables would; ``dedupe=True`` where
offered counts such a line once.

Scale notes. Promotion windows are expanded to one row per (product, day), so
matching lines to promotions is an equi-join on (product_id, order_date). It
emits only true matches, each once, and the key spreads the hot product over
its sale days. Revenue is pre-aggregated to (product, day) before any join
with promotions, and "all sales before the start" is a running sum over one
row per (product, day) rather than a join of every promotion with every
earlier line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.exact import half_up_div
from tallybook.operators.joins import valid_window, window_days
from tallybook.plans.retail import catalogue
from tallybook.plans.sql_text import half_up


def _line_orders(i: DataFrame, o: DataFrame) -> DataFrame:
    """Every (line, stored order row) pair: product, quantity, order date, customer, total."""
    return (i.select("order_id", "product_id", "quantity")
            .where(F.col("product_id").isNotNull())
            .join(o.select("order_id", "customer_id", "order_date", "total_amount"), "order_id"))


def _promotion_days(pr: DataFrame, o: DataFrame) -> DataFrame:
    """(promotion_id, product_id, day) for each day of each usable window, up to the last order."""
    return window_days(pr.select("promotion_id", "product_id", "start_date", "end_date"),
                       "start_date", "end_date", o.agg(F.max("order_date")).scalar()
                       ).select("promotion_id", "product_id", "day")


def _promoted(lines: DataFrame, pr: DataFrame, o: DataFrame) -> DataFrame:
    """Lines joined to every promotion of their product active on the order date."""
    days = _promotion_days(pr, o).withColumnRenamed("day", "order_date")
    return lines.join(days, ["product_id", "order_date"])


def _daily_quantity(i: DataFrame, o: DataFrame) -> DataFrame:
    """Per (product_id, order_date): summed quantity and number of (line, order row) pairs."""
    return (_line_orders(i, o).groupBy("product_id", "order_date")
            .agg(F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("n_lines")))


def _list_price(p: DataFrame) -> DataFrame:
    """product_id and list price, broadcast when the catalogue is bounded."""
    return catalogue(p, "unit_price")


def orders_during_promotion(c: DataFrame, o: DataFrame, i: DataFrame,
                            pr: DataFrame) -> DataFrame:
    """Every (customer row, order row, line, active promotion) match with the order's total."""
    return (_promoted(_line_orders(i, o), pr, o)
            .join(c.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id")
            .select("customer_id", "order_id", "promotion_id", "total_amount"))


ORDERS_DURING_PROMOTION_SQL = """
SELECT c.customer_id, o.order_id, pr.promotion_id, o.total_amount
FROM customers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN promotions pr ON pr.product_id = i.product_id
 AND o.order_date BETWEEN pr.start_date AND pr.end_date
"""


def _customer_multiplicity(c: DataFrame) -> DataFrame:
    """Stored rows per customer_id, the factor a join to customers multiplies by."""
    return (c.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("k")))


def top_promotion_spenders(c: DataFrame, o: DataFrame, i: DataFrame, p: DataFrame,
                           pr: DataFrame, n: int = 5, dedupe: bool = False) -> DataFrame:
    """The ``n`` customers with the most list revenue bought while the product was promoted."""
    lines = _line_orders(i, o)
    if dedupe:
        days = _promotion_days(pr, o).select("product_id", F.col("day").alias("order_date"))
        matched = lines.join(days.distinct(), ["product_id", "order_date"], "left_semi")
    else:
        matched = _promoted(lines, pr, o)
    per = (matched.join(_list_price(p), "product_id")
           .groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("s")))
    return (per.join(_customer_multiplicity(c), "customer_id")
            .select("customer_id", (F.col("s") * F.col("k")).cast("decimal(25,2)")
                    .alias("total_spent"))
            .orderBy(F.desc_nulls_last("total_spent"), "customer_id")
            .limit(n))


TOP_PROMOTION_SPENDERS_SQL = """
SELECT c.customer_id, CAST(sum(i.quantity * p.unit_price) AS DECIMAL(25,2)) AS total_spent
FROM customers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
JOIN promotions pr ON pr.product_id = i.product_id
 AND o.order_date BETWEEN pr.start_date AND pr.end_date
GROUP BY c.customer_id
ORDER BY total_spent DESC NULLS LAST, c.customer_id
LIMIT 5
"""


def _promotion_quantity(i: DataFrame, o: DataFrame, pr: DataFrame) -> DataFrame:
    """Per promotion: quantity and line count inside its window."""
    days = _promotion_days(pr, o).withColumnRenamed("day", "order_date")
    return (_daily_quantity(i, o).join(days, ["product_id", "order_date"])
            .groupBy("promotion_id", "product_id")
            .agg(F.sum("qty").alias("qty"), F.sum("n_lines").alias("n_lines")))


def promotion_revenue(pr: DataFrame, p: DataFrame, i: DataFrame, o: DataFrame) -> DataFrame:
    """List revenue of the lines inside each promotion's window; promotions without sales absent."""
    return (_promotion_quantity(i, o, pr).join(_list_price(p), "product_id")
            .select("promotion_id", (F.col("qty") * F.col("unit_price")).cast("decimal(25,2)")
                    .alias("promo_revenue"))
            .orderBy(F.desc_nulls_first("promo_revenue"), "promotion_id"))


PROMOTION_REVENUE_SQL = """
SELECT pr.promotion_id, CAST(sum(i.quantity * p.unit_price) AS DECIMAL(25,2)) AS promo_revenue
FROM promotions pr
JOIN products p ON p.product_id = pr.product_id
JOIN order_items i ON i.product_id = pr.product_id
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_date BETWEEN pr.start_date AND pr.end_date
GROUP BY pr.promotion_id
"""


def discounted_vs_full_price(i: DataFrame) -> DataFrame:
    """Units, summed paid prices and line revenue of discounted ('YES') and other ('NO') lines."""
    flag = F.when(F.col("discount") > 0, F.lit("YES")).otherwise(F.lit("NO"))
    return (i.groupBy(flag.alias("promotion"))
            .agg(F.sum("quantity").cast("long").alias("tot_q"),
                 F.sum("unit_price").cast("decimal(22,2)").alias("tot_px"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(25,2)")
                 .alias("total_revenue"))
            .orderBy("promotion"))


DISCOUNTED_VS_FULL_PRICE_SQL = """
SELECT CASE WHEN discount > 0 THEN 'YES' ELSE 'NO' END AS promotion,
       CAST(sum(quantity) AS BIGINT) AS tot_q,
       CAST(sum(unit_price) AS DECIMAL(22,2)) AS tot_px,
       CAST(sum(quantity * unit_price) AS DECIMAL(25,2)) AS total_revenue
FROM order_items GROUP BY 1
"""


def _history_before_start(pr: DataFrame, i: DataFrame, o: DataFrame) -> DataFrame:
    """Per promotion: quantity, line count and first sale day of its product strictly before start.

    Promotion starts are interleaved with the product's daily sales and a
    running sum is taken; a start sorts before sales of the same day, so only
    earlier days are summed. The window holds one row per sale day and
    promotion of a product, never its individual lines.
    """
    daily = (_daily_quantity(i, o)
             .select("product_id", F.col("order_date").alias("day"), "qty", "n_lines",
                     F.lit(None).cast("long").alias("promotion_id"), F.lit(1).alias("kind")))
    probes = pr.select("product_id", F.col("start_date").alias("day"),
                       F.lit(0).cast("long").alias("qty"), F.lit(0).cast("long").alias("n_lines"),
                       "promotion_id", F.lit(0).alias("kind"))
    w = (Window.partitionBy("product_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.unionByName(probes)
            .withColumn("qty_before", F.sum("qty").over(w))
            .withColumn("n_before", F.sum("n_lines").over(w))
            .withColumn("first_day", F.min(F.when(F.col("kind") == 1, F.col("day"))).over(w))
            .where((F.col("kind") == 0) & (F.col("n_before") > 0))
            .select("promotion_id", "product_id", F.col("day").alias("start_date"),
                    "qty_before", "n_before", "first_day"))


def _baseline(pr: DataFrame, p: DataFrame, i: DataFrame, o: DataFrame, per: str) -> DataFrame:
    hist = _history_before_start(pr, i, o).join(_list_price(p), "product_id")
    revenue = (F.col("qty_before") * F.col("unit_price")).cast("double")
    if per == "line":
        value = revenue / F.col("n_before")
    elif per == "day":
        value = revenue / F.datediff("start_date", "first_day")
    else:
        raise ValueError("per must be 'line' or 'day'")
    return hist.select("promotion_id", value.alias("avg_daily_revenue"))


def promotion_baseline(pr: DataFrame, p: DataFrame, i: DataFrame, o: DataFrame,
                       per: str = "line") -> DataFrame:
    """Mean list revenue of the product's lines before each promotion started.

    ``per='line'`` divides by the number of earlier lines (a mean per line,
    whatever the column name says); ``per='day'`` divides by the days from the
    first earlier sale up to the day before the start.
    """
    return _baseline(pr, p, i, o, per).orderBy("promotion_id")


PROMOTION_BASELINE_SQL = """
SELECT pr.promotion_id, CAST(avg(i.quantity * p.unit_price) AS DOUBLE) AS avg_daily_revenue
FROM promotions pr
JOIN products p ON p.product_id = pr.product_id
JOIN order_items i ON i.product_id = pr.product_id
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_date < pr.start_date
GROUP BY pr.promotion_id
"""


def promotion_incremental_revenue(pr: DataFrame, p: DataFrame, i: DataFrame, o: DataFrame,
                                  per: str = "line") -> DataFrame:
    """Revenue during a promotion minus its baseline times the window's days (inclusive)."""
    during = (_promotion_quantity(i, o, pr).join(_list_price(p), "product_id")
              .select("promotion_id", (F.col("qty") * F.col("unit_price")).cast("double")
                      .alias("during")))
    days = (pr.where(valid_window(F.col("start_date"), F.col("end_date")))
            .select("promotion_id", (F.datediff("end_date", "start_date") + 1).alias("days")))
    return (during.join(_baseline(pr, p, i, o, per), "promotion_id").join(days, "promotion_id")
            .select("promotion_id", (F.col("during") - F.col("avg_daily_revenue") * F.col("days"))
                    .alias("incremental_revenue"))
            .orderBy("promotion_id"))


PROMOTION_INCREMENTAL_REVENUE_SQL = """
WITH lines AS (
  SELECT pr.promotion_id, pr.start_date, pr.end_date, o.order_date, i.quantity * p.unit_price AS rev
  FROM promotions pr
  JOIN products p ON p.product_id = pr.product_id
  JOIN order_items i ON i.product_id = pr.product_id
  JOIN shop_orders o ON o.order_id = i.order_id
), base AS (
  SELECT promotion_id, avg(rev) AS b FROM lines WHERE order_date < start_date GROUP BY 1
), dur AS (
  SELECT promotion_id, min(end_date - start_date + 1) AS days, sum(rev) AS d
  FROM lines WHERE order_date BETWEEN start_date AND end_date GROUP BY 1
)
SELECT promotion_id, CAST(d AS DOUBLE) - CAST(b AS DOUBLE) * days AS incremental_revenue
FROM dur JOIN base USING (promotion_id)
"""


def underperforming_discounted_products(i: DataFrame, p: DataFrame) -> DataFrame:
    """Products whose discounted-line revenue is below the category's rounded mean product revenue.

    Line revenue uses the price paid. The category mean is over products with
    lines, each product's total line revenue being one vote. It is a grouped
    aggregate (one row per category) joined back to the products, so no task
    ever holds a whole category.
    """
    rev = F.col("quantity") * F.col("unit_price")
    per_product = (i.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum(rev).alias("total"),
                        F.sum(F.when(F.col("discount") > 0, rev)).alias("sales"),
                        F.count_if(F.col("discount") > 0).alias("n_disc"))
                   .join(catalogue(p, "category"), "product_id")
                   .where(F.col("category").isNotNull()))
    # One row per category; adaptive execution broadcasts it once its measured size is small.
    means = per_product.groupBy("category").agg(
        half_up_div(F.sum("total"), F.count("total"), 2, 29).alias("avg_sales"))
    return (per_product.join(means, "category")
            .where((F.col("n_disc") > 0) & F.col("sales").isNotNull()
                   & (F.col("sales") < F.col("avg_sales")))
            .select("product_id", "category", F.col("sales").cast("decimal(25,2)").alias("sales"),
                    "avg_sales")
            .orderBy("product_id"))


UNDERPERFORMING_DISCOUNTED_PRODUCTS_SQL = f"""
WITH per AS (
  SELECT i.product_id, p.category,
         sum(i.quantity * i.unit_price) AS total,
         sum(CASE WHEN i.discount > 0 THEN i.quantity * i.unit_price END) AS sales,
         count(*) FILTER (WHERE i.discount > 0) AS n_disc
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
  GROUP BY i.product_id, p.category
), cat AS (
  SELECT category, {half_up("sum(total)", "count(total)", 2, "DECIMAL(29,2)")} AS avg_sales
  FROM per GROUP BY category
)
SELECT per.product_id, per.category, CAST(per.sales AS DECIMAL(25,2)) AS sales, cat.avg_sales
FROM per JOIN cat ON per.category = cat.category
WHERE per.n_disc > 0 AND per.sales < cat.avg_sales
"""


def promotion_spend_per_order(c: DataFrame, o: DataFrame, i: DataFrame, p: DataFrame,
                              pr: DataFrame) -> DataFrame:
    """Per customer: orders with a promoted line and list spend per such order.

    A line is promoted when its product is in the catalogue and any promotion of
    it is active on the order date; it counts once however many overlap.
    """
    days = _promotion_days(pr, o).select("product_id", F.col("day").alias("order_date")).distinct()
    promoted = (_line_orders(i, o).where(F.col("customer_id").isNotNull())
                .join(days, ["product_id", "order_date"], "left_semi")
                .join(_list_price(p), "product_id"))
    per = (promoted.groupBy("customer_id")
           .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("s"),
                F.count_distinct("order_id").alias("num_promoted_orders")))
    return (per.join(_customer_multiplicity(c), "customer_id")
            .select("customer_id", "num_promoted_orders",
                    half_up_div(F.col("s") * F.col("k"), F.col("num_promoted_orders"), 2, 30)
                    .alias("spend_per_order"))
            .orderBy("customer_id"))


PROMOTION_SPEND_PER_ORDER_SQL = f"""
WITH promoted AS (
  SELECT c.customer_id, o.order_id, i.quantity * p.unit_price AS rev
  FROM customers c
  JOIN shop_orders o ON o.customer_id = c.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE EXISTS (SELECT 1 FROM promotions pr WHERE pr.product_id = i.product_id
                AND o.order_date BETWEEN pr.start_date AND pr.end_date)
)
SELECT customer_id, count(DISTINCT order_id) AS num_promoted_orders,
       {half_up("sum(rev)", "count(DISTINCT order_id)", 2, "DECIMAL(30,2)")} AS spend_per_order
FROM promoted GROUP BY customer_id
"""


def _overlap_days(a_end: Column, b_end: Column, later_start: Column) -> Column:
    return F.datediff(F.least(a_end, b_end), later_start) + 1


def promotion_overlaps(pr: DataFrame) -> DataFrame:
    """Overlapping promotion pairs of one product, and promotions with unusable windows.

    Two inclusive windows overlap exactly when the later start lies inside the
    other window, so each overlapping pair is found once by joining each
    promotion's start day to the days of the other promotions of its product.
    Non-overlapping pairs are never formed.
    """
    ok = valid_window(F.col("start_date"), F.col("end_date"))
    good = pr.where(ok).select("promotion_id", "product_id", "start_date", "end_date")
    later = good.select(F.col("promotion_id").alias("x_id"), "product_id",
                        F.col("start_date").alias("day"), F.col("start_date").alias("x_start"),
                        F.col("end_date").alias("x_end"))
    covering = window_days(good, "start_date", "end_date", good.agg(F.max("start_date")).scalar()).select(
        F.col("promotion_id").alias("y_id"), "product_id", "day",
        F.col("start_date").alias("y_start"), F.col("end_date").alias("y_end"))
    pairs = (later.join(covering, ["product_id", "day"])
             .where((F.col("y_start") < F.col("x_start"))
                    | ((F.col("y_start") == F.col("x_start")) & (F.col("y_id") < F.col("x_id"))))
             .select("product_id",
                     F.least("x_id", "y_id").alias("promotion_a"),
                     F.greatest("x_id", "y_id").alias("promotion_b"),
                     _overlap_days(F.col("x_end"), F.col("y_end"), F.col("x_start"))
                     .cast("int").alias("overlap_days"),
                     F.lit("overlap").alias("issue")))
    bad = pr.where(~F.coalesce(ok, F.lit(False))).select(
        "product_id", F.col("promotion_id").alias("promotion_a"),
        F.lit(None).cast("long").alias("promotion_b"), F.lit(None).cast("int").alias("overlap_days"),
        F.lit("bad_window").alias("issue"))
    return pairs.unionByName(bad)


PROMOTION_OVERLAPS_SQL = """
SELECT a.product_id, a.promotion_id AS promotion_a, b.promotion_id AS promotion_b,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER)
         AS overlap_days,
       'overlap' AS issue
FROM promotions a JOIN promotions b
  ON a.product_id = b.product_id AND a.promotion_id < b.promotion_id
WHERE a.end_date >= a.start_date AND b.end_date >= b.start_date
  AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
UNION ALL
SELECT product_id, promotion_id, NULL, NULL, 'bad_window' FROM promotions
WHERE end_date IS NULL OR end_date < start_date
"""
