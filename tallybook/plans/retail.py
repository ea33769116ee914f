"""Retail reporting: customers, revenue, catalogue, discounts and baskets.

Inputs are the shop tables as stored: ``customers`` (c), ``products`` (p),
``shop_orders`` (o), ``order_items`` (i). Repeated rows and later versions
are counted as stored, exactly as a join over the raw tables would; the
current-version tables of ``tallybook.plans.quality`` give the other view.

Three money measures are used, each where the report calls for it:
order total (``shop_orders.total_amount``), list revenue (quantity times
``products.unit_price``) and line revenue (quantity times the price paid,
``order_items.unit_price``). None subtracts the discount.

Scale notes. One customer places a few percent of all orders and one product
is on about a tenth of all lines. Joins on those keys therefore come after a
partial aggregation on the key (orders per customer, lines per product), so a
hot key arrives at the join as one row per map task instead of as millions of
rows in one reduce task. The sums and counts carried through are additive, so
the result equals the row-level join exactly, including the multiplication by
repeated dimension rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.exact import mean_half_up
from tallybook.operators.joins import bounded_broadcast
from tallybook.session import shared_dir
from tallybook.plans.sql_text import half_up

DEFAULT_AS_OF = dt.date(2025, 10, 31)


def _dec(x: float | int | str | Decimal):
    """An exact decimal literal for a threshold, so money comparisons never go through doubles."""
    return F.lit(Decimal(str(x)))


def catalogue(p: DataFrame, *cols: str) -> DataFrame:
    """Product columns for a join with order lines, broadcast when the catalogue is bounded.

    Broadcasting the catalogue keeps the line-level join free of shuffles, so
    the product on a tenth of all lines never becomes one oversized task.
    """
    return bounded_broadcast(p.select("product_id", *cols))


def _customer_rows(c: DataFrame) -> DataFrame:
    """customer_id, region for every stored customer row with a key."""
    return c.select("customer_id", "region").where(F.col("customer_id").isNotNull())


def _lines_per_product(i: DataFrame) -> DataFrame:
    """Per product_id: line count, summed quantity and discount statistics."""
    return (i.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").alias("qty"),
                 F.sum("discount").alias("disc_sum"),
                 F.count("discount").alias("disc_n")))


# ---------------------------------------------------------------- customers

def customers_by_region(c: DataFrame) -> DataFrame:
    """Stored customer rows per exact region value (NULL is a region)."""
    return (c.groupBy("region").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count"), F.asc_nulls_first("region")))


CUSTOMERS_BY_REGION_SQL = """
SELECT region, count(*) AS customer_count FROM customers GROUP BY region
"""


def customers_by_region_as_of(c: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Customers per region as they stood at the end of ``as_of`` (UTC), each customer once.

    A customer counts in the region of the latest version by then; customers
    without such a version are left out.
    """
    end = F.lit(f"{as_of + dt.timedelta(days=1)} 00:00:00+00:00").cast("timestamp")
    latest = (c.where(F.col("customer_id").isNotNull() & (F.col("updated_at") < end))
              .groupBy("customer_id")
              .agg(F.max(F.struct("updated_at", "region")).alias("version")))
    return (latest.groupBy(F.col("version.region").alias("region"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count"), F.asc_nulls_first("region")))


CUSTOMERS_BY_REGION_AS_OF_SQL = """
SELECT region, count(*) AS customer_count
FROM (SELECT region, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS nth
      FROM customers WHERE customer_id IS NOT NULL AND updated_at < TIMESTAMP '2025-01-01 00:00:00')
WHERE nth = 1 GROUP BY region
"""


def _orders_per_customer(o: DataFrame) -> DataFrame:
    """Per customer_id: sum and count of non-null order totals, and order rows."""
    return (o.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("total_amount").alias("amt"),
                 F.count("total_amount").alias("n_amt"),
                 F.count(F.lit(1)).alias("n_rows")))


def _orders_by_region(o: DataFrame, c: DataFrame) -> DataFrame:
    """Order sums and counts per region, each stored customer row counting."""
    return (_orders_per_customer(o).join(_customer_rows(c), "customer_id")
            .groupBy("region")
            .agg(F.sum("amt").alias("amt"), F.sum("n_amt").alias("n_amt"),
                 F.sum("n_rows").alias("n_rows")))


def avg_order_value_by_region(o: DataFrame, c: DataFrame) -> DataFrame:
    """Mean order total per customer region, rounded half up to cents."""
    return (_orders_by_region(o, c)
            .select("region", mean_half_up(F.col("amt"), F.col("n_amt"), 2, 16)
                    .alias("avg_order_total"))
            .orderBy(F.desc_nulls_first("avg_order_total"), F.asc_nulls_first("region")))


AVG_ORDER_VALUE_BY_REGION_SQL = f"""
SELECT c.region,
       {half_up("sum(o.total_amount)", "count(o.total_amount)", 2, "DECIMAL(16,2)")} AS avg_order_total
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.region
"""


def repeat_customers(o: DataFrame, c: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     months: int = 6, more_than: int = 2) -> DataFrame:
    """Customers with more than ``more_than`` orders dated on or after ``as_of`` minus ``months``."""
    since = F.add_months(F.lit(as_of), -months)
    recent = o.where(F.col("order_date") >= since)
    return (_orders_per_customer(recent).join(_customer_rows(c), "customer_id")
            .groupBy("customer_id").agg(F.sum("n_rows").alias("num_orders"))
            .where(F.col("num_orders") > more_than)
            .orderBy(F.desc("num_orders"), "customer_id"))


REPEAT_CUSTOMERS_SQL = """
SELECT o.customer_id, count(*) AS num_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date >= DATE '2025-10-31' - INTERVAL 6 MONTH
GROUP BY o.customer_id HAVING count(*) > 2
"""


def regions_above_target(c: DataFrame, o: DataFrame, above: float = 150000) -> DataFrame:
    """Regions whose summed order totals are strictly above ``above``."""
    return (_orders_by_region(o, c)
            .where(F.col("amt") > _dec(above))
            .select("region", F.col("amt").cast("decimal(22,2)").alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_first("region")))


REGIONS_ABOVE_TARGET_SQL = """
SELECT c.region, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.region HAVING sum(o.total_amount) > 150000
"""


def large_orders_by_region(o: DataFrame, c: DataFrame, above: float = 1500) -> DataFrame:
    """Orders with a total strictly above ``above`` per customer region."""
    large = o.where(F.col("total_amount") > _dec(above))
    return (_orders_by_region(large, c)
            .select("region", F.col("n_rows").cast("long").alias("num_large_orders"))
            .orderBy(F.desc("num_large_orders"), F.asc_nulls_first("region")))


LARGE_ORDERS_BY_REGION_SQL = """
SELECT c.region, count(*) AS num_large_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.total_amount > 1500
GROUP BY c.region
"""


def above_average_customers(c: DataFrame, o: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` customers by mean order total among those above the mean of all orders.

    The overall mean is a scalar subquery evaluated once. Repeated customer rows scale both
    sides of a customer's mean equally, so a semi-join gives the same mean.
    """
    overall = o.agg(F.struct(F.sum("total_amount").alias("amt"),
                             F.count("total_amount").alias("n"))).scalar()
    per = (_orders_per_customer(o).join(_customer_rows(c).select("customer_id"), "customer_id",
                                        "left_semi")
           .where(F.col("n_amt") > 0))
    return (per.where(F.col("amt") * overall["n"] > overall["amt"] * F.col("n_amt"))
            .withColumn("mean", F.col("amt") / F.col("n_amt"))
            .orderBy(F.desc("mean"), F.asc("customer_id"))
            .limit(n)
            .select("customer_id", mean_half_up(F.col("amt"), F.col("n_amt"), 2, 16)
                    .alias("avg_value")))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH per AS (
  SELECT o.customer_id, sum(o.total_amount) AS amt, count(o.total_amount) AS n
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY o.customer_id
), overall AS (SELECT avg(total_amount) AS m FROM shop_orders)
SELECT customer_id, {half_up("amt", "n", 2, "DECIMAL(16,2)")} AS avg_value
FROM per, overall
WHERE n > 0 AND amt / n > overall.m
ORDER BY amt / n DESC, customer_id
LIMIT 5
"""


# ---------------------------------------------------------------- catalogue

def avg_price_by_category(p: DataFrame) -> DataFrame:
    """Mean list price per category, one vote per product."""
    return (p.groupBy("category")
            .agg(mean_half_up(F.sum("unit_price"), F.count("unit_price"), 2, 16)
                 .alias("avg_unit_price"))
            .orderBy(F.desc_nulls_first("avg_unit_price"), F.asc_nulls_first("category")))


AVG_PRICE_BY_CATEGORY_SQL = f"""
SELECT category, {half_up("sum(unit_price)", "count(unit_price)", 2, "DECIMAL(16,2)")} AS avg_unit_price
FROM products GROUP BY category
"""


def avg_price_by_region_category(p: DataFrame, i: DataFrame, o: DataFrame,
                                 c: DataFrame) -> DataFrame:
    """Mean list price of sold products per (region, category), one vote per order line.

    Lines are reduced to (order, category) price sums, then to (customer,
    category), before the customer join, so every join carries partial sums.
    """
    priced = (i.select("order_id", "product_id")
              .join(catalogue(p, "category", "unit_price"), "product_id")
              .groupBy("order_id", "category")
              .agg(F.sum("unit_price").alias("px"), F.count("unit_price").alias("n_px")))
    per_customer = (priced.join(o.select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id", "category")
                    .agg(F.sum("px").alias("px"), F.sum("n_px").alias("n_px")))
    return (per_customer.join(_customer_rows(c), "customer_id")
            .groupBy("region", "category")
            .agg(mean_half_up(F.sum("px"), F.sum("n_px"), 2, 16).alias("avg_price"))
            .orderBy(F.asc_nulls_last("region"), F.desc_nulls_first("avg_price"),
                     F.asc_nulls_first("category")))


AVG_PRICE_BY_REGION_CATEGORY_SQL = f"""
SELECT c.region, p.category,
       {half_up("sum(p.unit_price)", "count(p.unit_price)", 2, "DECIMAL(16,2)")} AS avg_price
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN shop_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.region, p.category
"""


def top_products_by_quantity(p: DataFrame, i: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (category, product_name) groups with the most units, with list revenue."""
    per = (_lines_per_product(i).join(p.select("product_id", "category", "product_name",
                                               "unit_price"), "product_id")
           .groupBy("category", "product_name")
           .agg(F.sum("qty").cast("long").alias("tot_sales_quant"),
                F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(25,2)")
                .alias("total_revenue")))
    return (per.orderBy(F.desc_nulls_last("tot_sales_quant"), F.asc_nulls_first("category"),
                        F.asc_nulls_first("product_name"), F.asc_nulls_first("total_revenue"))
            .limit(n))


TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT p.category, p.product_name, CAST(sum(i.quantity) AS BIGINT) AS tot_sales_quant,
       CAST(sum(i.quantity * p.unit_price) AS DECIMAL(25,2)) AS total_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category, p.product_name
ORDER BY tot_sales_quant DESC, p.category ASC NULLS FIRST, p.product_name ASC NULLS FIRST,
         total_revenue ASC NULLS FIRST
LIMIT 10
"""


def orders_per_product(i: DataFrame) -> DataFrame:
    """Distinct orders per sold product id (ids without a catalogue entry included)."""
    return (i.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count_distinct("order_id").alias("n_orders"))
            .orderBy("product_id"))


ORDERS_PER_PRODUCT_SQL = """
SELECT product_id, count(DISTINCT order_id) AS n_orders
FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
"""


def never_sold_products(p: DataFrame, i: DataFrame) -> DataFrame:
    """Catalogue products that no order line refers to."""
    sold = i.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (p.join(sold, "product_id", "left_anti").select("product_id", "product_name")
            .orderBy(F.asc_nulls_last("product_name"), "product_id"))


NEVER_SOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


# ---------------------------------------------------------------- revenue

def monthly_revenue(o: DataFrame) -> DataFrame:
    """Summed order totals per calendar month (first day of the month); empty months absent."""
    return (o.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("month"))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY 1
"""


def monthly_revenue_parts(o: DataFrame) -> DataFrame:
    """Summed order totals per numeric year and month."""
    return (o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("year", "month"))


MONTHLY_REVENUE_PARTS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY 1, 2
"""


def monthly_revenue_named(o: DataFrame) -> DataFrame:
    """Summed order totals per year and English month label ('Jan'), in calendar order."""
    return (o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("m"),
                      F.date_format("order_date", "MMM").alias("month_name"))
            .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))
            .orderBy("year", "m")
            .select("year", "month_name", "total_revenue"))


MONTHLY_REVENUE_NAMED_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, strftime(order_date, '%b') AS month_name,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY 1, 2
"""


def order_value_summary(o: DataFrame) -> DataFrame:
    """One row: largest, smallest and unrounded mean order total."""
    return o.agg(F.max("total_amount").alias("max_order"),
                 F.min("total_amount").alias("min_order"),
                 (F.sum("total_amount").cast("double") / F.count("total_amount"))
                 .alias("avg_order"))


ORDER_VALUE_SUMMARY_SQL = """
SELECT max(total_amount) AS max_order, min(total_amount) AS min_order,
       CAST(avg(total_amount) AS DOUBLE) AS avg_order
FROM shop_orders
"""


def large_order_count(o: DataFrame, above: float = 1500) -> DataFrame:
    """One row: orders whose total is strictly above ``above`` (0 on empty input)."""
    return o.agg(F.count_if(F.col("total_amount") > _dec(above)).alias("num_large_orders"))


LARGE_ORDER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE total_amount > 1500) AS num_large_orders FROM shop_orders
"""


def recent_revenue_by_category_region(o: DataFrame, c: DataFrame, i: DataFrame, p: DataFrame,
                                      as_of: dt.date = DEFAULT_AS_OF, months: int = 6,
                                      above: float = 1000) -> DataFrame:
    """Recent list revenue per (category, region), kept when strictly above ``above``."""
    since = F.add_months(F.lit(as_of), -months)
    recent = o.where(F.col("order_date") >= since).select("order_id", "customer_id")
    per_customer = (i.select("order_id", "product_id", "quantity").join(recent, "order_id")
                    .join(catalogue(p, "category", "unit_price"), "product_id")
                    .groupBy("customer_id", "category")
                    .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("rev")))
    return (per_customer.join(_customer_rows(c), "customer_id")
            .groupBy("category", "region").agg(F.sum("rev").alias("rev"))
            .where(F.col("rev") > _dec(above))
            .select("category", "region", F.col("rev").cast("decimal(25,2)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("category"),
                     F.asc_nulls_first("region")))


RECENT_REVENUE_BY_CATEGORY_REGION_SQL = """
SELECT p.category, c.region, CAST(sum(i.quantity * p.unit_price) AS DECIMAL(25,2)) AS total_revenue
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.order_date >= DATE '2025-10-31' - INTERVAL 6 MONTH
GROUP BY p.category, c.region
HAVING sum(i.quantity * p.unit_price) > 1000
"""


def regions_with_rising_order_value(o: DataFrame, c: DataFrame) -> DataFrame:
    """Region-months whose mean order total beats the region's previous calendar month.

    Means are compared exactly as cross products of sums and counts. The
    window runs over one row per (region, month), so each region partition
    holds only its months, however many orders it has.
    """
    per_cm = (o.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("total_amount").alias("amt"), F.count("total_amount").alias("n")))
    per_rm = (per_cm.join(_customer_rows(c), "customer_id")
              .groupBy("region", "month").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n"))
              .where(F.col("n") > 0))
    w = Window.partitionBy("region").orderBy("month")
    prev = (per_rm.withColumn("prev_month", F.lag("month").over(w))
            .withColumn("prev_amt", F.lag("amt").over(w))
            .withColumn("prev_n", F.lag("n").over(w)))
    return (prev.where((F.col("prev_month") == F.add_months("month", -1))
                       & (F.col("amt") * F.col("prev_n") > F.col("prev_amt") * F.col("n")))
            .select("region", "month",
                    mean_half_up(F.col("amt"), F.col("n"), 2, 16).alias("avg_value"),
                    mean_half_up(F.col("prev_amt"), F.col("prev_n"), 2, 16).alias("prev_avg_value"))
            .orderBy(F.asc_nulls_first("region"), "month"))


REGIONS_WITH_RISING_ORDER_VALUE_SQL = f"""
WITH m AS (
  SELECT c.region, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         sum(o.total_amount) AS amt, count(o.total_amount) AS n
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2 HAVING count(o.total_amount) > 0
)
SELECT cur.region, cur.month,
       {half_up("cur.amt", "cur.n", 2, "DECIMAL(16,2)")} AS avg_value,
       {half_up("prev.amt", "prev.n", 2, "DECIMAL(16,2)")} AS prev_avg_value
FROM m cur JOIN m prev
  ON cur.region IS NOT DISTINCT FROM prev.region
 AND prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
WHERE cur.amt * prev.n > prev.amt * cur.n
"""


# ---------------------------------------------------------------- categories

def _category_lines(i: DataFrame, p: DataFrame) -> DataFrame:
    """Per-product line statistics with the product's category and list price."""
    return _lines_per_product(i).join(p.select("product_id", "category", "unit_price"),
                                      "product_id")


def high_discount_categories(p: DataFrame, i: DataFrame, above: float = 0.10) -> DataFrame:
    """Categories whose mean discount over discounted lines is strictly above ``above``."""
    discounted = i.where(F.col("discount") > 0)
    return (_category_lines(discounted, p)
            .groupBy("category").agg(F.sum("disc_sum").alias("s"), F.sum("disc_n").alias("n"))
            .where(F.col("s") > _dec(above) * F.col("n"))
            .select("category", mean_half_up(F.col("s"), F.col("n"), 2, 8).alias("avg_order_disc"))
            .orderBy(F.desc("avg_order_disc"), F.asc_nulls_first("category")))


HIGH_DISCOUNT_CATEGORIES_SQL = f"""
SELECT p.category, {half_up("sum(i.discount)", "count(i.discount)", 2, "DECIMAL(8,2)")} AS avg_order_disc
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE i.discount > 0
GROUP BY p.category HAVING avg(i.discount) > 0.10
"""


def avg_discount_by_category(i: DataFrame, p: DataFrame) -> DataFrame:
    """Mean discount over all lines of each category, zeros included, to 5 places."""
    return (_category_lines(i, p).groupBy("category")
            .agg(mean_half_up(F.sum("disc_sum"), F.sum("disc_n"), 5, 10).alias("avg_discount"))
            .orderBy(F.asc_nulls_first("category")))


AVG_DISCOUNT_BY_CATEGORY_SQL = f"""
SELECT p.category, {half_up("sum(i.discount)", "count(i.discount)", 5, "DECIMAL(10,5)")} AS avg_discount
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category
"""


def units_by_category(i: DataFrame, p: DataFrame) -> DataFrame:
    """Summed quantity per category (zero and negative quantities included)."""
    return (_category_lines(i, p).groupBy("category")
            .agg(F.sum("qty").cast("long").alias("total_items_sold"))
            .orderBy(F.desc("total_items_sold"), F.asc_nulls_first("category")))


UNITS_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(i.quantity) AS BIGINT) AS total_items_sold
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category
"""


def discount_in_volume_categories(i: DataFrame, p: DataFrame, min_units: int = 500) -> DataFrame:
    """Mean discount of categories that sold at least ``min_units`` units."""
    return (_category_lines(i, p).groupBy("category")
            .agg(F.sum("qty").cast("long").alias("total_items_sold"),
                 mean_half_up(F.sum("disc_sum"), F.sum("disc_n"), 5, 10).alias("avg_discount"))
            .where(F.col("total_items_sold") >= min_units)
            .orderBy(F.desc_nulls_first("avg_discount"), F.asc_nulls_first("category")))


DISCOUNT_IN_VOLUME_CATEGORIES_SQL = f"""
SELECT p.category, CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
       {half_up("sum(i.discount)", "count(i.discount)", 5, "DECIMAL(10,5)")} AS avg_discount
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category HAVING sum(i.quantity) >= 500
"""


def _customer_categories(i: DataFrame, p: DataFrame, o: DataFrame) -> DataFrame:
    """Distinct (customer_id, category) bought; customer_id is NULL for orders without one."""
    return (i.select("order_id", "product_id")
            .join(catalogue(p, "category"), "product_id")
            .join(o.select("order_id", "customer_id"), "order_id")
            .select("customer_id", "category").distinct())


def multi_category_customers(c: DataFrame, o: DataFrame, i: DataFrame, p: DataFrame,
                             more_than: int = 3) -> DataFrame:
    """Customers who bought from more than ``more_than`` distinct categories."""
    known = _customer_rows(c).select("customer_id")
    return (_customer_categories(i, p, o).where(F.col("category").isNotNull())
            .join(known, "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_categories"))
            .where(F.col("num_categories") > more_than)
            .orderBy(F.desc("num_categories"), "customer_id"))


MULTI_CATEGORY_CUSTOMERS_SQL = """
SELECT c.customer_id, count(DISTINCT p.category) AS num_categories
FROM customers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY c.customer_id HAVING count(DISTINCT p.category) > 3
"""


def customers_buying_all(o: DataFrame, i: DataFrame, p: DataFrame,
                         categories: Sequence[str] = ("Electronics", "Sports")) -> DataFrame:
    """Customers with at least one line in every listed category, over all their orders."""
    wanted = sorted(set(categories))
    chosen = p.where(F.col("category").isin(wanted))
    return (_customer_categories(i, chosen, o).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") == len(wanted)).select("customer_id").orderBy("customer_id"))


CUSTOMERS_BUYING_ALL_SQL = """
SELECT o.customer_id
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.customer_id IS NOT NULL AND p.category IN ('Electronics', 'Sports')
GROUP BY o.customer_id HAVING count(DISTINCT p.category) = 2
"""


def category_penetration(o: DataFrame, i: DataFrame, p: DataFrame,
                         min_buyers: int = 40) -> DataFrame:
    """Exact distinct buyers per category, kept when at least ``min_buyers``."""
    return (_customer_categories(i, p, o)
            .groupBy("category").agg(F.count("customer_id").alias("unique_buyers"))
            .where(F.col("unique_buyers") >= min_buyers)
            .orderBy(F.desc("unique_buyers"), F.asc_nulls_first("category")))


CATEGORY_PENETRATION_SQL = """
SELECT p.category, count(DISTINCT o.customer_id) AS unique_buyers
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.category HAVING count(DISTINCT o.customer_id) >= 40
"""


def approx_buyers_by_category(o: DataFrame, i: DataFrame, p: DataFrame,
                              log2_entries: int = 14) -> DataFrame:
    """Distinct buyers per category from a theta sketch.

    The sketch keeps up to ``2 ** log2_entries`` hashed customers: counts below
    that are exact, larger ones have a relative error of about
    ``2 ** (-log2_entries / 2)``. Sketches merge map-side, so a category with a
    huge buying history costs one small sketch per task.
    """
    return (i.select("order_id", "product_id")
            .join(catalogue(p, "category"), "product_id")
            .join(o.select("order_id", "customer_id"), "order_id")
            .groupBy("category")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log2_entries)).alias("approx_buyers"))
            .orderBy(F.asc_nulls_first("category")))


def most_discounted_products(i: DataFrame, p: DataFrame, n: int = 1) -> DataFrame:
    """Per category, the products ranked at most ``n`` by money given away in discounts (ties kept)."""
    amount = F.col("quantity") * F.col("unit_price") * F.col("discount")
    per = (i.where(F.col("product_id").isNotNull() & amount.isNotNull())
           .groupBy("product_id").agg(F.sum(amount).alias("amt"))
           .join(p.select("product_id", "category"), "product_id"))
    w = Window.partitionBy("category").orderBy(F.desc("amt"))
    return (per.withColumn("r", F.rank().over(w)).where(F.col("r") <= n)
            .select("category", "product_id",
                    F.col("amt").cast("decimal(38,4)").alias("discount_amount"))
            .orderBy(F.asc_nulls_first("category"), "product_id"))


MOST_DISCOUNTED_PRODUCTS_SQL = """
WITH per AS (
  SELECT p.category, i.product_id, sum(i.quantity * i.unit_price * i.discount) AS amt
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND i.discount IS NOT NULL
  GROUP BY p.category, i.product_id
)
SELECT category, product_id, CAST(amt AS DECIMAL(38,4)) AS discount_amount
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY amt DESC) AS r FROM per)
WHERE r <= 1
"""


def _pairs(basket: DataFrame) -> DataFrame:
    """(product_a, product_b, n_orders) over all pairs of each basket, product_a < product_b."""
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))


def top_product_pairs(i: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product pairs found together in the most orders (market basket).

    Baskets are distinct (order, product) rows, so repeated lines do not add
    pairs. Pairs rank by order count, then by product ids. Only products that
    can still be in a top pair are paired:

    * The bar: each order pairs its most common product with its other
      products, one row per line. These counts are lower bounds, so every pair
      of the top ``n`` ranks at least as high as the ``n``-th best of them.
    * A pair is in no more orders than its rarer product. Products in more
      orders than the bar's count are paired with each other; a product in
      exactly that many can only tie with the bar, and is paired only where
      the pair's first product is small enough to win the tie.

    The result equals counting every pair of every order.
    """
    lines = (i.select("order_id", "product_id")
             .where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
             .distinct())
    # Three steps read the baskets, so they are checkpointed to the session's shared folder.
    shared_dir(i.sparkSession)
    lines = lines.checkpoint()
    n_orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("g"))
    baskets = lines.join(n_orders, "product_id").checkpoint()

    most_common = F.max_by("product_id", F.struct(F.col("g"), -F.col("product_id")))
    known = (baskets.join(baskets.groupBy("order_id").agg(most_common.alias("lead")), "order_id")
             .where(F.col("product_id") != F.col("lead"))
             .groupBy(F.least("product_id", "lead").alias("product_a"),
                      F.greatest("product_id", "lead").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("n_orders")))
    ranking = [F.desc("n_orders"), F.asc("product_a"), F.asc("product_b")]
    best = known.orderBy(*ranking).limit(n).collect()
    # With fewer known pairs than asked for, every order is small and is paired whole.
    bar = best[-1] if n > 0 and len(best) == n else None
    least = bar["n_orders"] if bar else 0

    pairs = _pairs(baskets.where(F.col("g") > least))
    if bar:
        able = baskets.where(F.col("g") >= least)
        firsts = (able.where(F.col("product_id") <= bar["product_a"])
                  .select("order_id", F.col("product_id").alias("product_a"), F.col("g").alias("g_a")))
        seconds = able.select("order_id", F.col("product_id").alias("product_b"), F.col("g").alias("g_b"))
        ties = (seconds.join(firsts, "order_id")
                .where((F.col("product_a") < F.col("product_b")) & (F.least("g_a", "g_b") == least))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
        pairs = pairs.unionByName(ties)
    return pairs.orderBy(*ranking).limit(n).select("product_a", "product_b", "n_orders")


TOP_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE product_id IS NOT NULL AND order_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY n_orders DESC, product_a, product_b LIMIT 10
"""
