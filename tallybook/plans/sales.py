"""Clean sales lines and what follows from the versions of orders and customers.

The raw shop tables hold every version of a customer and of an order. The jobs
here decide which version counts: the current one, the one that was valid on an
order's date, or the one known when a month was closed.

Scale notes. Finding a customer's region on an order date works on one row per
customer and day, so neither a customer with very many orders nor one with very
many versions meets in one task whole. Histories and month ends take one shuffle
by their key; exact repeats are passed over inside it instead of being removed by
a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.ranks import share_below
from tallybook.plans.quality import current_orders, dedup_order_items
from tallybook.plans.retail import catalogue
from tallybook.sources.versioned import read_latest, write_version


def _utc_day(instant: str) -> Column:
    """The date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


# ---------------------------------------------------------------- sales lines

def regions_on_dates(c: DataFrame, asked: DataFrame) -> DataFrame:
    """customer_id, order_date and region for each distinct pair of ``asked``, as it stood at the end of that day.

    The region is that of the customer's latest version by then (UTC), or of the first version where
    there is none yet. Pairs of unknown customers get NULL.
    """
    versions = (c.where(F.col("customer_id").isNotNull()).groupBy("customer_id", _utc_day("updated_at").alias("day"))
                .agg(F.min_by(F.struct("region"), "updated_at").alias("first"), F.max_by(F.struct("region"), "updated_at").alias("last")))
    days = asked.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("order_date").alias("day")).distinct()
    rows = versions.withColumn("is_asked", F.lit(False)).unionByName(days.withColumn("is_asked", F.lit(True)), allowMissingColumns=True)
    by_day = Window.partitionBy("customer_id").orderBy("day", "is_asked")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    ever = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.coalesce(F.last("last", ignorenulls=True).over(so_far), F.first("first", ignorenulls=True).over(ever))
    return (rows.withColumn("version", version).where("is_asked")
            .select("customer_id", F.col("day").alias("order_date"), F.col("version.region").alias("region")))


def sales_lines(i: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Each order line once, with its current order, its product's category and the customer's region at the time.

    Lines whose order is unknown are left out. ``line_revenue`` is quantity times the price paid,
    ``list_revenue`` quantity times the list price; no discount is subtracted.
    """
    orders = current_orders(o).select("order_id", "order_date", "order_status", "customer_id")
    orders = orders.join(regions_on_dates(c, orders), ["customer_id", "order_date"], "left")
    products = catalogue(p, "category", "unit_price").withColumnRenamed("unit_price", "list_price")
    money = "decimal(23,2)"
    return (dedup_order_items(i).join(orders, "order_id").join(products, "product_id", "left")
            .select("order_item_id", "order_id", "order_date", "order_status", "customer_id", "region", "product_id", "category", "quantity",
                    "discount", (F.col("quantity") * F.col("unit_price")).cast(money).alias("line_revenue"),
                    (F.col("quantity") * F.col("list_price")).cast(money).alias("list_revenue")))


def load_sales(i: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame, target: str) -> DataFrame:
    """Write the sales lines to ``target/sales`` and lines without an order to ``target/quarantine``.

    Both are whole new versions of their tables, the quarantine first: a run that stops half-way leaves
    the last sales version in place, and a rerun replaces it without doubling a line.
    """
    lost = dedup_order_items(i).join(o.select("order_id"), "order_id", "left_anti")
    write_version(lost.select(i.columns), f"{target}/quarantine")
    write_version(sales_lines(i, o, c, p), f"{target}/sales")
    return read_latest(i.sparkSession, f"{target}/sales")


SALES_FACT_LOAD_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT l.order_item_id, l.order_id, o.order_date, o.order_status, o.customer_id,
       coalesce(
         (SELECT max_by({'r': c.region}, c.updated_at) FROM customers c
          WHERE c.customer_id = o.customer_id AND c.updated_at < o.order_date + INTERVAL 1 DAY),
         (SELECT min_by({'r': c.region}, c.updated_at) FROM customers c WHERE c.customer_id = o.customer_id)).r AS region,
       l.product_id, p.category, l.quantity, l.discount,
       CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) AS line_revenue,
       CAST(l.quantity * p.unit_price AS DECIMAL(23,2)) AS list_revenue
FROM lines l JOIN cur o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
"""


def sales_report(sales: DataFrame) -> DataFrame:
    """Completed sales by month, region and category, with every subtotal and the grand total.

    Regions and categories differing only in case or outer spaces are one. A
    dimension left open has its ``all_`` flag set and a NULL value; a NULL value without
    the flag is a group of its own. ``sales`` is the table of ``load_sales``.
    """
    keys = ("month", "region", "category")
    rows = sales.where("order_status = 'completed'").select(
        F.trunc("order_date", "month").alias("month"), *[F.lower(F.trim(k)).alias(k) for k in keys[1:]], "order_id", "customer_id", "quantity", "line_revenue")
    flags = [F.grouping(k).cast("boolean").alias(f"all_{name}") for k, name in zip(keys, ("months", "regions", "categories"), strict=True)]
    return rows.cube(*keys).agg(
        *flags, F.count_distinct("order_id").alias("n_orders"), F.count_distinct("customer_id").alias("n_customers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), F.coalesce(F.sum("line_revenue"), F.lit(0)).cast("decimal(33,2)").alias("revenue")
    ).where(F.col("n_orders") > 0)


SALES_REPORT_SQL = f"""
SELECT month, region, category, grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(33,2)) AS revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, lower(trim(region, ' ')) AS region, lower(trim(category, ' ')) AS category,
             order_id, customer_id, quantity, line_revenue FROM ({SALES_FACT_LOAD_SQL}) WHERE order_status = 'completed')
GROUP BY CUBE (month, region, category) HAVING count(*) > 0
"""

# ---------------------------------------------------------------- versions over time


def month_close_revenue_changes(o: DataFrame) -> DataFrame:
    """Per month: revenue as known when the month closed and as known now, and how many orders changed in between.

    A month closes at its end (UTC). An order counts to a month in a state if the version valid in that
    state is dated in the month, so an order moved to another month changes both. One shuffle by order.
    """
    by_order = Window.partitionBy("order_id").orderBy("updated_at")
    every = by_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    month = F.trunc("order_date", "month")
    close = F.unix_date(F.add_months("month", 1)).cast("long") * 86_400_000_000
    after = F.col("next").isNull()
    rows = (o.where(F.col("order_id").isNotNull()).select("order_id", "total_amount", "updated_at", month.alias("month"))
            .withColumn("next", F.lead("updated_at").over(by_order)).withColumn("now_in", F.last("month").over(every))
            # The last of equal rows stands for them all; only there the next version is a later one.
            .where(after | (F.col("next") > F.col("updated_at")))
            .withColumn("closed", (F.unix_micros("updated_at") < close) & (after | (F.unix_micros("next") >= close)))
            .withColumn("now", after).where("closed OR now"))
    changed = F.when(F.col("now"), ~F.col("closed")).otherwise(~F.col("now_in").eqNullSafe(F.col("month")))
    # An order whose closed and current version lie in one month has a row for each; the current one counts.
    totals = rows.groupBy("month").agg(
        *[F.coalesce(F.sum(F.when(F.col(state), F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias(name)
          for state, name in (("closed", "closed_revenue"), ("now", "current_revenue"))], F.count_if(changed).alias("n_changed_orders"))
    return totals.select("month", "closed_revenue", "current_revenue",
                         (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(23,2)").alias("revenue_change"), "n_changed_orders")


MONTH_CLOSE_REVENUE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, order_date, total_amount, updated_at, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
months AS (SELECT DISTINCT month FROM v),
closed AS (
  SELECT m.month AS closing, v.* FROM months m JOIN v ON v.updated_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, v.order_id ORDER BY v.updated_at DESC) = 1),
a AS (SELECT order_id, month, total_amount, updated_at FROM closed WHERE closing = month),
b AS (SELECT order_id, month, total_amount, updated_at FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT coalesce(a.month, b.month) AS month, CAST(coalesce(sum(a.total_amount), 0) AS DECIMAL(22,2)) AS closed_revenue,
       CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(22,2)) AS current_revenue,
       CAST(coalesce(sum(b.total_amount), 0) - coalesce(sum(a.total_amount), 0) AS DECIMAL(23,2)) AS revenue_change,
       count(*) FILTER (WHERE a.updated_at IS DISTINCT FROM b.updated_at) AS n_changed_orders
FROM a FULL JOIN b ON a.order_id = b.order_id AND a.month = b.month
GROUP BY 1
"""


def customer_region_history(c: DataFrame) -> DataFrame:
    """Per customer version: its region, from when to when it was valid, and since when the region has held.

    ``region_since`` starts anew when a customer returns to an earlier region. Regions compare as exact
    text, NULL equals NULL. One shuffle by customer.
    """
    by_version = Window.partitionBy("customer_id").orderBy("updated_at")
    place, before = F.row_number().over(by_version), F.lag("region").over(by_version)
    return (c.where(F.col("customer_id").isNotNull())
            .withColumn("moved", F.when((place == 1) | ~F.col("region").eqNullSafe(before), F.col("updated_at")))
            .select("customer_id", "region", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_version).alias("valid_to"),
                    F.last("moved", ignorenulls=True).over(by_version.rowsBetween(Window.unboundedPreceding, 0)).alias("region_since"))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


CUSTOMER_REGION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT customer_id, region, updated_at FROM customers),
runs AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at)
                 - row_number() OVER (PARTITION BY customer_id, region ORDER BY updated_at) AS run FROM v)
SELECT customer_id, region, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       min(updated_at) OVER (PARTITION BY customer_id, region, run) AS region_since
FROM runs
"""

# ---------------------------------------------------------------- customers


def customer_cohort_retention(o: DataFrame, c: DataFrame) -> DataFrame:
    """Per month of first order: the share of customers with an order in each later month.

    Each customer's active months are kept as a set, so orders are shuffled once by customer
    and every further step has one row per customer and month at most. Current orders of any status count.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (current_orders(o).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.collect_set(number).alias("months")).join(c.select("customer_id"), "customer_id", "left_semi"))
    first = F.array_min("months")
    counts = (active.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_later"))
              .groupBy("first", "months_later").agg(F.count(F.lit(1)).alias("n_customers")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("first"))
    return (counts.withColumn("cohort_size", size)
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"), "months_later",
                    "cohort_size", "n_customers", (F.col("n_customers") / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_later, min(s.cohort_size) AS cohort_size,
       count(*) AS n_customers, count(*) / min(s.cohort_size) AS retention
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort GROUP BY f.cohort, 1, 2
"""


def customer_value_scores(o: DataFrame, c: DataFrame) -> DataFrame:
    """Scores of 1 to 5 for how recently, how often and for how much each customer bought.

    Completed current orders of known customers count. A score is 1 plus the fifths of all such
    customers that lie strictly below, so equal customers score alike and 5 is best.
    """
    bought = (current_orders(o).where((F.col("order_status") == "completed") & F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("n_orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"))
              .join(c.select("customer_id"), "customer_id", "left_semi"))
    scores = [(share_below(bought, value, 5) + 1).cast("int").alias(name)
              for value, name in (("last_order_date", "recency_score"), ("n_orders", "frequency_score"), ("total_spent", "value_score"))]
    return bought.select("*", *scores)


CUSTOMER_VALUE_SCORES_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
b AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS n_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_spent
      FROM cur WHERE order_status = 'completed' AND customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM b
"""

