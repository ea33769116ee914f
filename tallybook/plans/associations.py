"""Which products make another one likely in the same order.

Spark's FP-growth finds the product sets that enough orders share, without
listing the pairs or larger sets of any single order. Only products that are
frequent on their own are handed to it: there are at most (lines per order /
min_support) of them, so no basket is longer than that, however large the order.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import bounded_broadcast
from tallybook.session import shared_dir


def product_association_rules(i: DataFrame, min_support: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    """Rules "who buys all of ``antecedent`` also buys ``consequent``", with the orders that back them.

    A basket is the set of distinct products on the lines of an order. ``support`` is the share of
    baskets that hold all products of a rule, ``confidence`` their share among those that hold the
    antecedent, and ``lift`` compares that with the consequent's share of all baskets. Every rule that
    reaches both limits is returned; the limits are compared as exact fractions.
    """
    spark = i.sparkSession
    shared_dir(spark)
    # Read three times below, so the distinct lines are written once to the shared folder.
    lines = i.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct().checkpoint()
    n = lines.select(F.count_distinct("order_id")).first()[0]
    least = max(1, ceil(Fraction(str(min_support)) * n))
    frequent = lines.groupBy("product_id").count().where(F.col("count") >= least).select("product_id")
    # Sent to every task if small, so that the lines of a best seller need not meet in one.
    baskets = lines.join(bounded_broadcast(frequent), "product_id").groupBy("order_id").agg(F.collect_list("product_id").alias("items")).select("items").checkpoint()
    n_baskets = baskets.count()
    if n_baskets < least:
        return spark.createDataFrame([], "antecedent array<bigint>, consequent bigint, n_orders bigint, support double, confidence double, lift double")
    # Half an order below the limit: its product with the number of baskets rounds up to the limit exactly.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_baskets).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_orders")).checkpoint()

    rules = (sets.where(F.size("items") > 1).select("items", "n_orders", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_orders"))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("n_orders").alias("n_antecedent"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n_orders").alias("n_consequent"))
    limit = Fraction(str(min_confidence))
    wide = "decimal(38,0)"
    confidence = F.col("n_orders") / F.col("n_antecedent")
    return (rules.join(antecedents, "antecedent").join(singles, "consequent")
            .where(F.col("n_orders").cast(wide) * limit.denominator >= F.col("n_antecedent").cast(wide) * limit.numerator)
            .select("antecedent", "consequent", "n_orders", (F.col("n_orders") / n).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("n_consequent") / n)).alias("lift")))


PRODUCT_ASSOCIATION_RULES_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM b),
least AS (SELECT 0.005 * n AS least FROM total),
singles AS (SELECT product_id, list(order_id) AS orders FROM b GROUP BY product_id HAVING count(*) >= (SELECT least FROM least)),
shared AS (
  SELECT [product_id] AS items, product_id AS latest, orders FROM singles
  UNION ALL
  SELECT list_append(s.items, x.product_id), x.product_id, list_intersect(s.orders, x.orders)
  FROM shared s JOIN singles x ON x.product_id > s.latest WHERE len(list_intersect(s.orders, x.orders)) >= (SELECT least FROM least)
),
sets AS (SELECT items, len(orders) AS k FROM shared),
rules AS (SELECT [x FOR x IN items IF x <> c] AS antecedent, c AS consequent, k FROM (SELECT items, k, unnest(items) AS c FROM sets WHERE len(items) > 1))
SELECT r.antecedent, r.consequent, r.k AS n_orders, r.k / n AS support, r.k / a.k AS confidence, (r.k / a.k) / (c.k / n) AS lift
FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets c ON c.items = [r.consequent] CROSS JOIN total
WHERE 10 * r.k >= a.k
"""
