"""The shop tables as one consistent database of named tables.

Every primary and foreign key of the published tables holds. Orders and their
lines are stored in buckets by order_id, so reports join the two largest tables without moving
either of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.joins import bounded_broadcast
from tallybook.plans.quality import current_customers, current_orders, dedup_order_items
from tallybook.sources.schemas import FOREIGN_KEYS, SHOP_TABLES
from tallybook.sources.tables import read_table

#: How each table is reduced before it is published; the others stay whole.
REDUCED = {"customers": current_customers, "shop_orders": current_orders, "order_items": dedup_order_items}
#: Parents before their children.
LOAD_ORDER = ("customers", "products", "shop_orders", "order_items", "promotions")
CLUSTERED = {"shop_orders": "order_id", "order_items": "order_id"}
REJECTED = "rejected_rows"


def _marked(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``failed``, an array of their foreign keys that have no parent."""
    columns, failed = rows.columns, []
    for child, key, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            known = bounded_broadcast(parents[parent].select(F.col(parent_key).alias(f"_{key}")).distinct())
            rows = rows.join(known, F.col(key) == F.col(f"_{key}"), "left")
            failed.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.lit(key)))
    return rows.select(*columns, F.array_compact(F.array(*failed).cast("array<string>")).alias("failed"))


def _is_rejected() -> Column:
    return F.size("failed") > 0


def publish_shop_database(spark: SparkSession, root: str, database: str, location: str, buckets: int | None = None) -> DataFrame:
    """Publish the shop tables under ``root`` as ``database``.<table> and report the rows of each.

    Customers, orders and lines are reduced to one row per key. Rows with a foreign key that is no key of the
    published parent go to ``database``.rejected_rows as JSON with the failed keys, also the lines of a
    rejected order; NULL keys pass. Fails before writing if a table to publish exists.
    buckets: files of the clustered tables (default: the number of shuffle partitions).
    """
    taken = [t for t in (*SHOP_TABLES, REJECTED) if spark.catalog.tableExists(f"{database}.{t}")]
    if taken:
        raise FileExistsError(f"already published in {database}: {', '.join(taken)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    published: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        rows = REDUCED.get(name, lambda df: df)(read_table(spark, root, name))
        marked = _marked(rows, name, published)
        kept, table = marked.where(~_is_rejected()).drop("failed"), f"{database}.{name}"
        key = CLUSTERED.get(name)
        if key:
            # Dealt like the buckets, so that each bucket is one file.
            kept.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
        else:
            kept.write.saveAsTable(table)
        published[name] = spark.table(table)
        rejected = marked.where(_is_rejected()).select(F.lit(name).alias("table_name"), "failed", F.to_json(F.struct(*rows.columns)).alias("row"))
        rejected.write.mode("append").saveAsTable(f"{database}.{REJECTED}")
    return load_report({name: read_table(spark, root, name) for name in SHOP_TABLES}, published, spark.table(f"{database}.{REJECTED}"))


def load_report(stored: dict[str, DataFrame], published: dict[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Per table: stored rows, those left out as older versions or repeats, rejected and published ones."""
    one = F.lit(1).cast("long")
    parts = [rejected.groupBy("table_name").agg(F.count(one).alias("n_rejected"))]
    for name in SHOP_TABLES:
        for tables, column in ((stored, "n_stored"), (published, "n_published")):
            parts.append(tables[name].agg(F.count(one).alias(column)).withColumn("table_name", F.lit(name)))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = every.groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_stored", "n_rejected", "n_published")])
    return totals.select("table_name", "n_stored", (F.col("n_stored") - F.col("n_rejected") - F.col("n_published")).alias("n_superseded"), "n_rejected", "n_published")


SHOP_DATABASE_LOAD_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customers),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
good AS (SELECT order_id FROM o WHERE customer_id IS NULL OR customer_id IN (FROM c)),
i AS (SELECT DISTINCT * FROM order_items),
kept AS (SELECT * FROM i WHERE (order_id IS NULL OR order_id IN (FROM good)) AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))),
n AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS stored, (SELECT count(*) FROM c) AS reduced, (SELECT count(*) FROM c) AS published
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products), (SELECT count(*) FROM products)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o), (SELECT count(*) FROM good)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM i), (SELECT count(*) FROM kept)
  UNION ALL SELECT 'promotions', (SELECT count(*) FROM promotions), (SELECT count(*) FROM promotions),
    (SELECT count(*) FROM promotions WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products)))
SELECT table_name, stored AS n_stored, stored - reduced AS n_superseded, reduced - published AS n_rejected, published AS n_published FROM n
"""
