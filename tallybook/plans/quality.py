"""Loading, key integrity, profiling and current-version tables.

These jobs make the shop and flight tables trustworthy before reporting:
check keys, copy a snapshot, profile columns, and reduce event-style tables
(customer versions, order restatements, re-sent lines and flight records) to
one current row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.clocks import hhmm_minutes, valid_clock
from tallybook.operators.keys import orphan_keys, primary_key_violations
from tallybook.operators.latest import drop_resent, latest_rows
from tallybook.operators.profile import column_profile, distinct_values
from tallybook.sources.schemas import COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, SHOP_TABLES
from tallybook.sources.tables import path_exists, read_table, write_snapshot
from tallybook.sources.versioned import read_latest, write_version


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- keys

PK_CHECKS = (("customers", "customer_id"), ("shop_orders", "order_id"),
             ("order_items", "order_item_id"))


def key_violations(tables: dict[str, DataFrame],
                   checks: tuple[tuple[str, str], ...] = PK_CHECKS) -> DataFrame:
    """Duplicate and NULL primary keys of several tables in one result."""
    return _union([primary_key_violations(tables[t], t, k) for t, k in checks])


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT table_name, key_value, n_rows, violation FROM (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS n_rows,
         CASE WHEN customer_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
  FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'shop_orders', CAST(order_id AS VARCHAR), count(*),
         CASE WHEN order_id IS NULL THEN 'null' ELSE 'duplicate' END
  FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'order_items', CAST(order_item_id AS VARCHAR), count(*),
         CASE WHEN order_item_id IS NULL THEN 'null' ELSE 'duplicate' END
  FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
)
"""


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign-key values of the four shop relations, with their child row counts."""
    frames = []
    for child, ckey, parent, pkey in FOREIGN_KEYS:
        frames.append(orphan_keys(tables[child], ckey, tables[parent], pkey)
                      .select(F.lit(f"{child}.{ckey}").alias("relation"), "orphan_key", "n_rows"))
    return _union(frames)


FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'shop_orders.customer_id' AS relation, customer_id AS orphan_key, count(*) AS n_rows
FROM shop_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) GROUP BY 2
UNION ALL
SELECT 'order_items.order_id', order_id, count(*) FROM order_items i WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) GROUP BY 2
UNION ALL
SELECT 'order_items.product_id', product_id, count(*) FROM order_items i WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) GROUP BY 2
UNION ALL
SELECT 'promotions.product_id', product_id, count(*) FROM promotions pr WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = pr.product_id) GROUP BY 2
"""


def shop_key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per shop table: stored rows, duplicated primary keys and orphan foreign-key rows.

    Each measure is a small aggregate tagged with its table; the parts are
    unioned and summed per table, so no result needs a cross join.
    """
    zero = F.lit(0).cast("long")
    parts = []
    for name in SHOP_TABLES:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(
            F.coalesce(F.sum("n"), zero).cast("long").alias("n_rows"),
            (F.count_if(F.col("k").isNotNull() & (F.col("n") > 1))
             + F.when(F.count_if(F.col("k").isNull()) > 0, 1).otherwise(0)).cast("long")
            .alias("n_duplicate_keys"),
            zero.alias("n_orphans")).withColumn("table_name", F.lit(name)))
        for child, ck, parent, pk in FOREIGN_KEYS:
            if child == name:
                parts.append(orphan_keys(df, ck, tables[parent], pk).agg(
                    zero.alias("n_rows"), zero.alias("n_duplicate_keys"),
                    F.coalesce(F.sum("n_rows"), zero).cast("long").alias("n_orphans"))
                    .withColumn("table_name", F.lit(name)))
    return (_union(parts).groupBy("table_name")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_duplicate_keys",
                                                            "n_orphans")]))


def retail_snapshot_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Copy the five shop tables to ``target/<table>`` and report their key health.

    Every table is read with its declared schema and written unchanged. If
    any of the five targets already exists the job fails before writing
    anything. The key summary is computed from the written copies.
    """
    paths = {name: f"{target.rstrip('/')}/{name}" for name in SHOP_TABLES}
    taken = [p for p in paths.values() if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"snapshot target already exists: {', '.join(taken)}")
    copies = {}
    for name, path in paths.items():
        write_snapshot(read_table(spark, root, name), path)
        copies[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return shop_key_summary(copies)


RETAIL_SNAPSHOT_LOAD_SQL = """
WITH k AS (
  SELECT 'customers' AS t, customer_id AS id, count(*) AS n FROM customers GROUP BY 2
  UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY 2
  UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'order_items', order_item_id, count(*) FROM order_items GROUP BY 2
  UNION ALL SELECT 'promotions', promotion_id, count(*) FROM promotions GROUP BY 2
), dup AS (
  SELECT t, count(*) FILTER (WHERE id IS NOT NULL AND n > 1)
            + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END AS d,
         sum(n) AS rows
  FROM k GROUP BY t
), orph AS (
  SELECT 'shop_orders' AS t, count(*) AS o FROM shop_orders x WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = x.customer_id)
  UNION ALL SELECT 'order_items', count(*) FROM order_items x WHERE order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
  UNION ALL SELECT 'order_items', count(*) FROM order_items x WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
  UNION ALL SELECT 'promotions', count(*) FROM promotions x WHERE product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
)
SELECT dup.t AS table_name, CAST(dup.rows AS BIGINT) AS n_rows, CAST(dup.d AS BIGINT) AS n_duplicate_keys,
       CAST(coalesce((SELECT sum(o) FROM orph WHERE orph.t = dup.t), 0) AS BIGINT) AS n_orphans
FROM dup
"""

# ---------------------------------------------------------------- profiles


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables in one result."""
    return _union([column_profile(df, name) for name, df in tables.items()])


def _column_profile_sql() -> str:
    parts = []
    for table, cols in COLUMNS.items():
        for pos, (name, dtype) in enumerate(cols, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, {pos} AS position, '{name}' AS column_name, "
                f"'{dtype}' AS data_type, count(*) AS n_rows, "
                f"count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

TABLE_SCAN_SQL = """
SELECT flight_date, airline, fl_num, tail_num, origin, dest, sched_dep_time, dep_time,
       sched_arr_time, arr_time, actual_elapsed_time, distance, cancelled, diverted, loaded_at
FROM flights
"""

CLOCK_COLUMNS = ("dep_time", "arr_time", "actual_elapsed_time")


def distinct_clock_values(f: DataFrame, columns: tuple[str, ...] = CLOCK_COLUMNS) -> DataFrame:
    """Every distinct value of each flight clock column, NULL included, with row counts."""
    return (_union([distinct_values(f, c) for c in columns])
            .orderBy("column_name", F.desc_nulls_first("value")))


DISTINCT_CLOCK_VALUES_SQL = """
SELECT 'dep_time' AS column_name, dep_time AS value, count(*) AS n_rows FROM flights GROUP BY 2
UNION ALL SELECT 'arr_time', arr_time, count(*) FROM flights GROUP BY 2
UNION ALL SELECT 'actual_elapsed_time', actual_elapsed_time, count(*) FROM flights GROUP BY 2
"""

# ---------------------------------------------------------------- current versions


def current_customers(c: DataFrame) -> DataFrame:
    """The latest stored version of each customer (largest updated_at), columns unchanged."""
    return latest_rows(c, "customer_id", "updated_at")


CUSTOMERS_CURRENT_SQL = """
SELECT customer_id, first_name, last_name, region, signup_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS r
  FROM customers WHERE customer_id IS NOT NULL) WHERE r = 1
"""


def current_orders(o: DataFrame) -> DataFrame:
    """The latest restatement of each order (largest updated_at), columns unchanged."""
    return latest_rows(o, "order_id", "updated_at")


ORDERS_CURRENT_SQL = """
SELECT order_id, customer_id, order_date, total_amount, order_status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS r
  FROM shop_orders WHERE order_id IS NOT NULL) WHERE r = 1
"""


def replace_current_table(df: DataFrame, target: str, schema: str) -> DataFrame:
    """Write ``df`` as the new whole version of the table at ``target`` and return it."""
    spark = df.sparkSession
    write_version(df, target)
    return read_latest(spark, target, schema)


def upsert_current_orders(updates: DataFrame, target: str) -> DataFrame:
    """Merge order events into the current orders table at ``target`` by order_id.

    The newest version of the table and the new rows are reduced to the latest
    row per order, and the result is written as the next version. The merge is
    idempotent: the same input, or the table's own rows, change nothing, so a
    rerun after a stop is harmless.
    """
    spark = updates.sparkSession
    schema = SCHEMAS["shop_orders"]
    existing = read_latest(spark, target, schema)
    merged_input = updates if existing is None else existing.unionByName(updates)
    merged = current_orders(merged_input).repartition("order_id")
    write_version(merged, target)
    return read_latest(spark, target, schema)


def dedup_order_items(i: DataFrame) -> DataFrame:
    """One row per order_item_id (re-sent copies are identical); orphan lines stay."""
    return drop_resent(i, "order_item_id")


ORDER_ITEMS_DEDUP_SQL = """
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount FROM order_items
"""

# ---------------------------------------------------------------- flights load

FLIGHT_CLOCKS = ("dep_time", "arr_time", "sched_dep_time", "sched_arr_time")
FLIGHT_RECORD = ("flight_date", "airline", "fl_num", "tail_num", "origin", "dest",
                 "sched_dep_time", "dep_time", "sched_arr_time", "arr_time",
                 "actual_elapsed_time", "distance", "cancelled", "diverted")


def flight_records(f: DataFrame) -> DataFrame:
    """One row per distinct record (all columns but loaded_at), loaded_at the earliest copy's."""
    return f.groupBy(*FLIGHT_RECORD).agg(F.min("loaded_at").alias("loaded_at"))


def clocks_ok(prefix: str = "") -> F.Column:
    """True when every clock column is NULL or a valid HHMM value."""
    checks = [F.col(prefix + c).isNull() | valid_clock(prefix + c) for c in FLIGHT_CLOCKS]
    return reduce(lambda a, b: a & b, checks)


def typed_flight_records(records: DataFrame) -> DataFrame:
    """Valid records with departure and arrival minutes after midnight (2400 is 1440)."""
    return (records.where(clocks_ok())
            .withColumn("dep_minute", hhmm_minutes("dep_time"))
            .withColumn("arr_minute", hhmm_minutes("arr_time")))


def flights_clean_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Deduplicate raw flight records, quarantine impossible clocks, write the typed table.

    Writes ``target/flights`` (valid records with minute columns) and
    ``target/quarantine`` (records with an invalid clock), both failing if
    they already exist. The de-duplicated records are written once to
    ``target/records`` so the split reads them back instead of repeating the
    aggregation.
    """
    base = target.rstrip("/")
    write_snapshot(flight_records(read_table(spark, root, "flights")), f"{base}/records")
    records = spark.read.schema(SCHEMAS["flights"]).parquet(f"{base}/records")
    write_snapshot(records.where(~clocks_ok()), f"{base}/quarantine")
    write_snapshot(typed_flight_records(records), f"{base}/flights")
    return spark.read.parquet(f"{base}/flights").select(*FLIGHT_RECORD, "loaded_at", "dep_minute",
                                                        "arr_minute")


def _sql_valid(c: str) -> str:
    return f"({c} IS NULL OR ({c} BETWEEN 0 AND 2400 AND {c} % 100 <= 59))"


FLIGHTS_CLEAN_LOAD_SQL = f"""
SELECT {", ".join(FLIGHT_RECORD)}, min(loaded_at) AS loaded_at,
       (dep_time // 100) * 60 + dep_time % 100 AS dep_minute,
       (arr_time // 100) * 60 + arr_time % 100 AS arr_minute
FROM flights
WHERE {" AND ".join(_sql_valid(c) for c in FLIGHT_CLOCKS)}
GROUP BY ALL
"""


# ---------------------------------------------------------------- order totals

def order_total_reconciliation(o: DataFrame, i: DataFrame) -> DataFrame:
    """Each current order's stored total against its lines net of discount.

    Orders are reduced to their latest restatement and lines to one copy per
    order_item_id. ``lines_net`` sums quantity times price paid times
    (1 - discount), a missing discount counting as none; it is NULL when a
    line has no price. ``difference`` is the stored total minus ``lines_net``:
    the shipping charge when the figures agree, anything else when they do
    not. An order without lines has n_lines 0 and lines_net 0. Both sides are aggregated per order before the join, so the join is
    one row per order on each side.
    """
    net = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce(F.col("discount"), F.lit(0)))
    lines = (dedup_order_items(i).where(F.col("order_id").isNotNull())
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.when(F.count_if(F.col("unit_price").isNull()) == 0, F.sum(net))
                  .cast("decimal(28,4)").alias("lines_net")))
    orders = current_orders(o).select("order_id", "order_status", "total_amount")
    no_lines = F.col("n_lines").isNull()
    return (orders.join(lines, "order_id", "left")
            .withColumn("lines_net", F.when(no_lines, F.lit(0).cast("decimal(28,4)")).otherwise(F.col("lines_net")))
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0).cast("long")))
            .select("order_id", "order_status", "total_amount", "n_lines", "lines_net",
                    (F.col("total_amount") - F.col("lines_net")).cast("decimal(28,4)")
                    .alias("difference")))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH cur AS (
  SELECT order_id, order_status, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS r
    FROM shop_orders WHERE order_id IS NOT NULL) WHERE r = 1
), li AS (
  SELECT order_id, count(*) AS n_lines,
         CASE WHEN count(*) FILTER (WHERE unit_price IS NULL) = 0
              THEN CAST(sum(quantity * unit_price * (1 - coalesce(discount, 0))) AS DECIMAL(28,4)) END
           AS lines_net
  FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, order_status, total_amount, n_lines, lines_net,
       CAST(total_amount - lines_net AS DECIMAL(28,4)) AS difference
FROM (SELECT cur.*, coalesce(li.n_lines, 0) AS n_lines,
             CASE WHEN li.n_lines IS NULL THEN CAST(0 AS DECIMAL(28,4)) ELSE li.lines_net END AS lines_net
      FROM cur LEFT JOIN li USING (order_id))
"""


def order_total_differences(o: DataFrame, i: DataFrame) -> DataFrame:
    """Current orders per difference between stored total and lines net of discount.

    The distribution shows the shipping charges (the large peaks) apart from
    orders whose total disagrees with its lines; NULL differences (a line
    without a price) form one bucket.
    """
    return (order_total_reconciliation(o, i)
            .groupBy("difference").agg(F.count(F.lit(1)).alias("n_orders"))
            .orderBy(F.desc("n_orders"), F.asc_nulls_first("difference")))


ORDER_TOTAL_DIFFERENCES_SQL = f"""
SELECT difference, count(*) AS n_orders FROM ({ORDER_TOTAL_RECONCILIATION_SQL}) GROUP BY difference
"""


def order_shipping_rule(o: DataFrame, i: DataFrame, flat_fee: str = "4.99", free_from: str = "50.00") -> DataFrame:
    """Current orders with the shipping charge they should carry, and whether their total still disagrees.

    ``goods_amount`` sums the lines net of discount, each rounded down to the cent; a missing price or
    discount counts as 0, and so does a negative quantity. Orders below ``free_from`` pay ``flat_fee``. What
    remains of the total is ``difference``. A cancelled order with total 0 never disagrees; without a
    total both are NULL.
    """
    zero = F.lit(0)
    net = F.greatest("quantity", zero) * F.coalesce("unit_price", zero) * (1 - F.coalesce("discount", zero))
    lines = dedup_order_items(i).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum(F.floor(net, F.lit(2))).alias("net"))
    goods = F.coalesce("net", zero).cast("decimal(34,2)")
    charge = F.when(F.col("goods_amount") < F.lit(free_from).cast("decimal(12,2)"), F.lit(flat_fee).cast("decimal(12,2)")).otherwise(zero)
    settled = (F.col("order_status").eqNullSafe("cancelled")) & (F.col("total_amount") == 0)
    return (current_orders(o).select("order_id", "order_status", "total_amount").join(lines, "order_id", "left")
            .withColumn("goods_amount", goods).withColumn("shipping_charge", charge.cast("decimal(12,2)"))
            .withColumn("difference", (F.col("total_amount") - F.col("goods_amount") - F.col("shipping_charge")).cast("decimal(36,2)"))
            .select("order_id", "goods_amount", "shipping_charge", "total_amount", "difference",
                    ((F.col("difference") != 0) & ~settled).alias("disagrees")))


ORDER_SHIPPING_RULE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) order_id, order_status, total_amount FROM shop_orders WHERE order_id IS NOT NULL
             ORDER BY order_id, updated_at DESC),
li AS (SELECT order_id, sum(floor(100 * greatest(quantity, 0) * coalesce(unit_price, 0) * (1 - coalesce(discount, 0)))) AS cents
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
g AS (SELECT cur.*, CAST(coalesce(cents, 0) * 0.01 AS DECIMAL(34,2)) AS goods_amount FROM cur LEFT JOIN li USING (order_id)),
s AS (SELECT *, CAST(CASE WHEN goods_amount < 50 THEN 4.99 ELSE 0 END AS DECIMAL(12,2)) AS shipping_charge FROM g)
SELECT order_id, goods_amount, shipping_charge, total_amount,
       CAST(total_amount - goods_amount - shipping_charge AS DECIMAL(36,2)) AS difference,
       CASE WHEN total_amount IS NULL THEN NULL WHEN order_status = 'cancelled' AND total_amount = 0 THEN false
            ELSE total_amount <> goods_amount + shipping_charge END AS disagrees
FROM s
"""
