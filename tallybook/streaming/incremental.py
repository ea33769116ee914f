"""Daily results kept current by Structured Streaming as records keep landing.

Both jobs follow the same shape:

1. A stateful streaming step turns raw rows into *changes* of the daily
   result. Its state lives in Spark's checkpointed state store, keyed by bucket
   of orders or by flight record, so it is spread over the cluster and restored
   after a restart.
2. ``foreachBatch`` adds the batch's changes, summed per day, to the previous
   version of the daily table and writes the next version (see
   ``tallybook.sources.versioned``). Version numbers follow the batch id, so a
   batch replayed after a failure recomputes the same rows from the same
   previous version: nothing is lost or counted twice.

The daily table has one row per day, so merging it per batch costs the number
of days, never the size of the history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tallybook.functions.exact import percent_half_up
from tallybook.plans.flights import utc_frame
from tallybook.plans.quality import FLIGHT_RECORD
from tallybook.sources.tables import read_table, stream_table
from tallybook.sources.versioned import read_latest, version_before, write_version

EPOCH = dt.date(1970, 1, 1)

# ---------------------------------------------------------------- daily revenue

ORDER_VERSION = [("order_id", "i8"), ("order_day", "i4"), ("has_total", "?"), ("cents", "i8"), ("updated_us", "i8")]
ORDER_CHANGE = "order_day int, d_orders long, d_totals long, d_cents long"
DAILY_REVENUE = "order_day int, n_orders long, n_totals long, cents long"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make new streaming queries of this session keep their state in RocksDB.

    ``transformWithState`` requires it, and it is the provider to use for
    large state on a cluster anyway: state lives on local disk next to the
    task and is snapshotted to the checkpoint, instead of on the JVM heap.
    A query restarted from a checkpoint keeps the provider it started with.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None) != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def order_changes(orders: DataFrame, buckets: int = 2048) -> DataFrame:
    """Daily changes caused by order rows, one current version per order_id.

    Spark's ``transformWithStateInPandas`` keeps the current versions in the
    state store, many orders to a bucket: a call per bucket merges all of its
    new rows at once, where a call per order would cost far more than the
    merge itself. A checkpoint is bound to the number of buckets it began with.
    The processor class is defined here, inside the function, so it is shipped
    to the Python workers by value and needs nothing from this package there.
    The session must use the RocksDB state store (``use_rocksdb_state``).
    """
    version, no_day = np.dtype(ORDER_VERSION), -(2 ** 31)

    class CurrentOrders(StatefulProcessor):
        """Keep each order's current version (largest updated_us, state
        included); when it changes, retract the old version from its day and
        add the new one to its day."""

        def init(self, handle):
            self.current = handle.getValueState("current", "versions binary")

        def handleInputRows(self, key, rows, timerValues):
            saved = self.current.get()
            old = np.frombuffer(saved[0] if saved else b"", version)
            new = pd.concat(rows)
            both = np.empty(len(old) + len(new), version)
            both[:len(old)] = old
            for name in version.names:
                both[name][len(old):] = new[name]
            # Of equally recent versions the one that came first stays.
            order = np.lexsort((-np.arange(len(both)), both["updated_us"], both["order_id"]))
            ids = both["order_id"][order]
            last = order[np.append(ids[1:] != ids[:-1], True)]
            added = last[last >= len(old)]
            if not len(added):
                return
            retracted = np.setdiff1d(np.arange(len(old)), last)
            changed = both[np.append(retracted, added)]
            sign = np.repeat([-1, 1], [len(retracted), len(added)])
            yield pd.DataFrame({"order_day": changed["order_day"], "d_orders": sign,
                                "d_totals": sign * changed["has_total"], "d_cents": sign * changed["cents"]})
            self.current.update((both[last].tobytes(),))

        def close(self):
            pass

    # A missing updated_at ranks below every real one, so such a row is the
    # current version only while its order has no dated row.
    cents = (F.col("total_amount") * 100).cast("long")
    prepared = (orders.where(F.col("order_id").isNotNull())
                .select(F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"), "order_id",
                        F.coalesce(F.datediff("order_date", F.lit(EPOCH)), F.lit(no_day)).alias("order_day"),
                        cents.isNotNull().alias("has_total"),
                        F.coalesce(cents, F.lit(0)).alias("cents"),
                        F.coalesce(F.unix_micros("updated_at"), F.lit(-(2 ** 63)))
                        .alias("updated_us")))
    changes = prepared.groupBy("bucket").transformWithStateInPandas(
        CurrentOrders(), outputStructType=ORDER_CHANGE, outputMode="Append", timeMode="None")
    return changes.withColumn("order_day", F.nullif("order_day", F.lit(no_day)))


def _merge_batch(target: str, key: str, changes: DataFrame, sums: dict[str, str],
                 epoch_id: int) -> None:
    spark = changes.sparkSession
    per_day = changes.groupBy(key).agg(*[F.sum(src).alias(dst) for src, dst in sums.items()])
    previous = version_before(spark, target, epoch_id + 1)
    if previous is not None:
        per_day = spark.read.parquet(previous).unionByName(per_day)
    # One row per day goes to the last task. With coalesce(1) that task would sum up every
    # shuffle partition itself, and hold memory for each.
    merged = per_day.repartition(1).groupBy(key).agg(*[F.sum(c).alias(c) for c in sums.values()])
    write_version(merged, target, sequence=epoch_id + 1)


def run_daily_revenue(spark: SparkSession, root: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available shop_orders files and return the current revenue per order day.

    Runs the stream until every file present has been processed
    (``availableNow``); run it again later, with the same ``target`` and
    ``checkpoint``, to take in new files.
    """
    use_rocksdb_state(spark)
    changes = order_changes(stream_table(spark, root, "shop_orders", max_files_per_trigger))
    sums = {"d_orders": "n_orders", "d_totals": "n_totals", "d_cents": "cents"}
    query = (changes.writeStream
             .foreachBatch(lambda df, epoch: _merge_batch(target, "order_day", df, sums, epoch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return daily_revenue(spark, target)


def daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Current orders and revenue per order day from the newest version of the daily table."""
    latest = read_latest(spark, target, DAILY_REVENUE)
    if latest is None:
        latest = spark.createDataFrame([], DAILY_REVENUE)
    revenue = (F.col("cents").cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)"))
    return (latest.where(F.col("n_orders") > 0)
            .select(F.date_add(F.lit(EPOCH), F.col("order_day")).alias("order_date"),
                    F.col("n_orders").cast("long").alias("n_orders"),
                    F.when(F.col("n_totals") > 0, revenue).cast("decimal(22,2)").alias("revenue"))
            .orderBy("order_date"))


DAILY_REVENUE_STREAM_SQL = """
SELECT order_date, count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS r
      FROM shop_orders WHERE order_id IS NOT NULL)
WHERE r = 1 GROUP BY order_date
"""

# ---------------------------------------------------------------- daily flight audit

DAILY_AUDIT = "flight_date date, total_flights long, different_flights long"


def audit_changes(flights: DataFrame, airports: DataFrame, tolerance: int = 1) -> DataFrame:
    """Per newly seen flight record: its day and whether its UTC duration mismatches.

    Records equal in every column but loaded_at are one record: streaming
    de-duplication keeps the first copy and drops any later re-send, however
    late, because the seen keys are kept in the state store.
    """
    records = flights.dropDuplicates(list(FLIGHT_RECORD))
    return (utc_frame(records, airports)
            .select("flight_date",
                    F.lit(1).cast("long").alias("d_total"),
                    F.when(F.abs(F.col("diff_interval")) > tolerance, 1).otherwise(0)
                    .cast("long").alias("d_different")))


def run_flight_audit(spark: SparkSession, root: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available flights files and return the daily UTC mismatch rate."""
    use_rocksdb_state(spark)
    airports = read_table(spark, root, "airports")
    changes = audit_changes(stream_table(spark, root, "flights", max_files_per_trigger), airports)
    sums = {"d_total": "total_flights", "d_different": "different_flights"}
    query = (changes.writeStream
             .foreachBatch(lambda df, epoch: _merge_batch(target, "flight_date", df, sums, epoch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return daily_audit(spark, target)


def daily_audit(spark: SparkSession, target: str) -> DataFrame:
    """Daily mismatch rate from the newest version of the daily audit table."""
    latest = read_latest(spark, target, DAILY_AUDIT)
    if latest is None:
        latest = spark.createDataFrame([], DAILY_AUDIT)
    return (latest.select("flight_date", F.col("total_flights").cast("long").alias("total_flights"),
                          F.col("different_flights").cast("long").alias("different_flights"),
                          percent_half_up(F.col("different_flights"), F.col("total_flights"))
                          .alias("percent_different"))
            .where(F.col("total_flights") > 0)
            .orderBy("flight_date"))


FLIGHT_AUDIT_INCREMENTAL_SQL = """
WITH rec AS (
  SELECT DISTINCT flight_date, airline, fl_num, tail_num, origin, dest, sched_dep_time, dep_time,
         sched_arr_time, arr_time, actual_elapsed_time, distance, cancelled, diverted
  FROM flights
), base AS (
  SELECT f.flight_date, f.actual_elapsed_time,
         (((CASE WHEN f.dep_time BETWEEN 0 AND 2400 AND f.dep_time % 100 <= 59
                 THEN (f.dep_time // 100) * 60 + f.dep_time % 100 END
            - CAST(round(ao.tz * 60) AS INTEGER)) % 1440) + 1440) % 1440 AS du,
         (((CASE WHEN f.arr_time BETWEEN 0 AND 2400 AND f.arr_time % 100 <= 59
                 THEN (f.arr_time // 100) * 60 + f.arr_time % 100 END
            - CAST(round(ad.tz * 60) AS INTEGER)) % 1440) + 1440) % 1440 AS au
  FROM rec f JOIN airports ao ON f.origin = ao.faa JOIN airports ad ON f.dest = ad.faa
  WHERE f.cancelled = 0 AND f.diverted = 0 AND f.dep_time IS NOT NULL AND f.arr_time IS NOT NULL
    AND f.actual_elapsed_time IS NOT NULL
), d AS (
  SELECT flight_date,
         (CASE WHEN au - du < 0 THEN au - du + 1440 ELSE au - du END) - actual_elapsed_time AS diff
  FROM base
)
SELECT flight_date, count(*) AS total_flights,
       count(*) FILTER (WHERE abs(diff) > 1) AS different_flights,
       CAST((20000 * count(*) FILTER (WHERE abs(diff) > 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS percent_different
FROM d GROUP BY flight_date
"""
