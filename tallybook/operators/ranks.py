"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_below(df: DataFrame, value: str, groups: int) -> Column:
    """Group 0 to ``groups`` - 1 of each row by the share of rows with a strictly lower ``value``.

    Returned as a column expression over ``value``, which must not be NULL. Rows are counted per distinct
    value, and the counts are summed up in ranges of values: first per range, then within
    each. Only the ``groups`` - 1 values at which a new group begins reach the caller.
    """
    counts = df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()).persist()
    try:
        totals, before, above = ranged.groupBy("part").agg(F.sum("n").alias("n"), F.min("v").alias("low")).orderBy("low").collect(), 0, []
        for row in totals:
            above.append(F.struct(F.lit(row["part"]).alias("part"), F.lit(before).cast("long").alias("before")))
            before += row["n"]
        if not above:
            return F.lit(0)
        starts = df.sparkSession.range(1).select(F.inline(F.array(*above)))
        earlier = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
        below = ranged.join(F.broadcast(starts), "part").withColumn("below", F.col("before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        group = F.expr(f"(below * {groups}) div {before}")
        limits = below.groupBy(group.alias("g")).agg(F.min("v").alias("v")).filter("g > 0").orderBy("g").collect()
    finally:
        ranged.unpersist()
    out = F.lit(0)
    for row in limits:
        out = F.when(F.col(value) >= F.lit(row["v"]), F.lit(int(row["g"]))).otherwise(out)
    return out
