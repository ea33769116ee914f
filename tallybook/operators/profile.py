"""Column profiles and value domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType


def _value_key(field: StructField) -> Column:
    """A text key that is equal exactly when two values of the column are equal.

    Instants use epoch microseconds (independent of the session time zone)
    and -0.0 counts as 0.0, as in Spark's own distinct counting.
    """
    c = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, type, row count, NULL count, exact distinct count.

    Each row is turned into one (position, value) row per column and counted
    per distinct value; the per-column figures are sums over those counts.
    Partial aggregation collapses repeated values map-side, and the column
    list comes from the schema, so an empty table still lists its columns.
    Nothing passes through the driver.
    """
    fields = df.schema.fields
    cells = F.array(*[F.struct(F.lit(pos).alias("position"), _value_key(fld).alias("v"))
                      for pos, fld in enumerate(fields, start=1)])
    per_value = (df.select(F.inline(cells))
                 .groupBy("position", "v").agg(F.count(F.lit(1)).alias("n")))
    per_column = per_value.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("v").alias("n_distinct"))
    meta = F.array(*[F.struct(F.lit(pos).alias("position"), F.lit(fld.name).alias("column_name"),
                              F.lit(fld.dataType.simpleString()).alias("data_type"))
                     for pos, fld in enumerate(fields, start=1)])
    columns = df.sparkSession.range(1).select(F.inline(meta))
    # Every column's counts sum to the table's row count; an empty table has
    # no counts at all and gets 0 through the left join.
    return (columns.join(per_column, "position", "left")
            .select(F.lit(table_name).alias("table_name"), "position", "column_name", "data_type",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` (NULL is one value) with its row count."""
    return (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(column).alias("column_name"), "value", "n_rows"))


def distinct_domain(df: DataFrame, cols: list[str], descending: bool = True) -> DataFrame:
    """The sorted distinct values of one column or a combination of columns, NULL included.

    Descending order puts NULL first, as a domain inspection reads best with
    missing values at the top.
    """
    order = [F.desc_nulls_first(c) if descending else F.asc_nulls_first(c) for c in cols]
    return df.select(*cols).distinct().orderBy(*order)
