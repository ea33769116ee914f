"""Primary- and foreign-key checks that report the offending values.

Keys are not enforced by the storage, so these checks are how a load proves
them. Both are one aggregation: the primary-key check groups on the key
(partial counts merge map-side, so a key repeated millions of times is one
row per task), the foreign-key check is an anti-join of distinct child keys
against distinct parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table_name: str, key: str | list[str]) -> DataFrame:
    """Key values stored more than once, and one row for all keys with a NULL part.

    ``key`` is one column or a list of columns. Columns: table_name,
    key_value (the key as text, parts joined by '|'; NULL for the NULL
    group), n_rows, violation ('duplicate' or 'null').
    """
    cols = [key] if isinstance(key, str) else list(key)
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | F.col(c).isNull()
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    parts = [F.when(~has_null, F.col(c)).alias(c) for c in cols]
    counts = (df.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("key_value", F.when(~has_null, text)))
    return (counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows",
                    F.when(F.col("key_value").isNull(), "null").otherwise("duplicate")
                    .alias("violation")))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null child key values with no equal parent key, with the child rows holding each.

    Columns: orphan_key, n_rows. NULL child keys pass; parent duplicates do
    not matter. The child side is counted per key before the anti-join, so the
    join sees one row per distinct key.
    """
    per_key = (child.where(F.col(child_key).isNotNull())
               .groupBy(F.col(child_key).alias("orphan_key"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_key).alias("orphan_key")).where(
        F.col("orphan_key").isNotNull())
    return per_key.join(parents, "orphan_key", "left_anti")
