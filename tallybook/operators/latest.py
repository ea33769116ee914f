"""Latest version per key and removal of re-sent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per non-null ``key``: the row with the largest ``version``.

    Uses ``max_by`` over a struct of all columns, a partial aggregate: every
    task keeps only its best row per key before the shuffle, so a key with a
    very large number of versions never lands in one task whole. Rows sharing
    key and version are expected to be identical.
    """
    cols = df.columns
    best = df.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("__row"))
    return best.where(F.col("__key").isNotNull()).select(*[F.col("__row")[c].alias(c) for c in cols])


def drop_resent(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``, for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates([key])
