"""Labelled rows for fitting: held-out split and bounded, balanced training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document, from the CRC-32 of its id as text."""
    return (F.crc32(doc_id.cast("string")) % 5).cast("int")


def held_out(doc_id: Column) -> Column:
    """True for the fold whose labels are never learned from; False for a NULL id."""
    return F.coalesce(fold(doc_id) == 0, F.lit(False))


def training_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most max_rows labelled ids outside the held-out fold for each of the labels 0 and 1.

    Rows are taken in the order of a hash of their id, so the sample is the
    same on every run. Repeated ids and labels other than 0 and 1 are left out.
    """
    rows = (labels.select(F.col("doc_id"), F.col(f"`{label}`").cast("int").alias("label"))
            .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
            .filter("label = other").drop("other").withColumn("order", F.xxhash64("doc_id")))
    parts = [rows.filter(F.col("label") == value).orderBy("order", "doc_id").limit(max_rows) for value in (0, 1)]
    return parts[0].union(parts[1]).drop("order")
