"""Snapshots, current-version tables, de-duplication and the stored audit report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallybook.plans import audit as au
from tallybook.plans import flights as fl
from tallybook.plans import quality as qu
from tallybook.sources.tables import publish_view, read_table, scan_table


def test_table_scan_keeps_every_row(spark, sf001):
    df = scan_table(spark, sf001, "flights")
    assert df.count() == spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert [f.simpleString() for f in df.schema.fields][:2] == ["flight_date:date", "airline:string"]
    assert scan_table(spark, sf001, "flights", limit=5).count() == 5


def test_snapshot_refuses_existing_target(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "snap")
    summary = {r["table_name"]: tuple(r[1:]) for r in qu.retail_snapshot_load(spark, sf001, target).collect()}
    assert set(summary) == {"customers", "products", "shop_orders", "order_items", "promotions"}
    assert summary["products"][2] == 0 and summary["customers"][2] == 0
    before = sorted(os.listdir(target))
    with pytest.raises(FileExistsError):
        qu.retail_snapshot_load(spark, sf001, target)
    assert sorted(os.listdir(target)) == before
    # One existing table is enough to refuse, and nothing else is written.
    partial = os.path.join(scratch_dir, "partial")
    os.makedirs(os.path.join(partial, "promotions"))
    with pytest.raises(FileExistsError):
        qu.retail_snapshot_load(spark, sf001, partial)
    assert os.listdir(partial) == ["promotions"]
    copy = spark.read.parquet(os.path.join(target, "order_items"))
    assert copy.exceptAll(read_table(spark, sf001, "order_items")).count() == 0


def test_orders_upsert_is_idempotent(spark, sf001, scratch_dir):
    o = read_table(spark, sf001, "shop_orders")
    target = os.path.join(scratch_dir, "orders_current")
    once = qu.upsert_current_orders(o, target).collect()
    twice = qu.upsert_current_orders(o, target).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    assert len(once) == o.select("order_id").distinct().count()
    # A newer restatement wins over the stored row.
    newer = (o.where(F.col("order_id") == once[0]["order_id"]).limit(1)
             .withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY"))
             .withColumn("order_status", F.lit("returned")))
    merged = {r["order_id"]: r["order_status"] for r in qu.upsert_current_orders(newer, target).collect()}
    assert merged[once[0]["order_id"]] == "returned" and len(merged) == len(once)


def test_order_items_dedup(spark, sf001):
    i = read_table(spark, sf001, "order_items")
    d = qu.dedup_order_items(i)
    assert d.count() == i.select("order_item_id").distinct().count()
    assert d.subtract(i).count() == 0 and i.subtract(d).count() == 0


def test_flights_clean_load_quarantines_bad_clocks(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "clean")
    clean = qu.flights_clean_load(spark, sf001, target)
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    records = read_table(spark, sf001, "flights").drop("loaded_at").distinct().count()
    assert clean.count() + quarantine.count() == records
    assert clean.where(~qu.clocks_ok()).count() == 0
    assert quarantine.where(qu.clocks_ok()).count() == 0
    assert clean.where("dep_time = 2400").select("dep_minute").distinct().collect() in ([], [(1440,)])


def test_flight_audit_report_outputs_agree(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "report")
    rate = au.flight_audit_report(spark, sf001, target).collect()[0]
    f, a = read_table(spark, sf001, "flights"), read_table(spark, sf001, "airports")
    hist = {r[0]: r[1] for r in spark.read.parquet(os.path.join(target, "histogram")).collect()}
    assert hist == {r[0]: r[1] for r in fl.utc_diff_histogram(f, a).collect()}
    causes = {r[0]: (r[1], r[2]) for r in spark.read.parquet(os.path.join(target, "causes")).collect()}
    assert causes == {r[0]: (r[1], r[2]) for r in fl.mismatch_causes(f, a).collect()}
    expected = fl.utc_mismatch_rate(f, a).collect()[0]
    assert tuple(rate)[:3] == tuple(expected) and rate["null_diffs"] == hist.get(None, 0)
    assert spark.table("audit_utc_duration_diff").count() == rate["total_flights"]


def test_publish_view_stacks(spark, sf001):
    f = read_table(spark, sf001, "flights")
    base = publish_view(fl.completed(f), "completed_flights_view")
    top = publish_view(base.groupBy("airline").count(), "completed_per_airline_view")
    assert top.agg(F.sum("count")).first()[0] == spark.table("completed_flights_view").count()


def test_distinct_domain_sorts_nulls_first(spark):
    from tallybook.operators.profile import distinct_domain
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, "a"), (3, None)], "x int, y string")
    assert [tuple(r) for r in distinct_domain(df, ["x"]).collect()] == [(None,), (3,), (1,)]
    assert [tuple(r) for r in distinct_domain(df, ["x", "y"], descending=False).collect()] == [
        (None, "b"), (1, "a"), (3, None)]


def test_column_profile_of_empty_and_odd_values(spark):
    from tallybook.operators.profile import column_profile
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (None, "A"), (1.5, None)], "x double, y string")
    got = [tuple(r[1:]) for r in column_profile(df, "t").orderBy("position").collect()]
    assert got == [(1, "x", "double", 4, 1, 2), (2, "y", "string", 4, 1, 2)]
    empty = [tuple(r[1:]) for r in column_profile(df.where("false"), "t").orderBy("position").collect()]
    assert empty == [(1, "x", "double", 0, 0, 0), (2, "y", "string", 0, 0, 0)]
