"""Incremental daily results: files landing in several batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tallybook.streaming import incremental as inc
from tests.compare import duck, rows_match
from tests.conftest import sf_dir


def _split(table: pa.Table, parts: int) -> list[pa.Table]:
    step = -(-table.num_rows // parts)
    return [table.slice(k * step, step) for k in range(parts)]


def _land(folder: str, name: str, chunk: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chunk, os.path.join(folder, name))


def _copy_parts(written: str, folder: str, prefix: str) -> None:
    for k, name in enumerate(sorted(n for n in os.listdir(written) if n.endswith(".parquet"))):
        shutil.copy(os.path.join(written, name), os.path.join(folder, f"{prefix}-{k}.parquet"))


def _expected(root: str, sql: str):
    return duck(root).execute(sql).fetchall()


def test_daily_revenue_survives_restart_and_replay(spark, scratch_dir):
    orders = pq.read_table(os.path.join(sf_dir("sf0.01"), "shop_orders.parquet"))
    root = os.path.join(scratch_dir, "data")
    folder = os.path.join(root, "shop_orders.parquet")
    target, checkpoint = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    chunks = _split(orders, 4)
    for k in (0, 1):
        _land(folder, f"part-{k}.parquet", chunks[k])
    inc.run_daily_revenue(spark, root, target, checkpoint, max_files_per_trigger=1).collect()
    for k in (2, 3):
        _land(folder, f"part-{k}.parquet", chunks[k])
    got = inc.run_daily_revenue(spark, root, target, checkpoint, max_files_per_trigger=1).collect()
    ok, msg = rows_match(got, _expected(root, inc.DAILY_REVENUE_STREAM_SQL))
    assert ok, msg
    # Forget that the last batch finished: it is replayed and must not count twice.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = inc.run_daily_revenue(spark, root, target, checkpoint, max_files_per_trigger=1).collect()
    ok, msg = rows_match(again, _expected(root, inc.DAILY_REVENUE_STREAM_SQL))
    assert ok, msg


def test_late_restatement_replaces_earlier_version(spark, scratch_dir):
    from decimal import Decimal as D

    from tests.frames import frame

    ts = dt.datetime(2025, 1, 1)
    first = frame(spark, "shop_orders", [
        (1, 7, dt.date(2025, 1, 5), D("100.00"), "completed", ts + dt.timedelta(days=2)),
        (2, 7, dt.date(2025, 1, 5), D("40.00"), "completed", ts)])
    late = frame(spark, "shop_orders", [
        (1, 7, dt.date(2025, 1, 5), D("0.00"), "cancelled", ts + dt.timedelta(days=9)),
        (2, 7, dt.date(2025, 1, 5), D("55.00"), "returned", ts - dt.timedelta(days=1)),
        (3, 8, dt.date(2025, 1, 6), None, "pending", ts)])
    root = os.path.join(scratch_dir, "data")
    folder = os.path.join(root, "shop_orders.parquet")
    os.makedirs(folder)
    first.coalesce(1).write.parquet(os.path.join(scratch_dir, "first"))
    _copy_parts(os.path.join(scratch_dir, "first"), folder, "a")
    target, checkpoint = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    inc.run_daily_revenue(spark, root, target, checkpoint).collect()
    late.coalesce(1).write.parquet(os.path.join(scratch_dir, "late"))
    _copy_parts(os.path.join(scratch_dir, "late"), folder, "b")
    got = {r["order_date"]: (r["n_orders"], r["revenue"])
           for r in inc.run_daily_revenue(spark, root, target, checkpoint).collect()}
    # Order 1 is now cancelled (total 0); order 2's older row arrived late and changes nothing.
    assert got == {dt.date(2025, 1, 5): (2, D("40.00")), dt.date(2025, 1, 6): (1, None)}
    # The per-order state lives in RocksDB, as recorded in the checkpoint's batch metadata.
    with open(os.path.join(checkpoint, "offsets", "0")) as fh:
        assert inc.ROCKSDB_PROVIDER in fh.read()


def test_flight_audit_counts_resent_records_once(spark, scratch_dir):
    src = sf_dir("sf0.01")
    flights = pq.read_table(os.path.join(src, "flights.parquet"))
    root = os.path.join(scratch_dir, "data")
    folder = os.path.join(root, "flights.parquet")
    os.makedirs(root)
    shutil.copy(os.path.join(src, "airports.parquet"), os.path.join(root, "airports.parquet"))
    chunks = _split(flights, 3)
    # Re-send the first chunk months later: same records, later loaded_at.
    later = pa.compute.add(chunks[0].column("loaded_at"), pa.scalar(dt.timedelta(days=90)))
    resent = chunks[0].set_column(chunks[0].schema.get_field_index("loaded_at"), "loaded_at", later)
    target, checkpoint = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")
    _land(folder, "part-0.parquet", chunks[0])
    _land(folder, "part-1.parquet", chunks[1])
    inc.run_flight_audit(spark, root, target, checkpoint, max_files_per_trigger=1).collect()
    _land(folder, "part-2.parquet", chunks[2])
    _land(folder, "part-3.parquet", resent)
    got = inc.run_flight_audit(spark, root, target, checkpoint, max_files_per_trigger=1).collect()
    ok, msg = rows_match(got, _expected(root, inc.FLIGHT_AUDIT_INCREMENTAL_SQL))
    assert ok, msg


def test_orders_share_state_entries(spark, scratch_dir):
    from decimal import Decimal as D

    from tallybook.sources.tables import stream_table
    from tests.frames import frame

    ts, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 5)
    # Every fifth order is sent again without a date, every third has no total.
    rows = [(k, 7, day, None if k % 3 == 0 else D("2.50"), "completed", ts) for k in range(1, 301)]
    rows += [(k, 7, None, D("1.00"), "completed", ts + dt.timedelta(days=1)) for k in range(5, 301, 5)]
    root = os.path.join(scratch_dir, "data")
    frame(spark, "shop_orders", rows).repartition(3).write.parquet(os.path.join(root, "shop_orders.parquet"))
    inc.use_rocksdb_state(spark)
    query = (inc.order_changes(stream_table(spark, root, "shop_orders", 1), buckets=4)
             .writeStream.format("memory").queryName("order_changes_by_bucket")
             .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.sql("SELECT order_day, sum(d_orders), sum(d_totals), sum(d_cents) FROM order_changes_by_bucket GROUP BY order_day").collect()
    assert {tuple(r) for r in got} == {((day - inc.EPOCH).days, 240, 160, 40000), (None, 60, 60, 6000)}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4


def test_last_task_of_a_batch_reads_summed_days_only(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(inc, "write_version", lambda df, target, sequence: written.append(df))
    changes = spark.range(1000).selectExpr("id % 10 AS day", "1L AS d_total")
    inc._merge_batch(os.path.join(scratch_dir, "daily"), "day", changes, {"d_total": "total"}, 0)
    # A coalesced plan would run all shuffle partitions, and keep their memory, in one task.
    assert "Coalesce" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert written[0].rdd.getNumPartitions() == 1
    assert {tuple(r) for r in written[0].collect()} == {(k, 100) for k in range(10)}
