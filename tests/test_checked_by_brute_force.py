"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tallybook.plans import audit as au
from tallybook.plans import flights as fl
from tallybook.plans import retail as rt
from tallybook.sources.tables import read_table

UTC = dt.timezone.utc


def _zone(name):
    try:
        return ZoneInfo(name) if name else None
    except Exception:
        return None


def _minutes(v):
    if v is None or not (0 <= v <= 2400) or v % 100 > 59:
        return None
    return (v // 100) * 60 + v % 100


def _utc(day, minutes, zone):
    local = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minutes)
    return local.replace(tzinfo=zone).astimezone(UTC)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_zone_aware_matches_zoneinfo(spark, sf):
    from tests.conftest import sf_dir
    root = sf_dir(sf)
    f, a = read_table(spark, root, "flights"), read_table(spark, root, "airports")
    zones = {r["faa"]: r["tzone"] for r in a.collect()}
    expected = []
    for r in fl.completed(f).collect():
        if r["origin"] not in zones or r["dest"] not in zones:
            continue
        oz, dz = _zone(zones[r["origin"]]), _zone(zones[r["dest"]])
        dm, am = _minutes(r["dep_time"]), _minutes(r["arr_time"])
        dur = None
        if oz and dz and dm is not None and am is not None:
            dep = _utc(r["flight_date"], dm, oz)
            for k in (-1, 0, 1, 2):
                arr = _utc(r["flight_date"] + dt.timedelta(days=k), am, dz)
                mins = int((arr - dep).total_seconds() // 60)
                if mins >= 0:
                    dur = mins
                    break
        el = r["actual_elapsed_time"]
        expected.append((r["flight_date"], r["origin"], r["dest"], dur, el,
                         None if dur is None else dur - el))
    got = [tuple(r) for r in fl.zone_aware_duration_diff(f, a).collect()]
    key = lambda t: tuple((x is None, x if x is not None else 0) for x in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_airport_zone_consistency_matches_zoneinfo(spark, sf):
    from tests.conftest import sf_dir
    a = read_table(spark, sf_dir(sf), "airports")
    at = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    expected = {}
    for r in a.collect():
        zone = _zone(r["tzone"])
        if r["tz"] is None:
            issue = "missing_tz"
        elif r["tzone"] is None:
            issue = "missing_zone"
        elif zone is None:
            issue = "unknown_zone"
        elif r["tz"] * 60 != at.astimezone(zone).utcoffset().total_seconds() / 60:
            issue = "offset_mismatch"
        else:
            continue
        expected[r["faa"]] = issue
    got = {r["faa"]: r["issue"] for r in au.airport_zone_consistency(a).collect()}
    assert got == expected


def test_approx_buyers_within_error(spark, sf001):
    o, i, p = (read_table(spark, sf001, t) for t in ("shop_orders", "order_items", "products"))
    exact = {r["category"]: r["unique_buyers"]
             for r in rt.category_penetration(o, i, p, min_buyers=0).collect()}
    approx = {r["category"]: r["approx_buyers"]
              for r in rt.approx_buyers_by_category(o, i, p).collect()}
    assert approx.keys() == exact.keys()
    for cat, n in exact.items():
        if n < 100:
            assert approx[cat] == n
        else:
            assert abs(approx[cat] - n) <= 0.05 * n


def test_route_quantiles_rank_tolerance(spark, sf001):
    f = read_table(spark, sf001, "flights")
    per_route = defaultdict(list)
    for r in (f.where("cancelled = 0 AND diverted = 0 AND actual_elapsed_time IS NOT NULL")
              .select("origin", "dest", "actual_elapsed_time").collect()):
        per_route[(r[0], r[1])].append(r[2])
    rows = au.route_duration_quantiles(f).collect()
    assert len(rows) == len(per_route)
    for r in rows:
        values = sorted(per_route[(r["origin"], r["dest"])])
        n = len(values)
        assert r["n_flights"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.8, r["p80"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_elapsed_model_beats_route_means_on_held_out_months(spark, sf001):
    f = read_table(spark, sf001, "flights")
    cut = dt.date(2024, 10, 1)
    train = au.elapsed_features(f.where(F.col("flight_date") < cut))
    test = au.elapsed_features(f.where(F.col("flight_date") >= cut))
    model = au.fit_elapsed_model(train)
    scored = au.predict_elapsed(model, test)
    err = F.abs(F.col("predicted") - F.col("actual_elapsed_time"))
    model_mae = scored.agg(F.avg(err)).first()[0]
    route = train.groupBy("origin", "dest").agg(F.avg("actual_elapsed_time").alias("m"))
    overall = train.agg(F.avg("actual_elapsed_time")).first()[0]
    base = (test.join(route, ["origin", "dest"], "left")
            .select(F.abs(F.coalesce("m", F.lit(overall)) - F.col("actual_elapsed_time")).alias("e")))
    route_mae = base.agg(F.avg("e")).first()[0]
    assert scored.count() == test.count()
    assert model_mae <= route_mae * 1.01
    assert model_mae < test.agg(F.avg(F.abs(F.lit(overall) - F.col("actual_elapsed_time")))).first()[0]
