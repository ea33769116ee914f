"""Hand-computed flight cases: hour crossings, both midnights, half-hour zones, NULLs."""

from __future__ import annotations

import datetime as dt

from tallybook.plans import flights as fl
from tests.frames import frame

LOADED = dt.datetime(2024, 2, 1)


def flight(origin, dest, dep, arr, elapsed, cancelled=0, diverted=0, day=dt.date(2024, 1, 10),
           sched_dep=None, sched_arr=None):
    return (day, "XX", 1, "N1", origin, dest, sched_dep if sched_dep is not None else 0, dep,
            sched_arr if sched_arr is not None else 0, arr, elapsed, 500, cancelled, diverted,
            LOADED)


def airports(spark):
    # Made-up airport codes for the test.
    return frame(spark, "airports", [
        ("E1", "East one", 0.0, 0.0, 0, -5.0, "A", "America/New_York"),
        ("E2", "East two", 0.0, 0.0, 0, -5.0, "A", "America/New_York"),
        ("W", "West", 0.0, 0.0, 0, -8.0, "A", "America/Los_Angeles"),
        ("H", "Half hour", 0.0, 0.0, 0, 5.5, "N", "Asia/Kolkata"),
        ("N", "No offset", 0.0, 0.0, 0, None, "A", "America/Anchorage")])


CASES = [
    ("E1", "E2", 845, 930, 45),      # crosses an hour
    ("E1", "E2", 2300, 200, 180),    # local midnight
    ("E1", "E2", 1800, 2000, 120),   # UTC midnight
    ("E1", "W", 800, 1100, 360),     # westbound
    ("E1", "E2", 2200, 2400, 120),   # 2400
    ("E1", "E2", 1000, 1100, 61),    # on the tolerance
    ("E1", "E2", 1000, 1100, 62),    # over the tolerance
    ("H", "E1", 100, 530, 900),      # half-hour zone
    ("E1", "N", 1000, 1100, 60),     # NULL offset
    ("E1", "ZZ", 1000, 1100, 60),    # unknown airport
]


def flights(spark):
    rows = [flight(*c) for c in CASES]
    rows.append(flight("E1", "E2", None, None, None, cancelled=1))
    rows.append(flight("E1", "E2", 1000, 1100, 60, diverted=1))
    return frame(spark, "flights", rows)


def rate(df):
    r = df.collect()[0]
    return r["total_flights"], r["different_flights"], r["percent_different"]


def test_local_rates(spark):
    f = flights(spark)
    assert rate(fl.local_mismatch_rate(f)) == (10, 3, 30.0)
    assert rate(fl.local_mismatch_rate(f, rollover=False)) == (10, 4, 40.0)


def test_utc_rates(spark):
    f, a = flights(spark), airports(spark)
    assert rate(fl.utc_mismatch_rate(f, a)) == (9, 1, 11.11)
    assert rate(fl.utc_mismatch_rate_no_rollover(f, a)) == (9, 3, 33.33)


def test_diffs_per_case(spark):
    f, a = flights(spark), airports(spark)
    local = [r["diff_interval"] for r in fl.local_duration_diff(f).orderBy("flight_date").collect()]
    assert sorted(local, key=lambda x: (x is None, x)) == sorted(
        [0, 0, 0, -180, 0, -1, -2, -630, 0, 0])
    utc = {(r["origin"], r["dest"], r["actual_elapsed_time_f"]): r["diff_interval"]
           for r in fl.utc_duration_diff(f, a).collect()}
    assert utc[("E1", "E2", 120)] == 0 and utc[("H", "E1", 900)] == 0
    assert utc[("E1", "N", 60)] is None and ("E1", "ZZ", 60) not in utc
    no_roll = {(r["origin"], r["dest"], r["actual_elapsed_time_f"]): r["diff_interval"]
               for r in fl.utc_duration_diff(f, a, rollover=False).collect()}
    assert no_roll[("H", "E1", 900)] == -1440


def test_histogram_and_causes_sum_to_total(spark):
    f, a = flights(spark), airports(spark)
    hist = fl.utc_diff_histogram(f, a).collect()
    causes = {r["cause"]: r["num_flights"] for r in fl.mismatch_causes(f, a).collect()}
    assert sum(r["num_flights"] for r in hist) == 9
    assert causes == {"data_gap": 1, "match": 7, "dst": 0, "rollover": 0, "other": 1}


def test_empty_audit(spark):
    f, a = flights(spark).where("false"), airports(spark)
    assert rate(fl.utc_mismatch_rate(f, a)) == (0, 0, None)
    assert {r["cause"]: r["num_flights"] for r in fl.mismatch_causes(f, a).collect()} == dict.fromkeys(
        fl.CAUSES, 0)


def test_invalid_clocks(spark):
    f = frame(spark, "flights", [flight("E1", "E2", 999, 2401, 60), flight("E1", "E2", 959, 1000, 1)])
    assert [r["dep_time_f"] for r in fl.clock_times(f).orderBy("dep_time").collect()] == [
        "09:59:00", None]
    diffs = sorted((r["diff_interval"] for r in fl.local_duration_diff(f).collect()),
                   key=lambda x: (x is None, x))
    assert diffs == [0, None]


def test_zone_aware_across_clock_changes(spark):
    a = airports(spark)
    spring, autumn = dt.date(2024, 3, 10), dt.date(2024, 11, 3)
    f = frame(spark, "flights", [
        flight("E1", "E2", 130, 400, 90, day=spring),    # 01:30 EST to 04:00 EDT
        flight("E1", "E2", 230, 400, 30, day=spring),    # 02:30 does not exist: read as 03:30 EDT
        flight("E1", "E2", 130, 130, 0, day=autumn),     # ambiguous 01:30 both ends: earlier instant
        flight("E1", "W", 2300, 100, 300, day=autumn),   # overnight, arrives next day
        flight("E1", "N", 1000, 800, 120),               # Anchorage zone still known without tz
    ])
    got = {(r["flight_date"], r["actual_elapsed_time_f"]): r["flight_duration_f"]
           for r in fl.zone_aware_duration_diff(f, a).collect()}
    assert got[(spring, 90)] == 90
    assert got[(spring, 30)] == 30
    assert got[(autumn, 0)] == 0
    assert got[(autumn, 300)] == 300
    assert got[(dt.date(2024, 1, 10), 120)] == 120
