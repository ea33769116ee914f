"""Flight instants against Python's time zones, and aircraft sequences against a plain search."""

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from tallybook import jobs
from tallybook.plans import instants
from tallybook.sources.tables import read_table
from tests.conftest import sf_dir
from tests.frames import frame

UTC = ZoneInfo("UTC")


def _utc(local, zone):
    """UTC of a local time: the earlier one of a repeated time; a skipped time moves forward by the gap."""
    return local.replace(tzinfo=ZoneInfo(zone), fold=0).astimezone(UTC).replace(tzinfo=None)


def _valid(clock):
    return clock is None or (0 <= clock <= 2400 and clock % 100 < 60)


def _by_hand(r, zones):
    clocks = [r["dep_time"], r["arr_time"], r["sched_dep_time"], r["sched_arr_time"]]
    if not all(map(_valid, clocks)) or not zones.get(r["origin"]) or not zones.get(r["dest"]):
        return None
    dep, arr, sched, _ = ((c // 100 * 60 + c % 100) % 1440 if c is not None else None for c in clocks)
    delay = (dep - sched + 719) % 1440 - 719
    local = dt.datetime.combine(r["flight_date"], dt.time()) + dt.timedelta(minutes=sched + delay)
    left = _utc(local, zones[r["origin"]])
    midnight = dt.datetime.combine(local.date(), dt.time())
    landed = min(t for k in (-1, 0, 1, 2) if (t := _utc(midnight + dt.timedelta(days=k, minutes=arr), zones[r["dest"]])) >= left)
    return left, landed, delay, int((landed - left).total_seconds() // 60)


def test_departures_on_days_of_clock_changes_and_over_midnight(spark):
    a = frame(spark, "airports", [("AAA", "a", 0.0, 0.0, 0, -5.0, "A", "America/New_York"), ("BBB", "b", 0.0, 0.0, 0, 9.0, "N", "Asia/Tokyo")])
    rows = {(dt.date(2024, 3, 10), 155, 230, 900): ("07:30", "00:00"), (dt.date(2024, 11, 3), 100, 130, 900): ("05:30", "00:00"),
            (dt.date(2024, 6, 1), 2350, 10, 2400): ("04:10", "15:00"), (dt.date(2024, 6, 1), 5, 2355, 900): ("03:55", "00:00")}
    f = frame(spark, "flights", [(day, "X", n, "T", "AAA", "BBB", sched, dep, 1, arr, None, 1, 0, 0, dt.datetime(2025, 1, 1))
                                 for n, (day, sched, dep, arr) in enumerate(rows)])
    found = instants.flight_instants(instants.flown_records(f), a).orderBy("fl_num").collect()
    assert [(f"{r['dep_at']:%H:%M}", f"{r['arr_at']:%H:%M}") for r in found] == list(rows.values())
    assert [r["dep_delay_minutes"] for r in found] == [35, 30, 20, -10]
    assert instants.flight_instants(instants.flown_records(f.limit(0)), a).count() == 0


def test_aircraft_sequences_equal_plain_search(spark, scratch_dir):
    flights = jobs.flight_instants_load(spark, sf_dir("odd"), scratch_dir)
    rows = [r.asDict() for r in flights.collect() if r["tail_num"] is not None]
    by_tail = defaultdict(list)
    for r in rows:
        by_tail[r["tail_num"]].append(r)
    want = Counter()
    for r in rows:
        earlier = [x for x in by_tail[r["tail_num"]] if x["dep_at"] < r["dep_at"]]
        last = max(earlier, key=lambda x: (x["dep_at"], x["arr_at"], x["dest"]), default=None)
        at_once = sum(x["dep_at"] == r["dep_at"] for x in by_tail[r["tail_num"]]) > 1
        finding = ("overlap" if at_once or any(x["arr_at"] > r["dep_at"] for x in earlier) else "first" if not last
                   else "moved" if last["dest"] != r["origin"] else "possible")
        minutes = int((r["dep_at"] - last["arr_at"]).total_seconds() / 60) if last else None
        want[r["tail_num"], r["dep_at"], r["arr_at"], r["fl_num"], last and last["dest"], last and last["arr_at"], minutes, finding] += 1
    names = ("tail_num", "dep_at", "arr_at", "fl_num", "previous_dest", "previous_arr_at", "ground_minutes", "finding")
    assert Counter(tuple(r[n] for n in names) for r in instants.aircraft_sequence_audit(flights).collect()) == want
