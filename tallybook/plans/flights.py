"""Flight-duration audit: rebuild durations from local clocks and compare with reported ones.

Clock columns are local HHMM integers; ``actual_elapsed_time`` is the reported
gate-to-gate time in minutes. A clock is valid when it lies in 0..2400 with
minutes 0-59 (2400 is minute 1440); an invalid clock gives NULL minutes, so
its flight shows up as a NULL difference instead of a wrong one.

*Completed* flights are neither cancelled nor diverted and have both clocks
and an elapsed time. The UTC audit shifts each clock by its airport's fixed
offset (``airports.tz`` hours); fixed offsets ignore daylight saving, which
shows as +/-60 minute differences, and clocks alone cannot see a flight cross
midnight, which ``rollover`` repairs by adding a day to negative durations.

Scale notes. Flights are the largest table and are never shuffled: the scan
keeps only the columns a query uses with the completion filter pushed into
Parquet, airports (a reference list, size checked) is broadcast to both the
origin and destination join, and every rate, histogram or statistic is a
partial aggregate whose shuffle carries one row per group per task. A hub
airport holding a large share of the flights therefore costs nothing extra.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.clocks import (MINUTES_PER_DAY, clock_minutes, clock_text, elapsed_interval,
                                        hhmm_minutes, minutes_text, offset_minutes,
                                        rolled_duration, utc_minutes)
from tallybook.functions.exact import half_up_div, percent_half_up
from tallybook.functions.statistics import student_t_p_value
from tallybook.operators.joins import fits_broadcast
from tallybook.plans.sql_text import percent


def _sql_m(v: str) -> str:
    """SQL: minutes of a valid HHMM clock, else NULL."""
    return f"(CASE WHEN {v} BETWEEN 0 AND 2400 AND {v} % 100 <= 59 THEN ({v} // 100) * 60 + {v} % 100 END)"


def _sql_text(v: str) -> str:
    """SQL: 'HH:MM:00' of a valid HHMM clock, else NULL."""
    return (f"(CASE WHEN {v} BETWEEN 0 AND 2400 AND {v} % 100 <= 59 "
            f"THEN printf('%02d:%02d:00', {v} // 100, {v} % 100) END)")


def _sql_pmod(x: str) -> str:
    return f"((({x}) % 1440 + 1440) % 1440)"


def _sql_mtext(x: str) -> str:
    return f"printf('%02d:%02d:00', ({x}) // 60, ({x}) % 60)"


_SQL_COMPLETED = ("cancelled = 0 AND diverted = 0 AND dep_time IS NOT NULL "
                  "AND arr_time IS NOT NULL AND actual_elapsed_time IS NOT NULL")

# ---------------------------------------------------------------- local clocks


def naive_clock_difference(f: DataFrame) -> DataFrame:
    """``arr_time - dep_time`` as raw integers on every row, to show it is not a duration."""
    return f.select((F.col("arr_time") - F.col("dep_time")).alias("hhmm_difference"),
                    "actual_elapsed_time")


NAIVE_CLOCK_DIFFERENCE_SQL = """
SELECT arr_time - dep_time AS hhmm_difference, actual_elapsed_time FROM flights
"""


def avg_duration_by_airline(f: DataFrame) -> DataFrame:
    """Mean non-null reported duration per airline, half up to 1 place."""
    return (f.where(F.col("actual_elapsed_time").isNotNull())
            .groupBy("airline")
            .agg(half_up_div(F.sum("actual_elapsed_time"), F.count(F.lit(1)), 1).cast("double")
                 .alias("avg_flight_duration_minutes"))
            .orderBy(F.desc("avg_flight_duration_minutes"), "airline"))


AVG_DURATION_BY_AIRLINE_SQL = """
SELECT airline, CAST((2 * sum(actual_elapsed_time) * 10 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
       AS avg_flight_duration_minutes
FROM flights WHERE actual_elapsed_time IS NOT NULL GROUP BY airline
"""


def clock_minutes_decoded(f: DataFrame) -> DataFrame:
    """Both clocks as plain minutes after midnight, without validation (975 gives 615)."""
    return (f.where(F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull())
            .select("dep_time", hhmm_minutes("dep_time").alias("dep_minutes"),
                    "arr_time", hhmm_minutes("arr_time").alias("arr_minutes")))


CLOCK_MINUTES_SQL = """
SELECT dep_time, (dep_time // 100) * 60 + dep_time % 100 AS dep_minutes,
       arr_time, (arr_time // 100) * 60 + arr_time % 100 AS arr_minutes
FROM flights WHERE dep_time IS NOT NULL AND arr_time IS NOT NULL
"""


def clock_times(f: DataFrame, strict: bool = False) -> DataFrame:
    """Departure clocks as 'HH:MM:00' text; impossible values give NULL (or raise if ``strict``)."""
    return (f.where(F.col("dep_time").isNotNull())
            .select("dep_time", clock_text("dep_time", strict).alias("dep_time_f")))


CLOCK_TIMES_SQL = f"""
SELECT dep_time, {_sql_text("dep_time")} AS dep_time_f FROM flights WHERE dep_time IS NOT NULL
"""


def elapsed_intervals(f: DataFrame) -> DataFrame:
    """Reported elapsed minutes as day-time intervals."""
    return (f.where(F.col("actual_elapsed_time").isNotNull())
            .select("actual_elapsed_time",
                    elapsed_interval("actual_elapsed_time").alias("actual_elapsed_time_f")))


ELAPSED_INTERVALS_SQL = """
SELECT actual_elapsed_time, to_minutes(CAST(actual_elapsed_time AS BIGINT)) AS actual_elapsed_time_f
FROM flights WHERE actual_elapsed_time IS NOT NULL
"""


def _typed_columns() -> list[Column]:
    return [F.col("flight_date"), F.col("origin"), F.col("dest"),
            F.col("dep_time"), clock_text("dep_time").alias("dep_time_f"),
            F.col("arr_time"), clock_text("arr_time").alias("arr_time_f"),
            F.col("actual_elapsed_time"),
            elapsed_interval("actual_elapsed_time").alias("actual_elapsed_time_f")]


def typed_flights(f: DataFrame) -> DataFrame:
    """Non-cancelled flights with clocks and elapsed time present, typed; diverted ones kept."""
    return (f.where((F.col("cancelled") == 0) & F.col("dep_time").isNotNull()
                    & F.col("arr_time").isNotNull() & F.col("actual_elapsed_time").isNotNull())
            .select(*_typed_columns()))


TYPED_FLIGHTS_SQL = f"""
SELECT flight_date, origin, dest, dep_time, {_sql_text("dep_time")} AS dep_time_f,
       arr_time, {_sql_text("arr_time")} AS arr_time_f, actual_elapsed_time,
       to_minutes(CAST(actual_elapsed_time AS BIGINT)) AS actual_elapsed_time_f
FROM flights
WHERE cancelled = 0 AND dep_time IS NOT NULL AND arr_time IS NOT NULL
  AND actual_elapsed_time IS NOT NULL
"""


def _raw(f: DataFrame) -> DataFrame:
    return (f.where(F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull())
            .select("dep_time", "arr_time",
                    clock_text("dep_time").alias("dep_time_f"),
                    clock_text("arr_time").alias("arr_time_f"),
                    (clock_minutes("arr_time") - clock_minutes("dep_time")).alias("raw_duration")))


def raw_clock_duration(f: DataFrame) -> DataFrame:
    """Signed local ``arr - dep`` in minutes, before any overnight fix."""
    return _raw(f)


_SQL_RAW = f"""
SELECT dep_time, arr_time, {_sql_text("dep_time")} AS dep_time_f, {_sql_text("arr_time")} AS arr_time_f,
       {_sql_m("arr_time")} - {_sql_m("dep_time")} AS raw_duration
FROM flights WHERE dep_time IS NOT NULL AND arr_time IS NOT NULL
"""
RAW_CLOCK_DURATION_SQL = _SQL_RAW


def overnight_flights(f: DataFrame) -> DataFrame:
    """Flights whose local arrival clock is earlier than the departure clock."""
    return (_raw(f).where(F.col("raw_duration") < 0)
            .select("dep_time_f", "arr_time_f", F.col("raw_duration").alias("overnight")))


OVERNIGHT_FLIGHTS_SQL = f"""
SELECT dep_time_f, arr_time_f, raw_duration AS overnight FROM ({_SQL_RAW}) WHERE raw_duration < 0
"""


def corrected_clock_duration(f: DataFrame) -> DataFrame:
    """Local clock duration with a day added when arrival is earlier than departure."""
    return _raw(f).select("dep_time_f", "arr_time_f",
                          F.when(F.col("raw_duration") < 0, F.col("raw_duration") + 1440)
                          .otherwise(F.col("raw_duration")).alias("true_duration"))


CORRECTED_CLOCK_DURATION_SQL = f"""
SELECT dep_time_f, arr_time_f,
       CASE WHEN raw_duration < 0 THEN raw_duration + 1440 ELSE raw_duration END AS true_duration
FROM ({_SQL_RAW})
"""


def corrected_overnight_flights(f: DataFrame) -> DataFrame:
    """Overnight flights with the corrected duration."""
    return (overnight_flights(f)
            .withColumn("actual_duration", F.col("overnight") + 1440))


CORRECTED_OVERNIGHT_FLIGHTS_SQL = f"""
SELECT dep_time_f, arr_time_f, raw_duration AS overnight, raw_duration + 1440 AS actual_duration
FROM ({_SQL_RAW}) WHERE raw_duration < 0
"""


def completed(f: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted, with both clocks and the elapsed time."""
    return f.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                   & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
                   & F.col("actual_elapsed_time").isNotNull())


def local_duration_diff(f: DataFrame, rollover: bool = True) -> DataFrame:
    """Local-clock duration against the reported one for completed flights, in minutes."""
    dur = rolled_duration(clock_minutes("arr_time"), clock_minutes("dep_time"), rollover)
    return (completed(f)
            .select("flight_date", "origin", "dest", dur.alias("flight_duration_f"),
                    F.col("actual_elapsed_time").alias("actual_elapsed_time_f"))
            .withColumn("diff_interval",
                        F.col("flight_duration_f") - F.col("actual_elapsed_time_f")))


def _sql_local(rollover: bool = True) -> str:
    raw = f"{_sql_m('arr_time')} - {_sql_m('dep_time')}"
    dur = f"CASE WHEN {raw} < 0 THEN {raw} + 1440 ELSE {raw} END" if rollover else raw
    return f"""
SELECT flight_date, origin, dest, {dur} AS flight_duration_f,
       actual_elapsed_time AS actual_elapsed_time_f,
       ({dur}) - actual_elapsed_time AS diff_interval
FROM flights WHERE {_SQL_COMPLETED}
"""


LOCAL_DURATION_DIFF_SQL = _sql_local(True)


def mismatch_rate(diffs: DataFrame, tolerance: int = 1) -> DataFrame:
    """One row: rows, rows whose non-null diff exceeds ``tolerance`` in absolute value, percent."""
    return diffs.agg(*_rate_columns(tolerance))


def _rate_columns(tolerance: int) -> list[Column]:
    total = F.count(F.lit(1))
    different = F.count_if(F.abs(F.col("diff_interval")) > tolerance)
    return [total.alias("total_flights"), different.alias("different_flights"),
            percent_half_up(different, total).alias("percent_different")]


def _sql_rate(source: str, tolerance: int = 1) -> str:
    d = f"count(*) FILTER (WHERE abs(diff_interval) > {tolerance})"
    return f"""
SELECT count(*) AS total_flights, {d} AS different_flights,
       {percent(d, "count(*)")} AS percent_different
FROM ({source})
"""


def local_mismatch_rate(f: DataFrame, tolerance: int = 1, rollover: bool = True) -> DataFrame:
    """Share of completed flights whose local-clock duration is off by more than ``tolerance``."""
    return mismatch_rate(local_duration_diff(f, rollover), tolerance)


LOCAL_MISMATCH_RATE_SQL = _sql_rate(_sql_local(True))


def duration_diff_stats(diffs: DataFrame) -> DataFrame:
    """One row: mean, sample standard deviation, minimum and maximum of non-null diffs."""
    d = F.col("diff_interval")
    return diffs.agg(F.avg(d).alias("avg_diff_minutes"),
                     F.stddev_samp(d).alias("std_diff_minutes"),
                     F.min(d).alias("min_diff_minutes"), F.max(d).alias("max_diff_minutes"))


DURATION_DIFF_STATS_SQL = f"""
SELECT avg(diff_interval) AS avg_diff_minutes, stddev_samp(diff_interval) AS std_diff_minutes,
       min(diff_interval) AS min_diff_minutes, max(diff_interval) AS max_diff_minutes
FROM ({_sql_local(True)})
"""


def diff_histogram(diffs: DataFrame) -> DataFrame:
    """Rows per whole-minute difference; NULL differences form one bucket."""
    return (diffs.groupBy(F.col("diff_interval").alias("diff_minutes"))
            .agg(F.count(F.lit(1)).alias("num_flights"))
            .orderBy(F.asc_nulls_first("diff_minutes")))


def local_diff_histogram(f: DataFrame, rollover: bool = True) -> DataFrame:
    """Frequency of each local-clock minus reported difference."""
    return diff_histogram(local_duration_diff(f, rollover))


LOCAL_DIFF_HISTOGRAM_SQL = f"""
SELECT diff_interval AS diff_minutes, count(*) AS num_flights FROM ({_sql_local(True)}) GROUP BY 1
"""


def duration_bias(diffs: DataFrame) -> DataFrame:
    """One row: mean signed difference of non-null diffs."""
    return diffs.agg(F.avg("diff_interval").alias("avg_diff_minutes"))


DURATION_BIAS_SQL = f"""
SELECT avg(diff_interval) AS avg_diff_minutes FROM ({_sql_local(True)})
"""

# ---------------------------------------------------------------- UTC audit


def airport_offsets(a: DataFrame) -> DataFrame:
    """faa with its fixed UTC offset in whole minutes and its zone name."""
    return a.select("faa", offset_minutes("tz").alias("offset"), "tzone")


def _airport_roles(a: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The airport list renamed for the origin and the destination join, broadcast if bounded."""
    air = airport_offsets(a).select("faa", "offset", *extra)
    small = fits_broadcast(air)
    origin = air.select(F.col("faa").alias("origin"), F.col("offset").alias("origin_tz"),
                        *[F.col(x).alias(f"origin_{x}") for x in extra])
    dest = air.select(F.col("faa").alias("dest"), F.col("offset").alias("dest_tz"),
                      *[F.col(x).alias(f"dest_{x}") for x in extra])
    if small:
        origin, dest = F.broadcast(origin), F.broadcast(dest)
    return origin, dest


def with_airports(flights: DataFrame, a: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flights joined to their origin and destination airports; unknown codes drop the flight."""
    origin, dest = _airport_roles(a, extra)
    return flights.join(origin, "origin").join(dest, "dest")


def utc_frame(f: DataFrame, a: DataFrame, rollover: bool = True) -> DataFrame:
    """Completed flights with UTC clocks, UTC duration and difference, plus source columns.

    Downstream queries select what they need; unused columns are pruned from
    the scan by the optimizer.
    """
    df = with_airports(completed(f), a)
    dep_u = utc_minutes(clock_minutes("dep_time"), F.col("origin_tz"))
    arr_u = utc_minutes(clock_minutes("arr_time"), F.col("dest_tz"))
    return (df.withColumn("dep_utc", dep_u).withColumn("arr_utc", arr_u)
            .withColumn("flight_duration_f",
                        rolled_duration(F.col("arr_utc"), F.col("dep_utc"), rollover))
            .withColumn("actual_elapsed_time_f", F.col("actual_elapsed_time"))
            .withColumn("diff_interval",
                        F.col("flight_duration_f") - F.col("actual_elapsed_time")))


def utc_flight_times(f: DataFrame, a: DataFrame) -> DataFrame:
    """Completed flights with clocks shifted to UTC by each airport's fixed offset."""
    return utc_frame(f, a).select(
        *_typed_columns(), "origin_tz", "dest_tz",
        minutes_text("dep_utc").alias("dep_time_utc"),
        minutes_text("arr_utc").alias("arr_time_utc"))


def _sql_utc_base() -> str:
    return f"""
SELECT f.*, CAST(round(ao.tz * 60) AS INTEGER) AS origin_tz, CAST(round(ad.tz * 60) AS INTEGER) AS dest_tz,
       {_sql_pmod(_sql_m("f.dep_time") + " - CAST(round(ao.tz * 60) AS INTEGER)")} AS dep_utc,
       {_sql_pmod(_sql_m("f.arr_time") + " - CAST(round(ad.tz * 60) AS INTEGER)")} AS arr_utc
FROM flights f JOIN airports ao ON f.origin = ao.faa JOIN airports ad ON f.dest = ad.faa
WHERE f.cancelled = 0 AND f.diverted = 0 AND f.dep_time IS NOT NULL AND f.arr_time IS NOT NULL
  AND f.actual_elapsed_time IS NOT NULL
"""


UTC_FLIGHT_TIMES_SQL = f"""
SELECT flight_date, origin, dest, dep_time, {_sql_text("dep_time")} AS dep_time_f,
       arr_time, {_sql_text("arr_time")} AS arr_time_f, actual_elapsed_time,
       to_minutes(CAST(actual_elapsed_time AS BIGINT)) AS actual_elapsed_time_f,
       origin_tz, dest_tz, {_sql_mtext("dep_utc")} AS dep_time_utc, {_sql_mtext("arr_utc")} AS arr_time_utc
FROM ({_sql_utc_base()})
"""


def utc_duration_diff(f: DataFrame, a: DataFrame, rollover: bool = True) -> DataFrame:
    """UTC-clock duration against the reported one for completed flights with known airports."""
    return utc_frame(f, a, rollover).select(
        "flight_date", "origin", "dest", "flight_duration_f", "actual_elapsed_time_f",
        "diff_interval", "origin_tz", "dest_tz")


def _sql_utc_diff(rollover: bool = True, extra: str = "") -> str:
    raw = "arr_utc - dep_utc"
    dur = f"CASE WHEN {raw} < 0 THEN {raw} + 1440 ELSE {raw} END" if rollover else raw
    return f"""
SELECT flight_date, origin, dest, {dur} AS flight_duration_f,
       actual_elapsed_time AS actual_elapsed_time_f, ({dur}) - actual_elapsed_time AS diff_interval,
       origin_tz, dest_tz{extra}
FROM ({_sql_utc_base()})
"""


UTC_DURATION_DIFF_SQL = _sql_utc_diff(True)


def utc_mismatch_rate(f: DataFrame, a: DataFrame, tolerance: int = 1,
                      rollover: bool = True) -> DataFrame:
    """Share of completed flights whose UTC duration is off by more than ``tolerance`` minutes."""
    return mismatch_rate(utc_frame(f, a, rollover), tolerance)


UTC_MISMATCH_RATE_SQL = _sql_rate(_sql_utc_diff(True))


def utc_diff_histogram(f: DataFrame, a: DataFrame, rollover: bool = True) -> DataFrame:
    """Frequency of each UTC minus reported difference, exposing daylight-saving and rollover peaks."""
    return diff_histogram(utc_frame(f, a, rollover))


UTC_DIFF_HISTOGRAM_SQL = f"""
SELECT diff_interval AS diff_minutes, count(*) AS num_flights FROM ({_sql_utc_diff(True)}) GROUP BY 1
"""


def utc_mismatch_rate_no_rollover(f: DataFrame, a: DataFrame, tolerance: int = 1) -> DataFrame:
    """The UTC mismatch share without the overnight fix (flights crossing UTC midnight show -1440)."""
    return utc_mismatch_rate(f, a, tolerance, rollover=False)


UTC_MISMATCH_RATE_NO_ROLLOVER_SQL = _sql_rate(_sql_utc_diff(False))


def duration_match_rate(f: DataFrame, a: DataFrame, tolerance: int = 0) -> DataFrame:
    """Share of audited flights whose UTC duration equals the reported one; unknowns apart."""
    d = F.col("diff_interval")
    total = F.count(F.lit(1))
    matching = F.count_if(F.abs(d) <= tolerance)
    return utc_frame(f, a).agg(total.alias("total_flights"), matching.alias("matching_flights"),
                               F.count_if(d.isNull()).alias("unknown_flights"),
                               percent_half_up(matching, total).alias("percent_matching"))


def _duration_match_rate_sql() -> str:
    m = "count(*) FILTER (WHERE abs(diff_interval) <= 0)"
    return f"""
SELECT count(*) AS total_flights, {m} AS matching_flights,
       count(*) FILTER (WHERE diff_interval IS NULL) AS unknown_flights,
       {percent(m, "count(*)")} AS percent_matching
FROM ({_sql_utc_diff(True)})
"""


DURATION_MATCH_RATE_SQL = _duration_match_rate_sql()


def paired_duration_t(f: DataFrame, a: DataFrame) -> DataFrame:
    """Paired t statistic of UTC-computed minus reported durations over non-null diffs."""
    d = F.col("diff_interval")
    stats = utc_frame(f, a).agg(F.count(d).alias("n"), F.avg(d).alias("mean_diff"),
                                F.stddev_samp(d).alias("std_diff"))
    t = F.try_divide(F.col("mean_diff"), F.col("std_diff") / F.sqrt(F.col("n")))
    return stats.select(
        "n", "mean_diff", "std_diff",
        F.when((F.col("n") >= 2) & (F.col("std_diff") != 0), t).alias("t_statistic"),
        F.when(F.col("n") > 0, F.col("n") - 1).alias("dof"))


PAIRED_DURATION_T_SQL = f"""
SELECT count(diff_interval) AS n, avg(diff_interval) AS mean_diff,
       stddev_samp(diff_interval) AS std_diff,
       CASE WHEN count(diff_interval) >= 2 AND stddev_samp(diff_interval) <> 0
            THEN avg(diff_interval) / (stddev_samp(diff_interval) / sqrt(count(diff_interval))) END
         AS t_statistic,
       CASE WHEN count(diff_interval) > 0 THEN count(diff_interval) - 1 END AS dof
FROM ({_sql_utc_diff(True)})
"""


def airline_duration_bias(f: DataFrame, a: DataFrame) -> DataFrame:
    """Whether computed and reported durations differ by more than chance, per airline and over all (NULL airline).

    The paired t test of ``paired_duration_t`` with its two-sided p-value. Flights are
    summed up once; the overall row adds up the airlines' exact sums.
    """
    d = F.col("diff_interval").cast("long")
    per = (utc_frame(f, a).where(d.isNotNull()).groupBy("airline")
           .agg(F.count(d).alias("n"), F.sum(d).alias("s"), F.sum(d * d).alias("q")))
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "s", "q")])
    both = per.unionByName(total.select(F.lit(None).cast("string").alias("airline"), "*"))
    n, s, q = (F.col(c).cast("decimal(19,0)") for c in ("n", "s", "q"))
    # Exact up to the division: n * (n - 1) times the squared standard deviation.
    spread = (n * q - s * s).cast("double")
    mean = F.try_divide(F.col("s").cast("double"), F.col("n"))
    t = F.when((F.col("n") >= 2) & (spread > 0), F.col("s") / F.sqrt(spread / (F.col("n") - 1)))
    return (both.select("airline", "n", mean.alias("mean_diff"), t.alias("t_statistic"))
            .withColumn("p_value", student_t_p_value(F.col("t_statistic"), (F.col("n") - 1).cast("double"))))


def arrivals_after_utc_midnight(f: DataFrame, a: DataFrame) -> DataFrame:
    """Flights whose UTC arrival clock is earlier than the UTC departure clock, with raw range."""
    raw = F.col("arr_utc") - F.col("dep_utc")
    return (utc_frame(f, a).where(raw < 0)
            .agg(F.count(F.lit(1)).alias("num_flights"), F.min(raw).alias("min_raw_duration"),
                 F.max(raw).alias("max_raw_duration")))


ARRIVALS_AFTER_UTC_MIDNIGHT_SQL = f"""
SELECT count(*) AS num_flights, min(arr_utc - dep_utc) AS min_raw_duration,
       max(arr_utc - dep_utc) AS max_raw_duration
FROM ({_sql_utc_base()}) WHERE arr_utc - dep_utc < 0
"""


def route_schedule_accuracy(f: DataFrame, a: DataFrame, year: int = 2024, month: int = 1,
                            min_flights: int = 30) -> DataFrame:
    """Per directed route in one month: share scheduled shorter than flown, and mean shortfall."""
    first = dt.date(year, month, 1)
    after = dt.date(year + month // 12, month % 12 + 1, 1)
    in_month = (F.col("flight_date") >= F.lit(first)) & (F.col("flight_date") < F.lit(after))
    df = (utc_frame(f.where(in_month), a)
          .where(F.col("origin_tz").isNotNull() & F.col("dest_tz").isNotNull()))
    sdep = utc_minutes(clock_minutes("sched_dep_time"), F.col("origin_tz"))
    sarr = utc_minutes(clock_minutes("sched_arr_time"), F.col("dest_tz"))
    sched = rolled_duration(sarr, sdep, True)
    df = df.withColumn("sched", sched).where(F.col("sched").isNotNull())
    n = F.count(F.lit(1))
    under = F.count_if(F.col("sched") < F.col("actual_elapsed_time"))
    return (df.groupBy("origin", "dest")
            .agg(n.alias("n_flights"), percent_half_up(under, n).alias("percent_underscheduled"),
                 half_up_div(F.sum(F.col("actual_elapsed_time") - F.col("sched")), n, 2)
                 .cast("double").alias("avg_difference"))
            .where(F.col("n_flights") >= min_flights)
            .orderBy(F.desc("percent_underscheduled"), "origin", "dest"))


def _route_schedule_accuracy_sql() -> str:
    sd = _sql_pmod(_sql_m("sched_dep_time") + " - origin_tz")
    sa = _sql_pmod(_sql_m("sched_arr_time") + " - dest_tz")
    sched = f"CASE WHEN {sa} - {sd} < 0 THEN {sa} - {sd} + 1440 ELSE {sa} - {sd} END"
    u = "count(*) FILTER (WHERE sched < actual_elapsed_time)"
    s = "sum(actual_elapsed_time - sched)"
    avg = (f"CAST(sign({s}) * ((2 * abs({s}) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100")
    return f"""
SELECT origin, dest, count(*) AS n_flights, {percent(u, "count(*)")} AS percent_underscheduled,
       {avg} AS avg_difference
FROM (SELECT *, {sched} AS sched FROM ({_sql_utc_base()})
      WHERE year(flight_date) = 2024 AND month(flight_date) = 1
        AND origin_tz IS NOT NULL AND dest_tz IS NOT NULL)
WHERE sched IS NOT NULL
GROUP BY origin, dest HAVING count(*) >= 30
"""


ROUTE_SCHEDULE_ACCURACY_SQL = _route_schedule_accuracy_sql()

CAUSES = ("data_gap", "match", "dst", "rollover", "other")


def mismatch_causes(f: DataFrame, a: DataFrame, rollover: bool = True) -> DataFrame:
    """Every audited flight's difference classified by likely cause, always five rows."""
    return classify_causes(utc_frame(f, a, rollover))


def classify_causes(diffs: DataFrame) -> DataFrame:
    """Counts and shares of the five causes over a frame with ``diff_interval``.

    One aggregate pass yields all five counts; ``inline`` turns them into five
    rows, so causes with no flights still appear with 0.
    """
    d = F.col("diff_interval")
    cause = (F.when(d.isNull(), "data_gap").when(F.abs(d) <= 1, "match")
             .when(d.isin(-60, 60), "dst").when(d.isin(-1380, -1440, -1500), "rollover")
             .otherwise("other"))
    counts = diffs.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(cause == c).alias(c) for c in CAUSES])
    rows = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("num_flights"))
                     for c in CAUSES])
    return (counts.select("total", F.inline(rows))
            .select("cause", "num_flights",
                    percent_half_up(F.col("num_flights"), F.col("total")).alias("percent")))


def _mismatch_causes_sql() -> str:
    cause = ("CASE WHEN diff_interval IS NULL THEN 'data_gap' WHEN abs(diff_interval) <= 1 THEN 'match' "
             "WHEN diff_interval IN (-60, 60) THEN 'dst' "
             "WHEN diff_interval IN (-1380, -1440, -1500) THEN 'rollover' ELSE 'other' END")
    return f"""
WITH d AS (SELECT {cause} AS cause FROM ({_sql_utc_diff(True)})),
causes(cause) AS (VALUES ('data_gap'), ('match'), ('dst'), ('rollover'), ('other')),
t AS (SELECT count(*) AS total FROM d)
SELECT causes.cause, count(d.cause) AS num_flights, {percent("count(d.cause)", "min(t.total)")} AS percent
FROM causes CROSS JOIN t LEFT JOIN d ON d.cause = causes.cause
GROUP BY causes.cause
"""


MISMATCH_CAUSES_SQL = _mismatch_causes_sql()


def airline_mismatch_rate(f: DataFrame, a: DataFrame, tolerance: int = 1,
                          rollover: bool = True) -> DataFrame:
    """UTC mismatch share per airline."""
    return (utc_frame(f, a, rollover).groupBy("airline").agg(*_rate_columns(tolerance))
            .orderBy(F.desc("percent_different"), "airline"))


def _airline_rate_sql() -> str:
    d = "count(*) FILTER (WHERE abs(diff_interval) > 1)"
    return f"""
SELECT airline, count(*) AS total_flights, {d} AS different_flights,
       {percent(d, "count(*)")} AS percent_different
FROM ({_sql_utc_diff(True, ", airline")}) GROUP BY airline
"""


AIRLINE_MISMATCH_RATE_SQL = _airline_rate_sql()


def airport_mismatch_rate(f: DataFrame, a: DataFrame, tolerance: int = 1,
                          rollover: bool = True) -> DataFrame:
    """UTC mismatch share per origin airport, with NULL and daylight-saving counts."""
    d = F.col("diff_interval")
    total = F.count(F.lit(1))
    different = F.count_if(F.abs(d) > tolerance)
    return (utc_frame(f, a, rollover).groupBy("origin")
            .agg(total.alias("total_flights"), different.alias("different_flights"),
                 F.count_if(d.isNull()).alias("null_flights"),
                 F.count_if(d.isin(-60, 60)).alias("dst_flights"),
                 percent_half_up(different, total).alias("percent_different"))
            .orderBy(F.desc("percent_different"), "origin"))


def _airport_rate_sql() -> str:
    d = "count(*) FILTER (WHERE abs(diff_interval) > 1)"
    return f"""
SELECT origin, count(*) AS total_flights, {d} AS different_flights,
       count(*) FILTER (WHERE diff_interval IS NULL) AS null_flights,
       count(*) FILTER (WHERE diff_interval IN (-60, 60)) AS dst_flights,
       {percent(d, "count(*)")} AS percent_different
FROM ({_sql_utc_diff(True)}) GROUP BY origin
"""


AIRPORT_MISMATCH_RATE_SQL = _airport_rate_sql()

# ---------------------------------------------------------------- zone rules


def zone_known(zone: Column) -> Column:
    """True when ``zone`` is a time-zone id the JVM recognises; False for NULL or unknown names."""
    return F.call_function("try_reflect", F.lit("java.time.ZoneId"), F.lit("of"), zone).isNotNull()


def ntz_epoch_minutes(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a timestamp without time zone.

    Built from the date, hour and minute fields, so the session time zone
    plays no part.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


# Days relative to the flight date whose offsets a zone-day row carries.
DAY_SHIFTS = (-1, 0, 1, 2, 3)


def _shift_name(k: int) -> str:
    return f"off_m{-k}" if k < 0 else f"off_{k}"


def zone_day_offsets(a: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Steady UTC offsets per (recognised zone of the airport list, local date).

    A date has a steady offset (minutes, local minus UTC) when the offset at
    local noon is the same on the day before, the day itself and the day
    after, so no clock change touches any local time of that day; otherwise
    it is NULL. Each row also carries the steady offsets of the surrounding
    days (``off_m1`` .. ``off_3`` for d-1 .. d+3), so a flight finds every
    offset it needs in one equi-join on (zone, flight date). The table has one
    row per zone and day of the range: its size depends on the zones and the
    span of dates, never on the number of flights.
    """
    zones = (a.select("tzone").where(F.col("tzone").isNotNull() & zone_known(F.col("tzone")))
             .distinct())
    days = zones.select("tzone", F.explode(F.sequence(F.date_sub(first_day, 1),
                                                      F.date_add(last_day, 4))).alias("d"))
    noon = F.col("d").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(12))
    utc_noon = F.convert_timezone(F.col("tzone"), F.lit("UTC"), noon)
    w = Window.partitionBy("tzone").orderBy("d")
    steady = (days.withColumn("off", ntz_epoch_minutes(noon) - ntz_epoch_minutes(utc_noon))
              .withColumn("steady_off",
                          F.when((F.lag("off").over(w) == F.col("off"))
                                 & (F.lead("off").over(w) == F.col("off")), F.col("off"))))
    shifted = [(F.lag("steady_off", -k).over(w) if k < 0 else F.lead("steady_off", k).over(w)
                if k > 0 else F.col("steady_off")).cast("int").alias(_shift_name(k))
               for k in DAY_SHIFTS]
    return steady.select("tzone", "d", *shifted)


def zone_offsets_for(f: DataFrame, a: DataFrame) -> DataFrame:
    """The steady offsets of all days around the flights' dates; reads the dates once, right away."""
    lo, hi = f.agg(F.min("flight_date"), F.max("flight_date")).first()
    return zone_day_offsets(a, F.date_sub(F.lit(lo).cast("date"), 1), F.date_add(F.lit(hi).cast("date"), 1))


def local_to_utc_minutes(day: Column, minutes: Column, zone: Column, steady: Column) -> Column:
    """UTC minutes since the epoch of local ``day`` plus ``minutes`` in ``zone``.

    ``steady`` is the steady offset of the local date the time falls on, or
    NULL on a day with a clock change; then the zone rules convert the time,
    a nonexistent local time moving forward by the gap and an ambiguous one
    taking the earlier instant.
    """
    local = (F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * MINUTES_PER_DAY
             + minutes)
    ts = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    exact = ntz_epoch_minutes(F.convert_timezone(zone, F.lit("UTC"), ts))
    return F.when(steady.isNotNull(), local - steady).otherwise(exact)


def zone_aware_duration_diff(f: DataFrame, a: DataFrame) -> DataFrame:
    """Duration check with each airport's real zone rules, daylight saving included.

    The departure instant is the flight date at the departure clock in the
    origin zone. The arrival is the first of the flight date -1..+2 days at
    the arrival clock in the destination zone that is not before departure.
    Zone names are validated once on the airport list, and each zone's offset
    per local day is computed once (``zone_day_offsets``) and joined on
    (zone, flight date), so flights need the zone rules only on days with a
    clock change.
    """
    done = completed(f)
    offsets = zone_offsets_for(done, a)
    zones = a.select("faa", "tzone", zone_known(F.col("tzone")).alias("zone_ok"))
    oz = zones.select(F.col("faa").alias("origin"), F.col("tzone").alias("oz"),
                      F.col("zone_ok").alias("oz_ok"))
    dz = zones.select(F.col("faa").alias("dest"), F.col("tzone").alias("dz"),
                      F.col("zone_ok").alias("dz_ok"))
    o_off = offsets.select(F.col("tzone").alias("oz"), F.col("d").alias("flight_date"),
                           *[F.col(_shift_name(k)).alias("o" + _shift_name(k)) for k in (0, 1)])
    d_off = offsets.select(F.col("tzone").alias("dz"), F.col("d").alias("flight_date"),
                           *[F.col(_shift_name(k)).alias("d" + _shift_name(k)) for k in DAY_SHIFTS])
    if fits_broadcast(a):
        oz, dz = F.broadcast(oz), F.broadcast(dz)
    if fits_broadcast(offsets):
        o_off, d_off = F.broadcast(o_off), F.broadcast(d_off)
    df = (done.join(oz, "origin").join(dz, "dest")
          .join(o_off, ["oz", "flight_date"], "left").join(d_off, ["dz", "flight_date"], "left")
          .withColumn("dep_m", clock_minutes("dep_time"))
          .withColumn("arr_m", clock_minutes("arr_time"))
          .withColumn("ok", F.col("oz_ok") & F.col("dz_ok") & F.col("dep_m").isNotNull()
                      & F.col("arr_m").isNotNull()))
    day = F.col("flight_date")

    def utc(zone: str, prefix: str, k: int, minutes: str) -> Column:
        m = F.col(minutes)
        steady = F.when(m >= MINUTES_PER_DAY, F.col(prefix + _shift_name(k + 1))).otherwise(
            F.col(prefix + _shift_name(k)))
        return F.when(F.col("ok"), local_to_utc_minutes(F.date_add(day, k), m, F.col(zone), steady))

    df = df.withColumn("dep_u", utc("oz", "o", 0, "dep_m"))
    candidates = (-1, 0, 1, 2)
    for k in candidates:
        df = df.withColumn(f"arr_u{k + 1}", utc("dz", "d", k, "arr_m"))
    # Candidates are about a day apart and increasing, so the first one not
    # before departure is the smallest non-negative duration.
    first = "arr_u0"
    duration = F.when(F.col(first) >= F.col("dep_u"), F.col(first) - F.col("dep_u"))
    for k in candidates[1:]:
        name = f"arr_u{k + 1}"
        duration = duration.when(F.col(name) >= F.col("dep_u"), F.col(name) - F.col("dep_u"))
    return (df.select("flight_date", "origin", "dest", duration.cast("int").alias("flight_duration_f"),
                      F.col("actual_elapsed_time").alias("actual_elapsed_time_f"))
            .withColumn("diff_interval",
                        F.col("flight_duration_f") - F.col("actual_elapsed_time_f")))


# ---------------------------------------------------------------- departure delays

def departure_delay_minutes(dep: str = "dep_time", sched: str = "sched_dep_time") -> Column:
    """Actual minus scheduled departure in minutes, taking the nearer day.

    A difference below -12 hours is a delay past midnight, one above 12 hours
    an early departure before midnight.
    """
    raw = clock_minutes(dep) - clock_minutes(sched)
    return (F.when(raw < -720, raw + MINUTES_PER_DAY).when(raw > 720, raw - MINUTES_PER_DAY)
            .otherwise(raw))


def departure_delay_by_hour(f: DataFrame, late_after: int = 15) -> DataFrame:
    """Departure delay per airline and scheduled departure hour.

    Flights that departed (not cancelled, both departure clocks valid) count.
    ``avg_delay`` is the mean delay in minutes, ``percent_late`` the share
    departing at least ``late_after`` minutes late, both half up to 2 places.
    """
    delay = departure_delay_minutes()
    hour = F.when(F.col("sched_dep_time") < 2400,
                  ((F.col("sched_dep_time") - F.col("sched_dep_time") % 100) / 100).cast("int")
                  ).otherwise(0)
    df = (f.where((F.col("cancelled") == 0) & F.col("dep_time").isNotNull())
          .select("airline", hour.alias("sched_hour"), delay.alias("delay"))
          .where(F.col("delay").isNotNull()))
    n = F.count(F.lit(1))
    return (df.groupBy("airline", "sched_hour")
            .agg(n.alias("n_flights"),
                 half_up_div(F.sum("delay"), n, 2).cast("double").alias("avg_delay"),
                 percent_half_up(F.count_if(F.col("delay") >= late_after), n).alias("percent_late"))
            .orderBy("airline", "sched_hour"))


def _departure_delay_sql() -> str:
    raw = f"({_sql_m('dep_time')} - {_sql_m('sched_dep_time')})"
    delay = f"CASE WHEN {raw} < -720 THEN {raw} + 1440 WHEN {raw} > 720 THEN {raw} - 1440 ELSE {raw} END"
    s = "sum(delay)"
    return f"""
SELECT airline, sched_hour, count(*) AS n_flights,
       CAST(sign({s}) * ((2 * abs({s}) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_delay,
       {percent("count(*) FILTER (WHERE delay >= 15)", "count(*)")} AS percent_late
FROM (SELECT airline, CAST(CASE WHEN sched_dep_time < 2400 THEN sched_dep_time // 100 ELSE 0 END AS INTEGER)
             AS sched_hour, {delay} AS delay
      FROM flights WHERE cancelled = 0 AND dep_time IS NOT NULL)
WHERE delay IS NOT NULL
GROUP BY airline, sched_hour
"""


DEPARTURE_DELAY_BY_HOUR_SQL = _departure_delay_sql()
