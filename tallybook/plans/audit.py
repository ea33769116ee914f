"""Audit follow-ups: airport offsets and zones, route percentiles, the stored report,
and expected elapsed times for scheduling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.functions.clocks import (MINUTES_PER_DAY, clock_hours, clock_minutes,
                                        offset_minutes, valid_clock)
from tallybook.functions.exact import percent_half_up
from tallybook.operators.joins import bounded_broadcast, fits_broadcast
from tallybook.plans.flights import (CAUSES, completed, diff_histogram, ntz_epoch_minutes,
                                     utc_flight_times, utc_frame, zone_known)
from tallybook.session import shared_dir
from tallybook.sources.tables import publish_view, read_table, write_snapshot

# ---------------------------------------------------------------- airports


def infer_missing_offsets(f: DataFrame, a: DataFrame) -> DataFrame:
    """Estimate missing airport offsets from flights to or from airports with a known offset.

    For a flight with exactly one end of unknown offset, the known end's UTC
    clock and the reported elapsed time imply the other end's offset. Each
    target airport takes its most frequent implied value (ties: smallest),
    with the share of its flights that agree as support. Implied values are
    counted per (airport, value) first, so a busy airport is a handful of rows
    by the time the per-airport ranking runs.
    """
    air = a.select("faa", offset_minutes("tz").alias("z"))
    origin = air.select(F.col("faa").alias("origin"), F.col("z").alias("oz"))
    dest = air.select(F.col("faa").alias("dest"), F.col("z").alias("dz"))
    if fits_broadcast(air):
        origin, dest = F.broadcast(origin), F.broadcast(dest)
    dep, arr, el = clock_minutes("dep_time"), clock_minutes("arr_time"), F.col("actual_elapsed_time")
    flights = (completed(f).where(valid_clock("dep_time") & valid_clock("arr_time"))
               .join(origin, "origin").join(dest, "dest")
               .where(F.col("oz").isNull() != F.col("dz").isNull()))
    to_dest = F.pmod(arr - (dep - F.col("oz") + el), F.lit(MINUTES_PER_DAY))
    to_origin = F.pmod(dep - (arr - F.col("dz") - el), F.lit(MINUTES_PER_DAY))
    implied = F.when(F.col("dz").isNull(), to_dest).otherwise(to_origin)
    centred = F.when(implied >= 720, implied - MINUTES_PER_DAY).otherwise(implied)
    votes = (flights.select(F.when(F.col("dz").isNull(), F.col("dest")).otherwise(F.col("origin"))
                            .alias("faa"), centred.cast("int").alias("implied"))
             .groupBy("faa", "implied").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("faa")
    ranked = Window.partitionBy("faa").orderBy(F.desc("n"), F.asc("implied"))
    return (votes.withColumn("n_flights", F.sum("n").over(w))
            .withColumn("r", F.row_number().over(ranked))
            .where(F.col("r") == 1)
            .select("faa", F.col("implied").alias("inferred_offset_minutes"),
                    F.col("n_flights").cast("long").alias("n_flights"),
                    (F.col("n") / F.col("n_flights")).alias("support"))
            .orderBy("faa"))


INFER_MISSING_OFFSETS_SQL = """
WITH air AS (SELECT faa, CAST(round(tz * 60) AS INTEGER) AS z FROM airports),
fl AS (
  SELECT f.origin, f.dest, ao.z AS oz, ad.z AS dz,
         (f.dep_time // 100) * 60 + f.dep_time % 100 AS dm,
         (f.arr_time // 100) * 60 + f.arr_time % 100 AS am, f.actual_elapsed_time AS el
  FROM flights f JOIN air ao ON f.origin = ao.faa JOIN air ad ON f.dest = ad.faa
  WHERE f.cancelled = 0 AND f.diverted = 0 AND f.actual_elapsed_time IS NOT NULL
    AND f.dep_time BETWEEN 0 AND 2400 AND f.dep_time % 100 <= 59
    AND f.arr_time BETWEEN 0 AND 2400 AND f.arr_time % 100 <= 59
    AND ((ao.z IS NULL) <> (ad.z IS NULL))
), v AS (
  SELECT CASE WHEN dz IS NULL THEN dest ELSE origin END AS faa,
         CASE WHEN dz IS NULL THEN (((am - (dm - oz + el)) % 1440) + 1440) % 1440
              ELSE (((dm - (am - dz - el)) % 1440) + 1440) % 1440 END AS imp
  FROM fl
), c AS (
  SELECT faa, CASE WHEN imp >= 720 THEN imp - 1440 ELSE imp END AS implied, count(*) AS n
  FROM v GROUP BY 1, 2
)
SELECT faa, CAST(implied AS INTEGER) AS inferred_offset_minutes, CAST(tot AS BIGINT) AS n_flights,
       n / tot AS support
FROM (SELECT *, sum(n) OVER (PARTITION BY faa) AS tot,
             row_number() OVER (PARTITION BY faa ORDER BY n DESC, implied) AS r FROM c)
WHERE r = 1
"""

# The instant at which each zone's offset is compared with the fixed offset.
ZONE_CHECK_INSTANT = "2024-01-15 12:00:00"


def zone_offset_minutes(zone: Column, at_utc: str = ZONE_CHECK_INSTANT) -> Column:
    """UTC offset in minutes of a (valid) zone at a UTC instant."""
    instant = F.lit(at_utc).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), zone, instant)
    return ntz_epoch_minutes(local) - ntz_epoch_minutes(instant)


def airport_zone_consistency(a: DataFrame) -> DataFrame:
    """Airports whose offset or zone is missing, whose zone is unknown, or whose offset disagrees.

    The first applying issue is reported, in the order missing_tz,
    missing_zone, unknown_zone, offset_mismatch; airports without an issue
    are absent. The zone offset is only evaluated for recognised zones.
    """
    zone = F.col("tzone")
    issue = (F.when(F.col("tz").isNull(), "missing_tz")
             .when(zone.isNull(), "missing_zone")
             .when(~zone_known(zone), "unknown_zone")
             .when(F.col("tz") * 60 != zone_offset_minutes(zone), "offset_mismatch"))
    return (a.select("faa", "tz", "tzone", issue.alias("issue"))
            .where(F.col("issue").isNotNull()).orderBy("faa"))


# ---------------------------------------------------------------- routes

PERCENTILE_ACCURACY = 1000


def route_duration_quantiles(f: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per directed route: completed flights and approximate 50th, 80th and 95th elapsed times.

    ``percentile_approx`` keeps a mergeable quantile summary per route per
    task; its rank error is at most ``n_flights / accuracy``, and every value
    returned is one of the route's elapsed times.
    """
    done = f.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                   & F.col("actual_elapsed_time").isNotNull())
    q = F.percentile_approx("actual_elapsed_time", [0.5, 0.8, 0.95], accuracy)
    return (done.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("n_flights"), q.alias("q"))
            .select("origin", "dest", "n_flights",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p80"),
                    F.col("q")[2].cast("int").alias("p95"))
            .orderBy("origin", "dest"))


# ---------------------------------------------------------------- stored report


def causes_from_histogram(hist: DataFrame) -> DataFrame:
    """The five-cause breakdown computed from a difference histogram (diff_minutes, num_flights)."""
    d = F.col("diff_minutes")
    cause = (F.when(d.isNull(), "data_gap").when(F.abs(d) <= 1, "match")
             .when(d.isin(-60, 60), "dst").when(d.isin(-1380, -1440, -1500), "rollover")
             .otherwise("other"))
    n = F.col("num_flights")
    counts = hist.agg(F.coalesce(F.sum(n), F.lit(0)).alias("total"),
                      *[F.coalesce(F.sum(F.when(cause == c, n)), F.lit(0)).alias(c) for c in CAUSES])
    rows = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).cast("long").alias("num_flights"))
                     for c in CAUSES])
    return (counts.select("total", F.inline(rows))
            .select("cause", "num_flights",
                    percent_half_up(F.col("num_flights"), F.col("total")).alias("percent")))


def rate_from_histogram(hist: DataFrame, tolerance: int = 1) -> DataFrame:
    """The mismatch-rate row, plus NULL differences, computed from a difference histogram."""
    d, n = F.col("diff_minutes"), F.col("num_flights")
    total = F.coalesce(F.sum(n), F.lit(0)).cast("long")
    different = F.coalesce(F.sum(F.when(F.abs(d) > tolerance, n)), F.lit(0)).cast("long")
    return hist.agg(total.alias("total_flights"), different.alias("different_flights"),
                    percent_half_up(different, total).alias("percent_different"),
                    F.coalesce(F.sum(F.when(d.isNull(), n)), F.lit(0)).cast("long")
                    .alias("null_diffs"))


def flight_audit_report(spark: SparkSession, root: str, target: str,
                        view_prefix: str = "audit") -> DataFrame:
    """End-to-end UTC duration audit stored under ``target``.

    Reads flights and airports with their declared schemas, publishes the
    typed UTC view and the difference view (``<prefix>_utc_flight_times``,
    ``<prefix>_utc_duration_diff``), writes the difference histogram to
    ``target/histogram`` and the cause breakdown to ``target/causes``, and
    returns the mismatch rate with the count of NULL differences. Flights are
    scanned once: causes and rate are derived from the written histogram.
    """
    f = read_table(spark, root, "flights")
    a = read_table(spark, root, "airports")
    publish_view(utc_flight_times(f, a), f"{view_prefix}_utc_flight_times")
    diffs = publish_view(utc_frame(f, a).select(
        "flight_date", "origin", "dest", "flight_duration_f", "actual_elapsed_time_f",
        "diff_interval", "origin_tz", "dest_tz"), f"{view_prefix}_utc_duration_diff")
    base = target.rstrip("/")
    write_snapshot(diff_histogram(diffs).coalesce(1), f"{base}/histogram")
    hist = spark.read.parquet(f"{base}/histogram")
    write_snapshot(causes_from_histogram(hist).coalesce(1), f"{base}/causes")
    return rate_from_histogram(hist)


FLIGHT_AUDIT_REPORT_SQL = """
WITH air AS (SELECT faa, CAST(round(tz * 60) AS INTEGER) AS z FROM airports),
base AS (
  SELECT f.actual_elapsed_time AS el,
         (((CASE WHEN f.dep_time BETWEEN 0 AND 2400 AND f.dep_time % 100 <= 59
                 THEN (f.dep_time // 100) * 60 + f.dep_time % 100 END - ao.z) % 1440) + 1440) % 1440 AS du,
         (((CASE WHEN f.arr_time BETWEEN 0 AND 2400 AND f.arr_time % 100 <= 59
                 THEN (f.arr_time // 100) * 60 + f.arr_time % 100 END - ad.z) % 1440) + 1440) % 1440 AS au
  FROM flights f JOIN air ao ON f.origin = ao.faa JOIN air ad ON f.dest = ad.faa
  WHERE f.cancelled = 0 AND f.diverted = 0 AND f.dep_time IS NOT NULL AND f.arr_time IS NOT NULL
    AND f.actual_elapsed_time IS NOT NULL
), d AS (SELECT (CASE WHEN au - du < 0 THEN au - du + 1440 ELSE au - du END) - el AS diff FROM base)
SELECT count(*) AS total_flights, count(*) FILTER (WHERE abs(diff) > 1) AS different_flights,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE abs(diff) > 1) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 END AS percent_different,
       count(*) FILTER (WHERE diff IS NULL) AS null_diffs
FROM d
"""

# ---------------------------------------------------------------- expected elapsed time

# Pseudo-count pulling a small cell's mean toward its parent level.
SHRINKAGE = 10.0
LEVELS = (("origin", "dest"), ("origin", "dest", "airline"),
          ("origin", "dest", "airline", "season"),
          ("origin", "dest", "airline", "season", "sched_dep_hour"))


def season_of(month: Column) -> Column:
    """Meteorological season name of a month number."""
    expr = F.when(month.isin(12, 1, 2), "winter").when(month.isin(3, 4, 5), "spring")
    return expr.when(month.isin(6, 7, 8), "summer").otherwise("autumn")


def elapsed_features(f: DataFrame) -> DataFrame:
    """Completed flights with the model's features: route, distance, airline, season, scheduled hour."""
    return (f.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                    & F.col("actual_elapsed_time").isNotNull())
            .select("origin", "dest", "distance", "airline",
                    season_of(F.month("flight_date")).alias("season"),
                    F.when(valid_clock("sched_dep_time"), clock_hours("sched_dep_time") % 24)
                    .alias("sched_dep_hour"),
                    "actual_elapsed_time"))


@dataclass
class ElapsedModel:
    """A least-squares line on distance, refined by shrunken means per level of ``LEVELS``."""

    line: Column
    levels: list[DataFrame]

    def base(self, distance: Column) -> Column:
        return self.line["a"] + self.line["b"] * distance


def fit_elapsed_model(features: DataFrame, k: float = SHRINKAGE) -> ElapsedModel:
    """Fit the model with aggregations only.

    The finest cells are one aggregation over the flights, checkpointed to the
    session's shared folder (one row per cell, far fewer than the flights);
    the line and every coarser level are roll-ups of the checkpoint, so the
    flights are read once.
    Each level's estimate is ``(sum + k * parent) / (n + k)``: a cell with many
    flights keeps its own mean, a sparse one leans on the coarser level, and a
    route leans on the line value for its distance.
    """
    x, y = F.col("distance").cast("double"), F.col("actual_elapsed_time").cast("double")
    cells = features.groupBy(*LEVELS[-1]).agg(
        F.sum(y).alias("s"), F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    shared_dir(features.sparkSession)
    cells = cells.checkpoint()
    sums = cells.agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("s").alias("sy"),
                     F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    line = (sums.select(slope.alias("b"), "n", "sx", "sy")
            .select(F.struct(((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")).alias("a"),
                             F.col("b").alias("b")))
            .scalar())
    model = ElapsedModel(line, [])
    parent: DataFrame | None = None
    parent_keys: tuple[str, ...] = ()
    for keys in LEVELS:
        stats = cells.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"),
                                         F.sum("sx").alias("sx"))
        if parent is None:
            joined, prior = stats, model.base(F.col("sx") / F.col("n"))
        else:
            joined, prior = stats.join(parent, list(parent_keys)), F.col("parent")
        level = joined.select(*keys, "n", ((F.col("s") + k * prior) / (F.col("n") + k))
                              .alias("estimate"))
        model.levels.append(level)
        parent = level.select(*keys, F.col("estimate").alias("parent"))
        parent_keys = keys
    return model


def predict_elapsed(model: ElapsedModel, flights: DataFrame) -> DataFrame:
    """Expected elapsed minutes for flights (with the ``elapsed_features`` columns).

    Each flight takes the finest level that knows its cell, else the line
    value for its distance. Level tables are joined on their keys; they hold
    one row per cell, far fewer than the flights.
    """
    out = flights
    names = []
    for idx, (keys, level) in enumerate(zip(LEVELS, model.levels)):
        name = f"_est{idx}"
        out = out.join(level.select(*keys, F.col("estimate").alias(name)), list(keys), "left")
        names.append(name)
    fallback = model.base(F.col("distance").cast("double"))
    return (out.withColumn("predicted", F.coalesce(*[F.col(n) for n in reversed(names)], fallback))
            .drop(*names))


def predicted_elapsed_time(f: DataFrame, a: DataFrame, k: float = SHRINKAGE) -> DataFrame:
    """Expected gate-to-gate minutes per route, airline, season and scheduled departure hour.

    Routes with a code missing from the airport list are left out.

    ``proposed_schedule`` rounds the estimate up to whole minutes, as a
    starting point for scheduled block times.
    """
    codes = bounded_broadcast(a.select("faa").distinct())
    known = (f.join(codes.withColumnRenamed("faa", "origin"), "origin", "left_semi")
             .join(codes.withColumnRenamed("faa", "dest"), "dest", "left_semi"))
    finest = fit_elapsed_model(elapsed_features(known), k).levels[-1]
    return (finest.select(*LEVELS[-1], F.col("n").alias("n_flights"),
                          F.col("estimate").alias("predicted_elapsed_time"),
                          F.ceil("estimate").cast("int").alias("proposed_schedule"))
            .orderBy(*LEVELS[-1]))
