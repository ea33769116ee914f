"""Flights as true instants, comparable across time zones and midnight, and the sequence of each aircraft.

The departure day follows from the schedule: the scheduled local time plus the
delay, so a flight that leaves after midnight gets the next day. The arrival is the first
time its clock shows the arrival time, in the destination's zone, after departure.

Scale notes. Zone offsets come from a table of zones and days whose size does not
depend on the flights (see ``flights.zone_day_offsets``) and are broadcast after a
size check; only days with a clock change ask the zone rules per flight. Records are shuffled
once, to drop re-sent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.clocks import MINUTES_PER_DAY, clock_minutes
from tallybook.operators.joins import fits_broadcast
from tallybook.plans.flights import _shift_name, departure_delay_minutes, local_to_utc_minutes, zone_known, zone_offsets_for
from tallybook.plans.quality import FLIGHT_RECORD, clocks_ok
from tallybook.sources.versioned import read_latest, write_version

#: Days after the local departure date on which a flight may arrive; crossing the date line can lose a day.
ARRIVAL_DAYS = (-1, 0, 1, 2)


def flown_records(f: DataFrame) -> DataFrame:
    """Flights that took off and landed where planned, re-sent records once."""
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()
    return f.where(flown).select(*FLIGHT_RECORD).distinct()


def _with_zones(records: DataFrame, a: DataFrame) -> DataFrame:
    """The records with the time zones of both airports (oz, dz) and whether clocks, codes and zones can be used."""
    zones = a.select("faa", F.when(zone_known(F.col("tzone")), F.col("tzone")).alias("zone"))
    zones = F.broadcast(zones) if fits_broadcast(a) else zones
    return (records.join(zones.toDF("origin", "oz"), "origin", "left").join(zones.toDF("dest", "dz"), "dest", "left")
            .withColumn("usable", clocks_ok() & F.col("oz").isNotNull() & F.col("dz").isNotNull()))


def _minute(clock: str) -> Column:
    return clock_minutes(clock) % MINUTES_PER_DAY


def flight_instants(records: DataFrame, a: DataFrame) -> DataFrame:
    """dep_at and arr_at of every record with usable clocks, codes and zones; the others are left out.

    A local time skipped by a clock change moves forward by the gap, a repeated one is the earlier of both.
    """
    offsets = zone_offsets_for(records, a)
    rows = (_with_zones(records, a).where("usable")
            # 2400 and 0 are the same minute, also for the delay.
            .withColumn("raw", _minute("dep_time") - _minute("sched_dep_time"))
            .withColumn("dep_delay_minutes", F.when(F.col("raw") < -719, F.col("raw") + MINUTES_PER_DAY)
                        .when(F.col("raw") > 720, F.col("raw") - MINUTES_PER_DAY).otherwise(F.col("raw")).cast("int"))
            .withColumn("local", _minute("sched_dep_time") + F.col("dep_delay_minutes"))
            .withColumn("day", F.date_add("flight_date", F.floor(F.col("local") / MINUTES_PER_DAY).cast("int"))))
    days = offsets.withColumnRenamed("d", "day")
    days = F.broadcast(days) if fits_broadcast(offsets) else days
    at_origin = days.select(F.col("tzone").alias("oz"), "day", F.col(_shift_name(0)).alias("o"))
    at_dest = days.select(F.col("tzone").alias("dz"), "day", *[F.col(_shift_name(k)) for k in ARRIVAL_DAYS])
    rows = rows.join(at_origin, ["oz", "day"], "left").join(at_dest, ["dz", "day"], "left")
    rows = rows.withColumn("dep", local_to_utc_minutes(F.col("day"), F.pmod("local", F.lit(MINUTES_PER_DAY)), F.col("oz"), F.col("o")))
    arrivals = [local_to_utc_minutes(F.date_add("day", k), _minute("arr_time"), F.col("dz"), F.col(_shift_name(k))) for k in ARRIVAL_DAYS]
    rows = rows.withColumn("arr", F.array_min(F.filter(F.array(*arrivals), lambda at: at >= F.col("dep"))))
    return rows.select("flight_date", "airline", "fl_num", "tail_num", "origin", "dest", F.timestamp_seconds(F.col("dep") * 60).alias("dep_at"),
                       F.timestamp_seconds(F.col("arr") * 60).alias("arr_at"), "dep_delay_minutes", (F.col("arr") - F.col("dep")).cast("int").alias("elapsed_minutes"),
                       "actual_elapsed_time")


def load_flight_instants(f: DataFrame, a: DataFrame, target: str) -> DataFrame:
    """Write the instants to ``target/instants`` and records without usable clocks, codes or zones to ``target/quarantine``.

    The distinct records are written once to ``target/records`` and read back for both. Each is a new
    version of its table, so the load can be repeated.
    """
    spark = f.sparkSession
    write_version(flown_records(f), f"{target}/records")
    records = read_latest(spark, f"{target}/records")
    write_version(_with_zones(records, a).where("NOT usable").select(*FLIGHT_RECORD), f"{target}/quarantine")
    write_version(flight_instants(records, a), f"{target}/instants")
    return read_latest(spark, f"{target}/instants")


def aircraft_sequence_audit(instants: DataFrame) -> DataFrame:
    """Whether each aircraft could have flown its flights one after another.

    The previous flight is the latest to depart strictly earlier. ``finding`` is "overlap" if the aircraft was
    still in the air or departs twice at once, "first" without a previous flight, "moved" if
    it starts elsewhere than it landed, else "possible". Flights without a tail number are left out.
    """
    # Flights that depart at once share their previous flight and are told apart by nothing else, so
    # the window runs over departures and only the join back to the flights is by row.
    departures = (instants.where(F.col("tail_num").isNotNull()).groupBy("tail_num", "dep_at")
                  .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("arr_at", "dest")).alias("last"), F.max("arr_at").alias("landed")))
    by_time = Window.partitionBy("tail_num").orderBy("dep_at")
    departures = departures.select("tail_num", "dep_at", "n", F.lag("last").over(by_time).alias("previous"),
                                   F.max("landed").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("busy_until"))
    finding = (F.when((F.col("n") > 1) | F.coalesce(F.col("busy_until") > F.col("dep_at"), F.lit(False)), "overlap")
               .when(F.col("previous").isNull(), "first").when(F.col("previous.dest") != F.col("origin"), "moved").otherwise("possible"))
    ground = ((F.unix_seconds("dep_at") - F.unix_seconds("previous.arr_at")) / 60).cast("int")
    return (instants.join(departures, ["tail_num", "dep_at"])
            .select("flight_date", "airline", "fl_num", "tail_num", "origin", "dest", "dep_at", "arr_at", F.col("previous.dest").alias("previous_dest"),
                    F.col("previous.arr_at").alias("previous_arr_at"), ground.alias("ground_minutes"), finding.alias("finding")))
