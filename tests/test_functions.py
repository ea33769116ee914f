"""Column expressions: HHMM clocks, UTC shifts and exact half-up rounding."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.functions.clocks import (clock_minutes, clock_text, hhmm_minutes, minutes_text,
                                        offset_minutes, rolled_duration, utc_minutes)
from tallybook.functions.exact import half_up_div, percent_half_up
from tallybook.functions.statistics import student_t_p_value
from tallybook.plans import flights
from tallybook.sources.tables import read_table
from tests.conftest import sf_dir


def test_clock_decoding(spark):
    df = spark.createDataFrame([(845,), (0,), (2400,), (975,), (2401,), (-5,), (None,)], "v int")
    rows = df.select("v", hhmm_minutes("v").alias("plain"), clock_minutes("v").alias("m"),
                     clock_text("v").alias("t")).collect()
    got = {r["v"]: (r["plain"], r["m"], r["t"]) for r in rows}
    assert got[845] == (525, 525, "08:45:00")
    assert got[0] == (0, 0, "00:00:00")
    assert got[2400] == (1440, 1440, "24:00:00")
    assert got[975] == (615, None, None)
    assert got[2401] == (1441, None, None)
    assert got[-5][1] is None
    assert got[None] == (None, None, None)


def test_utc_shift_and_rollover(spark):
    df = spark.createDataFrame([(600, 5.5), (60, -5.0), (1440, -8.0), (600, None)], "m int, tz double")
    rows = df.select(offset_minutes("tz").alias("z"),
                     utc_minutes(F.col("m"), offset_minutes("tz")).alias("u")).collect()
    assert [(r["z"], r["u"]) for r in rows] == [(330, 270), (-300, 360), (-480, 480), (None, None)]
    d = spark.createDataFrame([(100, 1380)], "a int, b int")
    r = d.select(rolled_duration(F.col("a"), F.col("b")).alias("x"),
                 rolled_duration(F.col("a"), F.col("b"), False).alias("y"),
                 minutes_text(F.col("b")).alias("t")).first()
    assert (r["x"], r["y"], r["t"]) == (160, -1280, "23:00:00")


def test_half_up_is_exact(spark):
    # 1.005 / 1 and 2.675 / 1 are ties at two places; 0.125 / 1 at two places too.
    df = spark.createDataFrame(
        [(Decimal("1.005"), 1), (Decimal("2.675"), 1), (Decimal("-2.675"), 1),
         (Decimal("10.00"), 3), (Decimal("20.00"), 3), (Decimal("5.00"), 0), (None, 2)],
        "x decimal(12,3), n long")
    got = [r[0] for r in df.select(half_up_div(F.col("x"), F.col("n"), 2, 16)).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("-2.68"), Decimal("3.33"),
                   Decimal("6.67"), None, None]


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (2, 3), (0, 0), (5, 5)], "p long, t long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("t"))).collect()]
    assert got == [12.5, 3.13, 66.67, None, 100.0]


def test_strict_clock_text_raises(spark):
    import pytest
    from pyspark.errors import PySparkException

    ok = spark.createDataFrame([(845,), (None,)], "v int")
    assert [r[0] for r in ok.select(clock_text("v", strict=True)).collect()] == ["08:45:00", None]
    bad = spark.createDataFrame([(999,)], "v int")
    with pytest.raises(PySparkException):
        bad.select(clock_text("v", strict=True)).collect()


def test_composite_primary_key(spark):
    from tallybook.operators.keys import primary_key_violations

    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None)], "a long, b long")
    got = sorted((r["key_value"] or "", r["n_rows"], r["violation"])
                 for r in primary_key_violations(df, "t", ["a", "b"]).collect())
    assert got == [("", 2, "null"), ("1|1", 2, "duplicate")]


def test_student_t_p_values_match_a_printed_table(spark):
    """Critical values of the two-sided test from printed tables of Student's t."""
    table = [(12.706, 1, 0.05), (2.228139, 10, 0.05), (2.0452, 29, 0.05), (1.9600, 10_000_000, 0.05), (3.1693, 10, 0.01), (2.7564, 29, 0.01), (0.0, 7, 1.0), (-2.228139, 10, 0.05)]
    df = spark.createDataFrame([(*r[:2], r[2]) for r in table] + [(None, 3, None)], "t double, dof long, p double")
    for r in df.select("p", student_t_p_value(F.col("t"), F.col("dof").cast("double")).alias("found")).collect():
        assert r["found"] == (None if r["p"] is None else pytest.approx(r["p"], abs=2e-5))


def test_bias_of_all_airlines_equals_the_paired_test(spark):
    f, a = (read_table(spark, sf_dir("sf0.001"), t) for t in ("flights", "airports"))
    rows = flights.airline_duration_bias(f, a).collect()
    whole = next(r for r in rows if r["airline"] is None)
    paired = flights.paired_duration_t(f, a).first()
    assert whole["n"] == paired["n"] == sum(r["n"] for r in rows) - whole["n"]
    assert (whole["mean_diff"], whole["t_statistic"]) == pytest.approx((paired["mean_diff"], paired["t_statistic"]))
    assert [tuple(r) for r in flights.airline_duration_bias(f.limit(0), a).collect()] == [(None, 0, None, None, None)]
