import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import (
    chi2_upper_tail,
    coerce_numeric,
    normal_two_sided,
    parse_iso_date,
    percent,
    round_half_even,
)


def test_coerce_numeric_accepts_only_plain_decimal_literals(spark):
    df = spark.createDataFrame(
        [("3.0",), ("1e3",), ("1,5",), ("12d",), ("NaN",), ("-4",), ("+2.5E-1",), (" 7",), ("0x1p3",), ("",), (None,), ("Infinity",)],
        "s string",
    )
    got = [r[0] for r in df.select(coerce_numeric("s")).collect()]
    assert got == [3.0, 1000.0, None, None, None, -4.0, 0.25, None, None, None, None, None]


def test_parse_iso_date_keeps_null_and_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2024-01-01",), (None,)], "d string").select(parse_iso_date("d").alias("d"))
    assert [r.d.isoformat() if r.d else None for r in ok.collect()] == ["2024-01-01", None]
    bad = spark.createDataFrame([("2024-13-01",)], "d string").select(parse_iso_date("d"))
    with pytest.raises(Exception):
        bad.collect()


def test_round_half_even_rounds_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.5, -0.12]


def test_percent_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 4), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [25.0, None]


def test_p_values_match_closed_forms(spark):
    df = spark.createDataFrame([(1.0, 1), (3.84, 1), (5.99, 2), (0.0, 3), (2.0, 0)], "x double, k long")
    got = [r[0] for r in df.select(chi2_upper_tail(F.col("x"), F.col("k"))).collect()]
    # df=1: erfc(sqrt(x/2)); df=2: exp(-x/2); x=0: 1; dof 0: 1
    assert got[0] == pytest.approx(math.erfc(math.sqrt(0.5)), abs=1e-12)
    assert got[1] == pytest.approx(math.erfc(math.sqrt(3.84 / 2)), abs=1e-12)
    assert got[2] == pytest.approx(math.exp(-5.99 / 2), abs=1e-12)
    assert got[3] == 1.0 and got[4] == 1.0
    z = spark.createDataFrame([(1.959963984540054,), (0.0,)], "z double")
    p = [r[0] for r in z.select(normal_two_sided(F.col("z"))).collect()]
    assert p[0] == pytest.approx(0.05, abs=1e-12) and p[1] == 1.0
