"""Scalar functions: exact rounding, zone-free second arithmetic, strict casts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.casts import cast_columns, count_invalid
from quayside.functions.numeric import checked_decimal, rounded_ratio
from quayside.functions.timing import seconds_between


@pytest.mark.parametrize("a,b,scale,want", [
    (201, 200, 2, "1.01"), (1, 200, 2, "0.01"), (1, 201, 2, "0.00"), (-1, 200, 2, "-0.01"),
    (5, 1, 2, "5.00"), (1, 3, 4, "0.3333"), (2, 3, 4, "0.6667"), (-2, 3, 4, "-0.6667"),
    (4999, 1_000_000, 2, "0.00"), (5000, 1_000_000, 2, "0.01"),
])
def test_rounded_ratio_is_exact_half_away_from_zero(spark, a, b, scale, want):
    row = spark.range(1).select(rounded_ratio(F.lit(a), F.lit(b), scale).alias("r")).first()
    assert row["r"] == Decimal(want)


def test_rounded_ratio_of_money(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2)], "a decimal(12,2), n int")
    assert df.select(rounded_ratio("a", "n", 2, num_scale=2)).first()[0] == Decimal("5.03")


def test_rounded_ratio_null_for_zero_count(spark):
    assert spark.range(1).select(rounded_ratio(F.lit(3), F.lit(0))).first()[0] is None


def test_seconds_between_ignores_the_session_zone(spark):
    # a span across a daylight-saving change in the chosen zone
    df = spark.createDataFrame([(datetime(2024, 3, 9, 12, 0, 0), datetime(2024, 3, 11, 12, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(seconds_between("a", "b")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(seconds_between("b", "a")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ny == 172800 and utc == -172800


def test_seconds_between_floors_each_side(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 1


def test_checked_decimal_fails_instead_of_nulling(spark):
    ok = spark.range(1).select(checked_decimal(F.lit(Decimal("9999999999.99")))).first()[0]
    assert ok == Decimal("9999999999.99")
    with pytest.raises(Exception):
        spark.range(1).select(checked_decimal(F.lit(Decimal("10000000000.00")))).collect()


def test_lenient_cast_counts_bad_values(spark):
    text = spark.createDataFrame([("1", "2024-01-01", "x"), ("1.5", "2024", None), (None, "2024-01-01 10:00", "y")],
                                 "i string, d string, s string")
    cols = [("i", T.IntegerType()), ("d", T.DateType()), ("s", T.StringType())]
    assert tuple(count_invalid(text, cols).first()) == (1, 1, 0)
    typed = cast_columns(text, cols, strict=False).collect()
    assert [r["i"] for r in typed] == [1, None, None]
    with pytest.raises(Exception):
        cast_columns(text, cols).collect()
