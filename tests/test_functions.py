"""Scalar rules: complete months, calendar days, exact rounding and segment boundaries."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cadenza.functions.dates import calendar_days, complete_days, complete_months
from cadenza.functions.money import rounded_ratio


@pytest.mark.parametrize("start,end,months", [
    ("2020-01-31 00:00:00", "2020-02-01 00:00:00", 0),
    ("2020-01-31 00:00:00", "2020-02-29 00:00:00", 0),
    ("2020-01-31 00:00:00", "2020-03-01 00:00:00", 1),
    ("2020-01-15 18:00:00", "2020-02-15 09:00:00", 0),
    ("2020-01-31 09:00:00", "2020-03-01 00:00:00", 1),
    ("2019-12-31 23:59:59", "2020-12-31 23:59:59", 12),
])
def test_complete_months(spark, start, end, months):
    row = spark.sql(f"SELECT timestamp_ntz'{start}' AS a, timestamp_ntz'{end}' AS b") \
        .select(complete_months(F.col("a"), F.col("b"))).first()
    assert row[0] == months


def test_calendar_days_and_whole_days(spark):
    row = spark.sql("SELECT timestamp_ntz'2020-01-01 23:00:00' AS a, timestamp_ntz'2020-01-02 01:00:00' AS b") \
        .select(calendar_days(F.col("a"), F.col("b")), complete_days(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (1, 0)


@pytest.mark.parametrize("num,den,expected", [
    ("41.00", 40, D("1.03")), ("1.00", 0, None), ("-41.00", 40, D("-1.03")), ("2.05", 2, D("1.03")),
    ("7.00", 3, D("2.33")), ("0.00", 5, D("0.00")),
])
def test_rounded_ratio_is_exact_half_away(spark, num, den, expected):
    row = spark.sql(f"SELECT CAST('{num}' AS DECIMAL(38,2)) AS n, CAST({den} AS BIGINT) AS d") \
        .select(rounded_ratio(F.col("n"), F.col("d"))).first()
    assert row[0] == expected
