"""Column functions on edge-case values (all made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso_date, parse_order_timestamp
from tierflow.functions.masking import mask_email, mask_phone, mask_ssn
from tierflow.functions.money import avg_money, sum_money
from tierflow.functions.regions import region_of_state
from tierflow.functions.text import (capitalized, digits_only, email_domain, email_is_valid,
                                     proper_name, zip5)


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_order_timestamp_pattern(spark):
    got = _one(spark, ["2026-04-01 00:29:23", "2026-04-01T00:58:36.152501", "2026/05/14T10:22",
                       "not available", None, "2026-02-30T00:00:00",
                       "2026-04-01T00:58:36.1234567", "2026-04-01T00:58:36Z"],
               parse_order_timestamp)
    assert got[0] == dt.datetime(2026, 4, 1, 0, 29, 23)
    assert got[1] == dt.datetime(2026, 4, 1, 0, 58, 36, 152501)
    assert got[2:] == [None] * 6


def test_iso_date(spark):
    assert _one(spark, ["1990-01-31", "01/31/1990", None, "1990-02-30"], parse_iso_date) == \
        [dt.date(1990, 1, 31), None, None, None]


def test_names_and_email(spark):
    assert _one(spark, ["mary-JANE", "  joHN smith ", "\tann", None], proper_name) == \
        ["Mary-jane", "John Smith", "\tann", None]
    assert _one(spark, ["a@b.com", "a at b.com", "a@@b.com", "@b.com", "a@b", "a b@c.com", None],
                email_is_valid) == [True, False, False, False, False, False, False]
    assert _one(spark, ["a@b.com", "a@b"], email_domain) == ["b.com", None]


def test_contacts(spark):
    assert _one(spark, ["555-012-3456", "n/a", None], digits_only) == ["5550123456", None, None]
    assert _one(spark, ["01234", "01234-5678", "1234", "01234-56", None], zip5) == \
        ["01234", "01234", None, None, None]
    assert _one(spark, ["gold", "PLATINUM", "Silver", None], capitalized) == \
        ["Gold", "Platinum", "Silver", None]


def test_masks(spark):
    assert _one(spark, ["jo@x.com", "j", None], mask_email) == \
        ["jo***@***.com", "j***@***.com", None]
    assert _one(spark, ["555-012-3456", "12", None], mask_phone) == \
        ["***-***-3456", "***-***-12", None]
    assert _one(spark, ["123-45-6789"], mask_ssn) == ["***-**-6789"]


def test_regions(spark):
    assert _one(spark, ["NY", "ny", "DC", None, " CA"], region_of_state) == \
        ["Northeast", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 2.675), ("b", -2.675), ("c", 0.125), ("c", 0.0)],
                               "g string, v double")
    got = {r["g"]: (r["s"], r["a"]) for r in
           df.groupBy("g").agg(sum_money("v").alias("s"), avg_money("v").alias("a")).collect()}
    assert got["a"] == (2.68, 2.68)
    assert got["b"] == (-2.68, -2.68)
    assert got["c"] == (0.13, 0.06)
