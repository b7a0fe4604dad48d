"""Readers of raw text and masks, on edge cases built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custos.functions import mask_hash, mask_ip, mask_redact, parse_rating, parse_review_date, utc_date
from custos.functions.parsing import is_integer_text

UTC = dt.timezone.utc


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4", 4), (" 4 ", 4), ("4.5", 4), ("-4.9", -4), ("+3", 3), ("0099", 99), ("5.0", 5),
        ("", None), ("x", None), ("1e1", None), (".5", None), ("99999999999", None),
        ("4,5", None), ("five", None), ("\t2\n", 2), (None, None),
    ],
)
def test_rating_reader(spark, text, expected):
    got = one_column(spark, [text]).select(parse_rating("v")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, integer",
    [(" 4 ", True), ("+3", True), ("-7", True), ("4.5", False), ("4.0", False), ("five", False),
     ("4,5", False), ("", False), ("99999999999", False), ("2147483647", True), ("2147483648", False)],
)
def test_integer_text(spark, text, integer):
    assert one_column(spark, [text]).select(is_integer_text("v")).first()[0] is integer


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-10-17 10:43:39+0200", dt.datetime(2024, 10, 17, 8, 43, 39, tzinfo=UTC)),
        ("2024-10-17 10:43:39+02:00", dt.datetime(2024, 10, 17, 8, 43, 39, tzinfo=UTC)),
        ("2024-10-17T10:43:39Z", dt.datetime(2024, 10, 17, 10, 43, 39, tzinfo=UTC)),
        ("2024-10-17 10:43:39", dt.datetime(2024, 10, 17, 10, 43, 39, tzinfo=UTC)),
        ("2024-10-17 10:43:39.25-05:00", dt.datetime(2024, 10, 17, 15, 43, 39, 250000, tzinfo=UTC)),
        ("2024-10-17 10:43:39.123456+0000", dt.datetime(2024, 10, 17, 10, 43, 39, 123456, tzinfo=UTC)),
        (" 2024-04-08 21:28:35-0500 ", dt.datetime(2024, 4, 9, 2, 28, 35, tzinfo=UTC)),
        ("2024-10-17", dt.datetime(2024, 10, 17, tzinfo=UTC)),
        ("17/10/2024", None), ("2024-02-30", None), ("2023-02-29 00:00:00", None),
        ("2024-06-31 23:59:59-0500", None), ("2024-01-01 24:00:00", None), ("junk", None),
        ("", None), ("2024-01-01Z", None), ("2024-01-01 10:00:00.1234567", None),
        ("2024-01-01 10:00:00+19:00", None), ("0000-00-00", None), (None, None),
    ],
)
def test_date_reader(spark, text, expected):
    got = one_column(spark, [text]).select(F.unix_micros(parse_review_date("v"))).first()[0]
    want = None if expected is None else (expected - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    assert got == want


def test_readers_ignore_session_time_zone(spark):
    df = spark.createDataFrame(
        [("2024-10-17", dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC))], "v string, ts timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(F.unix_micros(parse_review_date("v")), utc_date("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == 1729123200 * 1_000_000
    assert row[1] == dt.date(2024, 1, 1)


def test_masks(spark):
    df = one_column(
        spark, ["a@example.com", "10.0.0.1", "10.0.0.255", "2001:db8::ff", "10.0.0.1234", "10.0.0.1 ", None]
    )
    rows = df.select("v", mask_hash("v"), mask_ip("v"), mask_redact("v")).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    assert got["a@example.com"][0] == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert got["10.0.0.1"][1] == "10.0.0.***"
    assert got["10.0.0.255"][1] == "10.0.0.***"
    for odd in ("2001:db8::ff", "10.0.0.1234", "10.0.0.1 "):
        assert got[odd][1] == "[REDACTED]"
    assert got[None] == (None, None, "[REDACTED]")
