"""Small raw review rows built for tests, including odd ones."""

from __future__ import annotations

import datetime as dt

from custos.schema import RAW_SCHEMA

UTC = dt.timezone.utc
DAY1 = dt.datetime(2024, 3, 1, 9, 0, tzinfo=UTC)
DAY2 = dt.datetime(2024, 3, 2, 9, 0, tzinfo=UTC)


def raw_row(
    review_id="r1",
    name="Ana Lee",
    title="Good",
    rating="5",
    content="Great service",
    ip="10.0.0.1",
    business="b1",
    business_name="Shop",
    reviewer="u1",
    email="ana@example.com",
    country="Norway",
    date="2024-02-01 10:00:00+0000",
    batch=1,
    received=DAY1,
):
    return (review_id, name, title, rating, content, ip, business, business_name, reviewer, email,
            country, date, batch, received)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
