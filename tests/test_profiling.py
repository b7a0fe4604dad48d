"""Profiles of deliveries against expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from custos.operators import profiling
from custos.operators.setops import table_diff
from custos.operators.standardize import standardize
from rows import DAY1, DAY2, raw_frame, raw_row


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_table_diff_counts_repeats(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), ("same", None)], "k string, v int")
    right = spark.createDataFrame([(1, "a"), (3, "new"), (3, "new"), (None, "same")], "v int, k string")
    assert rows_of(table_diff(left, right)) == [
        ("left_only", "a", 1), ("left_only", "a", 1), ("left_only", None, 2), ("right_only", "new", 3), ("right_only", "new", 3),
    ]


def test_duplicate_review_ids(spark):
    rows = [
        raw_row("twice"), raw_row("twice", batch=2),
        raw_row("moved", title="a", content="bc"), raw_row("moved", title="ab", content="c"),
        raw_row("null", title=None), raw_row("null", title=""), raw_row("null", title=None),
        raw_row("once"), raw_row(None), raw_row(None),
    ]
    assert rows_of(profiling.duplicate_review_ids(raw_frame(spark, rows))) == [("moved", 2, 1, 2), ("null", 3, 1, 2), ("twice", 2, 2, 1)]


def test_cross_day_duplicates(spark):
    rows = [raw_row("a"), raw_row("a", received=DAY2), raw_row("b"), raw_row("b"), raw_row(None), raw_row(None, received=DAY2)]
    assert rows_of(profiling.cross_day_duplicates(raw_frame(spark, rows))) == [("a", 2, DAY1.date(), DAY2.date())]


def test_batch_reconcile(spark):
    manifest = spark.createDataFrame([(1, 2), (2, 5), (3, None), (4, 0)], "batch_id bigint, declared_rows bigint")
    rows = [raw_row("a"), raw_row("b"), raw_row("c", batch=2), raw_row("d", batch=3)]
    assert rows_of(profiling.batch_reconcile(manifest, raw_frame(spark, rows))) == [
        (1, 2, 2, "match"), (2, 5, 1, "mismatch"), (3, None, 1, "undeclared"), (4, 0, 0, "match"),
    ]


def test_rating_trend_weighs_every_review_alike(spark):
    rows = [
        raw_row("1", rating="5", date="2024-01-31 23:30:00+0000"), raw_row("2", rating="1", date="2024-02-01 00:30:00+0000"),
        raw_row("3", rating="3", date="2024-02-10"), raw_row("4", rating=None, date="2024-03-01"),
        raw_row("5", rating="2", date=None), raw_row("6", business=None, rating=None, date="2024-03-01"),
    ]
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert rows_of(profiling.rating_trend(standardize(raw_frame(spark, rows)))) == sorted([
        ("b1", january, 1, 1, 5.0, 5.0), ("b1", february, 2, 2, 2.0, 3.0), ("b1", march, 1, 0, None, 3.0),
        ("b1", None, 1, 1, 2.0, None), (None, march, 1, 0, None, None),
    ], key=repr)
