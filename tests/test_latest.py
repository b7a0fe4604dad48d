"""Keeping the latest version of each review: choice, NULL keys and laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from custos.operators.latest import keep_latest
from custos.operators.standardize import standardize
from custos.sources import tables
from rows import DAY1, DAY2, raw_frame, raw_row


def test_undated_row_loaded_later_wins(spark):
    df = standardize(
        raw_frame(
            spark,
            [raw_row(review_id="a", title="dated", date="2024-02-01", received=DAY1),
             raw_row(review_id="a", title="undated", date=None, received=DAY2)],
        )
    )
    assert [r["review_title"] for r in keep_latest(df).collect()] == ["undated"]


def test_null_ids_form_one_group_and_repeats_collapse(spark):
    df = standardize(
        raw_frame(spark, [raw_row(review_id=None), raw_row(review_id=None, title="x"),
                          raw_row(review_id="b"), raw_row(review_id="b")])
    )
    got = keep_latest(df).collect()
    assert sorted((r["review_id"] or "") for r in got) == ["", "b"]


def test_ties_break_on_other_columns(spark):
    df = standardize(
        raw_frame(spark, [raw_row(review_id="a", title="A"), raw_row(review_id="a", title="B"),
                          raw_row(review_id="a", title=None)])
    )
    assert keep_latest(df).first()["review_title"] == "B"


def test_idempotent_and_order_free_on_odd_rows(spark, odd_dir):
    typed = standardize(tables.read_review_rows(spark, odd_dir))
    once = keep_latest(typed)
    twice = keep_latest(once)
    reordered = keep_latest(typed.orderBy("review_content").repartition(7))
    as_set = Counter(map(tuple, once.collect()))
    assert as_set == Counter(map(tuple, twice.collect()))
    assert as_set == Counter(map(tuple, reordered.collect()))
    assert len(as_set) == typed.select("review_id").distinct().count()


ids = st.sampled_from(["a", "b", "A", None])
dates = st.sampled_from([None, "2024-01-01", "2024-01-02 00:00:00+0100", "bad"])
titles = st.sampled_from([None, "x", "y"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ids, dates, titles, st.booleans()), min_size=1, max_size=8))
def test_matches_brute_force(spark, cases):
    rows = [raw_row(review_id=i, date=d, title=t, received=DAY2 if later else DAY1)
            for i, d, t, later in cases]
    typed = standardize(raw_frame(spark, rows))
    all_rows = typed.collect()
    columns = typed.columns

    def key(r):
        recency = r["review_date"] or r["last_updated"]
        rest = tuple((v is not None, v) for c, v in zip(columns, r) if c != "last_updated")
        return ((recency is not None, recency), (r["last_updated"] is not None, r["last_updated"]), rest)

    best = {}
    for r in all_rows:
        k = r["review_id"]
        if k not in best or key(r) > key(best[k]):
            best[k] = r
    assert Counter(map(tuple, keep_latest(typed).collect())) == Counter(map(tuple, best.values()))
    assert isinstance(DAY1, dt.datetime)
