"""Approximate profiles against exact brute-force answers computed in Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from custos.plans import jobs
from custos.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    rows = tables.read_review_rows(spark, data_dir).select(
        "business_id", "reviewer_id", "review_content"
    ).collect()
    return data_dir, rows


def test_distinct_reviewers_within_five_percent(spark, case):
    data_dir, rows = case
    exact = defaultdict(set)
    for r in rows:
        exact[r["business_id"]]
        if r["reviewer_id"] is not None:
            exact[r["business_id"]].add(r["reviewer_id"])
    got = {r["business_id"]: r["reviewers"] for r in jobs.distinct_reviewers_by_business(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for business, reviewers in exact.items():
        assert abs(got[business] - len(reviewers)) <= 0.05 * len(reviewers)


def test_top_businesses_hold_at_least_one_percent(spark, case):
    data_dir, rows = case
    counts = Counter(r["business_id"] for r in rows if r["business_id"] is not None)
    total = len(rows)
    got = {r["business_id"]: r["share"] for r in jobs.top_businesses(spark, data_dir).collect()}
    for business, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert business in got
        if share < 0.009:
            assert business not in got
        if business in got:
            assert abs(got[business] - share) <= 0.05 * share


def test_length_quantiles_within_rank_error(spark, case):
    data_dir, rows = case
    lengths = sorted(len(r["review_content"]) for r in rows if r["review_content"] is not None)
    n = len(lengths)
    got = {r["q"]: r["length_at"] for r in jobs.content_length_quantiles(spark, data_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        lo = sum(1 for x in lengths if x < value)
        hi = sum(1 for x in lengths if x <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
