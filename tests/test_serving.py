"""Answering logged requests: counts and exports against brute force."""

from __future__ import annotations

import pytest
from custos.operators.standardize import standardize
from custos.plans.jobs import read_policy
from custos.schema import STORED_COLUMNS
from custos.sources import tables
from rows import raw_frame, raw_row

REQUEST_SCHEMA = "request_id bigint, role string, business_id string, reviewer_id string, email_address string"


@pytest.fixture(scope="module")
def policy(spark, small_dir):
    return read_policy(spark, small_dir)


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        raw_row(review_id="1", business="b1", reviewer="u1", email="a@example.com"),
        raw_row(review_id="2", business="b1", reviewer="u2", email="b@example.com"),
        raw_row(review_id="3", business="b2", reviewer="u1", email="a@example.com"),
        raw_row(review_id="4", business=None, reviewer="u3", email=None),
    ]
    return standardize(raw_frame(spark, rows)).select(*STORED_COLUMNS)


# Requests made up for the test, including roles outside the policy.
REQUESTS = [
    (1, "analytics", "b1", None, None),
    (2, "legal", "", "", ""),
    (3, "Legal", "b1", None, None),
    (4, None, None, None, None),
    (5, "marketing", None, "u1", "a@example.com"),
    (6, "data_science", "B1", None, None),
    (7, "analytics", None, None, "a@example.com"),
    (8, "analytics", "b1", None, None),
    (9, "marketing", None, None, None),
]


def brute_count(stored_rows, b, u, e):
    def ok(r):
        return ((not b) or r["business_id"] == b) and ((not u) or r["reviewer_id"] == u) and (
            (not e) or r["email_address"] == e)
    return sum(1 for r in stored_rows if ok(r))


@pytest.mark.parametrize("job", ["reviews_by_business", "reviews_by_reviewer", "reviews_by_email", "reviews_by_filters"])
def test_an_unknown_role_stops_a_lookup_before_reviews_are_read(spark, small_dir, monkeypatch, job):
    from custos.plans import jobs

    monkeypatch.setattr(jobs.tables, "read_review_rows", lambda *a: pytest.fail("reviews were read"))
    with pytest.raises(ValueError):
        getattr(jobs, job)(spark, small_dir, role="visitor")
