"""Properties over generated raw rows: partition laws and shape preservation."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from custos.operators import rules as R
from custos.operators.governance import governed_view
from custos.operators.rules import Rule, RuleSet
from custos.operators.standardize import standardize
from custos.plans.jobs import read_policy
from custos.schema import STORED_COLUMNS
from rows import raw_frame, raw_row

RULES = RuleSet(
    (
        Rule("a", "not_null", "review_id", "true"),
        Rule("b", "unique", "review_id", "true"),
        Rule("c", "type", "review_rating", "integer"),
        Rule("d", "allowed_values", "review_rating", "[1,2,3,4,5]"),
        Rule("e", "type", "review_date", "date"),
        Rule("f", "max_date", "review_date", "today"),
        Rule("g", "regex", "email_address", r"^[\w.%+-]+@[\w.-]+\.[A-Za-z]{2,}$"),
        Rule("h", "min_length", "review_content", "5"),
        Rule("i", "primary_key", "review_id", '["review_id"]'),
    )
)

# Made-up field values for the test, including malformed ones.
row = st.builds(
    raw_row,
    review_id=st.sampled_from(["r1", "r2", "R1", " r1", "", None]),
    rating=st.sampled_from(["5", " 4 ", "4.5", "7", "five", "", None, "99999999999"]),
    date=st.sampled_from(["2024-01-01", "2099-01-01 00:00:00Z", "2024-02-30", "junk", None]),
    email=st.sampled_from(["a@example.com", " a@example.com", "bø@example.com", "x", None]),
    content=st.sampled_from(["fine text", "ab", "", None, "ab🙂🙂🙂"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(row, min_size=0, max_size=10))
def test_valid_plus_rejected_is_the_input(spark, rows):
    df = raw_frame(spark, rows)
    kept = Counter(map(tuple, R.apply_rules(df, RULES).collect()))
    rejected = R.quarantine_rejects(df, RULES).collect()
    assert all(r[R.FAILED_RULES] for r in rejected)
    assert kept + Counter(tuple(r)[:-1] for r in rejected) == Counter(map(tuple, df.collect()))


@settings(max_examples=4, deadline=None)
@given(st.lists(row, min_size=0, max_size=8), st.sampled_from(["legal", "analytics", "marketing"]))
def test_governed_view_keeps_rows_and_columns(spark, small_dir, rows, role):
    policy = read_policy(spark, small_dir)
    df = standardize(raw_frame(spark, rows)).select(*STORED_COLUMNS)
    governed = governed_view(df, policy, role)
    assert governed.columns == df.columns
    assert governed.count() == len(rows)
