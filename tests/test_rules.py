"""Data-quality rules: each kind on hand-built rows, set validation, and the laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custos.operators import rules as R
from custos.operators.rules import Rule, RuleSet
from custos.sources import tables
from rows import DAY1, raw_frame, raw_row

RULES = RuleSet(
    (
        Rule("id.not_null", "not_null", "review_id", "true"),
        Rule("id.unique", "unique", "review_id", "true"),
        Rule("rating.type", "type", "review_rating", "integer"),
        Rule("rating.allowed", "allowed_values", "review_rating", "[1,2,3,4,5]"),
        Rule("date.type", "type", "review_date", "date"),
        Rule("date.max", "max_date", "review_date", "today"),
        Rule("email.regex", "regex", "email_address", r"^[\w.%+-]+@[\w.-]+\.[A-Za-z]{2,}$"),
        Rule("ip.regex", "regex", "review_ip_address", r"^\d{1,3}(\.\d{1,3}){3}$"),
        Rule("content.min", "min_length", "review_content", "5"),
        Rule("pk", "primary_key", "review_id", '["review_id"]'),
    )
)


def failed(spark, row, rules=RULES):
    df = raw_frame(spark, [row])
    return R.flag_failures(df, rules).first()[R.FAILED_RULES]


def test_clean_row_passes(spark):
    assert failed(spark, raw_row()) == []


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"review_id": None}, ["id.not_null", "pk"]),
        ({"review_id": ""}, []),
        ({"rating": " 4 "}, []),
        ({"rating": "4.5"}, ["rating.type"]),
        ({"rating": "7"}, ["rating.allowed"]),
        ({"rating": "0"}, ["rating.allowed"]),
        ({"rating": "five"}, ["rating.type"]),
        ({"rating": "99999999999"}, ["rating.type"]),
        ({"rating": None}, []),
        ({"date": "2024-02-30"}, ["date.type"]),
        ({"date": "  2024-02-01 10:00:00+0000  "}, []),
        ({"date": "2099-01-01 00:00:00+0000"}, ["date.max"]),
        ({"date": "2024-03-01 23:30:00-0200"}, ["date.max"]),
        ({"date": "2024-03-01 20:00:00+0000"}, []),
        ({"email": " ana@example.com"}, ["email.regex"]),
        ({"email": "ANA@EXAMPLE.COM"}, []),
        ({"email": "bø@example.com"}, ["email.regex"]),
        ({"email": "ana@example.com\n"}, ["email.regex"]),
        ({"ip": "999.1.1.1"}, []),
        ({"ip": "2001:db8::ff"}, ["ip.regex"]),
        ({"ip": "10.0.0.1 "}, ["ip.regex"]),
        ({"content": "ab🙂"}, ["content.min"]),
        ({"content": "abcd🙂"}, []),
        ({"content": ""}, ["content.min"]),
        ({"content": None}, []),
    ],
)
def test_single_rules(spark, changes, expected):
    assert failed(spark, raw_row(**changes)) == sorted(expected)


def test_key_rules_look_across_rows(spark):
    df = raw_frame(
        spark,
        [raw_row(review_id="a"), raw_row(review_id="a"), raw_row(review_id="A"),
         raw_row(review_id=None), raw_row(review_id=None)],
    )
    got = Counter(tuple(r[R.FAILED_RULES]) for r in R.flag_failures(df, RULES).collect())
    assert got == Counter({("id.unique", "pk"): 2, (): 1, ("id.not_null", "pk"): 2})


def test_key_rules_per_file_scope(spark):
    df = raw_frame(spark, [raw_row(review_id="a", batch=1), raw_row(review_id="a", batch=2)])
    by_file = R.flag_failures(df, RULES, scope=["batch_id"]).collect()
    assert all(r[R.FAILED_RULES] == [] for r in by_file)


def test_unknown_rule_kind_or_column_fails_before_reading(spark):
    bad = RuleSet((Rule("x", "no_such_kind", "review_id", "true"),))
    with pytest.raises(ValueError):
        bad.validate()
    with pytest.raises(ValueError):
        RuleSet((Rule("y", "not_null", "date_created", "true"),)).validate()
    with pytest.raises(ValueError):
        R.apply_rules(raw_frame(spark, [raw_row()]), bad)


def test_rule_set_check(spark, small_dir):
    rows = R.rule_set_check(tables.read_table(spark, small_dir, "quality_rules")).collect()
    assert rows and all(r["valid"] for r in rows)


def test_apply_and_quarantine_partition_the_input(spark, odd_dir):
    raw = tables.read_review_rows(spark, odd_dir)
    rules = RuleSet.from_frame(tables.read_table(spark, odd_dir, "quality_rules"))
    kept = R.apply_rules(raw, rules).collect()
    rejected = R.quarantine_rejects(raw, rules).drop(R.FAILED_RULES).collect()
    assert Counter(map(tuple, kept)) + Counter(map(tuple, rejected)) == Counter(map(tuple, raw.collect()))


def test_report_counts_match_brute_force(spark, odd_dir):
    raw = tables.read_review_rows(spark, odd_dir)
    rules = RuleSet.from_frame(tables.read_table(spark, odd_dir, "quality_rules"))
    flagged = R.flag_failures(raw, rules).select(R.FAILED_RULES).collect()
    brute = Counter(name for r in flagged for name in r[0])
    report = {r["rule_name"]: r["failed_rows"] for r in R.quality_report(raw, rules).collect()}
    assert report == {rule.name: brute.get(rule.name, 0) for rule in rules.rules}


def test_max_date_uses_the_given_run_day(spark):
    row = raw_row(date="2024-06-01 00:00:00Z")
    df = raw_frame(spark, [row])
    early = R.flag_failures(df, RULES, run_day=F.lit(dt.date(2024, 5, 31))).first()[R.FAILED_RULES]
    late = R.flag_failures(df, RULES, run_day=F.lit(dt.date(2024, 6, 1))).first()[R.FAILED_RULES]
    assert early == ["date.max"] and late == []
    assert DAY1.date() < dt.date(2024, 6, 1)
