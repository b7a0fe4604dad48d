"""Physical plan shapes that matter at scale."""

from __future__ import annotations
from custos.operators.latest import keep_latest
from custos.operators.rules import RuleSet, flag_failures, quality_report
from custos.operators.standardize import standardize
from custos.plans.jobs import read_policy
from custos.sources import tables
from plans import plan_text


def test_keep_latest_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_text(keep_latest(standardize(tables.read_review_rows(spark, small_dir))), "simple")
    assert plan.count("WindowGroupLimit") >= 2
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_row_rules_need_no_shuffle(spark, small_dir):
    rules = RuleSet.from_frame(tables.read_table(spark, small_dir, "quality_rules"))
    raw = tables.read_table(spark, small_dir, "review_rows")
    plan = plan_text(flag_failures(raw, rules.row_rules()), "simple")
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_report_is_one_aggregate_per_key_rule(spark, small_dir):
    rules = RuleSet.from_frame(tables.read_table(spark, small_dir, "quality_rules"))
    plan = plan_text(quality_report(tables.read_review_rows(spark, small_dir), rules), "simple")
    assert "BatchEvalPython" not in plan
    assert plan.count("HashAggregate") <= 6
