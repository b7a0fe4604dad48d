"""The ingest run: checks before writing, stage counts, reruns and refreshes."""

from __future__ import annotations

from collections import Counter

import pytest

from custos.operators.rules import Rule, RuleSet
from custos.plans import jobs
from custos.plans.ingest import ingest
from custos.schema import TEXT_COLUMNS
from custos.sources import tables
from custos.sources.csv_files import exported_files
from custos.sources.store import read_store, table_exists


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return (
        tables.read_review_rows(spark, small_dir).select(*TEXT_COLUMNS),
        jobs.read_rules(spark, small_dir),
        jobs.read_policy(spark, small_dir),
    )


def test_bad_role_writes_nothing(spark, inputs, scratch):
    raw, rules, policy = inputs
    with pytest.raises(ValueError):
        ingest(raw, rules, policy, f"{scratch}/t", jobs.RUN_TS, role="analyst",
               quarantine_root=f"{scratch}/q", export_root=f"{scratch}/e")
    assert not table_exists(spark, f"{scratch}/t")
    assert not table_exists(spark, f"{scratch}/q")


def test_bad_rule_set_writes_nothing(spark, inputs, scratch):
    raw, rules, policy = inputs
    bad = RuleSet(rules.rules + (Rule("x", "no_such_kind", "review_id", "true"),))
    with pytest.raises(ValueError):
        ingest(raw, bad, policy, f"{scratch}/t", jobs.RUN_TS, quarantine_root=f"{scratch}/q")
    assert not table_exists(spark, f"{scratch}/t")


def test_export_inside_the_table_is_refused_before_writing(spark, inputs, scratch):
    raw, rules, policy = inputs
    with pytest.raises(ValueError):
        ingest(raw, rules, policy, f"{scratch}/t", jobs.RUN_TS, export_root=f"{scratch}/t/export")
    assert not table_exists(spark, f"{scratch}/t")


def test_stage_counts_and_rerun(spark, inputs, scratch):
    raw, rules, policy = inputs
    run = ingest(raw, rules, policy, f"{scratch}/t", jobs.RUN_TS,
                 quarantine_root=f"{scratch}/q", export_root=f"{scratch}/e")
    counts = run.stage_counts
    quarantined = spark.read.parquet(f"{scratch}/q").count()
    assert counts["read"] == counts["standardized"] == raw.count()
    assert counts["valid"] == counts["read"] - quarantined
    assert counts["deduplicated"] == counts["stored"] == read_store(spark, f"{scratch}/t").count()
    assert len(exported_files(spark, f"{scratch}/e")) >= 1
    first = Counter(map(tuple, read_store(spark, f"{scratch}/t").collect()))
    ingest(raw, rules, policy, f"{scratch}/t", jobs.RUN_TS)
    assert Counter(map(tuple, read_store(spark, f"{scratch}/t").collect())) == first


def test_refresh_runs_the_ingest_only_when_needed(spark, small_dir, scratch):
    root = f"{scratch}/served"
    assert not table_exists(spark, root)
    first = Counter(map(tuple, jobs.refresh_then_lookup(spark, small_dir, table_root=root).collect()))
    assert table_exists(spark, root)
    again = Counter(map(tuple, jobs.refresh_then_lookup(spark, small_dir, table_root=root).collect()))
    fresh = jobs.refresh_then_lookup(spark, small_dir, table_root=root, refresh=True).collect()
    assert first == again == Counter(map(tuple, fresh))


def test_csv_files_with_a_wrong_header_are_left_out(spark, small_dir, scratch):
    import json
    import os

    from custos.plans.ingest import ingest_csv_files
    from custos.plans.jobs import RUN_TS, read_policy
    from custos.schema import RAW_HEADERS
    from custos.sources.store import read_store

    # Review lines and rules made up for the test.
    os.makedirs(f"{scratch}/in")
    header = ",".join(RAW_HEADERS)
    line = "{},Ana,Good,{},Great service,10.0.0.1,b1,Shop,u1,a@example.com,Norway,2024-01-01"
    for name, head, lines in (
        ("good", header, [line.format("r1", 5), line.format("r2", 9)]),
        ("more", header, [line.format("r1", 5), line.format("r3", 4)]),
        ("bad", header.replace("Review Title", "Title"), [line.format("r4", 5)]),
    ):
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([head, *lines, ""]))
    rules = {"primary_key": ["review_id"], "expectations": [{"column": "review_rating", "rules": {"type": "integer", "allowed_values": [1, 2, 3, 4, 5]}}]}
    with open(f"{scratch}/rules.json", "w", encoding="utf-8") as f:
        json.dump(rules, f, indent=2)
    load = lambda folder, table: ingest_csv_files(
        spark, folder, f"{scratch}/rules.json", read_policy(spark, small_dir), table, RUN_TS, quarantine_root=f"{table}-rejected"
    )
    run = load(f"{scratch}/in", f"{scratch}/table")
    assert [f.rsplit("/", 1)[1] for f in run.rejected_files] == ["bad.csv"]
    assert sorted(r["review_id"] for r in read_store(spark, f"{scratch}/table").collect()) == ["r1", "r3"]
    (failed,) = spark.read.parquet(f"{scratch}/table-rejected").collect()
    assert (failed["review_id"], failed["failed_rules"]) == ("r2", ["review_rating.allowed_values"])
