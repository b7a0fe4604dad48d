"""Per-file loads, replays, reloads and merges against brute-force expectations."""

from __future__ import annotations

import time
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from custos.operators.rules import RuleSet, apply_rules
from custos.plans import loads
from custos.sources import tables
from custos.sources.store import read_store
from rows import raw_frame, raw_row

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 5, 1, 8, tzinfo=UTC)
T2 = dt.datetime(2024, 5, 1, 20, tzinfo=UTC)
T3 = dt.datetime(2024, 5, 2, 8, tzinfo=UTC)


@pytest.fixture(scope="module")
def rules(spark, small_dir):
    return RuleSet.from_frame(tables.read_table(spark, small_dir, "quality_rules"))


def rows_of(table):
    return Counter(map(tuple, table.collect()))


def expected_final_table(raw, rules):
    """Brute force: replay the loads one by one on a Python dict of days."""
    days = {}
    for f in loads.delivered_files(raw):
        batch = raw.where(F.col("batch_id") == f.batch_id)
        stored = loads.file_rows(batch, rules, f.received_at).collect()
        if stored:
            days[f.day] = stored
    return Counter(tuple(r) for rows in days.values() for r in rows)


def test_backfill_keeps_last_storing_file_per_day(spark, rules, scratch):
    raw = raw_frame(
        spark,
        [
            raw_row(review_id="a", batch=1, received=T1),
            raw_row(review_id="b", batch=2, received=T2),
            raw_row(review_id="c", batch=3, received=T2, rating="five"),
            raw_row(review_id="d", batch=4, received=T3),
            raw_row(review_id="d", batch=4, received=T3, title="again"),
        ],
    )
    done = loads.backfill(raw, rules, f"{scratch}/t", f"{scratch}/landing")
    assert [(f.batch_id, n) for f, n in done] == [(1, 1), (2, 1), (3, 0), (4, 1)]
    table = read_store(spark, f"{scratch}/t")
    assert sorted(r["review_id"] for r in table.collect()) == ["b", "d"]
    assert rows_of(table) == expected_final_table(raw, rules)


def test_backfill_matches_brute_force_on_real_files(spark, rules, small_dir, scratch):
    raw = tables.read_review_rows(spark, small_dir)
    loads.backfill(raw, rules, f"{scratch}/t", f"{scratch}/landing")
    assert rows_of(read_store(spark, f"{scratch}/t")) == expected_final_table(raw, rules)


def test_reload_touches_only_its_day_and_is_idempotent(spark, rules, scratch):
    raw = raw_frame(
        spark,
        [raw_row(review_id="a", batch=1, received=T1), raw_row(review_id="b", batch=2, received=T2),
         raw_row(review_id="d", batch=4, received=T3)],
    )
    root, landing = f"{scratch}/t", f"{scratch}/landing"
    loads.backfill(raw, rules, root, landing)
    first = loads.delivered_files(raw)[0]
    loads.reload_file(spark, landing, first, rules, root)
    once = rows_of(read_store(spark, root))
    assert sorted(r["review_id"] for r in read_store(spark, root).collect()) == ["a", "d"]
    loads.reload_file(spark, landing, first, rules, root)
    assert rows_of(read_store(spark, root)) == once


def test_replaced_batches_and_day_holders(spark, rules):
    raw = raw_frame(
        spark,
        [raw_row(review_id="a", batch=1, received=T1), raw_row(review_id="b", batch=2, received=T2),
         raw_row(review_id="c", batch=3, received=T2, rating="five"), raw_row(review_id="d", batch=4, received=T3)],
    )
    replaced = [tuple(r) for r in loads.replaced_batches(raw, rules).collect()]
    assert replaced == [(1, T1.date(), 2)]
    holders = {r["ingestion_date"]: r["batch_id"] for r in loads.day_holders(raw, rules).collect()}
    assert holders == {T1.date(): 2, T3.date(): 4}


def jobs_run(spark, group, run):
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_more_files_need_no_more_jobs(spark, rules, scratch):
    def deliveries(days):
        return raw_frame(spark, [raw_row(review_id=f"r{k}", batch=k, received=T1 + dt.timedelta(days=k)) for k in range(days)])

    few, many = (
        jobs_run(spark, f"{scratch}-{n}", lambda n=n: loads.backfill(deliveries(n), rules, f"{scratch}/t{n}", f"{scratch}/l{n}"))
        for n in (2, 12)
    )
    assert few and many <= few + 2
    assert read_store(spark, f"{scratch}/t12").count() == 12


def test_files_with_the_same_time_replace_their_day_in_order(spark, rules, scratch):
    raw = raw_frame(
        spark,
        [raw_row(review_id="a", batch=2, received=T1), raw_row(review_id=None, batch=2, received=T1),
         raw_row(review_id="b", batch=1, received=T1), raw_row(review_id="c", batch=3, received=T1, rating="five")],
    )
    shape_only = RuleSet(tuple(r for r in rules.rules if r.column == "review_rating"))
    done = loads.backfill(raw, shape_only, f"{scratch}/t", f"{scratch}/landing")
    assert [(f.batch_id, n) for f, n in done] == [(1, 1), (2, 2), (3, 0)]
    assert {r.review_id for r in read_store(spark, f"{scratch}/t").collect()} == {"a", None}


def test_load_times_do_not_depend_on_the_local_time_zone(spark, rules, small_dir, scratch, monkeypatch):
    raw = tables.read_review_rows(spark, small_dir)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        loads.backfill(raw, rules, f"{scratch}/t", f"{scratch}/l")
    finally:
        monkeypatch.undo()
        time.tzset()
    stored = read_store(spark, f"{scratch}/t").select("last_updated").distinct()
    assert stored.count() > 0
    assert stored.join(raw, F.col("last_updated") == F.col("received_at"), "left_anti").count() == 0


def test_files_of_different_days_are_landed_together(spark, rules, scratch):
    raw = raw_frame(spark, [raw_row(review_id=f"r{k}", batch=k, received=T1 + dt.timedelta(days=k)) for k in range(12)])
    loads.backfill(raw, rules, f"{scratch}/t", f"{scratch}/l")
    assert len(spark.read.parquet(f"{scratch}/l").inputFiles()) == 1
    for k in range(12):
        assert [r.review_id for r in loads.read_landed_file(spark, f"{scratch}/l", k).collect()] == [f"r{k}"]


def test_rules_are_checked_once_and_failing_rows_stay_for_reloads(spark, rules, scratch):
    raw = raw_frame(spark, [raw_row(review_id="a", batch=1, received=T1), raw_row(review_id="b", batch=1, received=T1, rating="five")])
    root, landing = f"{scratch}/t", f"{scratch}/l"
    loads.backfill(raw, rules, root, landing)
    landed = loads.read_landing(spark, landing)
    assert {(r.review_id, r._custos_valid) for r in landed.collect()} == {("a", True), ("b", False)}
    loads.reload_file(spark, landing, loads.delivered_files(raw)[0], RuleSet(()), root)
    assert {r.review_id for r in read_store(spark, root).collect()} == {"a", "b"}
