"""Compaction, erasure, history and changes: nothing is lost, and nothing else is touched."""

from __future__ import annotations

from collections import Counter

import pytest

from custos.operators.changes import changed_rows, version_history
from custos.operators.latest import keep_latest
from custos.operators.standardize import standardize
from custos.plans.erasure import erase_from_days
from custos.schema import STORED_COLUMNS
from custos.sources.store import read_store, write_days
from rows import DAY1, DAY2, raw_frame, raw_row


def rows_of(table):
    return Counter(map(tuple, table.collect()))


@pytest.fixture()
def typed(spark):
    first = [raw_row(review_id=f"r{k}", reviewer=f"u{k % 4}", batch=1) for k in range(20)]
    second = [raw_row(review_id=f"r{k}", reviewer=f"u{k % 3}", title="Edited", date="2024-02-20", batch=2, received=DAY2) for k in range(10, 24)]
    odd = [raw_row(review_id="x", reviewer=None, batch=2, received=DAY2), raw_row(review_id="y", reviewer="U1", batch=2, received=DAY2)]
    return standardize(raw_frame(spark, first + second + odd)).cache()


def test_erasure_rewrites_only_the_days_that_hold_the_reviewer(spark, typed, scratch):
    root = f"{scratch}/days"
    write_days(typed.select(*STORED_COLUMNS), root)
    before, files = rows_of(read_store(spark, root)), set(read_store(spark, root).inputFiles())
    assert erase_from_days(spark, root, []) == erase_from_days(spark, root, ["nobody", "u1 "]) == []
    assert set(read_store(spark, root).inputFiles()) == files
    assert erase_from_days(spark, root, ["u3"]) == [DAY1.date()]
    left = {f for f in read_store(spark, root).inputFiles() if f"ingestion_date={DAY2.date()}" in f}
    assert left and left <= files
    assert erase_from_days(spark, root, ["u1"]) == [DAY1.date(), DAY2.date()]
    place = STORED_COLUMNS.index("reviewer_id")
    assert rows_of(read_store(spark, root)) == Counter({r: n for r, n in before.items() if r[place] not in ("u1", "u3")})
    erase_from_days(spark, root, ["u0", "u2"])
    assert {r.reviewer_id for r in read_store(spark, root).collect()} == {None, "U1"}  # the first day is empty now


def test_changes_put_into_the_old_state_give_the_new_one(typed):
    old, new = (keep_latest(rows.select(*STORED_COLUMNS)) for rows in (typed.where("batch_id = 1"), typed))
    found = changed_rows(old, new)
    changes = {r.review_id: r for r in found.collect()}
    assert Counter(r.change for r in changes.values()) == {"changed": 10, "added": 6}
    state = {r.review_id: tuple(r) for r in old.collect()} | {k: tuple(r)[1:] for k, r in changes.items()}
    assert Counter(state.values()) == rows_of(new)
    assert changed_rows(new, new).count() == 0


def test_a_changed_null_or_microsecond_is_a_change(spark):
    schema = "review_id string, a string, b string, at timestamp"
    old = spark.sql("select 'x' review_id, 'v' a, null b, timestamp'2024-01-01 00:00:00.000001' at union all select 'y', null, null, null")
    new = spark.sql("select 'x' review_id, null a, 'v' b, timestamp'2024-01-01 00:00:00.000001' at union all select 'y', null, null, null")
    later = spark.sql("select 'x' review_id, 'v' a, null b, timestamp'2024-01-01 00:00:00.000002' at")
    assert [r.review_id for r in changed_rows(old, new).collect()] == ["x"]
    assert changed_rows(old, later).count() == 1 and changed_rows(old, spark.createDataFrame([], schema)).count() == 0


def test_current_versions_of_the_history_are_the_current_table(spark, typed):
    files = spark.createDataFrame([(1, "one.csv")], "batch_id bigint, file_name string")
    history = version_history(typed.union(typed), files)
    assert history.count() == typed.count()
    assert rows_of(history.where("is_current").select(*STORED_COLUMNS).distinct()) == rows_of(keep_latest(typed.select(*STORED_COLUMNS)))
    assert {(r.batch_id, r.file_name) for r in history.collect()} == {(1, "one.csv"), (2, None)}
