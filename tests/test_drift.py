"""Distances between files against exact ones, and a shift that is known."""

from __future__ import annotations

import pytest
from custos.operators.drift import delivery_drift
from rows import DAY1, DAY2, raw_frame, raw_row


def test_missing_values_and_unlisted_files(spark):
    rows = [raw_row(batch=1, rating=r) for r in "1234"] + [raw_row(batch=2, rating=r, received=DAY2) for r in ("1", "2", None, "x")]
    raw = raw_frame(spark, rows)
    batches = spark.createDataFrame([(9, "a")], "batch_id long, sender string")
    found = {r.measure: (r.batch_id, r.previous_batch_id, r.distance) for r in delivery_drift(raw, batches).collect()}
    assert found == {"rating": (2, 1, 0.5), "length": (2, 1, 0.0), "age": (2, 1, 1.0)}
    assert delivery_drift(raw.limit(0), batches).count() == 0
