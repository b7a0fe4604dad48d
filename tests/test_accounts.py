"""Accounts linked by shared addresses."""

from __future__ import annotations

from custos.operators.accounts import linked_accounts


def test_chains_of_any_length_are_one_person(spark):
    chain = [(f"a{k:02d}", f"{k + d}@x.org") for k in range(40) for d in (0, 1)]  # each shares an address with the next
    rows = [*reversed(chain), ("b", "b@x.org"), ("b", "b@x.org"), ("c", None), ("B", None)]
    found = {tuple(r) for r in linked_accounts(spark.createDataFrame(rows, "reviewer_id string, email string")).collect()}
    assert found == {(f"a{k:02d}", "a00", 40, 41) for k in range(40)} | {("b", "b", 1, 1), ("c", "c", 1, 0), ("B", "B", 1, 0)}
