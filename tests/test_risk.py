"""Groups that few people share, against counts by hand."""

from __future__ import annotations

from custos.operators.risk import singled_out
from plans import plan_text


def test_small_groups_count_people_and_not_rows(spark):
    rows = [("p1", "NO", 5), ("p1", "NO", 5), ("p1", "NO", 4), ("p2", "NO", 5), (None, "SE", 5), (None, "SE", 5), ("p3", None, None)]
    frame = spark.createDataFrame(rows, "person string, country string, rating int")
    found = {tuple(r.column_set): tuple(r)[1:] for r in singled_out(frame, "person", ["country", "rating"], 2).collect()}
    assert found == {("country",): (3, 2, 3), ("rating",): (3, 2, 2), ("country", "rating"): (4, 3, 4)}
    empty = singled_out(frame.limit(0), "person", ["country", "rating"]).collect()
    assert len(empty) == 3 and {tuple(r)[1:] for r in empty} == {(0, 0, 0)}


def test_people_are_not_shuffled_again_for_each_combination(spark):
    frame = spark.createDataFrame([(None, "NO", 5), (None, "NO", 4), ("p1", "NO", 4)], "person string, country string, rating int")
    risk = singled_out(frame, "person", ["country", "rating"], 3)
    shuffles = [line for line in plan_text(risk).splitlines() if "hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "person" in line and "country" in line]
    assert {tuple(r.column_set): tuple(r)[1:] for r in risk.collect()}[("country",)] == (1, 1, 3)
    only = singled_out(frame, "person", ["country", "rating"], 2, [["rating"]]).collect()
    assert [tuple(r) for r in only] == [(["rating"], 2, 1, 1)]
