"""The corpus pipeline as a whole, and columns whose names clash with those of its stages."""

from __future__ import annotations

import pytest
from made import edited, prose
from pyspark.sql import functions as F

import corpus_pipeline
from custos.llm.decontaminate import drop_contaminated, find_passages
from custos.llm.jaccard_join import keep_one_of_each_group
from custos.llm.mixing import mixed_documents
from custos.llm.sharding import assign_shards

CLASHING = ["_group", "_rows", "_part", "_id", "_slot", "_hits", "row", "meta.lang", "first_id", "n"]


@pytest.fixture(scope="module")
def clashing(docs):
    return docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])


@pytest.mark.parametrize("stage", [
    mixed_documents,
    keep_one_of_each_group,
    assign_shards,
    lambda docs: drop_contaminated(docs, docs.sparkSession.createDataFrame([("x", "one two")], "item_id string, text string")),
    lambda docs: find_passages(docs, docs.sparkSession.createDataFrame([("x", "one two")], "item_id string, text string")),
])
def test_every_column_of_the_caller_is_kept(clashing, stage):
    found = stage(clashing)
    rows = found.select(*[F.col(f"`{c}`") for c in CLASHING]).distinct().collect()
    assert [tuple(r) for r in rows] == [tuple(f"own {c}" for c in CLASHING)]
    assert set(clashing.columns) <= set(found.columns)


def test_the_pipeline_keeps_good_single_clean_documents(spark, scratch):
    # Made-up junk: signs after every word. One good document in ten is copied with an edit, one holds the benchmark.
    rows = [(k, prose(90, k) if k % 4 else prose(90, k).replace(" ", "### "), ["a", "b"][k % 2]) for k in range(240)]
    passage = prose(30, 9999)
    rows += [(1000 + k, edited(rows[k][1], 1, k), "a") for k in range(1, 240, 10) if k % 4]
    rows += [(2001, f"{prose(40, 7)} {passage} {prose(40, 8)}", "b"), (2002, None, "a"), (2003, "", None)]
    data = f"{scratch}/data"
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(240)], "doc_id bigint, quality int").write.parquet(f"{data}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{data}/benchmark.parquet")
    found = corpus_pipeline.run(spark, data).collect()
    whole = {k: t for k, t, _ in rows}
    kept = {r.doc_id for r in found}
    assert all(r.text == whole[r.doc_id] for r in found)
    assert len(kept & {k for k in range(240) if k % 4}) >= 170 and len(kept & set(range(0, 240, 4))) <= 3
    assert not kept & ({2001} | {k for k in kept if 1000 <= k < 2000 and k - 1000 in kept})
    assert {r.shard for r in found} <= set(range(24))
