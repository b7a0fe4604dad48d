"""Hot keys: one id holds a third of the rows and another third have no id."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from custos.operators import rules as R
from custos.operators.latest import keep_latest
from custos.operators.rules import Rule, RuleSet
from custos.operators.standardize import standardize
from custos.schema import RAW_SCHEMA
from plans import plan_text

RULES = RuleSet(
    (Rule("unique", "unique", "review_id", "true"), Rule("pk", "primary_key", "review_id", '["review_id"]'))
)


def skewed(spark, n=3000):
    k = F.col("id")
    review_id = F.when(k % 3 == 0, F.lit("hot")).when(k % 3 == 1, F.lit(None)).otherwise(
        F.concat(F.lit("r"), k.cast("string"))
    )
    day = F.concat(F.lit("2024-01-"), F.lpad((k % 28 + 1).cast("string"), 2, "0"))
    values = {
        "review_id": review_id,
        "review_title": F.concat(F.lit("t"), (k % 7).cast("string")),
        "review_rating": (k % 5 + 1).cast("string"),
        "review_date": day,
        "batch_id": (k % 4).cast("long"),
        "received_at": F.lit("2024-02-01 00:00:00").cast("timestamp"),
    }
    cols = [values.get(f.name, F.lit("x").cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA.fields]
    return spark.range(n).repartition(8).select(*cols)


def test_key_counts_under_skew(spark):
    df = skewed(spark)
    got = Counter((r["review_id"], tuple(r[R.FAILED_RULES])) for r in R.flag_failures(df, RULES).collect())
    rows = [r["review_id"] for r in df.collect()]
    counts = Counter(rows)
    expected = Counter()
    for rid in rows:
        failed = []
        if rid is not None and counts[rid] > 1:
            failed = ["pk", "unique"]
        elif rid is None:
            failed = ["pk"]
        expected[(rid, tuple(failed))] += 1
    assert got == expected


def test_keep_latest_under_skew(spark):
    typed = standardize(skewed(spark))
    latest = keep_latest(typed)
    got = {r["review_id"]: r for r in latest.collect()}
    assert len(got) == 1 + 1 + 1000
    hot = [r for r in typed.collect() if r["review_id"] == "hot"]
    best = max(r["review_date"] for r in hot)
    assert got["hot"]["review_date"] == best
    assert "WindowGroupLimit" in plan_text(latest, "simple")
