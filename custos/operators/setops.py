"""Multiset comparison and stacking of review data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDE = "side"


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows by which two data sets differ, counting repeats, in both directions.

    A row present m times on the left and n times on the right appears
    ``max(m - n, 0)`` times as ``left_only`` and ``max(n - m, 0)`` times as
    ``right_only``. Columns match by name; NULL equals NULL; nullability is
    ignored. Both sides are summed in one grouped pass, +1 and -1 per row.
    """
    columns = left.columns
    both = left.withColumn("_surplus", F.lit(1)).unionByName(right.select(*columns).withColumn("_surplus", F.lit(-1)))
    surplus = both.groupBy(*columns).agg(F.sum("_surplus").alias("_surplus")).where("_surplus <> 0")
    side = F.when(F.col("_surplus") > 0, "left_only").otherwise("right_only")
    repeats = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_surplus")))
    return surplus.select(side.alias(SIDE), *columns, repeats.alias("_repeat")).drop("_repeat")


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack data sets by column name, in the first one's column order.

    A column missing on either side is an error.
    """
    out = first
    expected = set(first.columns)
    for other in others:
        if set(other.columns) != expected:
            missing = sorted(expected.symmetric_difference(other.columns))
            raise ValueError(f"columns differ: {', '.join(missing)}")
        out = out.unionByName(other)
    return out
