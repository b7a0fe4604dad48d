"""Keeping the most recent version of each review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.schema import KEY, LAST_UPDATED

_RANK = "_custos_rank"


def recency_order(columns: Sequence[str]) -> list:
    """Sort order putting the version to keep first.

    Recency is review_date, or last_updated when review_date is NULL; NULL
    recency ranks last. Ties go to the greater last_updated and then to the
    greater value of every other column in order, NULL lowest, so the choice
    is total and does not depend on input order.
    """
    recency = F.coalesce(F.col("review_date"), F.col(LAST_UPDATED))
    order = [recency.desc_nulls_last(), F.col(LAST_UPDATED).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in columns if c != LAST_UPDATED]
    return order


def keep_latest(df: DataFrame, key: str | Sequence[str] = KEY) -> DataFrame:
    """One row per key of one or several columns, the most recent version; NULL keys form one group.

    Written as ``row_number() == 1`` over a key window, which Spark plans with
    a partial group limit before the shuffle: each task forwards at most one
    row per key, so a key holding a large share of rows does not overload the
    task that receives it.
    """
    window = Window.partitionBy(key).orderBy(*recency_order(df.columns))
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )
