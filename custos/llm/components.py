"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component_id)`` for every linked id; component_id is the smallest reachable id.

    Each round points every id's larger neighbours at its smallest neighbour,
    then every id's smaller neighbours at the smallest of them, until the links
    form stars. A round keeps at most one row per link, whatever the size of a
    component. Rounds are cut with ``checkpoint()``, so lost executors only
    repeat the current round. Null ids and self-links are ignored.
    """
    edges = _tidy(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = _tidy(
            both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        )
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        stars = edges.join(low, "u")
        edges = _tidy(
            stars.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low)
        ).checkpoint()
        new = edges.agg(
            F.count("*"), F.expr("sum(cast(xxhash64(u, v) as decimal(20, 0)))")
        ).first()
        if new == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        state = new


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
