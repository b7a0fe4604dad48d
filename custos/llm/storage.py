"""Intermediate tables: written once to the shared folder, then read from there.

A written table cuts the lineage, so a lost executor only repeats the step that
was running, and a result that is used twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written as Parquet to ``path``, which must not exist, and read back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
