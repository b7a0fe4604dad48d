"""Keeping a caller's columns apart from those that an operator adds for its own work."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """Whole rows as a struct ``row``, beside the columns ``names`` that the operator works on."""
    return docs.select(F.struct(*[F.col(_quoted(c)) for c in docs.columns]).alias("row"), *names)


def row_columns(docs: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """The columns of ``docs``, taken out of ``row`` again."""
    return [F.col(f"row.{_quoted(c)}") for c in docs.columns if c not in without]
