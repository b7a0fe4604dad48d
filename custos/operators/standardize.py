"""From raw review lines to typed review rows, and to the stored table's shape."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custos.functions.parsing import parse_rating, parse_review_date, utc_date
from custos.schema import (
    BATCH_ID,
    INGESTION_DATE,
    KEY,
    LAST_UPDATED,
    RAW_HEADERS,
    RECEIVED_AT,
    TEXT_COLUMNS,
    stored_schema,
)

# How standardize reads each typed text column; other text passes unchanged.
READERS = {
    "review_rating": parse_rating,
    "review_date": parse_review_date,
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RAW_HEADERS) -> DataFrame:
    """Rename raw headers to column names; absent names are skipped, order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def read_as_typed(column: str, value: Column | None = None) -> Column:
    """The typed value standardize gives a raw text column."""
    reader = READERS.get(column)
    source = F.col(column) if value is None else value
    return reader(source) if reader else source


def stamp_load_time(df: DataFrame, load_time: Column) -> DataFrame:
    """Append ``last_updated``: the load time, one value for the whole run."""
    return df.withColumn(LAST_UPDATED, load_time.cast("timestamp"))


def cast_rating(df: DataFrame) -> DataFrame:
    """Rating text to int in place, when the column exists."""
    if "review_rating" not in df.columns:
        return df
    return df.withColumn("review_rating", parse_rating(F.col("review_rating")))


def parse_dates(df: DataFrame) -> DataFrame:
    """Review date text to a UTC instant in place, when the column exists."""
    if "review_date" not in df.columns:
        return df
    return df.withColumn("review_date", parse_review_date(F.col("review_date")))


def derive_ingestion_date(df: DataFrame, source: str = LAST_UPDATED) -> DataFrame:
    """Set ``ingestion_date`` to the UTC day of the load time, replacing any such column."""
    return df.withColumn(INGESTION_DATE, utc_date(F.col(source)))


def standardize(df: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Typed review rows, one per input row.

    Rating and date text are read with ``read_as_typed``; the other text
    columns pass unchanged. ``last_updated`` is the load time, by default the
    file's ``received_at``, and ``ingestion_date`` its UTC date. ``batch_id``
    is kept when present. The whole step is a single projection.
    """
    df = rename_columns(df)
    load = F.col(RECEIVED_AT) if load_time is None else load_time
    columns = [read_as_typed(c).alias(c) for c in TEXT_COLUMNS]
    columns.append(load.cast("timestamp").alias(LAST_UPDATED))
    columns.append(utc_date(load.cast("timestamp")).alias(INGESTION_DATE))
    if BATCH_ID in df.columns:
        columns.append(F.col(BATCH_ID))
    return df.select(*columns)


def conform_schema(df: DataFrame) -> DataFrame:
    """Rows in the stored table's column order and types, with a non-NULL key.

    Rows without a review_id are rejected; all others are kept unchanged.
    The key is declared non-nullable in the result schema.
    """
    target = stored_schema(key_nullable=False)
    kept = df.where(F.col(KEY).isNotNull())
    columns = []
    for field in target.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            # NULL keys were filtered out above; the literal fallback never
            # applies and only lets Spark declare the column non-nullable.
            value = F.coalesce(value, F.lit("").cast(field.dataType))
        columns.append(value.alias(field.name))
    return kept.select(*columns)
