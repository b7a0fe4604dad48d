"""Readers for the input tables of a review data directory.

A data directory holds one Parquet data set per table (``<name>.parquet``).
Readers select columns by name, so Catalyst prunes the scan to what a plan
uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custos.schema import RAW_COLUMNS, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review lines: twelve text columns plus batch_id and received_at.

    Read with the fixed raw schema, never inferred, so a delivery with an
    unexpected column type fails at the scan instead of deep inside a job.
    """
    raw = spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "review_rows"))
    return raw.select(*RAW_COLUMNS)


def read_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered file."""
    return read_table(spark, data_dir, "review_batches")


def read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of lookup requests."""
    return read_table(spark, data_dir, "lookup_requests")
