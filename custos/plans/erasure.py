"""Erasing people from the stored tables, as a data protection request demands."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.plans.upsert import BUCKET, rewrite_buckets
from custos.schema import INGESTION_DATE
from custos.sources.partitions import finish_replacements, replace_partitions
from custos.sources.store import SORT_COLUMNS, read_store

REVIEWER = "reviewer_id"


def _is_one_of(reviewers: Collection[str]) -> Column:
    return F.coalesce(F.col(REVIEWER).isin(*reviewers), F.lit(False))


def _partitions(rows: DataFrame, partition: str, reviewers: Collection[str]) -> list:
    """The partitions that hold a row of the reviewers, found from two columns."""
    return sorted(r[0] for r in rows.where(_is_one_of(reviewers)).select(partition).distinct().collect())


def erase_from_days(spark: SparkSession, root: str, reviewers: Collection[str]) -> list:
    """Remove the reviewers' rows from the stored review table; only days that hold one are rewritten.

    Returns those days. Values compare exactly; rows without a reviewer stay. If the
    job is interrupted, run it again before the next load.
    """
    finish_replacements(spark, root)
    stored = read_store(spark, root)
    days = _partitions(stored, INGESTION_DATE, reviewers)
    kept = stored.where(F.col(INGESTION_DATE).isin(*days)).where(~_is_one_of(reviewers))
    replace_partitions(kept, root, INGESTION_DATE, days, SORT_COLUMNS)
    return days


def erase_from_current(spark: SparkSession, root: str, reviewers: Collection[str]) -> list[int]:
    """Remove the reviewers' reviews from the table of current reviews; returns the rewritten buckets.

    Older versions in those buckets go too, so that none comes back as the current one.
    """
    finish_replacements(spark, root)
    held = spark.read.schema(f"{REVIEWER} string, {BUCKET} int").parquet(root)
    buckets = _partitions(held, BUCKET, reviewers)
    rewrite_buckets(spark, root, buckets, ~_is_one_of(reviewers))
    return buckets


def erase_from_quarantine(spark: SparkSession, root: str, reviewers: Collection[str], partition: str) -> list:
    """Remove the reviewers' rows from a quarantine table stored by ``partition``; returns the rewritten ones."""
    finish_replacements(spark, root)
    rejects = spark.read.parquet(root)
    found = _partitions(rejects, partition, reviewers)
    replace_partitions(rejects.where(F.col(partition).isin(*found)).where(~_is_one_of(reviewers)), root, partition, found)
    return found
