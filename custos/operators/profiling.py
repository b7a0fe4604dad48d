"""Profiles of raw deliveries: repeats, reconciliation, unreadable values, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.functions.parsing import parse_rating, parse_review_date, utc_date
from custos.schema import BATCH_ID, KEY, RECEIVED_AT, TEXT_COLUMNS


def duplicate_review_ids(raw: DataFrame) -> DataFrame:
    """Review ids found in two or more rows, with how they repeat.

    ``versions`` counts distinct combinations of the twelve text columns with
    NULL equal to NULL. They are compared by a digest of all values, each led by
    its length, so the texts themselves are not shuffled.
    """
    value = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    version = F.sha2(F.concat(*[value(c) for c in TEXT_COLUMNS]), 256)
    return (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(BATCH_ID)).alias("files"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("row_count") >= 2)
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Ratings of each business by UTC month of the review date, and their mean up to that month.

    Every rated review weighs the same. Reviews without a date form a month of
    their own, NULL, which counts towards no other and has no mean to date.
    """
    months = (
        reviews.groupBy("business_id", F.trunc(utc_date(F.col("review_date")), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count("review_rating").alias("rated"), F.sum("review_rating").alias("total"))
    )
    so_far = Window.partitionBy("business_id", F.col("month").isNull()).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.try_divide(F.sum("total").over(so_far), F.sum("rated").over(so_far))
    return months.select(
        "business_id", "month", "reviews", "rated",
        F.try_divide("total", "rated").alias("average_rating"),
        F.when(F.col("month").isNotNull(), to_date).alias("average_to_date"),
    )


def cross_day_duplicates(raw: DataFrame) -> DataFrame:
    """Review ids delivered on two or more UTC days, with the first and last day."""
    day = utc_date(F.col(RECEIVED_AT))
    return (
        raw.where(F.col(KEY).isNotNull())
        .select(KEY, day.alias("day"))
        .groupBy(KEY)
        .agg(
            F.count_distinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("days") >= 2)
    )


def batch_reconcile(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared against received line counts for every file of the manifest."""
    actual = raw.groupBy(BATCH_ID).agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = batches.select(BATCH_ID, "declared_rows").join(actual, BATCH_ID, "left")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == actual_rows, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        BATCH_ID, "declared_rows", actual_rows.alias("actual_rows"), status.alias("status")
    )


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Rating and date texts that standardize cannot read, with their counts."""
    pairs = F.array(
        F.struct(
            F.lit("review_rating").alias("column_name"),
            F.col("review_rating").alias("raw_value"),
            (F.col("review_rating").isNotNull() & parse_rating("review_rating").isNull()).alias("bad"),
        ),
        F.struct(
            F.lit("review_date").alias("column_name"),
            F.col("review_date").alias("raw_value"),
            (F.col("review_date").isNotNull() & parse_review_date("review_date").isNull()).alias("bad"),
        ),
    )
    return (
        raw.select(F.inline(pairs))
        .where("bad")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def export_sizes(stored: DataFrame) -> DataFrame:
    """Rows and distinct reviewers per business, NULL business one group."""
    return stored.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("reviewer_id").alias("reviewers"),
    )


def approx_distinct_reviewers(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business with an HLL sketch.

    Spark's DataSketches HLL keeps a bounded state per business (at most
    about 2^lg_config_k bytes) whose partial sketches merge after the
    shuffle. Small groups are held as exact lists of hashed values, so their
    counts are exact in practice; large groups have a relative standard
    error of about 0.8% at the default size, so estimates stay well within 5%.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "reviewer_id"), lg_config_k)  # the sketch ignores empty text
    return raw.groupBy("business_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("reviewers")
    )


def top_business_shares(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all raw rows, with their share.

    Row counts per business are exact and partially combined per task. The
    total row count is one number, computed first; only businesses at or
    above the threshold leave the aggregate.
    """
    total = raw.count()
    counts = raw.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.lit(max(total, 1))
    return counts.select("business_id", share.cast("double").alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )


def content_length_quantiles(
    raw: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of review text length in code points.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task;
    with accuracy 10,000 the rank error is at most N / 10,000.
    """
    lengths = raw.where(F.col("review_content").isNotNull()).select(
        F.length("review_content").cast("bigint").alias("n")
    )
    estimates = lengths.agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return estimates.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("length_at")))
    ).select(F.col("q").cast("double"), F.col("length_at").cast("bigint"))
