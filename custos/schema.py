"""The review data set as data: raw headers, column names and stored types."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header of a delivered review file, in file order, and the column name each
# header is stored under.
RAW_HEADERS: dict[str, str] = {
    "Review Id": "review_id",
    "Reviewer Name": "reviewer_name",
    "Review Title": "review_title",
    "Review Rating": "review_rating",
    "Review Content": "review_content",
    "Review IP Address": "review_ip_address",
    "Business Id": "business_id",
    "Business Name": "business_name",
    "Reviewer Id": "reviewer_id",
    "Email Address": "email_address",
    "Reviewer Country": "reviewer_country",
    "Review Date": "review_date",
}

TEXT_COLUMNS: tuple[str, ...] = tuple(RAW_HEADERS.values())

# Delivery bookkeeping carried by every raw row.
BATCH_ID = "batch_id"
RECEIVED_AT = "received_at"

RAW_COLUMNS: tuple[str, ...] = TEXT_COLUMNS + (BATCH_ID, RECEIVED_AT)

KEY = "review_id"
LAST_UPDATED = "last_updated"
INGESTION_DATE = "ingestion_date"

STORED_COLUMNS: tuple[str, ...] = TEXT_COLUMNS + (LAST_UPDATED, INGESTION_DATE)
STANDARDIZED_COLUMNS: tuple[str, ...] = STORED_COLUMNS + (BATCH_ID,)

_TYPED = {
    "review_rating": IntegerType(),
    "review_date": TimestampType(),
    LAST_UPDATED: TimestampType(),
    INGESTION_DATE: DateType(),
    BATCH_ID: LongType(),
    RECEIVED_AT: TimestampType(),
}

RAW_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in TEXT_COLUMNS])
RAW_SCHEMA = StructType(
    RAW_TEXT_SCHEMA.fields
    + [StructField(BATCH_ID, LongType(), True), StructField(RECEIVED_AT, TimestampType(), True)]
)


def stored_schema(key_nullable: bool = True) -> StructType:
    """Schema of the stored review table, in table order."""
    return StructType(
        [
            StructField(c, _TYPED.get(c, StringType()), key_nullable or c != KEY)
            for c in STORED_COLUMNS
        ]
    )
