"""The stored review table: Parquet, partitioned by ingestion day.

Writes replace exactly the days present in the written rows and leave every
other day as it was (Spark's dynamic partition overwrite), so loading the
same rows again gives the same table. Rows are sorted within each task by
day, business and reviewer before writing, which the partitioned writer needs
anyway and which gives Parquet min/max statistics that let lookups by
business or reviewer skip row groups.

Each write also records the sensitivity tag of every column: data columns
carry it in their schema metadata inside the files, and a small side table
``_column_tags`` (ignored by table reads, as is every name starting with
``_``) holds the tags of all columns, the partition column included.
"""

from __future__ import annotations

from collections.abc import Sequence
import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from custos.operators.governance import Policy, with_tags
from custos.schema import INGESTION_DATE, STORED_COLUMNS, stored_schema

TAGS_TABLE = "_column_tags"
SORT_COLUMNS = ("business_id", "reviewer_id")


def write_days(
    df: DataFrame,
    root: str,
    policy: Policy | None = None,
    partition: str = INGESTION_DATE,
    sort_columns: Sequence[str] = SORT_COLUMNS,
) -> None:
    """Replace the partitions of the days present in ``df``; keep other days.

    A row without a day fails the write instead of landing in Spark's
    default partition. An empty ``df`` changes nothing.
    """
    checked = df.withColumn(
        partition,
        F.coalesce(F.col(partition), F.raise_error(F.lit(f"{partition} is NULL"))),
    )
    if policy is not None:
        checked = with_tags(checked, policy)
    sort = [partition] + [c for c in sort_columns if c in df.columns]
    (
        checked.sortWithinPartitions(*sort)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(root)
    )
    if policy is not None:
        write_tags(df.sparkSession, root, policy, df.columns)


def write_tags(spark: SparkSession, root: str, policy: Policy, columns: Sequence[str]) -> None:
    """Record the tag of each column in the table's ``_column_tags`` side table."""
    schema = StructType(
        [StructField("column_name", StringType()), StructField("tag", StringType())]
    )
    rows = [(c, policy.tag_of(c)) for c in columns]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/{TAGS_TABLE}"
    )


def read_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tags recorded with a table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{TAGS_TABLE}")


def read_store(spark: SparkSession, root: str, columns: Sequence[str] = STORED_COLUMNS) -> DataFrame:
    """All days of the table, read with its fixed schema (an empty table has none)."""
    return spark.read.schema(stored_schema()).parquet(root).select(*columns)


def table_exists(spark: SparkSession, root: str) -> bool:
    """True when a table was written at ``root``."""
    try:
        spark.read.schema(stored_schema()).parquet(root)
    except AnalysisException:
        return False
    return True


def read_day(spark: SparkSession, root: str, day: date | str) -> DataFrame:
    """One ingestion day; the filter on the partition column prunes all other days."""
    value = F.lit(day).cast("date")
    return read_store(spark, root).where(F.col(INGESTION_DATE) == value)


def is_inside(path: str, root: str) -> bool:
    """True when ``path`` is ``root`` or lies below it."""
    def norm(p: str) -> str:
        p = p.rstrip("/")
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return posixpath.normpath("/" + p.lstrip("/") if p.startswith("/") else p)

    p, r = norm(path), norm(root)
    return p == r or p.startswith(r + "/")
