"""What changed between two states of a table, and which versions a key went through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from custos.operators.latest import keep_latest
from custos.schema import BATCH_ID, KEY, STORED_COLUMNS


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """One value per row, equal exactly when all ``columns`` are, with null equal to null.

    Instants count in microseconds, which their JSON text would cut.
    """
    exact = [F.unix_micros(c).alias(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def changed_rows(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks or holds with another value, after a column ``change``.

    ``change`` is ``added`` or ``changed``. Both tables have one row per key, none of
    them null, and the same columns. Of ``old`` only keys and digests are shuffled.
    """
    before = old.select(F.col(key).alias("_key"), row_digest(old, new.columns).alias("_old"))
    joined = new.withColumn("_new", row_digest(new, new.columns)).join(before, F.col(key) == F.col("_key"), "left")
    change = F.when(F.col("_old").isNull(), "added").otherwise("changed")
    return joined.where("_old is null or _old <> _new").select(change.alias("change"), *new.columns)


def version_history(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each review with the file that delivered it, and whether it is the current one.

    ``typed`` holds standardized rows, ``files`` the name of each ``batch_id``. Repeats
    within a file collapse; a version that another file sends again is a further row.
    """
    versions = typed.select(*STORED_COLUMNS, BATCH_ID).distinct().withColumn("_version", row_digest(typed, STORED_COLUMNS))
    latest = keep_latest(typed.select(*STORED_COLUMNS))
    current = latest.select(F.col(KEY).alias("_key"), row_digest(latest, STORED_COLUMNS).alias("_current"))
    names = files.groupBy(BATCH_ID).agg(F.min("file_name").alias("file_name"))
    return (
        versions.join(current, F.col(KEY).eqNullSafe(F.col("_key")), "left").join(names, BATCH_ID, "left")
        .select(*STORED_COLUMNS, BATCH_ID, "file_name", (F.col("_version") == F.col("_current")).alias("is_current"))
    )
