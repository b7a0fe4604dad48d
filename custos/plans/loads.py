"""Loading delivered files one at a time into the day-partitioned table.

Each delivered file (a ``batch_id``) is one load with run time ``T``, the
file's ``received_at``: rows failing a row rule are dropped, survivors are
standardized with ``last_updated = T``, reduced to one row per review and
replace the partition of T's UTC day. A load with no surviving row changes
nothing. Replaying the files in arrival order (``received_at``, then
``batch_id``) leaves every day holding the rows of the last file of that day
that stored any.

Loads of different days don't touch each other. So a replay takes turns: one Spark
job loads the first file of every day, the next job every day's second file, and so
on. The number of jobs is that of the files of the busiest day.

To make each job cost only its own files, the delivery is first laid out as a landing
table with one partition per turn. Within a partition the rows are sorted by
``batch_id``, so that reading a single file again skips most others. A partition per
file would make thousands of small folders. Each landed row is marked as valid or not,
so the rules are checked once for all loads; rows that fail stay for later reloads.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from custos.functions.parsing import utc_date
from custos.operators.governance import Policy
from custos.operators.latest import keep_latest
from custos.operators.rules import RuleSet, apply_rules, passes_row_rules
from custos.operators.standardize import standardize
from custos.plans.ingest import as_utc, utc_day
from custos.schema import BATCH_ID, INGESTION_DATE, KEY, RAW_SCHEMA, RECEIVED_AT, STORED_COLUMNS
from custos.sources.store import write_days, write_tags

LOADS_TABLE = "_loads"
ROW_GROUP_BYTES = 16 << 20
_LOAD_TIME = "_custos_load_time"
_TURN = "load_turn"
_VALID = "_custos_valid"


@dataclass(frozen=True)
class DeliveredFile:
    batch_id: int
    received_at: datetime
    rows: int = 0

    @property
    def day(self) -> date:
        return utc_day(self.received_at)


def from_micros(micros: int) -> datetime:
    """The UTC instant that many microseconds after 1970, whatever the local time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def delivered_files(raw: DataFrame) -> list[DeliveredFile]:
    """The files of a delivery in arrival order: received_at, then batch_id.

    One row per file leaves the cluster, so the list is as long as the
    number of files, never the number of rows.
    """
    rows = (
        raw.groupBy(BATCH_ID)
        .agg(F.unix_micros(F.min(RECEIVED_AT)).alias("micros"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    files = [DeliveredFile(r[BATCH_ID], from_micros(r["micros"]), r["rows"]) for r in rows]
    return sorted(files, key=lambda f: (f.received_at, f.batch_id))


def load_turns(files: list[DeliveredFile]) -> list[list[DeliveredFile]]:
    """The first file of every day, then every day's second file, and so on, in arrival order."""
    by_day: dict[date, list[DeliveredFile]] = {}
    for f in sorted(files, key=lambda f: (f.received_at, f.batch_id)):
        by_day.setdefault(f.day, []).append(f)
    return [[f for f in turn if f] for turn in zip_longest(*by_day.values())]


def land_by_turn(
    raw: DataFrame, turns: list[list[DeliveredFile]], rules: RuleSet, landing_root: str, mode: str = "errorifexists"
) -> None:
    """Lay out the raw rows of the files in ``turns``, marked by the row rules, as a landing table with one partition per turn."""
    numbered = [(f.batch_id, f.received_at, n) for n, turn in enumerate(turns) for f in turn]
    times = raw.sparkSession.createDataFrame(numbered, f"{BATCH_ID} bigint, {_LOAD_TIME} timestamp, {_TURN} int")
    valid = passes_row_rules(rules, run_day=utc_date(F.col(_LOAD_TIME)))
    rows = raw.join(F.broadcast(times), BATCH_ID).withColumn(_VALID, valid).hint("rebalance", _TURN)
    # Small row groups let many tasks share a turn, and let a reader of one file skip the others.
    writer = rows.sortWithinPartitions(_TURN, BATCH_ID).write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES)
    writer.partitionBy(_TURN).parquet(landing_root)


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed rows with the time and the turn of their load, and whether they are valid."""
    added = [StructField(_LOAD_TIME, TimestampType()), StructField(_VALID, BooleanType()), StructField(_TURN, IntegerType())]
    return spark.read.schema(StructType([*RAW_SCHEMA, *added])).parquet(landing_root)


def read_landed_file(spark: SparkSession, landing_root: str, batch_id: int) -> DataFrame:
    """The rows of one landed file."""
    return read_landing(spark, landing_root).where(F.col(BATCH_ID) == batch_id).select(*RAW_SCHEMA.names)


def file_rows(rows: DataFrame, rules: RuleSet, run_ts: datetime) -> DataFrame:
    """What one load of a file stores: valid, standardized, latest per review."""
    run_ts = as_utc(run_ts)
    valid = apply_rules(rows, rules.row_rules(), run_day=F.lit(utc_day(run_ts)))
    typed = standardize(valid, load_time=F.lit(run_ts))
    return keep_latest(typed).select(*STORED_COLUMNS)


def load_file(
    rows: DataFrame,
    rules: RuleSet,
    table_root: str,
    run_ts: datetime,
    policy: Policy | None = None,
    batch_id: int | None = None,
    log: bool = True,
) -> int:
    """Run one load of one file; returns the number of rows it stored.

    The load is recorded in the table's ``_loads`` side table, so later jobs
    can tell which file each day holds; ``log=False`` leaves that to the caller.
    """
    written = Observation(f"custos_load_{batch_id}")
    out = file_rows(rows, rules, run_ts).observe(written, F.count(F.lit(1)).alias("rows"))
    write_days(out, table_root, policy)
    stored = int(written.get.get("rows") or 0)
    if log:
        log_loads(rows.sparkSession, table_root, [(DeliveredFile(batch_id, as_utc(run_ts)), stored)])
    return stored


def log_load(spark: SparkSession, table_root: str, file: DeliveredFile, stored: int) -> None:
    """Append one load to the table's ``_loads`` side table."""
    log_loads(spark, table_root, [(file, stored)])


def log_loads(
    spark: SparkSession, table_root: str, done: list[tuple[DeliveredFile, int]]
) -> None:
    """Append loads to the table's ``_loads`` side table, one row per load."""
    log = spark.createDataFrame(
        [(f.batch_id, f.received_at, f.day, stored) for f, stored in done],
        "batch_id bigint, received_at timestamp, ingestion_date date, stored_rows bigint",
    )
    log.coalesce(1).write.mode("append").parquet(f"{table_root.rstrip('/')}/{LOADS_TABLE}")


def load_files(
    raw: DataFrame,
    files: list[DeliveredFile],
    rules: RuleSet,
    table_root: str,
    landing_root: str,
    landing_mode: str = "errorifexists",
) -> list[tuple[DeliveredFile, int]]:
    """Load each file on its own; returns the files in arrival order with the number of rows each stored.

    The files of one day replace that day one after another, in arrival order; each
    Spark job loads one file of every day. ``raw`` holds the rows of the files, which
    are first laid out by turn at ``landing_root``.
    """
    if not files:
        return []
    turns = load_turns(files)
    land_by_turn(raw, turns, rules, landing_root, landing_mode)
    valid = read_landing(raw.sparkSession, landing_root).where(_VALID)
    for turn in range(len(turns)):
        typed = standardize(valid.where(F.col(_TURN) == turn), load_time=F.col(_LOAD_TIME))
        latest = keep_latest(typed, [BATCH_ID, KEY])
        write_days(latest.select(*STORED_COLUMNS).hint("rebalance", INGESTION_DATE), table_root)
    # A load stores one row for each key, of which null is one.
    counts = valid.groupBy(BATCH_ID).agg(F.count_distinct(F.struct(KEY)).alias("rows"))
    stored = {r[BATCH_ID]: r["rows"] for r in counts.collect()}
    return [(f, stored.get(f.batch_id, 0)) for f in sorted(files, key=lambda f: (f.received_at, f.batch_id))]


def backfill(
    raw: DataFrame,
    rules: RuleSet,
    table_root: str,
    landing_root: str,
    policy: Policy | None = None,
) -> list[tuple[DeliveredFile, int]]:
    """Replay every delivered file as its own load, in arrival order."""
    rules.validate()
    spark = raw.sparkSession
    done = load_files(raw, delivered_files(raw), rules, table_root, landing_root)
    if done:
        log_loads(spark, table_root, done)
    if policy is not None and any(stored for _, stored in done):
        write_tags(spark, table_root, policy, STORED_COLUMNS)
    return done


def reload_file(
    spark: SparkSession,
    landing_root: str,
    file: DeliveredFile,
    rules: RuleSet,
    table_root: str,
    policy: Policy | None = None,
) -> int:
    """Load one file again, exactly as the backfill loads it."""
    rows = read_landed_file(spark, landing_root, file.batch_id)
    return load_file(rows, rules, table_root, file.received_at, policy, file.batch_id)


def read_loads(spark: SparkSession, table_root: str) -> DataFrame:
    """The loads run against a table, one row per file; a file loaded again counts with the most rows it stored."""
    log = spark.read.parquet(f"{table_root.rstrip('/')}/{LOADS_TABLE}")
    return log.groupBy(BATCH_ID, RECEIVED_AT, INGESTION_DATE).agg(F.max("stored_rows").alias("stored_rows"))


def batch_days(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """For each file with a valid row, the one day its load replaces.

    One pass: row rules with each file's own run day, then one grouped
    aggregate per file, partially combined before the shuffle.
    """
    rules.validate()
    valid = apply_rules(raw, rules.row_rules(), run_day=utc_date(F.col(RECEIVED_AT)))
    return valid.groupBy(BATCH_ID).agg(
        utc_date(F.min(RECEIVED_AT)).alias(INGESTION_DATE),
        F.min(RECEIVED_AT).alias(RECEIVED_AT),
    )


def replaced_batches(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Files whose stored day a later load replaced, with the file that did.

    Among the files that store rows, ordered by arrival, the next file on
    the same day replaces the previous one. The window runs over one row
    per file.
    """
    files = batch_days(raw, rules)
    order = Window.partitionBy(INGESTION_DATE).orderBy(RECEIVED_AT, BATCH_ID)
    nxt = F.lead(BATCH_ID).over(order)
    return (
        files.select(BATCH_ID, INGESTION_DATE, nxt.alias("replaced_by"))
        .where(F.col("replaced_by").isNotNull())
    )


def day_holders(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """For each day, the file whose load the day holds: its last storing file."""
    files = batch_days(raw, rules)
    return files.groupBy(INGESTION_DATE).agg(
        F.max_by(BATCH_ID, F.struct(RECEIVED_AT, BATCH_ID)).alias(BATCH_ID)
    )


def logged_day_holders(log: DataFrame) -> DataFrame:
    """For each day, the last logged load that stored rows on it."""
    return (
        log.where(F.col("stored_rows") > 0)
        .groupBy(INGESTION_DATE)
        .agg(F.max_by(BATCH_ID, F.struct(RECEIVED_AT, BATCH_ID)).alias(BATCH_ID))
    )


def daily_partition_counts(stored: DataFrame, holders: DataFrame) -> DataFrame:
    """Rows, distinct reviews and holding file of every stored day."""
    per_day = stored.groupBy(INGESTION_DATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("review_id").alias("reviews"),
    )
    return per_day.join(holders, INGESTION_DATE, "left").select(
        INGESTION_DATE, "row_count", "reviews", BATCH_ID
    )
