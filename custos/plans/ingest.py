"""The ingest run: validate, standardize, keep the latest, store by day, export.

One run loads one delivery with one run time. The role and the rule set are
checked before anything is written, so a bad role or rule set writes
nothing. Rows failing a row rule go to a quarantine table, apart from the
store, with the names of the rules they fail. Survivors are standardized,
reduced to one row per review and replace the days they belong to. The
governed export is read from the written table, so it shows what was stored.

Stage counts come from observations inside the jobs that write the outputs,
so they describe the same run and cost no extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custos.operators.governance import Policy, governed_view
from custos.operators.latest import keep_latest
from custos.operators.rules import FAILED_RULES, RuleSet, apply_rules, flag_failures
from custos.operators.standardize import standardize
from custos.schema import INGESTION_DATE, STORED_COLUMNS, TEXT_COLUMNS
from custos.sources.csv_files import check_headers, export_csv, exported_files, read_raw_csv
from custos.sources.store import is_inside, read_store, write_days

STAGES = ("read", "standardized", "valid", "deduplicated", "stored")


def utc_day(ts: datetime) -> date:
    """The UTC calendar day of an instant; naive values are taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).date()


def as_utc(ts: datetime) -> datetime:
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts


@dataclass
class IngestRun:
    table_root: str
    day: date
    quarantine_root: str | None = None
    export_root: str | None = None
    stage_counts: dict[str, int] = field(default_factory=dict)
    rejected_files: tuple[str, ...] = ()


def _count(obs: Observation, name: str) -> int:
    value = obs.get.get(name)
    return int(value or 0)


def ingest(
    raw: DataFrame,
    rules: RuleSet,
    policy: Policy,
    table_root: str,
    run_ts: datetime,
    role: str = "analytics",
    quarantine_root: str | None = None,
    export_root: str | None = None,
    enforce_rules: bool = True,
    dedupe: bool = True,
) -> IngestRun:
    """Load ``raw`` (the twelve text columns) as one delivery at ``run_ts``.

    ``enforce_rules=False`` and ``dedupe=False`` store every row as read, as
    a load without checks would.
    """
    policy.require_role(role)
    rules.validate()
    for other in (quarantine_root, export_root):
        if other is not None and is_inside(other, table_root):
            raise ValueError(f"{other!r} lies inside the table folder {table_root!r}")
    run_ts = as_utc(run_ts)
    day = utc_day(run_ts)
    run = IngestRun(table_root, day, quarantine_root, export_root)

    arrived = Observation("custos_ingest_arrived")
    if enforce_rules:
        flagged = flag_failures(raw, rules.row_rules(), run_day=F.lit(day))
        flagged = flagged.observe(
            arrived,
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.size(FAILED_RULES) == 0).alias("valid"),
        )
        if quarantine_root is not None:
            flagged.where(F.size(FAILED_RULES) > 0).write.mode("errorifexists").parquet(quarantine_root)
            # Row rules need no shuffle, so the store job checks them again
            # as one conjunction instead of reading the flagged rows back.
            valid = apply_rules(raw, rules.row_rules(), run_day=F.lit(day))
        else:
            valid = flagged.where(F.size(FAILED_RULES) == 0).drop(FAILED_RULES)
    else:
        valid = raw.observe(
            arrived, F.count(F.lit(1)).alias("read"), F.count(F.lit(1)).alias("valid")
        )

    typed = standardize(valid, load_time=F.lit(run_ts))
    latest = keep_latest(typed) if dedupe else typed
    written = Observation("custos_ingest_written")
    out = latest.select(*STORED_COLUMNS).observe(written, F.count(F.lit(1)).alias("rows"))
    write_days(out, table_root, policy)

    spark = raw.sparkSession
    stored_day = read_store(spark, table_root).where(F.col(INGESTION_DATE) == F.lit(day))
    run.stage_counts = {
        "read": _count(arrived, "read"),
        "standardized": _count(arrived, "read"),
        "valid": _count(arrived, "valid"),
        "deduplicated": _count(written, "rows"),
        "stored": stored_day.count(),
    }
    if export_root is not None:
        export_csv(governed_view(stored_day, policy, role), export_root, single_file=False, table_root=table_root)
    return run


def ingest_csv_files(
    spark: SparkSession, folder: str, rule_file: str, policy: Policy, table_root: str, run_ts: datetime, **options
) -> IngestRun:
    """Load all CSV files below ``folder`` as one delivery, under the rules of a JSON file.

    Every header is checked before anything is loaded. A file whose header is not
    exactly the expected names in order is left out whole and listed in the run's
    ``rejected_files``. Without any good file nothing is written and ValueError is
    raised. ``options`` are those of ``ingest``.
    """
    rules = RuleSet.from_json(spark, rule_file).validate()
    fits = check_headers(spark, exported_files(spark, folder))
    accepted, rejected = ([f for f, ok in fits.items() if ok is wanted] for wanted in (True, False))
    if not accepted:
        raise ValueError(f"no CSV file with the expected header below {folder!r}; rejected: {rejected}")
    raw = read_raw_csv(spark, accepted, base_path=folder).select(*TEXT_COLUMNS)
    run = ingest(raw, rules, policy, table_root, run_ts, **options)
    run.rejected_files = tuple(rejected)
    return run


def stage_counts_frame(spark, run: IngestRun) -> DataFrame:
    """The stage counts of a run as rows (stage, row_count)."""
    rows = [(s, int(run.stage_counts[s])) for s in STAGES]
    return spark.createDataFrame(rows, "stage string, row_count bigint")
