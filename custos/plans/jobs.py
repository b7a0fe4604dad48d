"""Runnable jobs over a review data directory.

Every job takes a SparkSession and the folder holding the input tables
(``review_rows``, ``review_batches``, ``lookup_requests``, ``quality_rules``,
``column_tags``, ``tag_masks``, ``access_grants``) and returns a DataFrame.
Jobs that store tables or exports write them below a fresh folder of the
session's shared ``spark.checkpoint.dir`` and return the stored result, read
back from what they wrote.

Parameters that pick a business, reviewer, email, file or day default to a
value derived from the data (the most frequent one, or the latest one), so
every job also runs with no arguments.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from custos.functions.masks import mask_hash, mask_ip, mask_redact
from custos.operators import lookup as lookup_ops
from custos.operators import profiling
from custos.operators import rules as rule_ops
from custos.operators.governance import Policy, free_text_leaks, governed_view, granted_columns, policy_check, policy_matrix
from custos.operators.latest import keep_latest
from custos.operators.rules import RuleSet
from custos.operators.setops import table_diff
from custos.operators import standardize as shaping
from custos.operators.standardize import conform_schema, standardize
from custos.plans import loads
from custos.plans.ingest import IngestRun, ingest, stage_counts_frame
from custos.plans.serving import email_probes, export_role_views, lookup_and_export, serve_requests
from custos.plans.upsert import buckets_for, merge_files_into_current, read_current
from custos.schema import BATCH_ID, INGESTION_DATE, STORED_COLUMNS, TEXT_COLUMNS, stored_schema
from custos.sources import tables
from custos.sources.csv_files import export_csv, exported_files, read_export
from custos.sources.store import read_day, read_store, read_tags, table_exists, write_days
from custos.streaming.jobs import stream_current, stream_ingest, stream_requests, stream_rule_counts
from custos.workspace import new_run_dir

# The run time of a batch ingest of the whole delivery.
RUN_TS = datetime(2025, 1, 1, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_ROLE = "analytics"


# ---------------------------------------------------------------- inputs


def read_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.from_frame(tables.read_table(spark, data_dir, "quality_rules"))


def read_policy(spark: SparkSession, data_dir: str) -> Policy:
    return Policy.from_frames(*policy_tables(spark, data_dir))


def policy_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Tags of columns, masks of tags and grants of roles."""
    return [tables.read_table(spark, data_dir, name) for name in ("column_tags", "tag_masks", "access_grants")]


def most_frequent(df: DataFrame, column: str) -> str | None:
    """The non-empty value held by the most rows; ties go to the smallest value."""
    top = (
        df.where(F.col(column).isNotNull() & (F.col(column) != ""))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


def run_ingest(
    spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE, table_root: str | None = None, export: bool = False
) -> IngestRun:
    """Ingest all of review_rows as one delivery at RUN_TS; ``export`` also writes the governed CSV."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    rules = read_rules(spark, data_dir).validate()
    run_dir = new_run_dir(spark, "ingest")
    return ingest(
        tables.read_review_rows(spark, data_dir).select(*TEXT_COLUMNS),
        rules,
        policy,
        table_root or f"{run_dir}/table",
        RUN_TS,
        role=role,
        quarantine_root=f"{run_dir}/quarantine",
        export_root=f"{run_dir}/export" if export else None,
    )


def run_backfill(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Replay every delivered file; returns the table and landing folders."""
    rules = read_rules(spark, data_dir).validate()
    policy = read_policy(spark, data_dir)
    run_dir = new_run_dir(spark, "backfill")
    table_root, landing_root = f"{run_dir}/table", f"{run_dir}/landing"
    loads.backfill(tables.read_review_rows(spark, data_dir), rules, table_root, landing_root, policy)
    return table_root, landing_root


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(tables.read_review_rows(spark, data_dir))


# ---------------------------------------------------------------- ingest and storage


def ingest_reviews(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Validate, standardize, keep the latest, store by day, export; the stored rows."""
    run = run_ingest(spark, data_dir, role, export=True)
    return read_store(spark, run.table_root)


def ingest_reviews_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw row as read, with no rules and no deduplication."""
    policy = read_policy(spark, data_dir)
    run_dir = new_run_dir(spark, "ingest-unchecked")
    run = ingest(
        tables.read_review_rows(spark, data_dir).select(*TEXT_COLUMNS),
        RuleSet(()),
        policy,
        f"{run_dir}/table",
        RUN_TS,
        role=DEFAULT_ROLE,
        enforce_rules=False,
        dedupe=False,
    )
    return read_store(spark, run.table_root)


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of one ingest run."""
    return stage_counts_frame(spark, run_ingest(spark, data_dir))


def stored_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the stored table, in order, with the tag recorded for it."""
    run = run_ingest(spark, data_dir)
    columns = spark.read.parquet(run.table_root).columns
    positions = spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(columns)], "col_position int, column_name string"
    )
    recorded = read_tags(spark, run.table_root)
    return positions.join(recorded, "column_name", "left").select(
        "col_position", "column_name", "tag"
    )


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table left by loading every delivered file in arrival order."""
    table_root, _ = run_backfill(spark, data_dir)
    return read_store(spark, table_root)


def reload_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Reload one file (by default the last to arrive) over the backfilled table."""
    rules = read_rules(spark, data_dir)
    policy = read_policy(spark, data_dir)
    raw = tables.read_review_rows(spark, data_dir)
    files = loads.delivered_files(raw)
    table_root, landing_root = run_backfill(spark, data_dir)
    chosen = files[-1] if batch_id is None else next(f for f in files if f.batch_id == batch_id)
    loads.reload_file(spark, landing_root, chosen, rules, table_root, policy)
    return read_store(spark, table_root)


def read_ingestion_day(spark: SparkSession, data_dir: str, day: date | str | None = None) -> DataFrame:
    """One day of the backfilled table, by default its latest day."""
    table_root, _ = run_backfill(spark, data_dir)
    if day is None:
        latest = read_store(spark, table_root).agg(F.max(INGESTION_DATE)).collect()[0][0]
        day = latest
    return read_day(spark, table_root, day)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct reviews and holding file of every day of the backfilled table.

    The holding file of a day comes from the table's own load log: the last
    load of that day that stored rows.
    """
    table_root, _ = run_backfill(spark, data_dir)
    holders = loads.logged_day_holders(loads.read_loads(spark, table_root))
    return loads.daily_partition_counts(read_store(spark, table_root), holders)


def file_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file that stores rows, the one day its load replaces."""
    days = loads.batch_days(tables.read_review_rows(spark, data_dir), read_rules(spark, data_dir))
    return days.select(BATCH_ID, INGESTION_DATE)


def replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose stored day a later load of the same day replaced."""
    return loads.replaced_batches(
        tables.read_review_rows(spark, data_dir), read_rules(spark, data_dir)
    )


def upsert_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered file, in arrival order, into the table of current reviews."""
    return read_current(spark, merge_every_file(spark, data_dir))


def merge_every_file(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> str:
    """Merge every delivered file (of ``raw``, if given) on its own; returns the folder of the table of current reviews."""
    rules = read_rules(spark, data_dir).validate()
    raw = tables.read_review_rows(spark, data_dir) if raw is None else raw
    root = f"{new_run_dir(spark, 'current')}/table"
    valid = rule_ops.apply_rules(raw, rules.row_rules())
    merge_files_into_current(standardize(valid), root, buckets_for(raw.count()))
    return root


# ---------------------------------------------------------------- governance


def governed_reviews(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """The stored reviews with personal data masked for the role."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    run = run_ingest(spark, data_dir, role)
    return governed_view(read_store(spark, run.table_root), policy, role)


def granted_review_columns(spark: SparkSession, data_dir: str, role: str = "marketing") -> DataFrame:
    """Only the stored columns a role's grants cover, personal ones masked."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    run = run_ingest(spark, data_dir)
    return granted_columns(read_store(spark, run.table_root), policy, role)


def review_policy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every role sees every tagged column: clear, masked or hidden."""
    return policy_matrix(*policy_tables(spark, data_dir))


def check_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every tagged column that needs a mask has one."""
    tags, masks, _ = policy_tables(spark, data_dir)
    return policy_check(tags, masks)


def leaks_in_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews whose public text repeats data that exports mask."""
    run = run_ingest(spark, data_dir)
    return free_text_leaks(read_store(spark, run.table_root), read_policy(spark, data_dir))


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings of each business over the current reviews."""
    return profiling.rating_trend(upsert_current_reviews(spark, data_dir))


def export_role_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews once per role; the exported rows with their role."""
    policy = read_policy(spark, data_dir)
    run = run_ingest(spark, data_dir)
    target = new_run_dir(spark, "role-views")
    export_role_views(read_store(spark, run.table_root), policy, target)
    exported = read_export(spark, target, _export_schema_with_role())
    return exported.select("role", *STORED_COLUMNS)


def _export_schema_with_role():
    return stored_schema().add("role", StringType())


def csv_export_single(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Export the governed stored reviews as one CSV file; the file read back."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    run = run_ingest(spark, data_dir, role)
    target = new_run_dir(spark, "export")
    export_csv(
        governed_view(read_store(spark, run.table_root), policy, role),
        target,
        single_file=True,
        table_root=run.table_root,
        replace=True,
    )
    files = exported_files(spark, target)
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file, found {len(files)}")
    return read_export(spark, target)


def csv_export_parts(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Export the governed stored reviews as one CSV file per task; all read back."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    run = run_ingest(spark, data_dir, role)
    target = new_run_dir(spark, "export")
    export_csv(
        governed_view(read_store(spark, run.table_root), policy, role),
        target,
        single_file=False,
        table_root=run.table_root,
        replace=True,
    )
    return read_export(spark, target)


# ---------------------------------------------------------------- lookups


#: Stands for the value with the most raw rows; None is no filter.
MOST_FREQUENT = object()


def _chosen(spark: SparkSession, data_dir: str, role: str, column: str, value):
    """The filter value to use; the policy and the role are checked before any review is read for it."""
    read_policy(spark, data_dir).require_role(role)
    return most_frequent(tables.read_review_rows(spark, data_dir), column) if value is MOST_FREQUENT else value


def _lookup_raw(
    spark: SparkSession,
    data_dir: str,
    role: str,
    business_id: str | None = None,
    reviewer_id: str | None = None,
    email_address: str | None = None,
) -> DataFrame:
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    rows = lookup_ops.filter_reviews(
        standardized(spark, data_dir), business_id, reviewer_id, email_address
    )
    return governed_view(rows.select(*STORED_COLUMNS), policy, role)


def reviews_by_business(
    spark: SparkSession, data_dir: str, business_id: str | None = MOST_FREQUENT, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Reviews of one business (default: the one with the most rows), masked for the role."""
    value = _chosen(spark, data_dir, role, "business_id", business_id)
    return _lookup_raw(spark, data_dir, role, business_id=value)


def reviews_by_reviewer(
    spark: SparkSession, data_dir: str, reviewer_id: str | None = MOST_FREQUENT, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Reviews by one reviewer (default: the most active), masked for the role."""
    value = _chosen(spark, data_dir, role, "reviewer_id", reviewer_id)
    return _lookup_raw(spark, data_dir, role, reviewer_id=value)


def reviews_by_email(
    spark: SparkSession, data_dir: str, email_address: str | None = MOST_FREQUENT, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Reviews under one clear email address (default: the most frequent), masked."""
    value = _chosen(spark, data_dir, role, "email_address", email_address)
    return _lookup_raw(spark, data_dir, role, email_address=value)


def reviews_by_filters(
    spark: SparkSession,
    data_dir: str,
    business_id: str | None = MOST_FREQUENT,
    reviewer_id: str | None = MOST_FREQUENT,
    email_address: str | None = None,
    role: str = DEFAULT_ROLE,
) -> DataFrame:
    """Reviews matching every given filter, masked for the role; None is no filter.

    By default these are the reviews of the business with the most rows by
    that business's most active reviewer.
    """
    business_id = _chosen(spark, data_dir, role, "business_id", business_id)
    if reviewer_id is MOST_FREQUENT:
        raw = tables.read_review_rows(spark, data_dir)
        if business_id is not None:
            raw = raw.where(F.col("business_id") == F.lit(business_id))
        reviewer_id = most_frequent(raw, "reviewer_id")
    return _lookup_raw(spark, data_dir, role, business_id, reviewer_id, email_address)


def account_info(
    spark: SparkSession, data_dir: str, reviewer_id: str | None = None, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Account records held for one reviewer (default: the most active), masked."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    if reviewer_id is None:
        reviewer_id = most_frequent(tables.read_review_rows(spark, data_dir), "reviewer_id")
    return lookup_ops.account_info(standardized(spark, data_dir), policy, role, reviewer_id)


def account_directory(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Account records of every reviewer, masked for the role."""
    policy = read_policy(spark, data_dir)
    return lookup_ops.account_directory(standardized(spark, data_dir), policy, role)


def governed_lookup(
    spark: SparkSession,
    data_dir: str,
    role: str = DEFAULT_ROLE,
    business_id: str | None = MOST_FREQUENT,
    reviewer_id: str | None = None,
    email_address: str | None = None,
    table_root: str | None = None,
) -> DataFrame:
    """Serve one request against the stored table and export it as one CSV file.

    By default the business with the most raw rows is asked for; None is no filter.
    An unknown role fails before anything is read.
    """
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    business_id = _chosen(spark, data_dir, role, "business_id", business_id)
    if table_root is None:
        table_root = run_ingest(spark, data_dir, role).table_root
    return lookup_and_export(
        read_store(spark, table_root),
        policy,
        role,
        business_id,
        reviewer_id,
        email_address,
        export_root=new_run_dir(spark, "lookup"),
        table_root=table_root,
    )


def refresh_then_lookup(
    spark: SparkSession,
    data_dir: str,
    role: str = DEFAULT_ROLE,
    business_id: str | None = MOST_FREQUENT,
    reviewer_id: str | None = None,
    email_address: str | None = None,
    refresh: bool = False,
    table_root: str | None = None,
) -> DataFrame:
    """Serve a request, ingesting first when asked to or when the table is missing."""
    policy = read_policy(spark, data_dir)
    policy.require_role(role)
    root = table_root or f"{new_run_dir(spark, 'served')}/table"
    if refresh or not table_exists(spark, root):
        run_ingest(spark, data_dir, role, table_root=root)
    return governed_lookup(spark, data_dir, role, business_id, reviewer_id, email_address, root)


def serve_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged request in one job, exporting each served answer."""
    policy = read_policy(spark, data_dir)
    run = run_ingest(spark, data_dir)
    requests = tables.read_lookup_requests(spark, data_dir)
    return serve_requests(
        requests, read_store(spark, run.table_root), policy, new_run_dir(spark, "requests")
    )


def email_probe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests where a masked role learned that a clear email address exists."""
    policy = read_policy(spark, data_dir)
    run = run_ingest(spark, data_dir)
    requests = tables.read_lookup_requests(spark, data_dir)
    return email_probes(requests, read_store(spark, run.table_root), policy)


# ---------------------------------------------------------------- data quality


def check_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each declared rule can be applied to the raw columns."""
    return rule_ops.rule_set_check(tables.read_table(spark, data_dir, "quality_rules"))


def valid_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing every declared rule."""
    rules = read_rules(spark, data_dir).validate()
    return rule_ops.apply_rules(tables.read_review_rows(spark, data_dir), rules)


def rejected_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing any declared rule, with the names of all rules failed.

    The rows hold clear personal data, so they are written to a quarantine
    table of their own, apart from the store, and read back from there.
    """
    rules = read_rules(spark, data_dir).validate()
    target = f"{new_run_dir(spark, 'quarantine')}/rejects"
    rejects = rule_ops.quarantine_rejects(tables.read_review_rows(spark, data_dir), rules)
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per file and failed-rule combination, without personal data."""
    rules = read_rules(spark, data_dir).validate()
    return rule_ops.rejection_summary(tables.read_review_rows(spark, data_dir), rules)


def rule_failures_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures per exporting system, to show which sender delivers bad rows.

    Each raw row takes the sender of its file from the delivery manifest;
    rows of files missing from the manifest form the NULL sender.
    """
    rules = read_rules(spark, data_dir).validate()
    raw = tables.read_review_rows(spark, data_dir)
    senders = tables.read_review_batches(spark, data_dir).select(BATCH_ID, "sender")
    return rule_ops.quality_by_group(
        raw.join(senders, BATCH_ID, "left"), rules, ["sender"], total_name="sender_rows"
    )


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared rule, the number of raw rows failing it."""
    rules = read_rules(spark, data_dir).validate()
    return rule_ops.quality_report(tables.read_review_rows(spark, data_dir), rules)


def rule_failures_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failures per delivered file, each file checked as its own load."""
    rules = read_rules(spark, data_dir).validate()
    return rule_ops.quality_by_batch(tables.read_review_rows(spark, data_dir), rules)


def _failing(spark: SparkSession, data_dir: str, kind: str, column: str | None = None,
             argument: str | None = None) -> DataFrame:
    rules = read_rules(spark, data_dir).validate()
    return rule_ops.rows_failing_kind(
        tables.read_review_rows(spark, data_dir), rules, kind, column, argument
    )


def rows_missing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review key is NULL."""
    return _failing(spark, data_dir, "not_null", "review_id")


def rows_repeating_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review key occurs more than once."""
    return _failing(spark, data_dir, "unique", "review_id")


def rows_with_non_integer_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose rating text is not an integer."""
    return _failing(spark, data_dir, "type", "review_rating", "integer")


def rows_with_disallowed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose rating is outside the allowed values."""
    return _failing(spark, data_dir, "allowed_values", "review_rating")


def rows_with_unreadable_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review date cannot be read."""
    return _failing(spark, data_dir, "type", "review_date", "date")


def rows_dated_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows dated after the day their file was loaded."""
    return _failing(spark, data_dir, "max_date", "review_date")


def rows_with_bad_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose email address does not have the declared shape."""
    return _failing(spark, data_dir, "regex", "email_address")


def rows_with_bad_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose IP address is not a dotted quad."""
    return _failing(spark, data_dir, "regex", "review_ip_address")


def rows_with_short_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review text is shorter than the declared minimum."""
    return _failing(spark, data_dir, "min_length", "review_content")


def rows_breaking_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that break the declared primary key."""
    return _failing(spark, data_dir, "primary_key")


# ---------------------------------------------------------------- shaping and profiling


def standardized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows, one per raw line."""
    return standardized(spark, data_dir)


def conformed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows in the stored table's shape, rows without a key rejected."""
    return conform_schema(standardized(spark, data_dir))


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent version of each review among all standardized rows."""
    return keep_latest(standardized(spark, data_dir))


def file_diff(
    spark: SparkSession, data_dir: str, left_batch: int | None = None, right_batch: int | None = None
) -> DataFrame:
    """Rows by which two delivered files differ (default: the first and last batch_id)."""
    raw = tables.read_review_rows(spark, data_dir)
    if left_batch is None or right_batch is None:
        lo, hi = raw.agg(F.min(BATCH_ID), F.max(BATCH_ID)).collect()[0]
        left_batch = lo if left_batch is None else left_batch
        right_batch = hi if right_batch is None else right_batch
    left = raw.where(F.col(BATCH_ID) == F.lit(left_batch)).select(*TEXT_COLUMNS)
    right = raw.where(F.col(BATCH_ID) == F.lit(right_batch)).select(*TEXT_COLUMNS)
    return table_diff(left, right)


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received line counts of every delivered file."""
    return profiling.batch_reconcile(
        tables.read_review_batches(spark, data_dir), tables.read_review_rows(spark, data_dir)
    )


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids found in more than one raw row, with how they repeat."""
    return profiling.duplicate_review_ids(tables.read_review_rows(spark, data_dir))


def reviews_on_several_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered on more than one day."""
    return profiling.cross_day_duplicates(tables.read_review_rows(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and date texts standardize cannot read, with their counts."""
    return profiling.unparsed_values(tables.read_review_rows(spark, data_dir))


def business_export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct reviewers per business in the stored table."""
    run = run_ingest(spark, data_dir)
    return profiling.export_sizes(read_store(spark, run.table_root))


def distinct_reviewers_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business over all raw rows."""
    return profiling.approx_distinct_reviewers(tables.read_review_rows(spark, data_dir))


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses holding at least 1% of all raw rows, with their share."""
    return profiling.top_business_shares(tables.read_review_rows(spark, data_dir))


def content_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review text length."""
    return profiling.content_length_quantiles(tables.read_review_rows(spark, data_dir))


# ---------------------------------------------------------------- streams


def stream_ingest_reviews(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load review_rows as a stream of files, each delivered file as its own load."""
    return stream_ingest(
        spark,
        tables.table_path(data_dir, "review_rows"),
        read_rules(spark, data_dir),
        work_dir or new_run_dir(spark, "stream-ingest"),
        read_policy(spark, data_dir),
    )


def stream_keep_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge review_rows, as it streams in, into the table of current reviews."""
    return stream_current(
        spark,
        tables.table_path(data_dir, "review_rows"),
        read_rules(spark, data_dir),
        work_dir or new_run_dir(spark, "stream-current"),
    )


def stream_quality_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-file rule-failure counts kept current as review_rows streams in."""
    return stream_rule_counts(
        spark,
        tables.table_path(data_dir, "review_rows"),
        read_rules(spark, data_dir),
        work_dir or new_run_dir(spark, "stream-quality"),
    )


def stream_serve_requests(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Answer lookup_requests as they stream in, against the ingested table."""
    policy = read_policy(spark, data_dir)
    run = run_ingest(spark, data_dir)
    path = tables.table_path(data_dir, "lookup_requests")
    schema = spark.read.parquet(path).schema
    return stream_requests(
        spark,
        path,
        schema,
        read_store(spark, run.table_root),
        policy,
        work_dir or new_run_dir(spark, "stream-requests"),
    )


# ---------------------------------------------------------------- single operators over whole tables


def stamped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the run's load time appended as last_updated."""
    return shaping.stamp_load_time(tables.read_review_rows(spark, data_dir), F.lit(RUN_TS))


def rating_as_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the rating read as an integer."""
    return shaping.cast_rating(tables.read_review_rows(spark, data_dir))


def date_as_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the review date read as a UTC instant."""
    return shaping.parse_dates(tables.read_review_rows(spark, data_dir))


def with_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stamped with their file's arrival and the UTC day of it."""
    raw = tables.read_review_rows(spark, data_dir)
    stamped = shaping.stamp_load_time(raw, F.col("received_at"))
    return shaping.derive_ingestion_date(stamped)


def write_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a day-partitioned table of every standardized row; read it back."""
    root = f"{new_run_dir(spark, 'days')}/table"
    write_days(standardized(spark, data_dir).select(*STORED_COLUMNS), root, read_policy(spark, data_dir))
    return read_store(spark, root)


def replace_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every standardized row by day, then replace the latest file's day with that file alone."""
    root = f"{new_run_dir(spark, 'days')}/table"
    typed = standardized(spark, data_dir)
    write_days(typed.select(*STORED_COLUMNS), root)
    last = loads.delivered_files(tables.read_review_rows(spark, data_dir))[-1]
    write_days(typed.where(F.col(BATCH_ID) == F.lit(last.batch_id)).select(*STORED_COLUMNS), root)
    return read_store(spark, root)


def hashed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's email address as an unsalted SHA-256 hash."""
    raw = tables.read_review_rows(spark, data_dir)
    return raw.select("review_id", mask_hash("email_address").alias("email_address"))


def masked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's IP address with its last group hidden, other values redacted."""
    raw = tables.read_review_rows(spark, data_dir)
    return raw.select("review_id", mask_ip("review_ip_address").alias("review_ip_address"))


def redacted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's reviewer and business names redacted."""
    raw = tables.read_review_rows(spark, data_dir)
    return raw.select(
        "review_id",
        mask_redact("reviewer_name").alias("reviewer_name"),
        mask_redact("business_name").alias("business_name"),
    )


def masked_by_tag(spark: SparkSession, data_dir: str, role: str = "data_science") -> DataFrame:
    """Standardized rows with each column masked by its tag for the role."""
    policy = read_policy(spark, data_dir)
    return governed_view(standardized(spark, data_dir).select(*STORED_COLUMNS), policy, role)


def role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every role and maskable column, whether the role's grants lift the mask."""
    return (
        review_policy_matrix(spark, data_dir)
        .where(F.col("mask").isNotNull())
        .select("role", "column_name", "tag", (F.col("shown") == "clear").alias("clear"))
    )


def rows_with_bad_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing any declared regular-expression rule."""
    rules = read_rules(spark, data_dir).validate()
    shaped = RuleSet(tuple(r for r in rules.rules if r.kind == "regex"))
    return rule_ops.quarantine_rejects(tables.read_review_rows(spark, data_dir), shaped).drop(
        rule_ops.FAILED_RULES
    )
