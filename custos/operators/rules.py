"""Declarative data-quality rules over raw review text.

A rule set is a small table of rules ``(rule_name, dataset_name, column_name,
rule_kind, argument)``. Each rule becomes a boolean Column that is true when a
row fails it, so all rules of a set are checked in one pass over the data.

Row rules look at one row: ``not_null``, ``type`` (integer or date),
``allowed_values``, ``max_date``, ``regex`` and ``min_length``. Key rules
look across rows: ``unique`` and ``primary_key`` count each key within a
scope (the whole input, or each delivered file). A NULL value passes every
rule except ``not_null`` and ``primary_key``, as in a SQL CHECK constraint.

Rules read the raw text. ``type`` fails text that cannot be read at all;
``allowed_values`` and ``max_date`` judge the value as standardize reads it,
so unreadable text fails only its type rule.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.functions.parsing import (
    full_match,
    is_integer_text,
    parse_review_date,
    utc_date,
)
from custos.operators.standardize import read_as_typed
from custos.schema import RECEIVED_AT, TEXT_COLUMNS

ROW_KINDS = ("not_null", "type", "allowed_values", "max_date", "regex", "min_length")
KEY_KINDS = ("unique", "primary_key")
KNOWN_KINDS = ROW_KINDS + KEY_KINDS
TYPE_ARGUMENTS = ("integer", "date")

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str
    column: str
    argument: str

    def key_columns(self) -> tuple[str, ...]:
        """Columns a key rule counts over."""
        if self.kind == "primary_key":
            return tuple(json.loads(self.argument))
        return (self.column,)


@dataclass(frozen=True)
class RuleSet:
    """An ordered, immutable set of rules for one data set."""

    rules: tuple[Rule, ...]

    @classmethod
    def from_frame(cls, rules: DataFrame) -> RuleSet:
        """Read a rule table. Rule tables are small configuration, read once."""
        rows = rules.select(
            "rule_name", "column_name", "rule_kind", "argument"
        ).collect()
        return cls(
            tuple(
                Rule(r["rule_name"], r["rule_kind"], r["column_name"], r["argument"])
                for r in sorted(rows, key=lambda r: r["rule_name"])
            )
        )

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> RuleSet:
        """Read a JSON rule file.

        It holds ``primary_key``, a list of columns, and ``expectations``, a list of
        objects with ``column`` and ``rules``, which maps rule kinds to arguments.
        """
        declared = json.loads(spark.read.text(path, wholetext=True).first()[0])
        as_text = lambda argument: argument if isinstance(argument, str) else json.dumps(argument)
        rules = [
            Rule(f"{e['column']}.{kind}", kind, e["column"], as_text(argument))
            for e in declared.get("expectations", [])
            for kind, argument in e["rules"].items()
        ]
        if key := declared.get("primary_key"):
            rules.append(Rule("primary_key", "primary_key", key[0], json.dumps(key)))
        return cls(tuple(sorted(rules, key=lambda r: r.name)))

    def row_rules(self) -> RuleSet:
        return RuleSet(tuple(r for r in self.rules if r.kind in ROW_KINDS))

    def key_rules(self) -> RuleSet:
        return RuleSet(tuple(r for r in self.rules if r.kind in KEY_KINDS))

    def problems(self, columns: Sequence[str] = TEXT_COLUMNS) -> list[str]:
        """Everything wrong with the rule set, empty when it can be applied."""
        found = []
        known = set(columns)
        for r in self.rules:
            if r.kind not in KNOWN_KINDS:
                found.append(f"{r.name}: unknown rule kind {r.kind!r}")
            if r.column not in known:
                found.append(f"{r.name}: unknown column {r.column!r}")
            if r.kind == "type" and r.argument not in TYPE_ARGUMENTS:
                found.append(f"{r.name}: unknown type {r.argument!r}")
            if r.kind in ("allowed_values", "primary_key", "min_length"):
                try:
                    value = json.loads(r.argument)
                except ValueError:
                    found.append(f"{r.name}: argument is not JSON: {r.argument!r}")
                    continue
                if r.kind == "primary_key" and not set(value) <= known:
                    found.append(f"{r.name}: unknown key column in {r.argument!r}")
                if r.kind == "min_length" and not isinstance(value, int):
                    found.append(f"{r.name}: length is not an integer")
        return found

    def validate(self, columns: Sequence[str] = TEXT_COLUMNS) -> RuleSet:
        """Raise ValueError unless every rule can be applied to ``columns``."""
        found = self.problems(columns)
        if found:
            raise ValueError("invalid rule set: " + "; ".join(found))
        return self


def rule_set_check(rules: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per rule: is its kind known, its column known, and is it valid."""
    known_kind = F.col("rule_kind").isin(*KNOWN_KINDS)
    known_column = F.col("column_name").isin(*columns)
    type_ok = (F.col("rule_kind") != "type") | F.col("argument").isin(*TYPE_ARGUMENTS)
    return rules.select(
        "rule_name",
        known_kind.alias("known_kind"),
        known_column.alias("known_column"),
        (known_kind & known_column & type_ok).alias("valid"),
    )


def default_run_day() -> Column:
    """The run day of a row: the UTC date its file was received."""
    return utc_date(F.col(RECEIVED_AT))


def row_failure(rule: Rule, run_day: Column) -> Column:
    """True when a row fails a row rule; never NULL."""
    value = F.col(rule.column)
    present = value.isNotNull()
    if rule.kind == "not_null":
        return value.isNull()
    if rule.kind == "type":
        if rule.argument == "integer":
            return present & ~is_integer_text(value)
        return present & parse_review_date(value).isNull()
    if rule.kind == "allowed_values":
        allowed = json.loads(rule.argument)
        typed = read_as_typed(rule.column)
        return F.coalesce(~typed.isin(*allowed), F.lit(False))
    if rule.kind == "max_date":
        limit = run_day if rule.argument == "today" else F.lit(rule.argument).cast("date")
        return F.coalesce(utc_date(parse_review_date(value)) > limit, F.lit(False))
    if rule.kind == "regex":
        return present & ~full_match(value, rule.argument)
    if rule.kind == "min_length":
        return present & (F.length(value) < F.lit(int(rule.argument)))
    raise ValueError(f"{rule.name}: {rule.kind!r} is not a row rule")


_SALT = "_custos_key_salt"


def _key_count_name(keys: Sequence[str]) -> str:
    return "_custos_n_" + "_".join(keys)


def with_key_counts(
    df: DataFrame, rules: RuleSet, scope: Sequence[str] = ()
) -> DataFrame:
    """Add, for each key of the key rules, how often the row's key occurs in its scope if it repeats there.

    Counts come from a grouped aggregate, partially combined before the
    shuffle, joined back on the key. Only repeated keys are joined, which are few
    as a rule. Rows with a NULL key part get no count;
    they are given a salt made from a hash of the whole row, so that however
    many there are they spread over all tasks of the join instead of landing
    in the one partition NULL hashes to. Adaptive execution broadcasts the
    counts when they turn out small and splits a skewed key partition otherwise.
    """
    done = set()
    columns = df.columns
    for rule in rules.key_rules().rules:
        keys = rule.key_columns()
        if keys in done:
            continue
        done.add(keys)
        name = _key_count_name(keys)
        on = list(scope) + list(keys)
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        salt = F.when(present, F.lit(0)).otherwise(F.xxhash64(*[F.col(c) for c in columns]))
        counts = (
            df.where(present)
            .groupBy(*on)
            .agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1)
            .withColumn(_SALT, F.lit(0).cast("long"))
        )
        df = df.withColumn(_SALT, salt.cast("long")).join(counts, on=[*on, _SALT], how="left")
        df = df.drop(_SALT)
    return df


def key_failure(rule: Rule) -> Column:
    """True when a row fails a key rule; needs ``with_key_counts`` first."""
    keys = rule.key_columns()
    repeated = F.coalesce(F.col(_key_count_name(keys)) > 1, F.lit(False))
    if rule.kind == "unique":
        return repeated
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    return missing | repeated


def failures(rules: RuleSet, run_day: Column | None = None) -> list[tuple[Rule, Column]]:
    """Each rule with the Column that is true when a row fails it."""
    day = default_run_day() if run_day is None else run_day
    out = []
    for rule in rules.rules:
        if rule.kind in KEY_KINDS:
            out.append((rule, key_failure(rule)))
        else:
            out.append((rule, row_failure(rule, day)))
    return out


def flag_failures(
    df: DataFrame,
    rules: RuleSet,
    run_day: Column | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """The input with ``failed_rules``: sorted names of the rules each row fails."""
    columns = df.columns
    counted = with_key_counts(df, rules, scope)
    names = F.array(*[F.when(c, F.lit(r.name)) for r, c in failures(rules, run_day)])
    flagged = F.array_sort(F.array_distinct(F.array_compact(names)))
    return counted.select(*columns, flagged.alias(FAILED_RULES))


def passes_row_rules(rules: RuleSet, run_day: Column | None = None) -> Column:
    """True when a row passes every row rule; key rules are left out."""
    passed = F.lit(True)
    for _, failed in failures(rules.row_rules(), run_day):
        passed = passed & ~failed
    return passed


def apply_rules(
    df: DataFrame, rules: RuleSet, run_day: Column | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Rows passing every rule, unchanged, repeats kept."""
    rules.validate()
    if not rules.key_rules().rules:
        return df.where(passes_row_rules(rules, run_day))
    flagged = flag_failures(df, rules, run_day, scope)
    return flagged.where(F.size(FAILED_RULES) == 0).drop(FAILED_RULES)


def quarantine_rejects(
    df: DataFrame, rules: RuleSet, run_day: Column | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Rows failing at least one rule, with the names of all rules they fail."""
    rules.validate()
    flagged = flag_failures(df, rules, run_day, scope)
    return flagged.where(F.size(FAILED_RULES) > 0)


def rows_failing(
    df: DataFrame, rules: RuleSet, rule_name: str, run_day: Column | None = None
) -> DataFrame:
    """Rows failing one named rule of the set, with all their columns."""
    chosen = RuleSet(tuple(r for r in rules.rules if r.name == rule_name))
    if not chosen.rules:
        raise ValueError(f"no rule named {rule_name!r}")
    chosen.validate()
    counted = with_key_counts(df, chosen)
    ((_, failed),) = failures(chosen, run_day)
    return counted.where(failed).select(*df.columns)


def rows_failing_kind(
    df: DataFrame, rules: RuleSet, kind: str, column: str | None = None,
    argument: str | None = None, run_day: Column | None = None,
) -> DataFrame:
    """Rows failing the single rule of a given kind (and column, and argument)."""
    matches = [
        r for r in rules.rules
        if r.kind == kind
        and (column is None or r.column == column)
        and (argument is None or r.argument == argument)
    ]
    if len(matches) != 1:
        raise ValueError(f"expected one {kind} rule, found {len(matches)}")
    return rows_failing(df, rules, matches[0].name, run_day)


def quality_report(df: DataFrame, rules: RuleSet, run_day: Column | None = None) -> DataFrame:
    """For each rule, how many rows fail it, with the total row count.

    All counts come from one aggregate over the flagged rows, so the input is
    read once and no row is shuffled for the row rules.
    """
    rules.validate()
    counted = with_key_counts(df, rules)
    pairs = failures(rules, run_day)
    sums = counted.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(c).alias(f"_f{i}") for i, (_, c) in enumerate(pairs)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule_name"),
                F.lit(r.kind).alias("rule_kind"),
                F.lit(r.column).alias("column_name"),
                F.col(f"_f{i}").alias("failed_rows"),
            )
            for i, (r, _) in enumerate(pairs)
        ]
    )
    return sums.select(F.inline(entries), "total_rows")


def quality_by_batch(
    df: DataFrame, rules: RuleSet, batch: str = "batch_id", run_day: Column | None = None
) -> DataFrame:
    """Rule failures per delivered file, each file checked as its own load.

    Key rules count keys within the file only. One grouped aggregate computes
    every rule's count per file, so the output has one row per file and rule.
    """
    rules.validate()
    counted = with_key_counts(df, rules, scope=[batch])
    pairs = failures(rules, run_day)
    sums = counted.groupBy(batch).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        *[F.count_if(c).alias(f"_f{i}") for i, (_, c) in enumerate(pairs)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule_name"), F.col(f"_f{i}").alias("failed_rows"))
            for i, (r, _) in enumerate(pairs)
        ]
    )
    return sums.select(batch, F.inline(entries), "batch_rows")


def rejection_summary(
    df: DataFrame, rules: RuleSet, batch: str = "batch_id", run_day: Column | None = None
) -> DataFrame:
    """Rejected rows per delivered file and combination of failed rules.

    Unlike the quarantine it holds no personal data, so it can go back to
    the sender: one line per defect pattern per file, with its row count.
    """
    flagged = quarantine_rejects(df, rules, run_day)
    return flagged.groupBy(batch, FAILED_RULES).agg(F.count(F.lit(1)).alias("row_count"))


def quality_by_group(
    df: DataFrame,
    rules: RuleSet,
    group: Sequence[str],
    total_name: str = "group_rows",
    run_day: Column | None = None,
) -> DataFrame:
    """Rule failures per group of rows (for example per sender), rules over the whole input.

    Key rules count keys across the whole input, as ``apply_rules`` does; one
    grouped aggregate then counts every rule's failures per group.
    """
    rules.validate()
    counted = with_key_counts(df, rules)
    pairs = failures(rules, run_day)
    sums = counted.groupBy(*group).agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(c).alias(f"_f{i}") for i, (_, c) in enumerate(pairs)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule_name"), F.col(f"_f{i}").alias("failed_rows"))
            for i, (r, _) in enumerate(pairs)
        ]
    )
    return sums.select(*group, F.inline(entries), total_name)
