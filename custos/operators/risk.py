"""How many rows the shown columns still single out, because few people share their values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PERSON, _SPREAD, _SET = "_custos_person", "_custos_spread", "_custos_set"
#: Over how many tasks the rows without a person are spread.
SPREAD = 1000


def column_sets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Every combination of one or more ``columns``, each in their order."""
    return [c for n in range(1, len(columns) + 1) for c in combinations(columns, n)]


def singled_out(df: DataFrame, person: str, columns: Sequence[str], k: int = 5, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """``(column_set, all_groups, small_groups, risky_rows)`` for every combination of ``columns``, or just for ``sets``.

    Rows with equal values in a combination form a group; null equals null. A group is
    small when its rows come from fewer than ``k`` people, of whom null is one;
    ``risky_rows`` are the rows in small groups. A combination without groups has zeros.

    Rows are dealt out by person before they are repeated for each combination. So a
    value that very many rows share is spread over as many tasks as it has people, and
    each combination is shuffled only once, without the people.
    """
    bits = {c: 1 << i for i, c in enumerate(columns)}
    numbered = {sum(bits[c] for c in s): list(s) for s in (column_sets(columns) if sets is None else sets)}
    spread = F.when(F.col(person).isNull(), F.pmod(F.xxhash64(*columns), F.lit(SPREAD)))
    dealt = df.select(F.col(person).alias(_PERSON), spread.alias(_SPREAD), *columns).repartition(_PERSON, _SPREAD)
    repeated = dealt.select("*", F.explode(F.array(*map(F.lit, numbered))).alias(_SET))
    shown = [F.when(F.col(_SET).bitwiseAND(F.lit(bits[c])) != 0, F.col(c)).alias(c) for c in columns]
    people = repeated.select(_PERSON, _SPREAD, _SET, *shown).groupBy(_PERSON, _SPREAD, _SET, *columns).agg(F.count("*").alias("rows"))
    nobody = F.max(F.col(_PERSON).isNull().cast("int"))
    groups = people.groupBy(_SET, *columns).agg((F.count(_PERSON) + nobody).alias("people"), F.sum("rows").alias("rows"))
    small = F.col("people") < k
    found = groups.groupBy(_SET).agg(
        F.count("*").alias("all_groups"), F.count_if(small).alias("small_groups"), F.sum(F.when(small, F.col("rows"))).alias("risky_rows")
    )
    counts = ("all_groups", "small_groups", "risky_rows")
    every = df.sparkSession.createDataFrame(list(numbered.items()), f"{_SET} int, column_set array<string>")
    return every.join(found, _SET, "left").select("column_set", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
