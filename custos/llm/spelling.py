"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The words form a trie, kept as a table of edges. A frontier of states (word,
position, node, edits) is joined with the edges level by level: a state follows
its word, or spends its one edit on another branch. A state that reaches a branch
with a single word, or the end of a word, has found a candidate.

One edit leaves at least half of a word's letters untouched on one side of it. So
each word enters the trie at its middle, and a second trie of the reversed words
finds the edits in the first half. The crowded top levels are never branched. There
are as many levels as letters in the longest beginning or end that two words share.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.llm.storage import stored
from custos.workspace import new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words of fewer letters or occurrences are left out.
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form occurs at least this many times as often as its variant.
DOMINANCE = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, run)`` for every run of at least ``MIN_LETTERS`` letters in ``text``, with A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{MIN_LETTERS},}}"), F.lit(0)))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", runs.alias("run")).select("doc_id", F.when(F.col("run").rlike("[A-Z]"), lower).otherwise(F.col("run")).alias("run"))


def count_words(words: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    long_enough = words.where(F.char_length("word") >= MIN_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _node(depth) -> F.Column:
    """The trie node that the first ``depth`` letters lead to. Equal hashes of different nodes only cost more checks."""
    return F.xxhash64("back", F.substring("spelled", F.lit(1), depth))


def _edges(spelled: DataFrame) -> DataFrame:
    """``(depth, node, letter, child, words, only)``: a branch, the number of words below it and the first of them.

    The end of a word is a branch with an empty letter.
    """
    depth = F.explode(F.sequence(F.lit(MIN_LETTERS // 2), F.char_length("spelled")))
    at = spelled.select("back", "spelled", depth.alias("depth"))
    steps = at.select(
        "depth",
        _node(F.col("depth")).alias("node"),
        F.substring("spelled", F.col("depth") + 1, F.lit(1)).alias("letter"),
        _node(F.col("depth") + 1).alias("child"),
        "spelled",
    )
    return steps.groupBy("depth", "node", "letter").agg(
        F.min("child").alias("child"), F.count("*").alias("words"), F.min("spelled").alias("only")
    )


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Every state moved along the edges of its node: its word's next letter, or another one as its edit."""
    skipped = frontier.where("edits = 0").select("back", "spelled", F.expr("position + 1").alias("position"), "node", F.lit(1).alias("edits"))
    states = frontier.union(skipped).withColumn("next", F.substring("spelled", F.col("position") + 1, F.lit(1)))
    return (
        states.join(edges, "node").where("letter = next or (edits = 0 and letter <> '' and next <> '')")
        .withColumn("edits", F.expr("if(letter = next, edits, 1)"))
        .where("edits = 1 or words > 1")
        .select("back", "spelled", F.expr("position + 1").alias("position"), F.col("child").alias("node"), "edits",
                F.expr("edits = 1 and (words = 1 or letter = '')").alias("found"), "only")
    )


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` for all pairs of different ``words`` that are one edit apart, in both directions."""
    folder = new_run_dir(words.sparkSession, "one-edit-pairs")
    both = words.select(F.lit(False).alias("back"), F.col("word").alias("spelled")).union(words.select(F.lit(True), F.reverse("word")))
    spelled = stored(both.withColumn("middle", F.expr("char_length(spelled) div 2").cast("int")), f"{folder}/spelled")
    edges = stored(_edges(spelled).sortWithinPartitions("depth"), f"{folder}/edges")
    entries = sorted(r.middle for r in spelled.select("middle").distinct().collect())
    moved, found, depth = None, [], 0
    while moved is not None or entries:
        depth = entries[0] if moved is None else depth + 1
        frontier = [] if moved is None else [moved.where("not found").select("back", "spelled", "position", "node", "edits")]
        if entries and entries[0] == depth:
            entries.pop(0)
            entering = spelled.where(F.col("middle") == depth)
            frontier.append(entering.select("back", "spelled", F.col("middle").alias("position"), _node(F.col("middle")).alias("node"), F.lit(0).alias("edits")))
        moved = stored(_step(reduce(DataFrame.union, frontier), edges.where(F.col("depth") == depth).drop("depth")), f"{folder}/depth-{depth}")
        found.append(moved.where("found").select("back", "spelled", "only"))
        if moved.where("not found").isEmpty():
            moved = None
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = reduce(DataFrame.union, found).where(F.levenshtein("spelled", "only", 1) == 1)
    whole = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    pairs = pairs.select(whole("spelled").alias("word"), whole("only").alias("near"))
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)``: ``forms`` (``word, form``) followed to the last form. Each round doubles the steps taken."""
    roots, number = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        number += 1
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), f"{folder}/{number}")
        if moved.where("further is not null").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words`` (``word, n``; each word once).

    Near words differ by exactly one inserted, deleted or replaced code point. The
    form is the most frequent near word (ties: the smallest) if it occurs at least
    five times as often, else null. The root is reached by following forms; a word
    without a form is its own root. An empty table gives no rows.
    """
    folder = new_run_dir(words.sparkSession, "spelling")
    words = stored(words.select("word", "n"), f"{folder}/words")
    near = one_edit_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    dominant = F.expr(f"-best.less >= {DOMINANCE} * n")
    placed = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(dominant, F.col("best.near")).alias("form"), F.when(dominant, -F.col("best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = _roots(placed.where("form is not null").select("word", "form"), f"{folder}/roots")
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
