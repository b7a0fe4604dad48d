"""Mixing sources to target weights by a low-discrepancy schedule.

The points k * golden ratio (modulo 1) are mapped through the sources' cumulative
targets, so every stretch of the schedule holds the sources in nearly their
target shares. The slots of a source are ranked, and slot number j takes block
number j of the source's shuffled words, cut into blocks of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.llm.packing import packed, row_columns
from custos.llm.storage import stored
from custos.workspace import new_run_dir

WEIGHTS = (5, 2, 1)
#: Words of the mix, in percent of all words.
MIX_PERCENT = 150
#: How often a source, and so a document, can be used.
REPEATS = 2
#: Slots of the schedule, and so blocks of the mix.
SLOTS = 65_536
#: Pieces in which the shuffled documents of one source are summed.
PIECES = 4_096
_CELLS = 1_024
_GOLDEN = 0.6180339887498949
_WORD = r"[^\x20\x09-\x0D]+"


def _targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) plus number, target, take and range of the unit interval.

    A source whose weight asks for more than twice its size gets just that; sorted
    by size per weight, those come first, and the others share the rest.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_source = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_need = Window.partitionBy().orderBy(F.col("most") / F.col("weight"), "number")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    wanted = F.sum("source_size").over(everything) * (MIX_PERCENT / 100)
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(
        by_need.rowsBetween(0, Window.unboundedFollowing)
    )
    ranges = Window.partitionBy().orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sources.withColumn("number", F.row_number().over(by_source))
        .withColumn("weight", F.element_at(weights, (F.col("number") - 1) % len(WEIGHTS) + 1))
        .withColumn("most", F.col("source_size") * F.lit(REPEATS))
        .withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        .withColumn("place", F.row_number().over(by_need))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight"))).cast("double"))
        .withColumn("take", F.round("target").cast("long"))
        .withColumn("to", F.sum("target").over(ranges) / F.sum("target").over(everything))
        .withColumn("from", F.coalesce(F.lag("to").over(Window.partitionBy().orderBy("number")), F.lit(0.0)))
        .select("source", "source_size", "number", "target", "take", "from", "to")
    )


def _schedule(targets: DataFrame) -> DataFrame:
    """``(number, block, blocks, slot)``: the slots of each source in order. Every used source has one at least."""
    used = targets.where("take > 0")
    cells = used.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * _CELLS), F.floor(F.col("to") * _CELLS))))
    points = targets.sparkSession.range(SLOTS).withColumn("point", F.expr(f"id * {_GOLDEN}D % 1")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    slots = (
        points.join(cells, "cell").where("point >= from and point < to").select("number", F.col("id").alias("slot"))
        .union(used.select("number", (F.col("number") + (SLOTS - 1)).alias("slot")))
    )
    own = Window.partitionBy("number")
    return slots.select(
        "number", (F.row_number().over(own.orderBy("slot")) - 1).cast("long").alias("block"), F.count("*").over(own).alias("blocks"), "slot"
    )


def place_documents(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every document's place in its source's shuffled words, and the blocks of the mix.

    First: ``doc_id, size, number, start, source_size, target, take``. Second: one
    row per document and block it lies in, with the block's ``slot``, the
    ``repeat``, the document's ``size``, and the ``first_word`` and ``n_words`` taken. Both are written to ``folder``.
    """
    rows = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("at")
    ).withColumn("piece", F.shiftrightunsigned("at", 64 - (PIECES - 1).bit_length()))
    rows = stored(rows, f"{folder}/sizes")
    pieces = stored(rows.groupBy("source", "piece").agg(F.sum("size").alias("words")), f"{folder}/pieces")
    targets = stored(_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size"))), f"{folder}/targets")
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    known = pieces.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("of"), F.col("piece").alias("in"), "before", "number", "source_size", "target", "take"
    )
    within = Window.partitionBy("source", "piece").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("through", F.sum("size").over(within)).join(known, F.expr("source <=> of and piece = in"))
        .select("doc_id", "size", "number", (F.col("before") + F.col("through") - F.col("size")).alias("start"), "source_size", "target", "take")
    )
    placed = stored(placed, f"{folder}/placed")
    taken = (
        placed.where("size > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))))
        .withColumn("a", F.col("start") + F.col("repeat") * F.col("source_size")).where("a < take")
        .withColumn("b", F.least(F.col("a") + F.col("size"), F.col("take")))
        .join(_schedule(targets).select("number", "blocks").distinct(), "number")
        .withColumn("block", F.explode(F.expr("sequence(((a + 1) * blocks - 1) div take, (b * blocks - 1) div take)")))
        .join(_schedule(targets).drop("blocks"), ["number", "block"])
        .withColumn("low", F.expr("greatest(a, block * take div blocks)")).withColumn("high", F.expr("least(b, (block + 1) * take div blocks)"))
        .select("doc_id", "size", "number", "start", "repeat", "slot", (F.col("low") - F.col("a")).alias("first_word"), (F.col("high") - F.col("low")).alias("n_words"))
    )
    return placed, stored(taken, f"{folder}/blocks")


def words_taken(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs`` (``doc_id, source, text``).

    ``size`` is the number of words between ASCII white space. Sources, by code
    point and null last, weigh 5, 2, 1, repeating, and share 150 % of all words; a
    source gives at most twice its words, and the excess is shared again by
    weight. ``taken`` counts the document's words that lie in its source's share,
    which can end inside a document; mixed_documents rounds that one.

    Null and empty texts have size 0 and nothing taken; a source without words has
    target 0. Repeated rows are documents of their own. Other columns are ignored.
    """
    placed, blocks = place_documents(docs, new_run_dir(docs.sparkSession, "mixing"))
    sums = blocks.groupBy("number", "start").agg(F.sum("n_words").alias("n"))
    return placed.join(sums, ["number", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` that it takes, in the order of the schedule, with their own columns.

    A document comes once for each time it is used, always with its whole text. Where
    a source's share ends inside a document, that use counts if half of its words or
    more lie in the share; a source with a share gives one document at least.
    Documents without words are in no mix. Rows that share an id are taken alike.
    """
    _, blocks = place_documents(docs, new_run_dir(docs.sparkSession, "mixing"))
    uses = blocks.groupBy("doc_id", "size", "number", "start", "repeat").agg(F.sum("n_words").alias("words"), F.min("slot").alias("slot"))
    uses = uses.where("2 * words >= size or (start = 0 and repeat = 0)")
    uses = uses.groupBy(F.col("doc_id").alias("_id"), F.col("repeat").alias("_repeat")).agg(F.min("slot").alias("_slot"))
    return (
        packed(docs, "doc_id").join(uses, F.col("doc_id").eqNullSafe(F.col("_id")))
        .repartitionByRange("_slot").sortWithinPartitions("_slot", "_id", "_repeat").select(*row_columns(docs))
    )
