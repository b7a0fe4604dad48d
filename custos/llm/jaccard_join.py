"""Exact Jaccard join on word shingles by vertical partitioning.

All shingles have one global order, rare ones first. How many documents hold a
shingle is estimated with counters that shingles share, so the estimates have a fixed
size; any order gives right results, a good one saves work. Two similar sets must share a shingle among the first of each in
that order, which gives the candidate pairs. The order is cut into fragments;
each fragment of a pair is intersected on its own and the overlaps are summed.

Only components are wanted, so large groups of near copies are never expanded
into all their pairs: a first pass compares every document with one centre per
shared shingle, and a second compares what is still in different components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from custos.llm.components import connected_components
from custos.llm.packing import packed, row_columns
from custos.llm.storage import stored
from custos.llm.words import SPACED, mix, windows, word_hashes
from custos.workspace import new_run_dir

WORDS = 5
PERCENT = 80
FRAGMENTS = 8
#: Counters of documents, in blocks that are summed on their own (4 MB in all once summed).
COUNTERS = 1 << 22
BLOCK = 1 << 16
#: Steps in which a sum is told apart from its double. Sums are kept as levels of one byte.
STEPS = 8
#: Documents above a usual counter from which a shingle's rows are dealt over several tasks.
HOT = 1000
#: Parts over which the copies of one text are dealt.
PARTS = 16
#: Columns of a 256-bit mark of each set: bit k is the parity of the shingles that hash to k.
MARKS = [f"mark_{k}" for k in range(4)]
_PAIR = ["doc_id_a", "doc_id_b", "size_a", "size_b"]
_SUMMARY = StructType([StructField(c, LongType()) for c in ("n_shingles", "high", "low", *MARKS)] + [StructField("wide", BinaryType())])


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text: of five words, or of all its words if it has fewer."""
    words = word_hashes(text, SPACED)[0]
    length = min(WORDS, len(words))
    return np.unique(windows(words, length) ^ np.uint64(length)) if length else np.empty(0, np.uint64)


def _texts(column: pa.Array):
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column.cast(pa.binary()))


def _mark(grams: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the shingles at each of ``bits`` places. Its halves, combined by xor, are the mark of half the length."""
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


@F.arrow_udf(BooleanType())
def _marks_fit(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
    """Whether marks as long as the sets leave a similarity of 0.8 possible."""
    fits = []
    for x, y, size in zip(a, b, sizes.to_pylist(), strict=True):
        x, y = sorted((np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)), key=len)
        while len(y) > len(x):
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
        fits.append(int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= (100 - PERCENT) * size)
    return pa.array(fits, pa.bool_())


@F.arrow_udf(_SUMMARY)
def _summary(text: pa.Array) -> pa.Array:
    sets = [shingles(x) for x in _texts(text)]
    signed = lambda f: pa.array([int(f(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64())
    marks = np.array([_mark(s, 256) for s in sets], np.uint8).reshape(len(sets), 32).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            signed(lambda s: mix(s ^ np.uint64(1))),
            signed(lambda s: mix(s ^ np.uint64(2))),
            *[pa.array(m) for m in marks.T],
            pa.array([_mark(s, 1 << max(8, len(s).bit_length())).tobytes() for s in sets], pa.binary()),
        ],
        _SUMMARY.names,
    )


def _level(count: np.ndarray) -> np.ndarray:
    """The level of a number of documents, on a logarithmic scale."""
    return np.minimum(STEPS * np.log2(count + 1.0), 255).astype(np.uint8)


def _document_levels(docs: DataFrame) -> np.ndarray:
    """For each counter, the level of how many documents hold a shingle that belongs to it, repeats included."""

    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in _texts(batch.column("text")):
                np.add.at(counts, shingles(text) & np.uint64(COUNTERS - 1), 1)
        blocks = np.minimum(counts, 0xFFFF).astype("<u2").reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch([used, pa.array([blocks[k].tobytes() for k in used], pa.binary())], ["block", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([_level(x).tobytes() for x in sums.values()], pa.binary())], ["block", "counts"])

    schema = "block bigint, counts binary"
    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        total[row.block] = np.frombuffer(row.counts, np.uint8)
    return total.ravel()


def _postings(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``(gram, doc_id, often, place)`` for the leading shingles of each document, with their places in the order."""
    known = docs.sparkSession.sparkContext.broadcast(levels)
    usual = np.bincount(levels, minlength=256) @ (2.0 ** (np.arange(256) / STEPS) - 1) / len(levels)
    hot = _level(HOT + 2 * usual)

    def lead(batches):
        for batch in batches:
            grams, often, sizes = [np.empty(0, np.uint64)], [np.empty(0, bool)], []
            for text in _texts(batch.column("text")):
                own = shingles(text)
                size = len(own) - -(-len(own) * PERCENT // 100) + 1 if len(own) else 0
                held = known.value[own & np.uint64(COUNTERS - 1)]
                first = np.argsort(held, kind="stable")[:size]  # of equal levels, the smallest hash
                grams.append(own[first])
                often.append(held[first] > hot)
                sizes.append(size)
            ids = np.repeat(batch.column("doc_id").to_numpy(), sizes)
            places = np.concatenate([np.empty(0, np.int32), *(np.arange(n, dtype=np.int32) for n in sizes)])
            yield pa.record_batch([np.concatenate(grams).view(np.int64), ids, np.concatenate(often), places], ["gram", "doc_id", "often", "place"])

    return docs.select("doc_id", "text").mapInArrow(lead, "gram bigint, doc_id bigint, often boolean, place int")


def _fragments(docs: DataFrame) -> DataFrame:
    """``(doc_id, fragment, grams)``: each document's shingles, cut where the global hash order is cut."""

    def cut(batches):
        for batch in batches:
            ids, parts = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch.column("text")), strict=True):
                own = shingles(text)
                bounds = np.searchsorted(own >> np.uint64(61), np.arange(1, FRAGMENTS, dtype=np.uint64))
                parts += [x.view(np.int64) for x in np.split(own, bounds)]
                ids += [doc_id] * FRAGMENTS
            numbers = np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(ids) // FRAGMENTS)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(numbers), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "fragment", "grams"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, fragment int, grams array<bigint>")


@F.arrow_udf(LongType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = (x.values.to_numpy() for x in (a, b))
    (la, lb) = (x.offsets.to_numpy() for x in (a, b))
    return pa.array([len(np.intersect1d(left[la[k] : la[k + 1]], right[lb[k] : lb[k + 1]], assume_unique=True)) for k in range(len(a))], pa.int64())


def _links(pairs: DataFrame, members: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Those of ``pairs`` that are similar enough, as ``(a, b)``."""
    wide = members.select("doc_id", "wide")
    pairs = (
        pairs.join(_side(wide, "a"), "doc_id_a").join(_side(wide, "b"), "doc_id_b")
        .where(_marks_fit("wide_a", "wide_b", F.col("size_a") + F.col("size_b"))).select(*_PAIR)
    )
    pairs = stored(pairs, f"{folder}/pairs")
    needed = pairs.select(F.col("doc_id_a").alias("doc_id")).union(pairs.select("doc_id_b")).distinct()
    needed = stored(needed, f"{folder}/needed")  # of known size, so few ids are sent to the texts and not the reverse
    sets = stored(_fragments(docs.join(needed, "doc_id", "left_semi")), f"{folder}/sets")
    overlaps = (
        pairs.join(_side(sets, "a").withColumnRenamed("fragment_a", "fragment"), "doc_id_a")
        .join(_side(sets, "b").withColumnRenamed("fragment_b", "fragment"), ["doc_id_b", "fragment"])
        .withColumn("both", _overlap("grams_a", "grams_b"))
        .groupBy(*_PAIR, "fragment").agg(F.max("both").alias("both"))  # repeated rows have equal fragments
    )
    similar = overlaps.groupBy(*_PAIR).agg(F.sum("both").alias("both")).where(f"100 * both >= {PERCENT} * (size_a + size_b - both)")
    return stored(similar.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")), f"{folder}/links")


def _can_be_similar() -> Column:
    """Whether sizes and marks of two sets, in columns ending in _a and _b, leave a similarity of 0.8 possible.

    Where two marks differ, the sets' difference holds a shingle of its own, and
    similar sets differ by at most a ninth of their summed sizes.
    """
    apart = " + ".join(f"bit_count({m}_a ^ {m}_b)" for m in MARKS)
    return F.expr(
        f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)"
        f" and ({apart}) * (100 + {PERCENT}) <= (100 - {PERCENT}) * (size_a + size_b)"
    )


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(c if c == "gram" else f"{c}_{side}") for c in rows.columns])


def _centre_pairs(shared: DataFrame, members: DataFrame) -> DataFrame:
    """Every document with the smallest one that shares a leading shingle with it."""
    centres = shared.groupBy("gram").agg(F.min("doc_id").alias("doc_id_a"))
    pairs = shared.join(centres, "gram").where("doc_id <> doc_id_a").select("doc_id_a", F.col("doc_id").alias("doc_id_b")).distinct()
    marks = members.select("doc_id", "size", *MARKS)
    return pairs.join(_side(marks, "a"), "doc_id_a").join(_side(marks, "b"), "doc_id_b").where(_can_be_similar()).select(*_PAIR)


def _open_pairs(shared: DataFrame, components: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs that share a leading shingle and are not yet in one component.

    The first shingle that a similar pair shares leaves enough others behind it in both sets.
    """
    enough = f"least(size_a - place_a, size_b - place_b) * (100 + {PERCENT}) >= {PERCENT} * (size_a + size_b)"
    placed = shared.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "gram", "doc_id", "place", F.coalesce("component_id", "doc_id").alias("component")
    )
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = placed.join(split.where("low <> high").select("gram"), "gram").join(members.select("doc_id", "size", *MARKS), "doc_id")
    return (
        _side(rows, "a").join(_side(rows, "b"), "gram").where(f"doc_id_a < doc_id_b and component_a <> component_b and {enough}")
        .where(_can_be_similar()).select(*_PAIR).distinct()
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Words are separated by ASCII white space, with A-Z in lower case. A document's
    set holds its distinct runs of five words, or its whole word sequence if it
    has fewer. Two documents link when their sets' Jaccard similarity is at
    least 0.8; ``component_id`` is the smallest id reachable by links.

    Null, empty and blank texts have an empty set and link with nothing. Rows
    without an id get no component. Repeated rows are returned as often as they
    come; rows that share an id must have equal texts. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")
    docs = docs.select("doc_id", "text")
    rows = stored(docs.select("doc_id", _summary("text").alias("s")).select("doc_id", "s.*"), f"{folder}/summary")
    same = ["n_shingles", "high", "low"]
    copies = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    first = copies.select(*same, "first_id", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")).alias("part"))
    dealt = rows.where("n_shingles > 0 and doc_id is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    members = stored(
        dealt.join(first, [*same, "part"], "left").select("doc_id", F.coalesce("first_id", "doc_id").alias("first_id"), F.col("n_shingles").alias("size"), *MARKS, "wide").distinct(),
        f"{folder}/members",
    )
    texts = docs.where("doc_id is not null")

    # Hot shingles are taken to be shared; their rows are dealt by document, so no task gathers them.
    of_gram = Window.partitionBy("gram", F.when(F.col("often"), F.col("doc_id")))
    shared = (
        _postings(texts, _document_levels(texts))
        .withColumns({"low": F.min("doc_id").over(of_gram), "high": F.max("doc_id").over(of_gram)})
        .where("often or low <> high")
        .join(members.select("doc_id", "first_id"), "doc_id").select("gram", F.col("first_id").alias("doc_id"), "place").distinct()
    )
    shared = stored(shared, f"{folder}/shared")
    links = _links(_centre_pairs(shared, members), members, texts, f"{folder}/centres")
    more = _links(_open_pairs(shared, connected_components(links, "a", "b"), members), members, texts, f"{folder}/open")
    components = connected_components(links.union(more), "a", "b").withColumnRenamed("id", "first_id")
    found = members.join(components, "first_id", "left").select("doc_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component, the row with the smallest id stays.

    Rows without an id stay, and so does every document that links with nothing.
    """
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return packed(docs, "doc_id").join(copies, "doc_id", "left_anti").select(*row_columns(docs))
