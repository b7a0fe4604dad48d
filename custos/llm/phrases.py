"""Mines phrases whose words occur together more often than apart, with exact counts.

The search follows Toivonen. A sample of the documents proposes phrases. A full
pass counts these and their negative border, that is every other phrase whose
beginning and end, each one word shorter, were both proposed. If a phrase of the
border turns out frequent, longer ones may have been missed. An expansion pass then
counts every phrase without a count whose parts are frequent or have no count either;
after it none can be missing.

Most phrases that a pass counts are rare. So each pass first adds up hashes, and only
phrases whose hash is frequent are counted by their words.

Proposals and frequent hashes travel as bitmaps of fixed size. A phrase that one holds
by accident is counted too, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custos.llm.storage import stored
from custos.llm.words import SPACED, mix, word_hashes
from custos.workspace import new_run_dir

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
#: One block of text in this many is sampled.
SAMPLED = 8
#: Characters of a block.
BLOCK = 128
#: The sample proposes a phrase that has this share of the occurrences expected of a frequent one.
CAUTION = 0.2
#: Places of the bitmap of proposals (8 MB).
PLACES = 1 << 26
#: Bytes of text that are counted at once.
SLICE = 1 << 22
#: Counts are added up in so many groups of hashes.
GROUPS = 1 << 10
#: Bits of a hash within its group. With a count of 8 bits it fills 32.
_CODE_BITS = 24
_MOST = 255
_BREAK = b"."
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Tab becomes a space, A-Z lower case, and every sign that ends a piece the same one.
_BYTES = bytes.maketrans(b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b" abcdefghijklmnopqrstuvwxyz" + _BREAK * 9)
_COUNTED = pa.schema({"words": pa.int32(), "phrase": pa.string(), "place": pa.int32(), "n": pa.int64()})


class _Words:
    """The words of some texts of one language in a row, as numbers and as hashes; number 0 ends a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        signs = _BREAK + b" " + (b" " + _BREAK + b" ").join(t.translate(_BYTES).replace(_BREAK, b" " + _BREAK + b" ") for t in texts)
        coded = pa.array(signs.split(), pa.binary()).dictionary_encode()
        self.lang, self.words, self.numbers = lang, coded.dictionary.cast(pa.string()), coded.indices.to_numpy()
        self.hashes = word_hashes(b" ".join(coded.dictionary.to_pylist()), SPACED)[0][self.numbers]
        self.start = word_hashes(lang.encode().hex().encode(), SPACED)[0].sum(dtype=np.uint64)

    def phrases(self, lengths: range, proposed: np.ndarray, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(length, keys, at)``: the places ``at`` of all phrases of the given lengths whose parts were both ``proposed``.

        Single words have no parts and always count. Given the phrases that turned out
        ``frequent``, those count instead that were left out before and can still be frequent.
        """
        keys = np.full(len(self.numbers) + 1, self.start)
        counted = self.numbers != 0  # phrases whose parts were both proposed
        possible = counted  # phrases whose parts are frequent or have no count
        for length in range(1, lengths.stop):
            keys = keys[:-1] * _STEP + self.hashes[length - 1 :]
            if length in lengths:
                yield length, keys, np.flatnonzero(counted if frequent is None else possible & ~counted)
            if length == lengths.stop - 1 or len(keys) < 2:
                break
            if frequent is not None:
                likely = _among(keys, counted, frequent) | possible & ~counted
                possible = likely[:-1] & likely[1:]
            inside = _among(keys, counted, proposed)
            counted = inside[:-1] & inside[1:]


def _count(text: _Words, lengths: range, wanted: np.ndarray, *bitmaps) -> Iterator[pa.RecordBatch]:
    """The phrases that ``text.phrases`` finds and ``wanted`` holds, with their counts, in one row for each group.

    With single words comes the number of all words, as a phrase of none.
    """
    parts = [pa.table([[0], [""], [0], [np.count_nonzero(text.numbers)]], schema=_COUNTED)] if 1 in lengths else []
    for length, keys, at in text.phrases(lengths, *bitmaps):
        at = at[_holds(wanted, _places(keys[at]))]
        _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
        first = at[first]
        phrases = pc.binary_join_element_wise(*[text.words.take(pa.array(text.numbers[first + k])) for k in range(length)], " ")
        parts.append(pa.table([np.full(len(first), length, np.int32), phrases, _places(keys[first]).astype(np.int32), n], schema=_COUNTED))
    found = pa.concat_tables([_COUNTED.empty_table(), *parts]).combine_chunks()
    group = found.column("place").to_numpy() % GROUPS
    found = found.take(np.argsort(group, kind="stable")).combine_chunks()
    groups, sizes = np.unique(group, return_counts=True)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)) for c in found.columns]
    yield pa.record_batch([pa.repeat(text.lang, len(groups)), pa.array(groups, pa.int32()), *lists], ["lang", "group", *_COUNTED.names])


def _hash_counts(text: _Words, *which) -> Iterator[pa.RecordBatch]:
    """The counts of all hashes that ``text.phrases`` finds, packed into one row for each group."""
    keys = np.concatenate([np.empty(0, np.uint64), *[keys[at] for _, keys, at in text.phrases(*which)]])
    found = np.sort(mix(keys) & np.uint64((GROUPS << _CODE_BITS) - 1))
    first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    n = np.minimum(np.diff(first, append=len(found)), _MOST).astype(np.uint32)
    packed = found[first].astype(np.uint32) << np.uint32(32 - _CODE_BITS) | n
    ends = np.searchsorted(found[first], np.arange(GROUPS + 1, dtype=np.uint64) << np.uint64(_CODE_BITS))
    groups = np.flatnonzero(np.diff(ends))
    data = pa.array([packed[ends[g] : ends[g + 1]].tobytes() for g in groups.tolist()], pa.binary())
    yield pa.record_batch([pa.array(groups, pa.int32()), data], ["group", "counts"])


def _among(keys: np.ndarray, where: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each phrase is one of those ``where`` something holds and in the bitmap."""
    at = np.flatnonzero(where)
    found = np.zeros(len(keys), bool)
    found[at[_holds(bitmap, _places(keys[at]))]] = True
    return found


def _holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return bitmap[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1) != 0


def _places(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) & np.uint64(PLACES - 1)).astype(np.int64)


def _by_slice(docs: DataFrame, count: Callable[..., Iterator[pa.RecordBatch]], schema: str, *which) -> DataFrame:
    """What ``count`` gives for all ``docs``, some megabytes of one language at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(which)

    def counts(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").cast(pa.binary())
                part, size = [], 0
                for text in own:
                    part.append(text.as_py())
                    size += len(part[-1])
                    if size >= SLICE:
                        yield from count(_Words(lang, part), *shared.value)
                        part, size = [], 0
                if part:
                    yield from count(_Words(lang, part), *shared.value)

    return docs.select("lang", "text").mapInArrow(counts, schema)


def _frequent_hashes(docs: DataFrame, least: float, *which) -> np.ndarray:
    """The places of all phrases whose hash occurs at least ``least`` times in ``docs``.

    Phrases of equal hash are added up, so no frequent phrase is missing.
    """

    def add(group: pa.Table) -> pa.Table:
        packed = np.sort(np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint32))
        codes, n = packed >> np.uint32(32 - _CODE_BITS), (packed & np.uint32(_MOST)).astype(np.int64)
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        last = np.append(first[1:], len(codes)) - 1  # the largest count, where _MOST stands for any more
        frequent = first[(np.add.reduceat(n, first) >= least) | (n[last] == _MOST)]
        hashes = group.column("group")[0].as_py() << _CODE_BITS | codes[frequent].astype(np.int64)
        return pa.table({"place": pa.array(hashes & (PLACES - 1), pa.int32())})

    return _bitmap(_by_slice(docs, _hash_counts, "group int, counts binary", *which).groupBy("group").applyInArrow(add, "place int"))


def _counts(docs: DataFrame, min_count: int, lengths: range, *bitmaps) -> DataFrame:
    """``(lang, words, phrase, place, n)`` over all ``docs``, for the phrases with at least ``min_count`` occurrences."""

    def add(group: pa.Table) -> pa.Table:
        parts = pa.table({c: pc.list_flatten(group.column(c)) for c in _COUNTED.names})
        sums = parts.group_by(["words", "phrase", "place"]).aggregate([("n", "sum")]).rename_columns(_COUNTED.names)
        sums = sums.filter((pc.field("words") == 0) | (pc.field("n") >= min_count))
        return sums.add_column(0, "lang", pa.repeat(group.column("lang")[0], len(sums)))

    wanted = _frequent_hashes(docs, min_count, lengths, *bitmaps)
    packed = "lang string, group int, words array<int>, phrase array<string>, place array<int>, n array<bigint>"
    return _by_slice(docs, _count, packed, lengths, wanted, *bitmaps).groupBy("lang", "group").applyInArrow(
        add, "lang string, words int, phrase string, place int, n bigint"
    )


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases``, put together on executors in rows of 64."""
    rows = phrases.groupBy(F.expr("place div 64").alias("row")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits")).toArrow()
    bitmap = np.zeros(PLACES // 64, np.uint64)
    bitmap[rows.column("row").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _sample(docs: DataFrame) -> DataFrame:
    """Blocks of text from all ``docs``, so that phrases repeated within one document are sampled too."""

    def blocks(batches):
        for batch in batches:
            rows = zip(batch.column("first").to_pylist(), batch.column("text").to_pylist(), strict=True)
            texts = [_BREAK.decode().join(t[k : k + BLOCK] for k in range(first * BLOCK, len(t), SAMPLED * BLOCK)) for first, t in rows]
            yield pa.record_batch([batch.column("lang"), pa.array(texts, pa.string())], ["lang", "text"])

    first = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)).alias("first")
    return docs.select("lang", first, "text").mapInArrow(blocks, "lang string, text string")


def _proposals(sample: DataFrame, min_count: int) -> np.ndarray:
    """Phrases that are frequent in a sample, found by growing length."""
    found = np.zeros(PLACES // 64, np.uint64)
    for length in range(1, MAX_WORDS):
        more = _frequent_hashes(sample, CAUTION * min_count / SAMPLED, range(length, length + 1), found, None)
        if not more.any():
            break
        found |= more
    return found


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to five words with at least ``min_count`` occurrences in their language, and the languages.

    The first table holds ``(lang, words, phrase, n)``, the second ``(lang, n)`` with
    the number of all word occurrences. ``docs`` needs ``doc_id``, ``lang`` and ``text``.
    """
    folder = new_run_dir(docs.sparkSession, "phrases")
    docs = docs.select("doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(_sample(docs), f"{folder}/sample")
    proposed = _proposals(sample, min_count)
    counted = first = stored(_counts(docs, min_count, range(1, MAX_WORDS + 1), proposed, None), f"{folder}/first")
    frequent = _bitmap(first.where(F.col("words").between(1, MAX_WORDS - 1)))
    if (frequent & ~proposed).any():
        counted = first.union(stored(_counts(docs, min_count, range(2, MAX_WORDS + 1), proposed, frequent), f"{folder}/expansion"))
    return counted.where("words > 0").drop("place"), first.where("words = 0").select("lang", "n")


def top_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z count as lower case. Texts are cut into pieces at ``.,;:!?`` and line ends,
    and pieces into words at spaces and tabs. A phrase has two to five words of one
    piece. ``a`` is its number of occurrences, at least ``min_count``; ``l`` and ``r``
    are those of its two parts, cut where the score is lowest; ``n`` counts all words
    of the language. The score is ``1000 * a * n / (l * r)``, rounded down: 1000 if
    the parts met by chance. A phrase that occurs only inside one longer phrase is
    left out.

    A null language is ``und``. Null and empty texts hold no words. Repeated rows
    count each time. Other columns are ignored; an empty table gives no rows.
    """
    counted, langs = count_phrases(docs, min_count)
    phrases = counted.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    longer = phrases.where("words > 2").select(
        "lang", F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"), "a"
    )
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    cuts = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a").select(
        "lang", "words", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")
    )
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = (
        cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(langs), "lang")
        .withColumn("score", F.expr("(cast(1000 * a as decimal(20, 0)) * n) div (cast(l as decimal(20, 0)) * r)"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
