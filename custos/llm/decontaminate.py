"""Benchmark decontamination: find benchmark passages inside training documents.

Every benchmark item is cut into windows of ten consecutive words. The hashes of
these windows are broadcast as a set; each document is scanned once, window by
window, and a hit counts only after its words have been compared.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from custos.llm.packing import packed, row_columns
from custos.llm.storage import stored
from custos.llm.words import ALPHANUMERIC, windows, word_hashes
from custos.workspace import new_run_dir

WINDOW = 10
#: Benchmark text that one broadcast set may be built from. A larger benchmark is scanned in slices.
SLICE_BYTES = 32_000_000
_SPANS = ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))
_HITS = StructType([StructField("n_words", LongType()), StructField("spans", _SPANS), StructField("item_ids", ArrayType(StringType()))])
_PLAIN = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))
_BITS = 22


class PassageSet:
    """The windows of some benchmark items, ready to be looked up by hash.

    Texts are held once, as their words in lower case; a window is its hash, its
    place in them and its item. With that, the set takes a few times the texts' size.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.item_ids = [item_id for item_id, _ in items]
        texts = [b" ".join(_words((text or "").encode())) for _, text in items]
        self.text = b" ".join(texts)
        found, at = defaultdict(list), 0
        for item, text in enumerate(texts):
            hashes, starts, ends = word_hashes(text, ALPHANUMERIC)
            if length := min(window, len(hashes)):
                starts, ends = starts[: len(starts) - length + 1], ends[length - 1 :]
                found[length].append((windows(hashes, length), (starts + at).astype(np.uint32), (ends + at).astype(np.uint32), np.full(len(starts), item, np.uint32)))
            at += len(text) + 1
        self.entries, self.marks = {}, {}
        for length in list(found):
            columns = [np.concatenate(c) for c in zip(*found.pop(length), strict=True)]
            order = np.argsort(columns[0])
            self.entries[length] = tuple(c[order] for c in columns)
            marks = np.zeros(1 << _BITS, bool)
            marks[columns[0] >> np.uint64(64 - _BITS)] = True
            self.marks[length] = np.packbits(marks)

    def scan(self, data: bytes) -> dict:
        """Word count of a document, the word spans that benchmark windows cover, and their items."""
        hashes, starts, ends = word_hashes(data, ALPHANUMERIC)
        covered, items = np.zeros(len(hashes) + 1, np.int64), set()
        for length, (known, first, last, item) in self.entries.items():
            own = windows(hashes, length)
            slot = own >> np.uint64(64 - _BITS)
            bits = self.marks[length][slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8)
            likely = np.flatnonzero(bits & 1)
            low, high = (np.searchsorted(known, own[likely], side) for side in ("left", "right"))
            for k, a, b in zip(likely[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                words = b" ".join(_words(data[starts[k] : ends[k + length - 1]]))
                same = [e for e in range(a, b) if self.text[first[e] : last[e]] == words]
                if same:
                    covered[k] += 1
                    covered[k + length] -= 1
                    items.update(item[same].tolist())
        inside = np.concatenate([[0], np.cumsum(covered[:-1]) > 0, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(inside))
        spans = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
        return {"n_words": len(hashes), "spans": spans, "item_ids": sorted({self.item_ids[i] for i in items} - {None})}


def _words(data: bytes) -> list[bytes]:
    return data.lower().translate(_PLAIN).split()


def _scanner(passages):
    kind = to_arrow_type(_HITS)

    @F.arrow_udf(_HITS)
    def scan(text: pa.Array) -> pa.Array:
        known = passages.value
        return pa.array([known.scan(x.as_buffer().to_pybytes() if x.is_valid else b"") for x in text.cast(pa.binary())], kind)

    return scan


def _merged(spans):
    """Overlapping spans joined into one, in order."""

    def add(done, s):
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], s["last"]).alias("last"))
        return F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= s["first"] - 1),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def _with_hits(docs: DataFrame, benchmark: DataFrame, slice_bytes: int) -> DataFrame:
    """``docs`` plus the struct ``_hits``: word count, merged hit spans and item ids."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-max(total, 1) // slice_bytes)

    def passages(k: int):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).distinct()
        return spark.sparkContext.broadcast(PassageSet([tuple(r) for r in part.collect()]))

    if slices == 1:
        return docs.withColumn("_hits", _scanner(passages(0))("text"))
    folder = new_run_dir(spark, "passages")
    numbered = stored(docs.withColumn("_number", F.monotonically_increasing_id()), f"{folder}/documents")
    for k in range(slices):
        known = passages(k)
        hits = numbered.select("_number", _scanner(known)("text").alias("hits")).select("_number", "hits.*")
        hits.where(F.lit(k == 0) | (F.size("spans") > 0)).write.parquet(f"{folder}/hits/slice={k}")  # the first counts all words
        known.unpersist()
    found = spark.read.parquet(f"{folder}/hits").groupBy("_number").agg(
        F.struct(
            F.max("n_words").alias("n_words"),
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        ).alias("_hits")
    )
    return numbered.join(found, "_number").drop("_number")


_RESULTS = ("n_words", "n_hit", "hit_spans", "hit_items")


def find_passages(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
    A window is ten consecutive words of an item, or the whole item if it has
    fewer. A document word is hit when it lies in an occurrence of a window.
    ``hit_spans`` lists the runs of hit words by first and last word number.

    Null and empty texts have no words and no hits; items without words match
    nothing; an item without an id marks words but is not listed. Repeated items
    count once. Columns of ``docs`` that carry a result's name are replaced.
    A benchmark of more than ``slice_bytes`` of text is searched for in slices, one
    after the other, so that the broadcast set stays bounded. The documents are then
    written once, and each pass writes what it has found.
    """
    length = F.aggregate("_hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return (
        _with_hits(packed(docs, "text"), benchmark, slice_bytes)
        .withColumns(
            {
                "n_words": F.col("_hits.n_words"),
                "n_hit": length,
                "hit_spans": F.col("_hits.spans"),
                "hit_items": F.col("_hits.item_ids"),
            }
        )
        .select(*row_columns(docs, _RESULTS), *_RESULTS)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    return _with_hits(packed(docs, "text"), benchmark, slice_bytes).where(F.size("_hits.spans") == 0).select(*row_columns(docs))
