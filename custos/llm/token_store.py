"""Token ids in directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
token; a bitmap marks the tokens that go on, and the next level holds the next
chunk of just those. A rank directory counts the marks before each block of the
bitmap, so any single token is found with a few look-ups, without decoding others.

A store is a Parquet folder of segments. Each holds some thousand documents in
order of their ids: their ids, where their tokens end, and the codes.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custos.llm.word_memory import WordMemory

END_ID = 1
SEGMENT_TOKENS = 1 << 20
#: Words that the tokenizer sees at once.
_TOGETHER = 200
_TEXTS = 256
_BLOCK = 512
_HEADER = struct.Struct("<4sIQ")
_STORE = "segment bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as directly addressable codes."""
    parts, rest = [], ids.astype(np.uint32)
    while len(rest) or not parts:
        more = rest > 0xFF
        marks = np.packbits(more)
        ranks = np.zeros(len(marks) * 8 // _BLOCK + 2, np.uint32)
        sums = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint32) if len(more) else more
        ranks[1 : len(sums) + 1] = np.cumsum(sums)
        parts += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
        rest = rest[more] >> np.uint32(8)
    return _HEADER.pack(b"DAC1", len(parts) // 4, len(ids)) + b"".join(parts)


class Codes:
    """Reader of packed ids."""

    def __init__(self, data: bytes):
        magic, levels, self.n = _HEADER.unpack_from(data)
        if magic != b"DAC1":
            raise ValueError("these bytes are no packed token ids")
        at, self.levels = _HEADER.size, []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, at)
            marked = -(-n // 8)
            ranks = marked * 8 // _BLOCK + 2
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            marks = np.frombuffer(data, np.uint8, marked, at + 8 + n)
            self.levels.append((chunks, marks, np.frombuffer(data, "<u4", ranks, at + 8 + n + marked)))
            at += 8 + n + marked + 4 * ranks

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, k: int) -> int:
        """Token number ``k``, read on its own."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        value = 0
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            value |= int(chunks[k]) << 8 * level
            if not marks[k >> 3] >> (7 - (k & 7)) & 1:
                break
            first = k // _BLOCK * _BLOCK
            k = int(ranks[k // _BLOCK]) + int(np.unpackbits(marks[first >> 3 : (k >> 3) + 1])[: k - first].sum())
        return value

    def all(self) -> np.ndarray:
        """Every token."""
        out = np.zeros(self.n, np.uint32)
        at = np.arange(self.n)
        for level, (chunks, marks, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            at = at[np.unpackbits(marks)[: len(chunks)].astype(bool)]
        return out


class WordEncoder:
    """Token ids of texts for a tokenizer that always parts words at white space.

    The tokenizer sees each different word once; a text's ids are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = tokenizer
        self.last = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that end a word
        self.last[[k for piece, k in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.words = WordMemory(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words of letters are encoded many at a time if the tokens that end them can be counted."""
        alone, done, found = [w for w in words if not w.isalpha()], [], []
        letters = [w for w in words if w.isalpha()]
        for k in range(0, len(letters), _TOGETHER):
            some = letters[k : k + _TOGETHER]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(some):
                done += some
                found.append((ids, np.diff(ends, prepend=0)))
            else:
                alone += some
        each = [e.ids for e in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        found.append((np.fromiter(chain.from_iterable(each), np.uint32), np.array([len(x) for x in each], np.int64)))
        return done + alone, *(np.concatenate(x) for x in zip(*found, strict=True))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        # The four separators are white space to str.split, but not to tokenizers.
        return self.words([t] if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts)


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(model))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode ``text`` of every row and write the ids, in ascending ``doc_id`` order, to the new folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library whose tokenizer parts
    words at white space. Each document ends with id 1; null and empty texts hold
    only that. Rows without an id come first; repeated rows are stored each time.
    Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder = _encoder(model.value)
        segment = TaskContext.get().partitionId() << 32
        names, parts, ends = [], [], [0]
        for batch in batches:
            for k in range(0, len(batch), _TEXTS):
                some = batch.slice(k, _TEXTS)
                ids, sizes = encoder([t or "" for t in some.column("text").to_pylist()])
                stops = np.cumsum(sizes)
                names += some.column("doc_id").to_pylist()
                parts.append(np.insert(ids, stops, END_ID))
                ends += (ends[-1] + stops + np.arange(1, len(some) + 1)).tolist()
                if ends[-1] >= segment_tokens:
                    yield _segment(segment, names, parts, ends)
                    segment += 1
                    names, parts, ends = [], [], [0]
        if names:
            yield _segment(segment, names, parts, ends)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _STORE).write.parquet(path)


def _segment(segment: int, names: list, parts: list, ends: list) -> pa.RecordBatch:
    arrays = [
        pa.array([segment], pa.int64()),
        pa.array([ends[-1]], pa.int64()),
        pa.array([names], pa.list_(pa.int64())),
        pa.array([ends[1:]], pa.list_(pa.int64())),
        pa.array([pack(np.concatenate(parts))], pa.binary()),
    ]
    return pa.record_batch(arrays, ["segment", "n_tokens", "doc_ids", "ends", "codes"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document.

    ``start`` counts the tokens of all documents before it; ``ids`` are its ids as
    little-endian unsigned 32-bit integers.
    """

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["codes"]).all().astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(ends), 1000):
                    own = list(zip(starts[k : k + 1000].tolist(), ends[k : k + 1000].tolist(), strict=True))
                    arrays = [
                        pa.array([row["segment"]] * len(own), pa.int64()),
                        pa.array(row["doc_ids"][k : k + 1000], pa.int64()),
                        pa.array([a for a, _ in own], pa.int64()),
                        pa.array([b - a for a, b in own], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in own], pa.binary()),
                    ]
                    yield pa.record_batch(arrays, ["segment", "doc_id", "at", "n_tokens", "ids"])

    store = spark.read.schema(_STORE).parquet(path)
    sizes = store.select("segment", F.shiftright("segment", 32).alias("part"), F.col("n_tokens").alias("n"))
    past = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", past(Window.partitionBy().orderBy("part")).alias("base"))
    first = sizes.withColumn("within", past(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
    rows = store.mapInArrow(decode, "segment bigint, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return rows.join(first.select("segment", "base", "within"), "segment").select(
        "doc_id", (F.col("base") + F.col("within") + F.col("at")).alias("start"), "n_tokens", "ids"
    )


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
