"""Token counts by SentencePiece, with huge documents encoded in overlapping chunks.

Where a word starts after a space, no piece of the vocabulary reaches across: the
tokens on both sides do not depend on each other. Two neighbouring chunks are
joined at such a place where both have a token boundary in their overlap; where
they have none, the overlap is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

CHUNK = 20_000
OVERLAP = 200
_SPACE = "▁"


class TokenCounter:
    """Counts the tokens that a SentencePiece model gives for a text."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(k).lstrip(_SPACE) for k in range(self.model.get_piece_size()))
        self.parts_at_spaces = not any(_SPACE in p for p in pieces)

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each UTF-8 text."""
        whole = [t if len(t) <= self.chunk or not self.parts_at_spaces else b"" for t in texts]
        counts = [len(ids) for ids in self.model.encode(whole, num_threads=1)]
        return [n if w or not t else self._count_long(t) for t, w, n in zip(texts, whole, counts, strict=True)]

    def _starts(self, text: bytes, first: int, end: int) -> list[int]:
        """First byte of every token of a chunk."""
        return [first + p.begin for p in self.model.encode(text[first:end], return_type="proto").pieces]

    def _count_long(self, text: bytes) -> int:
        total, joint, end = 0, 0, _character(text, self.chunk)
        tokens = self._starts(text, 0, end)  # of the chunk that ends at end; those before joint are counted
        while end < len(text):
            overlap = self.overlap
            while True:
                first = max(joint, _character(text, end - overlap))
                to = _character(text, max(end + self.overlap, first + max(self.chunk, 2 * overlap)))
                following = self._starts(text, first, to)
                stable = [p for p in set(tokens) & set(following) if first < p < end and _starts_word(text, p)]
                if stable:
                    total += sum(joint <= p < max(stable) for p in tokens)
                    joint = max(stable)
                    break
                if first == joint:  # no place to join: this chunk takes the other's place
                    if joint:
                        following = [p for p in self._starts(text, joint - 1, to) if p >= joint]
                    break
                overlap *= 2
            tokens, end = following, to
        return total + sum(p >= joint for p in tokens)


def _character(text: bytes, at: int) -> int:
    """The first byte, from ``at`` on, at which a character starts or the text ends."""
    at = max(0, at)
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(text))


def _starts_word(text: bytes, at: int) -> bool:
    """Whether a space stands at ``at`` and neither a space nor its sign in the vocabulary before it."""
    return text[at] == 0x20 and text[at - 1] != 0x20 and not text.endswith(_SPACE.encode(), 0, at)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``docs`` plus ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``n_bytes`` is the length of ``text`` in UTF-8, ``n_tokens`` the number of tokens
    without begin or end, ``over_limit`` whether that exceeds ``limit``. A null text
    counts as empty, with no tokens. Columns of ``docs`` that carry a result's name
    are replaced.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model.value)
        for batch in batches:
            for_each = [counter.count(batch[k : k + 256].cast(pa.binary()).to_pylist()) for k in range(0, len(batch), 256)]
            yield pa.array([n for part in for_each for n in part], pa.int64())

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count(text)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
