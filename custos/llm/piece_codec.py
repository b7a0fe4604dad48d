"""SentencePiece ids of whole texts by a table of prefixes, and the way back.

Byte-pair encoding has a useful property: every prefix of a text ends in one
certain token, whatever follows. An automaton finds the pieces that end at a
letter. The last token of that prefix is the one piece that stays apart from the
last token of the shorter prefix before it, which a replay of both pieces' merges
tells. Once the table is filled, the ids are read off it backwards.

No piece reaches across the start of a word, so words are encoded on their own and
remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from sentencepiece import SentencePieceProcessor

from custos.llm.word_memory import WordMemory

_SPACE = "▁"
_NEVER = float("-inf")
#: Tested pairs of pieces that are remembered.
PAIRS = 2_000_000
#: Words that are remembered: few enough for several workers on a machine.
WORDS = 200_000
_TEXTS = 256


class PieceEncoder:
    """Ids that a byte-pair model of SentencePiece gives, without begin and end."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.scores = {p: self.model.get_score(k) for k, p in enumerate(self.pieces) if not any(f(k) for f in special)}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(c not in self.scores for p in self.scores for c in p) or not all(map(self.model.is_byte, self.bytes)):
            raise ValueError("the model must hold every letter of its pieces and a piece for every byte")
        self.between = next(c for c in map(chr, range(0x110000)) if c not in self.scores)  # parts words in a row
        self.histories = {p: self._history(p) for p in self.scores}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, piece in enumerate(self.pieces):
            if self.histories.get(piece):
                self.automaton.add_word(piece, k)
        self.automaton.make_automaton()
        self.lengths = np.array([len(p) for p in self.pieces])
        self.parts_at_spaces = not any(_SPACE in p.lstrip(_SPACE) for p in self.scores)
        self.pairs, self.apart = np.array([np.iinfo(np.int64).max]), np.array([False])  # tested pairs in order, and the results
        self.memory = WordMemory(self._encode_words, WORDS)

    def _history(self, piece: str) -> list | None:
        """The merges that build a piece, as (score, first symbol, last symbol) after each; None if they end elsewhere."""
        symbols = list(piece)
        steps = [(_NEVER, symbols[0], symbols[-1])]
        while len(symbols) > 1:
            score, back = max((self.scores.get(a + b, _NEVER), -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
            if score == _NEVER:
                return None
            symbols[-back : 2 - back] = ["".join(symbols[-back : 2 - back])]
            steps.append((score, symbols[0], symbols[-1]))
        return steps

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces next to each other are built without a merge across their border.

        The merge with the best score comes first, of equal ones the leftmost.
        """
        a, b = self.histories[self.pieces[left]], self.histories[self.pieces[right]]
        i = j = 0
        while True:
            own = a[i + 1][0] if i + 1 < len(a) else _NEVER
            other = b[j + 1][0] if j + 1 < len(b) else _NEVER
            across = self.scores.get(a[i][2] + b[j][1], _NEVER)
            if across > own and across >= other:
                return False
            if own == other == _NEVER:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * len(self.pieces) + right
        at = np.searchsorted(self.pairs, pairs)
        if (missing := self.pairs[at] != pairs).any():
            new = np.array(sorted(set(pairs[missing].tolist())))
            found = [self._stay_apart(*divmod(pair, len(self.pieces))) for pair in new.tolist()]
            places = np.searchsorted(self.pairs, new)
            self.pairs, self.apart = np.insert(self.pairs, places, new), np.insert(self.apart, places, found)
            at = np.searchsorted(self.pairs, pairs)
        return self.apart[at]

    def _encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Fills the tables of all words in step, one letter after the other, and reads them backwards."""
        if len(self.pairs) > PAIRS:
            self.pairs, self.apart = self.pairs[-1:], self.apart[-1:]
        row = self.between.join([*words, ""])
        sizes = np.fromiter(map(len, words), np.int64)
        ends = np.cumsum(sizes + 1) - 1
        found = np.fromiter(chain.from_iterable(self.automaton.iter(row)), np.int64).reshape(-1, 2)
        depth = np.arange(len(row)) - np.repeat(ends - sizes, sizes + 1)
        found = found[np.argsort(depth[found[:, 0]], kind="stable")]
        after, piece = found[:, 0] + 1, found[:, 1]
        last = np.full(len(row) + 1, -1)  # the last token of every prefix; -1 where a letter is unknown
        for here in np.split(np.arange(len(found)), np.flatnonzero(np.diff(depth[found[:, 0]])) + 1):
            before = last[after[here] - self.lengths[piece[here]]]
            fits = before < 0
            fits[~fits] = self._all_apart(before[~fits], piece[here[~fits]])
            last[after[here[fits]]] = piece[here[fits]]

        token, at, first = np.zeros(len(row) + 1, bool), ends[sizes > 0], (ends - sizes)[sizes > 0]
        while len(at):
            token[at] = True
            at = at - np.where(last[at] < 0, 1, self.lengths[last[at]])
            at, first = at[at > first], first[at > first]
        at = np.flatnonzero(token)
        ids, width = last[at], np.ones(len(at), np.int64)
        unknown = [row[k - 1].encode() for k in at[ids < 0].tolist()]
        width[ids < 0] = [len(c) for c in unknown]
        word = np.searchsorted(ends, at)
        ids = np.repeat(ids, width)
        ids[ids < 0] = [self.bytes[b] for c in unknown for b in c]
        return words, ids, np.bincount(word, width, len(words)).astype(np.int64)

    def _words(self, text: str) -> list[str]:
        """The parts of a normalised text that don't depend on each other: each starts with its spaces."""
        if not self.parts_at_spaces:
            return [text]
        apart, joined = f"{_SPACE} {_SPACE}", _SPACE * 2
        return text.replace(_SPACE, f" {_SPACE}").replace(apart, joined).replace(apart, joined).split(" ")

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        return self.memory(map(self._words, self.model.normalize(texts)))


class PieceDecoder:
    """Texts of ids: pieces put together, with spaces for their signs but for the one that encoding adds in front."""

    def __init__(self, model: bytes):
        model = SentencePieceProcessor(model_proto=model)
        size = range(model.get_piece_size())
        self.pieces = [self._surface(model, k) for k in size]

    @staticmethod
    def _surface(model: SentencePieceProcessor, k: int) -> bytes:
        if model.is_control(k):
            return b""
        if model.is_unknown(k):
            return " ⁇ ".encode()
        piece = model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace(_SPACE, " ").encode()

    def __call__(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _model(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` plus ``ids``: the tokens of ``text`` with begin and end, as little-endian unsigned 32-bit integers.

    The file holds a byte-pair model of SentencePiece with a piece for every byte.
    Null and empty texts hold just begin and end. A column ``ids`` of ``docs`` is replaced.
    """
    model = _model(docs, model_file)

    @F.arrow_udf(BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model.value)
        begin, end = (np.array([k], "<u4").tobytes() for k in (encoder.model.bos_id(), encoder.model.eos_id()))
        for batch in batches:
            out = []
            for k in range(0, len(batch), _TEXTS):
                ids, sizes = encoder(batch[k : k + _TEXTS].to_pylist())
                data, stops = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
                out += [begin + data[a:b] + end for a, b in zip([0, *stops], stops, strict=False)]
            yield pa.array(out, pa.binary())

    return docs.withColumn("ids", encode(F.coalesce("text", F.lit(""))))


def decode_ids(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` plus ``decoded``: the text of ``ids``, which hold 32-bit integers as ``encode_texts`` writes them.

    Null ids give a null text. A column ``decoded`` of ``tokens`` is replaced.
    """
    model = _model(tokens, model_file)

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(model.value)
        for batch in batches:
            ids = (np.frombuffer(x.as_buffer(), "<u4").tolist() if x.is_valid else None for x in batch)
            yield pa.array((None if x is None else decoder(x) for x in ids), pa.string())

    return tokens.withColumn("decoded", decode("ids"))
