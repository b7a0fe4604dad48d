"""Quality classifier: a small convolutional network on bytes, in numpy.

Learned filters slide over a document's bytes. Overlapping chunks cover the whole
document; each filter's largest response in every chunk is kept, averaged over the
chunks and combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bytes that a filter sees, bytes between its places, and bytes of a chunk; the next chunk starts half a chunk later.
WIDTH, STRIDE, CHUNK = 8, 4, 512
FILTERS, DIMS = 24, 8
#: Labelled documents that the network is fitted on at most.
SAMPLE = 6_000
_HALF = CHUNK // 2
_PIECE = 1 << 20
#: Half chunks whose responses are held at once in fitting.
_HALVES = 1_024


def _responses(x: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Response of every filter at every place of the embedded bytes ``x``, whose number is a multiple of 8."""
    even = x.reshape(-1, WIDTH * DIMS) @ filters
    shifted = np.concatenate([x[STRIDE:], np.zeros((STRIDE, DIMS), x.dtype)]).reshape(-1, WIDTH * DIMS) @ filters
    return np.stack([even, shifted], axis=1).reshape(-1, filters.shape[1])


@dataclass
class ByteNetwork:
    """Weights of the network and its two directions."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, share: float) -> ByteNetwork:
        random = np.random.default_rng(11)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        table = draw(256, DIMS) * 8
        table[0] = 0  # pads short documents
        return cls(table, draw(WIDTH * DIMS, FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS), np.array([np.log(share / (1 - share))], np.float32))

    def score(self, text: bytes) -> float:
        """Probability that a text is good."""
        raw = np.frombuffer(text, np.uint8)
        half = _HALF
        blocks = max(2, -(-len(raw) // half))
        highest = np.empty((blocks, self.filters.shape[1]), np.float32)
        for first in range(0, blocks * half, _PIECE):
            last = min(first + _PIECE, blocks * half)
            part = np.zeros(last - first + WIDTH, np.uint8)  # the next bytes, so that filters reach across pieces
            some = raw[first : last + WIDTH]
            part[: len(some)] = some
            places = _responses(self.bytes_[part], self.filters)[: (last - first) // STRIDE]
            highest[first // half : last // half] = places.reshape(-1, half // STRIDE, places.shape[1]).max(axis=1)
        pooled = np.maximum(np.maximum(highest[:-1], highest[1:]) + self.bias, 0).mean(axis=0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset[0], -30, 30))))

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 96) -> None:
        """Fit by Adam to whole ``texts`` and their labels."""
        random = np.random.default_rng(12)
        parts = [self.bytes_, self.filters, self.bias, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(texts), batch)
            grads = self._gradients([_halves(texts[k]) for k in rows], labels[rows])
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for part, grad, (m, v) in zip(parts, grads, moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            self.bytes_[0] = 0

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Gradients over ``texts``, each given as its half chunks; pooled as in score()."""
        halves = np.concatenate(texts)
        pieces = [slice(k, k + _HALVES) for k in range(0, len(halves), _HALVES)]
        at, highest = (np.concatenate(x) for x in zip(*(self._highest(halves[p]) for p in pieces), strict=True))
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        first = np.delete(np.arange(len(halves)), starts + sizes - 1)  # a chunk begins at each half but a text's last
        chunks = sizes - 1
        top = np.maximum(highest[first], highest[first + 1]) + self.bias
        pooled = np.add.reduceat(np.maximum(top, 0), np.cumsum(chunks) - chunks, axis=0) / chunks[:, None].astype(np.float32)
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.offset[0]))) - labels).astype(np.float32) / len(texts)
        back = np.repeat((error / chunks).astype(np.float32)[:, None] * self.weights, chunks, axis=0) * (top > 0)
        left = highest[first] >= highest[first + 1]
        shares = np.zeros_like(highest)
        shares[first] += back * left
        shares[first + 1] += back * ~left
        table, filters = np.zeros_like(self.bytes_), np.zeros_like(self.filters)
        for p in pieces:
            seen = halves[p][np.arange(len(halves[p]))[:, None, None], at[p][..., None] * STRIDE + np.arange(WIDTH)]
            for f in range(len(self.bias)):
                # How often, by weight, each byte stands at each place of the filter's window.
                index = seen[:, f].astype(np.intp) + 256 * np.arange(WIDTH)
                found = np.bincount(index.ravel(), np.repeat(shares[p][:, f], WIDTH), 256 * WIDTH).reshape(WIDTH, 256).astype(np.float32)
                filters[:, f] += (found @ self.bytes_).ravel()
                table += found.T @ self.filters[:, f].reshape(WIDTH, DIMS)
        return [table, filters, back.sum(axis=0), error @ pooled + 1e-4 * self.weights, error.sum(keepdims=True)]

    def _highest(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and size of every filter's largest response in each half chunk."""
        places = _responses(self.bytes_[halves.ravel()], self.filters).reshape(len(halves), -1, len(self.bias))[:, : _HALF // STRIDE]
        at = places.argmax(axis=1)
        return at, np.take_along_axis(places, at[:, None], axis=1)[:, 0]


def _halves(text: bytes) -> np.ndarray:
    """The half chunks of a text, two at least, each with the next bytes that filters reach into."""
    n = max(2, -(-len(text) // _HALF))
    padded = np.frombuffer(text.ljust(n * _HALF + WIDTH, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, _HALF + WIDTH)[::_HALF]


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """A network fitted to ``labels`` (``doc_id, label`` 0 or 1) of ``docs`` (``doc_id, text``).

    At most ``sample`` labelled rows are used, chosen by a hash of their ids, with
    their whole texts. Null labels are left out. Without labels, or with only one of the two, the network
    gives every text nearly the same score, close to the share of label 1.
    """
    chosen = labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", F.col("text").cast("binary").alias("text")).collect()
    rows = sorted((bytes(r.text or b""), r.label) for r in rows)  # the same fit whatever the order of rows
    known = np.array([label for _, label in rows])
    network = ByteNetwork.new((known.sum() + 1) / (len(known) + 2))
    if len(set(known)) < 2:
        network.weights[:] = 0
        return network
    network.fit([text for text, _ in rows], known)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` plus ``score``, the probability that ``text`` is good. Null texts count as empty; a column ``score`` is replaced."""
    known = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        network = known.value
        return pa.array([network.score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in text.cast(pa.binary())], pa.float64())

    return docs.withColumn("score", score("text"))
