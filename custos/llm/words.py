"""Words of a text as 64-bit hashes, computed on its UTF-8 bytes with numpy.

Separators are ASCII, and every byte of a multi-byte UTF-8 character is above
0x7F, so words can be found without decoding. A word's hash is a polynomial over
its bytes, read off one running sum for all words of a segment, then mixed.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def byte_values(is_separator) -> np.ndarray:
    """One random value per byte: equal for ``A`` and ``a``, 0 for separators."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[is_separator(b) for b in range(256)]] = 0
    return values


#: Words are runs of anything but ASCII white space.
SPACED = byte_values(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_values(lambda b: b < 0x80 and not chr(b).isalnum())


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of ``data``, in order."""
    raw = np.frombuffer(data, np.uint8)
    parts, at = [], 0
    while at < len(raw):
        end = min(at + SEGMENT, len(raw))
        while end < len(raw) and values[raw[end]]:  # a segment ends between words
            rest = np.flatnonzero(values[raw[end : end + SEGMENT]] == 0)
            end = end + int(rest[0]) if len(rest) else min(end + SEGMENT, len(raw))
        parts.append(_segment(raw[at:end], values, at))
        at = end
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _segment(raw: np.ndarray, values: np.ndarray, offset: int):
    value = values[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = value != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(10, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(value * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + offset, ends + offset


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
