"""Hashes of the words and word n-grams of whole batches of texts at once.

Words are runs of bytes other than space and the five control characters from
tab to carriage return; A to Z count as a to z. A word's hash is read off
running sums over the batch's bytes, so no text is cut up in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
BLOCK = 1 << 18

#: The bytes that separate words.
GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base, grown to the longest block met."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BACK, n)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts_of: np.ndarray, gap: np.ndarray = GAP) -> tuple[np.ndarray, ...]:
    """Hashes of the words of texts that lie one after another, and each word's first and last byte (exclusive).

    ``starts_of`` holds each text's first byte and the end of the last text;
    ``gap`` says of each byte whether it separates words. The last result is
    the number of words before each text, with one more entry than texts.
    """
    if not len(data):
        return np.empty(0, np.uint64), *np.zeros((2, 0), np.int64), np.zeros(len(starts_of), np.int64)
    inside = ~gap[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts_of] = True
    begins = inside & np.concatenate([[True], ~inside[:-1] | first[1:-1]])
    ends = inside & np.concatenate([~inside[1:] | first[1:-1], [True]])
    a, b = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = Powers.get(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[b] - sums[a]) * down[a]), a, b, np.searchsorted(a, starts_of)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of runs of texts of about BLOCK bytes, and where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data, i = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK, "right")) - 1)
        yield data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i]
        i = j


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes (uint64) of its runs of ``size`` words.

    A text with fewer words gives one hash of them all; one without words, or NULL, none.
    """
    for data, starts_of in text_blocks(texts):
        words, _, _, bounds = word_hashes(data, starts_of)
        n = len(words)
        runs = np.zeros(n, np.uint64)
        for k in range(min(size, n)):  # fewer words than that hold no run of ``size``
            runs[: n - k] = runs[: n - k] * np.uint64(_BASE) + words[k:]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a: b - size + 1])
            elif b > a:
                h = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        h = h * np.uint64(_BASE) + w
                yield mix(np.array([h]))
            else:
                yield np.empty(0, np.uint64)
