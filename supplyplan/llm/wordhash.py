"""Hashes of words and word runs for whole batches of texts at once.

The functions work on the UTF-8 bytes of an Arrow string array with numpy, a
few megabytes at a time, without a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(word_bytes: bytes) -> np.ndarray:
    """For each byte: 0 if it separates words, else its lower-case form."""
    table = np.zeros(256, np.uint8)
    own = np.frombuffer(word_bytes, np.uint8)
    table[own] = own
    capitals = np.arange(65, 91)
    table[capitals] = np.where(table[capitals] > 0, capitals + 32, 0)
    return table


#: Words of ASCII letters, digits and all characters beyond ASCII.
LETTERS = _byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
#: Words of anything but ASCII white space. NUL is part of a word too and stands as 255, which no text holds.
NONBLANK = _byte_table(bytes(b for b in range(1, 256) if b not in b"\t\n\v\f\r "))
NONBLANK[0] = 255


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    grown = []
    for factor in (_BASE, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        grown.append(np.multiply.accumulate(steps))
    return grown[0], grown[1]


_POWERS = _powers(1 << 16)


@dataclass(frozen=True)
class Words:
    """Words of some texts: text ``first + i`` has the words from ``at[i]`` to ``at[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``, the texts' joined
    bytes; text i begins at byte ``text_at[i]``.
    """

    first: int
    at: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_at: np.ndarray


def words(texts: pa.Array, table: np.ndarray = LETTERS) -> Iterator[Words]:
    """The words of all texts, some megabytes of text at a time; nulls count as empty."""
    global _POWERS
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        data = everything[offsets[first]:offsets[last]]
        text_at = offsets[first:last + 1] - offsets[first]
        if len(data) + 1 > len(_POWERS[0]):
            _POWERS = _powers(2 * len(data) + 1)
        lower = table[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = lower > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[text_at] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(lower * _POWERS[0][:len(data)], out=sums[1:])
        hashes = mixed((sums[end] - sums[start]) * _POWERS[1][start])
        yield Words(first, np.searchsorted(start, text_at), hashes, start, end, data, text_at)
        first = last


def shingles(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and where each text's runs begin.

    A text with fewer words has one run of all its words; one without words has none.
    """
    count = np.diff(at)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    place = np.repeat(at[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    left = np.repeat(at[1:], runs) - place
    total = np.zeros(len(place), np.uint64)
    for i in range(size):
        factor = np.uint64(pow(int(_BASE), i, 1 << 64))
        with_word = hashes[np.minimum(place + i, len(hashes) - 1)] if len(hashes) else total
        total += np.where(left > i, with_word, np.uint64(0)) * factor
    return mixed(total), begin


def word_runs(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they are in one text."""
    n = len(w.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(w.hashes * _POWERS[0][:n], out=sums[1:])
    count = max(0, n - size + 1)
    text = np.repeat(np.arange(len(w.at) - 1), np.diff(w.at))
    return mixed((sums[size:] - sums[:count]) * _POWERS[1][:count]), text[:count] == text[size - 1:]
