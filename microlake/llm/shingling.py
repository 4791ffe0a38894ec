"""Hash the words and word runs of many texts at once with numpy.

Works on the bytes of an Arrow string column. Words are those of ``texts.words`` for texts whose
only cased letters are ASCII; other letters keep their case here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 200_000
# Texts are handled in slices of about so many bytes, or one text if it is longer.
SLICE_BYTES = 1 << 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """Value of each byte: 0 between words, lower case for ASCII letters."""
    values = np.zeros(256, np.uint64)
    for b in range(256):
        if chr(b).isascii():
            values[b] = ord(chr(b).lower()) if chr(b).isalnum() else 0
        else:
            values[b] = b
    return values


_VALUES = _byte_values()
_IN_WORD = _VALUES > 0


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of slices of about ``size`` bytes, in order."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
        yield first, last
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    after_gap = np.ones(len(data) + 1, bool)
    after_gap[1:] = ~inside[:-1]
    after_gap[offsets] = True
    starts = np.flatnonzero(inside & after_gap)
    before_gap = np.ones(len(data) + 1, bool)
    before_gap[:-1] = ~inside[1:]
    before_gap[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(inside & before_gap) + 1
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), BLOCK):
        s, e = starts[a:a + BLOCK], ends[a:a + BLOCK]
        span = int(e[-1] - s[0])
        powers = np.cumprod(np.full(span, _BASE))
        upto = np.zeros(span + 1, np.uint64)
        np.cumsum(_VALUES[data[s[0]:e[-1]]] * powers, out=upto[1:])
        back = np.cumprod(np.full(span, _BASE_INVERSE))
        hashes[a:a + BLOCK] = (upto[e - s[0]] - upto[s - s[0]]) * back[s - s[0]]
    return scramble(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's runs start.

    A text with fewer words, but at least one, has one run of all its words.
    """
    words, bounds = word_hashes(column)
    count = np.diff(bounds)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], runs)
    end = np.repeat(bounds[1:], runs)
    rolled = np.zeros(len(at), np.uint64)
    short = bool((count[count > 0] < size).any())
    for step in range(size):
        word = padded[at + step]
        if short:
            word = np.where(at + step < end, word, np.uint64(step))
        rolled = rolled * _BASE + word
    return scramble(rolled), starts


def by_text(values: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The values of each text in turn."""
    for a, b in zip(starts[:-1], starts[1:]):
        yield values[a:b]
