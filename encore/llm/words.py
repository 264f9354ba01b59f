"""Vectorised word splitting and hashing over Arrow string columns.

Words are maximal runs of bytes other than space and 0x09-0x0D. Everything
here works on the UTF-8 bytes of whole texts, a bounded slice of rows at a
time, so one call never holds more than a few times ``CHUNK_BYTES`` (or one
text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span, whatever its position."""
    up, down = _powers_up_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts, as positions in their joined bytes."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # text k is data[offsets[k]:offsets[k + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text k has the words first[k]:first[k + 1]

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` folds A-Z first."""
        codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
        return span_hashes(codes[self.data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by first word."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def split_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Yield ``(index of the first text, Words)`` for bounded slices of texts.

    Nulls count as empty texts.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        yield at, _words(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]  # a word never runs on into the next text
    begins[cuts] = inside[cuts + 1]
    stops[cuts] = inside[cuts]
    starts = np.flatnonzero(begins[:-1])
    return Words(data, offsets, starts, np.flatnonzero(stops), np.searchsorted(starts, offsets))
