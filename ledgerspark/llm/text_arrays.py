"""Whole Arrow batches of text as NumPy arrays: words, shingles and their hashes.

A batch is one array of UTF-8 bytes with the offsets of its texts, so no text
becomes a Python string. Words are runs of anything but the six ASCII white
space bytes, compared with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # what the processor's cache holds with its working arrays
LARGE_CHUNK_BYTES = 1 << 20  # where a step gains from many words at once
LONG_TEXT_WORDS = 1 << 18  # shingles of a longer text are made in pieces
CHUNK_ROWS = 4096  # a row number takes the upper 12 bits of a sort key
HASH_BITS = 52
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = mix(LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def _powers(millions: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: np.uint64) -> np.ndarray:
        steps = np.full(millions << 20, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(BASE), series(INVERSE_BASE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``size`` or more of each; a worker keeps one pair."""
    return _powers((size >> 20) + 2)


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, one longer than ``values``; wraps around."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``codes[start:end]``, equal for equal spans anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(codes))
    total = running_sum(codes * up[: len(codes)])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """What ``span_hashes`` gives for every ``width`` neighbouring codes, in fewer steps."""
    up, down = powers(len(codes))
    total = running_sum(codes * up[: len(codes)])
    found = total[width:] - total[:-width]
    found *= down[: len(found)]
    found += np.uint64(width)
    return mix(found)


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count, one after the other."""
    before = running_sum(counts)
    return np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of bounded runs of texts; null counts as empty.

    A text longer than a chunk gets a chunk of its own, so memory follows the
    longest text at most.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), first + CHUNK_ROWS, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def token_spans(breaks: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs without ``breaks``, cut at text borders, and each text's first run."""
    border = np.zeros(len(breaks) + 1, bool)
    border[offsets] = True
    first, last = ~breaks, ~breaks
    first[1:] &= breaks[:-1] | border[1:-1]
    last[:-1] &= breaks[1:] | border[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words among them.

    A long text is hashed in pieces that end at white space, so that the working arrays stay small.
    """
    if len(offsets) == 2 and len(data) > 2 * LARGE_CHUNK_BYTES:
        cuts, end = [0], len(data)
        while cuts[-1] < end:
            cut = min(cuts[-1] + LARGE_CHUNK_BYTES, end)
            while cut < end and not (gaps := SPACE[data[cut : cut + LARGE_CHUNK_BYTES]]).any():
                cut = min(cut + LARGE_CHUNK_BYTES, end)
            cuts.append(cut if cut == end else cut + int(gaps.argmax()))
        found = np.concatenate([_word_hashes(data[a:b], np.array([0, b - a]))[0] for a, b in pairwise(cuts)])
        return found, np.array([0, len(found)])
    return _word_hashes(data, offsets)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = token_spans(SPACE[data], offsets)
    return span_hashes(BYTE_CODES[data], starts, ends), words


def distinct_by_row(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes, sorted and cut to 52 bits, with the rows' offsets."""
    return distinct_pairs(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), hashes, len(offsets) - 1)


def distinct_pairs(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The same from a row number for each hash, in any order; ``count`` rows of a chunk in all."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys & HASH_MASK, np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(count + 1))


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row offsets of all windows of ``width`` items; a shorter row is one window."""
    lengths = np.diff(offsets)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    starts = ragged_range(offsets[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(offsets[1:], counts))
    return starts, ends, running_sum(counts)


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words; fewer words make one shingle."""
    words, word_offsets = word_hashes(data, offsets)
    if len(offsets) == 2 and len(words) > 2 * LONG_TEXT_WORDS:
        parts = (words[i : i + LONG_TEXT_WORDS + width - 1] for i in range(0, len(words) - width + 1, LONG_TEXT_WORDS))
        found = np.sort(np.concatenate([_shingles(part, np.array([0, len(part)]), width)[0] for part in parts]))
        found = found[np.r_[True, found[1:] != found[:-1]]]
        return found, np.array([0, len(found)])
    return _shingles(words, word_offsets, width)


def _shingles(words: np.ndarray, word_offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = windows(word_offsets, width)
    return distinct_by_row(span_hashes(words, starts, ends), rows)


def character_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` characters; a shorter text makes one shingle."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    borders = np.r_[begins, len(data)]
    starts, ends, rows = windows(np.searchsorted(begins, offsets), width)
    return distinct_by_row(span_hashes(BYTE_CODES[data], borders[starts], borders[ends]), rows)


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each row's slice of ``values``."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())
