"""Splitting and hashing the words of whole Arrow text columns at once.

The operators that compare or score texts by their words share these
helpers. They work on the UTF-8 bytes of a record batch: every word gets a
64-bit hash without a Python object being made for it, and long texts are
handled in pieces cut between words, so memory follows the number of words.

A word's hash is a polynomial over its bytes with an odd base modulo 2**64,
taken from one running sum over the piece: the sum between two positions,
times the inverse power of the start, does not depend on where the word lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_GOLD = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def _table(rule) -> np.ndarray:
    return np.array([rule(b) for b in range(256)])


#: Bytes of words that end at ASCII white space only.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words made of letters and digits; every non-ASCII character counts as a letter.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)

# One random value per byte; A-Z share those of a-z, which lower-cases ASCII letters and nothing else.
_BYTE = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]

_powers: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown when a single word is longer than a piece."""
    if len(_powers.get("up", ())) < length:
        size = max(length, PIECE + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h *= _GOLD
    h ^= h >> np.uint64(29)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them (rows + 1). Null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _pieces(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Ranges of about PIECE bytes that no word crosses."""
    start, end = 0, len(data)
    while start < end:
        stop = min(start + PIECE, end)
        if stop < end:
            row = offsets[np.searchsorted(offsets, stop, "right") - 1]
            if row > start:
                stop = int(row)
            else:  # inside one long text: go on to the next separator or the end of the text
                last = int(offsets[np.searchsorted(offsets, stop, "right")])
                while stop < last:
                    gaps = np.flatnonzero(~is_word[data[stop : min(stop + 4096, last)]])
                    if len(gaps):
                        stop += int(gaps[0])
                        break
                    stop = min(stop + 4096, last)
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, spans: bool = False):
    """Hash every word of every row.

    Returns the hashes in text order and each row's offsets in them
    (rows + 1); with `spans` also the first byte of each word and the byte after it.
    """
    hashes, starts, ends = [], [], []
    for a, b in _pieces(data, offsets, is_word):
        up, down = _power_tables(b - a)
        part = data[a:b]
        inside = is_word[part]
        cuts = offsets[np.searchsorted(offsets, a, "right") : np.searchsorted(offsets, b, "left")] - a
        before = np.empty(b - a, bool)
        before[0] = False
        before[1:] = inside[:-1]
        before[cuts] = False
        first = np.flatnonzero(inside & ~before)
        after = np.empty(b - a, bool)
        after[-1] = False
        after[:-1] = inside[1:]
        after[cuts - 1] = False
        last = np.flatnonzero(inside & ~after)
        value = _BYTE[part]
        value *= up[: b - a]
        first_value = value[first]
        total = np.cumsum(value, out=value)
        hashes.append((total[last] - total[first] + first_value) * down[first])
        starts.append(first + a)
        if spans:
            ends.append(last + (a + 1))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin = join(starts, np.int64)
    found = mix(join(hashes, np.uint64)), np.searchsorted(begin, offsets)
    return (*found, begin, join(ends, np.int64)) if spans else found


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of `size` consecutive words of a row; repeats stay.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none. Returns the hashes and each row's offsets in them.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    if not len(words):
        return np.zeros(0, np.uint64), at
    base = int(_GOLD)
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        runs[: len(words) - k] += words[k:] * np.uint64(pow(base, k + 1, 2**64))
    keep = np.ones(len(words), bool)
    for k in range(1, size):  # runs that would cross into the next row
        tail = offsets[1:] - k
        keep[tail[counts >= k]] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = offsets[row], offsets[row + 1]
        power = np.array([pow(base, k + 1, 2**64) for k in range(b - a)], np.uint64)
        runs[a], keep[a] = (words[a:b] * power).sum(dtype=np.uint64), True
    return mix(runs[keep]), at


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values of one row's hashes."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def row_chunks(offsets: np.ndarray, limit: int):
    """Ranges of whole rows holding about `limit` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, rows)
        yield row, stop
        row = stop


def start_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each of the ascending `lengths`, hash so many first bytes of each word given by its span; 0 for shorter words. ASCII case does not count."""
    total, done, long = np.zeros(len(starts), np.uint64), 0, np.arange(len(starts))
    for length in lengths:
        some = np.flatnonzero(ends[long] - starts[long] >= length)
        long, total = long[some], total[some]
        for k in range(done, length):
            total = (total + _BYTE[data[starts[long] + k]]) * _GOLD
        done = length
        out = np.zeros(len(starts), np.uint64)
        out[long] = mix(total + np.uint64(length * pow(int(_GOLD), length, 2**64) % 2**64))
        yield out
