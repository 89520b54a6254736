"""Whole Arrow batches of texts as flat numpy arrays of bytes, words and hashes.

Word operators hash every word of a batch at once: a running polynomial sum over
the bytes gives the hash of any slice by one subtraction and one multiplication,
so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# One random odd number per byte value, the same in every process.
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 17), base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        _powers[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that high and low bits are both usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset; null is empty."""
    column = column.cast(pa.large_binary())  # before chunks are joined: together they may pass 2 GB
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int):
    """Ranges of texts of about ``size`` bytes together (one long text may exceed it)."""
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, powers): the slice [i, j) hashes to (sums[j] - sums[i]) * powers[i]."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_INVERSE, n), out=sums[1:])
    return sums, _power(_BASE, n + 1)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
    """(starts, ends, first): byte bounds of all words, and each text's first word index.

    ``separator`` is a table of 256 flags; words never cross texts.
    """
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a text ends and the next begins inside a word
    bounds = np.flatnonzero(edge)
    if len(cuts):
        bounds = np.sort(np.concatenate([bounds, cuts, cuts]))
    starts, ends = bounds[0::2], bounds[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def byte_set(values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set([0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, owner): every run of ``size`` words per text; a shorter text is one run."""
    n = np.diff(first)
    owner_of_word = np.repeat(np.arange(len(n)), n)
    if len(words) >= size:
        total = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            total = mix(total + words[k:len(words) - size + 1 + k]) + np.uint64(k + 1)
        whole = owner_of_word[:len(total)] == owner_of_word[size - 1:]
        hashes, owner = total[whole], owner_of_word[:len(total)][whole]
    else:
        hashes, owner = np.empty(0, np.uint64), np.empty(0, np.int64)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, text in enumerate(short):
            value = np.array([n[text]], np.uint64)
            for word in words[first[text]:first[text + 1]]:
                value = mix(value * np.uint64(3) + word)
            extra[i] = value[0]
        hashes, owner = np.concatenate([hashes, extra]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
