"""Arrow text columns as byte arrays, and word hashes computed over whole blocks at once.

The corpus operators read texts inside Spark tasks as Arrow batches.  Here a
batch is cut into blocks of bounded size, each block becomes one byte array
with document offsets, and words get 64-bit hashes without a Python loop over
words.  Nothing in this module touches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document makes a block of its own.  Arrays over a
#: block take up to 100 times as much, in every worker.
BLOCK_BYTES = (1 << 20) - 1

_STEP = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64


@dataclass
class Block:
    """Rows ``first`` to ``first + len(self)`` of an Arrow batch and their texts' bytes."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than documents

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that all its bits depend on all of ``x`` (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _new_powers(n: int, inverse: bool) -> np.ndarray:
    step = pow(_STEP, -1, 1 << 64) if inverse else _STEP
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_kept_powers = lru_cache(maxsize=2)(_new_powers)


def _powers(n: int, inverse: bool) -> np.ndarray:
    """Powers for usual blocks are kept; those that only a very long text needs are not."""
    return (_kept_powers if n <= 4 * BLOCK_BYTES else _new_powers)(n, inverse)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span of ``data``."""
    size = max(1 << 20, 1 << int(len(data)).bit_length())
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(size, False)[: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``start`` to ``end``: equal bytes give equal hashes."""
    size = max(1 << 20, 1 << int(len(sums) - 1).bit_length())
    return mix((sums[end] - sums[start]) * _powers(size, True)[start] + (end - start).astype(np.uint64))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z only


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def byte_class(inside) -> np.ndarray:
    """A table of 256 booleans from a test on the byte value."""
    return np.array([bool(inside(b)) for b in range(256)])


#: Words between blanks: everything but space and the control characters tab to carriage return.
BLANK_SEPARATED = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII digits, lower-case ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


@dataclass
class Words:
    """Word hashes of a block; document ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def words(block: Block, inside: np.ndarray) -> Words:
    """Lower-case A-Z and hash the maximal runs of bytes for which ``inside`` holds."""
    data = lower_ascii(block.data)
    mask = inside[data]
    begins, stops = mask.copy(), mask.copy()
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[1:] &= ~mask[:-1]
    begins[edges] = mask[edges]
    stops[:-1] &= ~mask[1:]
    stops[edges - 1] = mask[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hash(running_hash(data), starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, block.offsets), starts, ends)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their documents' offsets.

    A document with fewer words, but not none, has its whole sequence as its
    only shingle.
    """
    counts = found.counts()
    h, n = found.hashes, len(found.hashes)
    weights = [np.uint64(x) for x in (pow(_STEP, 2 * k + 3, 1 << 64) for k in range(size))]
    made = np.zeros(n, np.uint64)
    for k in range(size):
        made[: n - k] += h[k:] * weights[k]
    keep = np.ones(n, bool)
    document = np.repeat(np.arange(len(counts)), counts)
    left = found.offsets[1:][document] - np.arange(n)
    keep &= left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for d in short:
        a, b = found.offsets[d], found.offsets[d + 1]
        made[a] = (h[a:b] * np.array(weights[: b - a])).sum(dtype=np.uint64) ^ np.uint64(b - a)
        keep[a] = True
    return mix(made[keep]), np.concatenate(([0], np.cumsum(np.bincount(document[keep], minlength=len(counts)))))
