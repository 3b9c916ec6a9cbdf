"""Split whole texts into the pieces that byte-level BPE vocabularies encode one by one.

The rule, as a pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Runs of letters, of numbers, of white space and of all else are found on the
bytes of a whole block of texts at once.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import regex

from postline.llm.text import Block, running_hash, span_hash

LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.findall(pattern, every):
            points = np.frombuffer(run.encode("utf-32-le"), np.uint32)
            out[points] = kind
    return out


def byte_classes(data: np.ndarray) -> np.ndarray:
    """For every byte the class of the character it belongs to."""
    table = _classes()
    out = table[:256][data]
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return out
    first = data[leads].astype(np.uint32)
    for size, low, high, mask in ((2, 0xC0, 0xE0, 0x1F), (3, 0xE0, 0xF0, 0x0F), (4, 0xF0, 0x100, 0x07)):
        at = leads[(first >= low) & (first < high)]
        point = data[at] & np.uint32(mask)
        for k in range(1, size):
            point = point << np.uint32(6) | (data[at + k] & np.uint32(0x3F))
        kind = table[np.minimum(point, sys.maxunicode)]
        for k in range(size):
            out[at + k] = kind
    return out


def piece_starts(block: Block) -> np.ndarray:
    """Byte positions at which the pieces of all texts begin."""
    data, n = block.data, len(block.data)
    if not n:
        return np.zeros(0, np.int64)
    kind = byte_classes(data)
    first = np.zeros(n + 3, bool)  # of a document
    first[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    start = first.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space before other text: a space belongs to what follows, any other stands alone.
    after = np.flatnonzero(start[1:n] & ~first[1:n] & (kind[:-1] == SPACE)) + 1
    blank = data[after - 1] == 0x20
    start[after[blank]] = False
    last = after - 1
    for _ in range(3):
        last = np.where(data[last] & 0xC0 == 0x80, last - 1, last)
    start[last] = True
    # An apostrophe that begins a piece takes the endings s, t, m, d, re, ve and ll.
    quote = np.flatnonzero((data == 0x27) & start[:n])
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = padded[quote + 1], padded[quote + 2]
    single = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & ~first[quote + 1]
    pair = one.astype(np.uint16) << 8 | two
    double = np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    double &= ~first[quote + 1] & ~first[quote + 2]
    for ending, size in ((single, 2), (double, 3)):
        start[quote[ending] + 1] = False
        start[quote[ending] + size] = True
    return np.flatnonzero(start[:n])


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all pieces, and the offsets of each text's pieces."""
    starts = piece_starts(block)
    ends = np.append(starts[1:], len(block.data)) if len(starts) else starts
    hashes = span_hash(running_hash(block.data), starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return starts, ends, hashes, np.searchsorted(starts, block.offsets)
