"""Byte-level BPE encoding and decoding of whole texts with a given rank file.

Texts are split into pieces, and each distinct piece is encoded once.  Pieces
of similar length form the rows of a padded matrix of token ids.  In each round
every row merges its leftmost pair of lowest rank, found through a hashed table
of pairs, and the matrix is compacted.  Repeats of that pair in the same row
merge in the same round where no other merge could come in between, so that a
piece of many thousand letters needs few rounds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.lookup import Lookup
from postline.llm.pieces import pieces
from postline.llm.text import Block, blocks, running_hash, span_hash
from postline.llm.worker import held, tidy

#: Distinct pieces a worker remembers between batches (about 50 bytes each); beyond that it starts afresh.
REMEMBERED_PIECES = 400_000
_CELLS = 1 << 16
_NONE = np.int32(2**31 - 1)


class KnownPieces:
    """Token ids by piece, for pieces named by their hash."""

    def __init__(self):
        self._codes = Lookup()
        self._ids = np.zeros(1 << 12, np.int32)
        self._from, self._count = np.zeros(1 << 10, np.int64), np.zeros(1 << 10, np.int64)
        self._used = 0

    def __len__(self) -> int:
        return len(self._codes)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        return self._codes.get(hashes)

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        first, size = len(self), len(hashes)
        while first + size > len(self._from):
            self._from, self._count = (np.concatenate([x, np.zeros_like(x)]) for x in (self._from, self._count))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._from[first : first + size] = self._used + np.cumsum(counts) - counts
        self._count[first : first + size] = counts
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._codes.add(hashes, np.arange(first, first + size, dtype=np.int32))

    def ids(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and each piece's offsets in it."""
        counts = self._count[codes]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self._ids[np.repeat(self._from[codes] - ends[:-1], counts) + np.arange(ends[-1])], ends


class BytePairs:
    """A vocabulary of byte strings by rank, as arrays."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the rank file lacks the single bytes {missing}")
        self._single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        by_rank = [b""] * size
        for piece, rank in ranks.items():
            by_rank[rank] = piece
        self._bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self._lengths = np.array([len(p) for p in by_rank], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._build_pairs(ranks, size)
        self._forget()

    def _build_pairs(self, ranks: dict[bytes, int], size: int) -> None:
        """Hash every split of a piece into two others; note pairs whose repeats must wait."""
        keys, merged = [], []
        self._repeats = np.ones(size, bool)
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                a, b = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if a is None or b is None:
                    continue
                keys.append(a << 32 | b)
                merged.append(rank)
                for part in (a, b):  # the merge that makes ``part`` may open a merge of lower rank
                    if part > rank:
                        self._repeats[part] = False
        self._pairs = Lookup()
        self._pairs.add(np.array(keys, np.uint64), np.array(merged, np.int32))

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or ``_NONE``; an id of -1 is padding and merges with nothing."""
        found = self._pairs.get(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint32))
        return np.where(found < 0, _NONE, found)

    def _merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of byte tokens, padded with -1; the ids of each row come first, then padding."""
        done, counts = ids.copy(), np.zeros(len(ids), np.int64)
        rows = np.arange(len(ids))
        ranks = np.full(ids.shape, _NONE, np.int32)
        ranks[:, :-1] = self._rank_of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while True:
            least = ranks.min(axis=1)
            more = least != _NONE
            if not more.all():
                over = rows[~more]
                done[over, : ids.shape[1]] = ids[~more]
                counts[over] = (ids[~more] >= 0).sum(axis=1)
                rows, ids, ranks, least = rows[more], ids[more], ranks[more], least[more]
            if not len(rows):
                return done, counts
            r, c = np.nonzero(ranks == least[:, None])
            # Of pairs that share a token the leftmost merges: keep every other one of a run of hits.
            new_run = np.ones(len(r), bool)
            new_run[1:] = (r[1:] != r[:-1]) | (c[1:] != c[:-1] + 1)
            keep = (np.arange(len(r)) - np.maximum.accumulate(np.where(new_run, np.arange(len(r)), 0))) % 2 == 0
            new_row = np.ones(len(r), bool)
            new_row[1:] = r[1:] != r[:-1]
            keep &= self._repeats[least[r]] | new_row
            r, c = r[keep], c[keep]
            ids[r, c] = least[r]
            ids[r, c + 1] = -2
            kept = ids != -2
            place = np.cumsum(kept, axis=1) - 1
            width = int(place[:, -1].max()) + 1
            new, new_ranks = np.full((len(ids), width), -1, np.int32), np.full((len(ids), width), _NONE, np.int32)
            kr, kc = np.nonzero(kept)
            to = kr * width + place[kr, kc]
            new.ravel()[to] = ids[kr, kc]
            new_ranks.ravel()[to] = ranks[kr, kc]
            at = place[r, c]
            left = at > 0
            for rr, cc in ((r, at), (r[left], at[left] - 1)):  # pairs that a merge has changed
                new_ranks[rr, cc] = self._rank_of(new[rr, cc], new[rr, cc + 1])
            ids, ranks = new, new_ranks

    def _forget(self) -> None:
        """Remember only the vocabulary itself: a piece that it holds is one token."""
        self.known = KnownPieces()
        held = np.flatnonzero(self._lengths)
        starts = self._starts[held]
        hashes = span_hash(running_hash(self._bytes), starts, starts + self._lengths[held])
        self.known.add(hashes, held.astype(np.int32), np.ones(len(held), np.int64))

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode distinct pieces not met before, in buckets of similar length."""
        lengths = ends - starts
        order = np.argsort(lengths, kind="stable")
        starts, lengths, hashes = starts[order], lengths[order], hashes[order]
        first = 0
        while first < len(starts):
            last = int(np.searchsorted(lengths, lengths[first] + lengths[first] // 4, "right"))
            last = min(last, first + max(1, _CELLS // int(lengths[last - 1] + 1)))
            width = int(lengths[last - 1]) + 1  # the last column stays padding
            column = np.arange(width)
            inside = column < lengths[first:last, None]
            at = np.where(inside, starts[first:last, None] + column, 0)
            ids, counts = self._merge(np.where(inside, self._single[data[at]], np.int32(-1)))
            self.known.add(hashes[first:last], ids[np.arange(width) < counts[:, None]], counts)
            first = last

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's offsets in it."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        starts, ends, hashes, offsets = pieces(block)
        codes = self.known.codes(hashes)
        if len(new := np.flatnonzero(codes < 0)):
            distinct, first = np.unique(hashes[new], return_index=True)
            self._learn(block.data, starts[new[first]], ends[new[first]], distinct)
            codes[new] = self.known.codes(hashes[new])
        ids, at = self.known.ids(codes)
        return ids, at[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in one array, and each text's offsets in it."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self._lengths)):
            raise ValueError("a token id lies outside the vocabulary")
        counts = self._lengths[ids]
        ends = np.concatenate(([0], np.cumsum(counts)))
        data = self._bytes[np.repeat(self._starts[ids] - ends[:-1], counts) + np.arange(ends[-1])]
        return data, ends[offsets]


def _vocabulary(rank_file: bytes) -> BytePairs:
    """The vocabulary, built once per Python worker."""
    return held(hashlib.sha256(rank_file).hexdigest(), lambda: BytePairs(rank_file))


def encode(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) per row; null and empty texts have no tokens.

    ``rank_file`` holds a base64 byte string and its rank per line.  The driver
    reads it and sends it to the tasks.  Rows keep their number; repeated rows
    come back repeated, other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, offsets = vocabulary.encode(block)
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"id": batch.column(0).slice(block.first, len(block)), "token_ids": tokens})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(tidy(run, asks_model=True), f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_file: str, *, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary, the text's UTF-8 bytes) to rows with token ids; null ids give null."""
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    names = tokens.columns
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = batch.column(at)
                flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, offsets = vocabulary.decode(flat, np.concatenate(([0], np.cumsum(counts))).astype(np.int64))
                raw = data.tobytes()
                decoded = [
                    raw[a:b] if valid else None
                    for a, b, valid in zip(offsets[:-1], offsets[1:], ids.is_valid().to_pylist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(tidy(run, asks_model=True), f"{schema}, decoded binary")
