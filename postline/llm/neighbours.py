"""Find nearest vectors by counting how often they fall near the query on single projections.

Every vector is indexed, in blocks.  A block keeps one sorted array per random
direction.  Around a query's own projection a window opens in each array and
widens step by step (virtual rehashing: a wider bucket is the union of narrower ones, so
nothing is hashed again).  A vector that has entered enough windows is
verified: its exact inner product is computed.  A query stops widening once enough of
the block's vectors have been verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.operators.components import stored

#: Vectors per index block, and queries held against a block at a time.
BLOCK_ROWS, QUERY_ROWS = 16_384, 1024
#: Directions, the share of them in which a vector must come near, and the share of a
#: block to verify.  On vectors without any structure, the hardest case, this finds
#: over nine tenths of the true neighbours.
DIRECTIONS, COLLISIONS, VERIFIED = 32, 0.7, 0.35
_WIDENING = 1.1


def _clean(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors of doubles, without null, zero, empty or non-finite ones."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col(id_col).isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)
    return vectors.where(fit).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(v).alias("v"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class IndexBlock:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, directions: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # One more coordinate makes all vectors equally long: the largest inner product is then the nearest vector.
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        projected = (np.column_stack([vectors, rest]) @ directions).T
        self._order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        self._longest, self._directions = longest, directions[:-1]
        self._width = float(projected.std()) or 1.0  # to begin with

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` verified vectors other than ``own_id``."""
        n, directions = len(self.ids), len(self._order)
        enough, needed = min(n, k + 1 + int(VERIFIED * n)), int(COLLISIONS * directions)
        centre = (query * (self._longest / np.linalg.norm(query))) @ self._directions
        low = high = [int(np.searchsorted(a, c)) for a, c in zip(self._sorted, centre, strict=True)]
        times, width = np.zeros(n, np.int64), self._width
        while True:
            wider_low = [int(np.searchsorted(a, c)) for a, c in zip(self._sorted, centre - width, strict=True)]
            wider_high = [int(np.searchsorted(a, c, "right")) for a, c in zip(self._sorted, centre + width, strict=True)]
            entered = [o[a:b] for o, a, b in zip(self._order, wider_low, low, strict=True)]
            entered += [o[a:b] for o, a, b in zip(self._order, high, wider_high, strict=True)]
            times += np.bincount(np.concatenate(entered), minlength=n)
            low, high = wider_low, wider_high
            near = np.flatnonzero(times >= needed)
            if len(near) >= enough:
                break
            width *= _WIDENING
        self._width = width / _WIDENING  # where the next query begins
        near = near[self.ids[near] != own_id]
        score = self.vectors[near] @ query
        if len(near) > k:  # this sum depends on where a row stands: repeat it evenly for all that may be among the best
            near = near[score >= np.partition(score, -k)[-k] - 1e-9 * self._longest * np.linalg.norm(query)]
        score = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((self.ids[near], -score))[:k]
        return self.ids[near[best]], score[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest vectors found.

    ``queries`` are rows of the same layout; a query never finds its own id.
    ``score`` is the inner product in double precision; the largest comes first, ties
    go to the smaller id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do vectors whose length differs from that of
    the smallest id.  Repeated rows count once; of different vectors under one
    id the first in array order stands.  The queries are held against all rows
    in blocks: a task sees one block of vectors and one of queries.
    """
    rows = stored(_clean(vectors, id_col, vector_col), "vectors")
    asked = stored(_clean(queries, id_col, vector_col), "queries")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    dims, count, longest = rows.agg(F.min_by(F.size("v"), "id"), F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    rows, asked = rows.where(F.size("v") == (dims or 0)), asked.where(F.size("v") == (dims or 0))
    size = (dims or 0) + 1
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0][:, :DIRECTIONS]

    blocks, groups = -(-count // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if left.num_rows and right.num_rows:
            block = IndexBlock(left["id"].to_numpy(), _matrix(left["v"]), longest, directions)
            for own_id, query in zip(right["id"].to_numpy(), _matrix(right["v"]), strict=True):
                ids, scores = block.search(query, own_id, k)
                found.append((np.full(len(ids), own_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    index = rows.select("id", "v", part(blocks).alias("block"), every(groups).alias("group")).groupBy("block", "group")
    asked = asked.select("id", "v", every(blocks).alias("block"), part(groups).alias("group")).groupBy("block", "group")
    found = index.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
