"""Draw documents that resemble a target text, by importance weights and an exact cut.

Words and runs of words are hashed into buckets.  How much more often a bucket occurs in the
target than in the corpus is its gain, and a document weighs the sum of its gains.  With
Gumbel noise on the weights, the highest scores are a draw without replacement.  Their cut is
found by counting rows above a few thresholds again and again, never by a global sort.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.text import ALPHANUMERIC, Block, blocks, lower_ascii, words
from postline.operators.components import stored

#: Bytes of a word that are hashed together with those of all other words.
_TOGETHER = 64
#: Thresholds counted in one job: each job narrows the cut by this factor.
_THRESHOLDS = 32


@lru_cache(maxsize=1)
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every span of ``data``, going on from the values ``before``."""
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32) if before is None else ~before
    table, sizes = _crc_table(), ends - starts
    order = np.argsort(-sizes, kind="stable")
    state, starts, longest = state[order], starts[order], sizes[order]
    for k in range(min(_TOGETHER, int(longest[0]) if len(longest) else 0)):
        n = np.searchsorted(-longest, -k, "left")  # spans of more than k bytes
        state[:n] = table[(state[:n] ^ data[starts[:n] + k]) & 0xFF] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for i in order[: np.searchsorted(-longest, -_TOGETHER, "left")]:
        out[i] = zlib.crc32(data[ends[i] - sizes[i] + _TOGETHER : ends[i]], int(out[i]))
    return out


def _features(block: Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of up to ``longest`` words, the text each lies in, and the texts' numbers of words."""
    found = words(block, ALPHANUMERIC)
    data = np.append(lower_ascii(block.data), np.uint8(32))
    text = np.repeat(np.arange(len(block)), found.counts())
    blank = np.full(len(text), len(data) - 1)
    crc = crc32_of_spans(data, found.starts, found.ends)
    made, where = [crc.copy()], [text]
    for k in range(1, longest):  # ``crc`` holds that of the run of k words from every word on
        first = np.flatnonzero(text[k:] == text[: len(text) - k])
        longer = crc32_of_spans(data, blank[first], blank[first] + 1, crc[first])
        longer = crc32_of_spans(data, found.starts[first + k], found.ends[first + k], longer)
        crc[first] = longer
        made.append(longer)
        where.append(text[first])
    return (np.concatenate(made) % np.uint32(buckets)).astype(np.int64), np.concatenate(where), found.counts()


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all texts; only one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                sums += np.bincount(_features(block, longest, buckets)[0], minlength=buckets)
        bucket = np.flatnonzero(sums)
        yield pa.record_batch({"bucket": bucket, "n": sums[bucket]})

    rows = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is more probable in the target, add-one smoothed."""
    buckets = len(corpus)
    high, low = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = ((t + 1.0) * high / ((s + 1.0) * low) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def highest_cut(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest integer that at least ``wanted`` of the values reach (there must be so many)."""
    low, high = rows.agg(F.min(value), F.max(value)).first()  # low is always reached often enough
    while low < high:
        tried = sorted({low + -(-(high - low) * k // _THRESHOLDS) for k in range(1, _THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(value >= F.lit(t)).alias(str(k)) for k, t in enumerate(tried)]).first()
        enough = [t for t, n in zip(tried, counts, strict=True) if n >= wanted]
        high = min([high, *(t - 1 for t, n in zip(tried, counts, strict=True) if n < wanted)])
        low = max([low, *enough])
    return low


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` from 1 in the given order: sorted ranges, each counted on from the ranges before it."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("range", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    ranges = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = placed.join(F.broadcast(ranges), "range")
    return numbered.withColumn("rank", F.col("before") + F.col("place") + 1).drop("range", "place", "before")


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred are drawn, those of
    highest score; of equal scores those with smaller ids, which must be whole numbers.  Null and
    wordless texts weigh 0.  A document without an id has no score and is not drawn.  Rows that repeat the last
    document drawn are drawn with it.  Without target text every bucket is judged against equal chances.  Rows
    keep their number; other columns are not read.
    """
    gain = gains(
        bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                bucket, text, n_words = _features(block, longest, buckets)
                sums = np.concatenate([[0], np.cumsum(gain[bucket][np.argsort(text, kind="stable")])])
                n = np.bincount(text, minlength=len(block))
                end = np.cumsum(n)
                yield pa.record_batch({
                    "id": batch.column(0).slice(block.first, len(block)),
                    "n_features": n, "weight": sums[end] - sums[end - n], "enough": n_words >= least_words,
                })

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.mapInArrow(weigh, "id long, n_features long, weight long, enough boolean")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    chance = (draw.cast("double") + 0.5) / float(1 << 32)
    rows = stored(rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    fit = rows.where("enough and score is not null")
    wanted = rows.where("enough").count() * percent // 100
    wanted = min(wanted, fit.count())
    drawn = F.lit(False)
    if wanted:
        cut = highest_cut(fit, F.col("score"), wanted)
        tied = fit.where(F.col("score") == cut)
        left = wanted - fit.where(F.col("score") > cut).count()
        last = ~highest_cut(tied, F.bitwise_not("id"), left)
        at_cut = (F.col("score") == cut) & (F.col("id") <= last)
        drawn = F.coalesce(F.col("enough") & ((F.col("score") > cut) | at_cut), F.lit(False))
    ranked = _numbered(rows.where(drawn), [F.desc("score"), F.asc("id")])
    out = ranked.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return out.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
