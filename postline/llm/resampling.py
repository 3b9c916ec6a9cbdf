"""Choose documents that resemble trusted text, by importance resampling.

Two generative models over hashed word n-grams are counted, one from trusted
documents and one from the whole corpus.  A document weighs as much as the ratio of its
probabilities under them.  Adding Gumbel noise to the logarithms and keeping the top k
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.text import BLANK_SEPARATED, Block, blocks, mix, words
from postline.operators.components import stored

#: n-grams are hashed into this many cells.
CELLS = 1 << 16
#: Ids of trusted documents are broadcast up to this many (8 bytes each).
BROADCAST_IDS = 1_000_000


def _cells(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all words and pairs of neighbouring words, and the text each is from."""
    found = words(block, BLANK_SEPARATED)
    text = np.repeat(np.arange(len(block)), found.counts())
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    pairs = mix(found.hashes[second - 1] * np.uint64(3) + found.hashes[second])
    cells = (np.concatenate([found.hashes, pairs]) % np.uint64(CELLS)).astype(np.int64)
    return cells, np.concatenate([text, text[second]])


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per cell, the logarithm of its probability under the target's model over that under the corpus's model.

    Unseen n-grams count once per cell in the target, and in the corpus as often as it is larger, so that
    both models are smoothed alike and rare n-grams speak for neither.
    """
    if not target.any():
        return np.zeros(len(target))
    return np.log(target + 1) - np.log(raw * (target.sum() / raw.sum()) + 1)


def _counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """n-grams per cell of the trusted documents and of all documents (``CELLS`` rows reach the driver)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CELLS), np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                cells, text = _cells(block)
                good = trusted[block.first : block.first + len(block)]
                sums[1] += np.bincount(cells, minlength=CELLS)
                sums[0] += np.bincount(cells[good[text]], minlength=CELLS)
        cell = np.flatnonzero(sums[1])
        yield pa.record_batch({"cell": cell, "target": sums[0][cell], "raw": sums[1][cell]})

    rows = docs.select("text", "trusted").mapInArrow(count, "cell long, target long, raw long")
    rows = rows.groupBy("cell").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas()
    out = np.zeros((2, CELLS))
    out[:, rows["cell"].to_numpy(int)] = rows[["target", "raw"]].to_numpy().T
    return out[0], out[1]


def _kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, from a few histograms of 1,000 bins."""
    x = F.col(column)
    low, high = table.agg(F.min(x), F.max(x)).first()
    above = 0  # values over ``high``
    while low < high:
        width = (high - low) / 1000
        inside = table.where((x >= low) & (x <= high))
        bins = inside.groupBy(F.least(F.floor((x - low) / width), F.lit(999)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(x).alias("low"), F.max(x).alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r.bin):
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
    return low


def resample(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    share: float = 0.8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``log_weight``, ``draw_key`` (with the noise) and ``selected``.

    ``trusted`` names documents of good text by ``id_col``.  The ``share`` of
    documents with the largest keys is selected (equal keys at the cut all are).
    The noise depends on id and text only, so a repeated run selects the same.
    Null and wordless texts have no weight and key and are never selected.
    Without trusted text all weights are 0.  Rows keep their number; other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    good = trusted.select(F.col(id_col).alias("id"), F.lit(True).alias("trusted")).where("id is not null").distinct()
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    target, raw = _counts(docs.join(good, "id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratios(target, raw))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                cells, text = _cells(block)
                weight = np.bincount(text, ratio.value[cells], len(block))
                wordless = np.bincount(text, minlength=len(block)) == 0
                yield pa.record_batch({
                    "id": batch.column(0).slice(block.first, len(block)),
                    "log_weight": pa.array(weight, mask=wordless),
                    "noise": batch.column(2).slice(block.first, len(block)),
                })

    kind = docs.schema["id"].dataType.simpleString()
    chance = (F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.withColumn("noise", -F.log(-F.log(chance))).mapInArrow(weigh, f"id {kind}, log_weight double, noise double")
    rows = stored(rows.select("id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw_key")), "weights")
    wanted = round(share * rows.count())
    keyed = rows.where("draw_key is not null")
    wanted = min(wanted, keyed.count())
    cut = _kth_largest(keyed, "draw_key", wanted) if wanted else float("inf")
    return rows.select(
        F.col("id").alias(id_col), "log_weight", "draw_key", F.coalesce(F.col("draw_key") >= cut, F.lit(False)).alias("selected")
    )
