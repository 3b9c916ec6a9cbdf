"""Find benchmark passages in a corpus through a positional inverted index.

The index is a table with a row per block of documents: the block's terms and,
for each term, the positions at which it occurs.  Building it reads the texts
once and shuffles nothing; searching it reads only the index.

A search looks for windows of consecutive benchmark words.  Each window starts
from the positions of its rarest term in the block; these are intersected with
the lists of its other terms, next rarest first, each shifted by the distance
between the two words in the window.  With a ``slop``, words may stand that many
places away from where the window has them (a proximity match).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.text import ALPHANUMERIC, blocks, words
from postline.llm.worker import tidy
from postline.operators.components import stored

#: Text bytes per row of the index, and benchmark words searched for (and broadcast) at a time.
INDEX_BLOCK_BYTES = 4 << 20
WORDS_AT_A_TIME = 2_000_000

_INDEX = (
    "block string, ids array<long>, ends array<int>, terms array<long>, counts array<int>, positions array<int>"
)
_FOUND = "block string, ids array<long>, ends array<int>, hits binary, docs array<int>, items array<long>"


def _list(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _words_in_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's end among them; reading the texts in parts takes less memory."""
    hashes, counts = [], []
    for part in blocks(texts):
        found = words(part, ALPHANUMERIC)
        hashes.append(found.hashes)
        counts.append(found.counts())
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def build_index(docs: DataFrame, terms: np.ndarray | None = None, *, id_col: str = "doc_id", text_col: str = "text"):
    """The positional index of all texts, restricted to the given sorted term hashes if any."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made = 0
        for batch in batches:
            for block in blocks(batch.column(1), INDEX_BLOCK_BYTES):
                ids = batch.column(0).slice(block.first, len(block))
                hashes, ends = _words_in_parts(batch.column(1).slice(block.first, len(block)))
                order = np.arange(len(hashes))
                if wanted.value is not None:
                    at = np.minimum(np.searchsorted(wanted.value, hashes), max(0, len(wanted.value) - 1))
                    order = order[wanted.value[at] == hashes] if len(wanted.value) else order[:0]
                hashes = hashes[order]
                order = order[np.argsort(hashes, kind="stable")]
                own, counts = np.unique(hashes, return_counts=True)
                name = f"{TaskContext.get().partitionId()}-{made}"
                made += 1
                yield pa.record_batch({
                    "block": [name],
                    "ids": _list(ids, pa.int64()),
                    "ends": _list(ends, pa.int32()),
                    "terms": _list(own.view(np.int64), pa.int64()),
                    "counts": _list(counts, pa.int32()),
                    "positions": _list(order, pa.int32()),
                })

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(tidy(build), _INDEX)


def windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` words (rows of term hashes, 0 as padding) and the text each comes from."""
    rows, owners = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(pa.array(texts, pa.string())):
        found = words(block, ALPHANUMERIC)
        for k in range(len(block)):
            own = found.hashes[found.offsets[k] : found.offsets[k + 1]]
            if len(own):
                own = np.concatenate([own, np.zeros(max(0, size - len(own)), np.uint64)])
                made = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(made)
                owners.append(np.full(len(made), block.first + k))
    return np.concatenate(rows), np.concatenate(owners)


def _search(row: dict, wanted: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one block's index: matched windows, and the first and last word position of each match."""
    none = np.zeros(0, np.int64)
    terms, counts, positions = row["terms"].view(np.uint64), row["counts"].astype(np.int64), row["positions"]
    if not len(terms) or not len(wanted):
        return none, none, none
    ends = row["ends"].astype(np.int64)
    begins = np.concatenate(([0], ends[:-1]))
    total = int(ends[-1])
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    filled = wanted != 0
    window = np.flatnonzero(((terms[at] == wanted) | ~filled).all(axis=1))
    at, filled = at[window], filled[window]
    # Terms of each window from the rarest; padding comes last.
    by_rarity = np.argsort(np.where(filled, counts[at], total + 1), axis=1, kind="stable")
    first = np.cumsum(counts) - counts
    rarest = by_rarity[:, 0]
    term = at[np.arange(len(at)), rarest]
    n = counts[term]
    each = np.repeat(np.arange(len(at)), n)
    anchor = positions[np.repeat(first[term] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))].astype(np.int64)
    low, high = anchor.copy(), anchor.copy()
    document = np.searchsorted(ends, anchor, "right")
    listed = np.repeat(np.arange(len(terms)), counts) * (total + 1) + positions  # ascending
    for k in range(1, wanted.shape[1]):
        column = by_rarity[each, k]
        used = filled[each, column]
        place = anchor + column - rarest[each]
        least = np.maximum(place - slop, begins[document])
        most = np.minimum(place + slop, ends[document] - 1)
        key = at[each, column] * (total + 1)
        found = listed[np.minimum(np.searchsorted(listed, key + least), len(listed) - 1)] - key
        keep = ~used | ((least <= most) & (found >= least) & (found <= most))
        low = np.where(used, np.minimum(low, found), low)[keep]
        high = np.where(used, np.maximum(high, found), high)[keep]
        each, anchor, document = each[keep], anchor[keep], document[keep]
    return window[each], low, high


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for k in range(batch.num_rows):
        yield {
            name: column[k].values.to_numpy(zero_copy_only=False) if pa.types.is_list(column.type) else column[k].as_py()
            for name, column in zip(batch.schema.names, batch.columns, strict=True)
        }


def _per_document(rows: list[dict]) -> pa.RecordBatch:
    """Unite what the searches found in one block, per document."""
    row = rows[0]
    ends = row["ends"].astype(np.int64)
    total = int(ends[-1])
    hits = np.zeros(total, np.uint8)
    for r in rows:
        hits |= np.unpackbits(np.frombuffer(r["hits"], np.uint8), count=total)
    sums = np.concatenate(([0], np.cumsum(hits, dtype=np.int64)))
    begins = np.concatenate(([0], ends[:-1]))
    pairs = np.unique(np.stack([np.concatenate([r[x] for r in rows]).astype(np.int64) for x in ("docs", "items")]), axis=1)
    offsets = np.searchsorted(pairs[0], np.arange(len(ends) + 1))
    return pa.record_batch({
        "id": _ids(rows),
        "n_words": ends - begins,
        "n_hit": sums[ends] - sums[begins],
        "item_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs[1], pa.int64())),
    })


def _ids(rows: list[dict]) -> pa.Array:
    ids = rows[0]["ids"]
    return pa.array(ids, pa.int64(), from_pandas=True)  # a null id arrives as NaN


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    size: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a found window) and ``item_ids`` (ascending).

    Words are runs of ASCII letters (A-Z lower-cased), digits and characters
    beyond ASCII.  An item's windows are its runs of ``size`` words; a shorter
    item is one window.  Null and wordless texts have no words, windows or
    hits; items with a null id are left out, repeated items count once.  Every
    row of ``docs`` gives a row, other columns are not read.  Benchmark texts
    are read by the driver, ``WORDS_AT_A_TIME`` words at a time.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    groups, ids, texts, length = [], [], [], 0
    vocabulary = np.zeros(0, np.uint64)

    def close() -> None:
        nonlocal vocabulary, ids, texts, length
        made, owners = windows(texts, size)
        vocabulary = np.union1d(vocabulary, made[made != 0])
        groups.append(spark.sparkContext.broadcast((made, np.array(ids, np.int64)[owners])))
        ids, texts, length = [], [], 0

    for item in items.toLocalIterator():
        ids.append(item.item)
        texts.append(item.text)
        length += len(item.text) // 2
        if length >= WORDS_AT_A_TIME:
            close()
    close()

    index = stored(build_index(docs, vocabulary, id_col=id_col, text_col=text_col), "positions")

    def search(group) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, owners = group.value
            for batch in batches:
                for k, row in enumerate(_rows(batch)):
                    total = int(row["ends"][-1])
                    window, low, high = _search(row, wanted, slop)
                    depth = np.bincount(low, minlength=total + 1) - np.bincount(high + 1, minlength=total + 1)
                    docs_hit = np.searchsorted(row["ends"], low, "right")
                    pairs = np.unique(np.stack([docs_hit, owners[window]]), axis=1)
                    yield pa.record_batch({
                        "block": batch.column(0).slice(k, 1), "ids": batch.column(1).slice(k, 1),
                        "ends": batch.column(2).slice(k, 1),
                        "hits": pa.array([np.packbits(np.cumsum(depth[:total]) > 0).tobytes()], pa.binary()),
                        "docs": _list(pairs[0], pa.int32()), "items": _list(pairs[1], pa.int64()),
                    })

        return index.mapInArrow(tidy(run), _FOUND)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                yield _per_document([row])

    def unite_all(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_per_document([r for b in table.to_batches() for r in _rows(b)])])

    result = "id long, n_words long, n_hit long, item_ids array<long>"
    if len(groups) == 1:
        out = search(groups[0]).mapInArrow(tidy(unite), result)
    else:
        found = search(groups[0])
        for group in groups[1:]:
            found = found.union(search(group))
        out = found.groupBy("block").applyInArrow(unite_all, result)
    return out.withColumnRenamed("id", id_col)
