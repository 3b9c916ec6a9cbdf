"""Remove long byte strings that occurred earlier in the corpus.

Two equal strings of ``length`` bytes have equal content, so a rule that looks only at
content picks the same spot in both: the ``ANCHOR`` bytes of smallest hash.  Every
string belongs to the anchor picked for it, and neighbouring strings with one anchor form a
fragment.  Texts are thus compared only between fragments of equal anchors:

* Of equal fragments only the first stays.
* Different fragments of one anchor are cut into parts by their place around it, and parts of equal
  context are joined to a block of text.  The block's Burrows-Wheeler transform is searched breadth-first: strings are
  extended backwards, shortest first, and each step settles the common prefixes of
  one length.  It stops at ``length``; sorted suffixes that no step has told apart by then begin
  with the same ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.text import BLOCK_BYTES, blocks, running_hash, span_hash
from postline.llm.worker import tidy
from postline.operators.components import stored

ANCHOR, STEP = 24, 16
#: Bytes of joined fragments after which a block ends with the current anchor.  In blocks of up to
#: 2**20 bytes suffixes sort as plain integers; only a very common anchor makes a larger one.
_JOINED = 1 << 19
#: Parts of a text handed on at once.
_ROWS = 1 << 16
_PLACE = np.uint64((1 << 24) - 1)
_NO_ID = -(2**63)
#: Bits of an anchor's hash that its key leaves out, to shuffle less.  Anchors of one key are merely compared.
_KEY_BITS = np.uint64(24)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, fragment hash, document, first string, number of strings and anchor's distance of all fragments."""
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    sums = running_hash(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hash(sums, places, places + ANCHOR)
    if len(data) > int(_PLACE):
        raise ValueError("16 MB or more have to be cut before they are searched for repeats")
    picked = _lowest(hashes & ~_PLACE | places.astype(np.uint64), length - ANCHOR + 1) & _PLACE  # ties: the first
    document = np.searchsorted(offsets, np.arange(len(picked)), "right") - 1
    inside = np.arange(len(picked)) + length <= offsets[document + 1]
    begins = inside.copy()
    begins[1:] &= (picked[1:] != picked[:-1]) | (document[1:] != document[:-1]) | ~inside[:-1]
    first = np.flatnonzero(begins)
    number = np.diff(np.append(np.cumsum(inside)[first] - 1, inside.sum()))
    return (
        hashes[picked[first].astype(np.int64)], span_hash(sums, first, first + number + length - 1),
        document[first], first - offsets[document[first]], number, picked[first].astype(np.int64) - first,
    )


def _by_context(raw: bytes, start: int, number: int, distance: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Cut a fragment where its strings' distance to the anchor passes a multiple of ``STEP``.

    All strings of a part then share the bytes around the anchor but for ``STEP`` at the
    ends; their hash is a far rarer key than the anchor.  Gives key, first string and bytes.
    """
    anchor, end = start + distance, start + number
    while start < end:
        far = (anchor - start) // STEP
        stop = min(end, anchor - far * STEP + 1)
        shared = raw[anchor - far * STEP : anchor - (far + 1) * STEP + 1 + length]
        yield xxhash.xxh3_64_intdigest(shared, seed=far) - (1 << 63), start, raw[start : stop - 1 + length]
        start = stop


def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by at least the next ``depth`` bytes; zeros follow the end."""
    n, known = len(text), 5
    small, place = n <= 1 << 20, np.arange(n, dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(known):
        key = key << np.uint64(8) | padded[k : n + k]
    while True:
        if small:
            ranked = np.sort(key << np.uint64(20) | place)
            order, ranked = (ranked & np.uint64((1 << 20) - 1)).astype(np.int64), ranked >> np.uint64(20)
        else:
            order = np.argsort(key)
            ranked = key[order]
        if known >= depth:
            return order
        rank = np.zeros(n + 1, np.uint64)
        rank[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
        rank[:n] += np.uint64(1)  # 0 stands for the end
        key = rank[:n] << np.uint64(20 if small else 32) | rank[np.minimum(np.arange(n) + known, n)]
        known *= 2


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and a group number for each: equal where the next ``length`` bytes are.

    Zero bytes separate texts.  Groups mean something only for positions
    without a zero in the next ``length`` bytes.
    """
    order = _suffixes(text, length)
    n = len(order)
    before = text[order - 1]  # the transform
    by_char = np.argsort(before, kind="stable")
    back = np.empty(n, np.int64)  # where the suffix one byte longer stands
    back[by_char] = np.arange(n)
    ends = np.searchsorted(before[by_char], np.arange(257))
    following, previous = np.full(n, n), np.full(n, -1)  # the same byte's next and last place in the transform
    following[by_char[:-1]] = np.where(before[by_char[1:]] == before[by_char[:-1]], by_char[1:], n)
    previous[by_char[1:]] = np.where(before[by_char[1:]] == before[by_char[:-1]], by_char[:-1], -1)
    assert ends[-1] == n
    settled = np.zeros(n + 1, bool)
    settled[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for step in range(length):
        size = high - low
        total = int(size.sum())
        if not total:
            break
        place = np.repeat(low - np.cumsum(size) + size, size) + np.arange(total)
        text_only = before[place] != 0
        first = np.sort(back[place[text_only & (previous[place] < np.repeat(low, size))]])
        last = np.sort(back[place[text_only & (following[place] >= np.repeat(high, size))]]) + 1
        # An interval goes on if its end was not told apart before; at first that also holds for the last byte's.
        new = ~settled[last] | (step == 0)
        settled[last] = True
        low, high = first[new], last[new]
    return order, np.cumsum(settled[:n])


def _repeated(rows: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Of fragments (id, place, bytes): the runs of strings that occur earlier, as (id, place, strings)."""
    rows = sorted(set(rows))  # repeated rows are one document
    # A zero byte parts the fragments; for one inside a text stands 0xFF, which UTF-8 never uses.
    text = np.frombuffer(b"".join(b"\0" + r[2].replace(b"\0", b"\xff") for r in rows) + b"\0", np.uint8)
    sizes = np.array([len(r[2]) for r in rows])
    begin = np.cumsum(sizes + 1) - sizes
    order, group = equal_strings(text, length)
    owner = np.searchsorted(begin, order, "right") - 1
    whole = (order >= begin[0]) & (order + length <= (begin + sizes)[owner])
    packed = np.sort(group[whole].astype(np.int64) << 32 | order[whole])
    group, place = packed >> 32, packed & ((1 << 32) - 1)
    owner = np.searchsorted(begin, place, "right") - 1
    ids, texts = np.array([r[0] for r in rows])[owner], np.array([r[1] >> 40 for r in rows])[owner]
    same = np.concatenate(([False], group[1:] == group[:-1]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(group))))
    earlier = same & (ids[first] < ids)
    earlier[1:] |= same[1:] & (ids[1:] == ids[:-1]) & (texts[1:] == texts[:-1])
    hit = np.sort(place[earlier])
    if len(hit):
        cut = np.flatnonzero(np.diff(hit) != 1) + 1
        for run in np.split(hit, cut):
            r = int(np.searchsorted(begin, run[0], "right")) - 1
            yield rows[r][0], rows[r][1] + int(run[0] - begin[r]), len(run)


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Take along the other bytes of characters that lost one."""
    begins = np.flatnonzero(data & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(data))))


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller ``id_col``, or in the same document before.
    Strings are judged on the texts as given and never cross documents.  Returns per row ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (binary: what is left of the UTF-8 bytes), then the columns named in ``carry``.  A cut may
    fall inside a character; with ``whole_characters`` it takes all of it, and ``kept`` can be read as text.  Null
    text counts as empty and null ids as smaller than all others.  Rows that share id and
    text are the same document: neither removes the other.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rest = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int"))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("text"), rest.alias("rest"))
    docs = docs.withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), 41))  # tells texts of one id apart

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for block in blocks(batch.column(1), BLOCK_BYTES):
                # A text longer than a block is searched in pieces; every string lies whole in the piece it starts in.
                for begin in range(0, max(len(block.data) - length + 1, 1), BLOCK_BYTES):
                    data = block.data[begin : begin + BLOCK_BYTES + length - 1]
                    offsets = np.clip(block.offsets - begin, 0, len(data))
                    anchor, fragment, document, start, number, distance = fragments(data, offsets, length)
                    document = document + block.first
                    yield pa.record_batch({
                        "anchor": (anchor >> _KEY_BITS).view(np.int64), "fragment": fragment.view(np.int64), "id": ids[document],
                        "place": tags[document] << 40 | start + begin, "number": number.astype(np.int32),
                        "distance": distance.astype(np.int32),
                    })

    found = docs.select("id", "text", "tag").mapInArrow(tidy(cut), "anchor long, fragment long, id long, place long, number int, distance int")
    equal = Window.partitionBy("anchor", "fragment").orderBy("id", "place")
    before = F.lag(F.struct("id", "place")).over(equal)
    text_of = F.shiftright(F.col("place"), 40)
    repeats = (F.first("id").over(equal) < F.col("id")) | (
        (before["id"] == F.col("id")) & (F.shiftright(before["place"], 40) == text_of) & (before["place"] < F.col("place"))
    )
    anchors = Window.partitionBy("anchor")
    found = found.repartition("anchor").select("*", F.coalesce(repeats, F.lit(False)).alias("repeats")).select(
        "*", (F.min("fragment").over(anchors) != F.max("fragment").over(anchors)).alias("differ")
    )
    found = stored(found.where("repeats or differ").drop("anchor", "fragment", "differ"), "fragments")

    wanted = found.where("not repeats").groupBy("id", text_of.alias("tag")).agg(
        F.collect_set(F.struct("place", "number", "distance")).alias("parts")
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                raw, parts = batch.column(1)[k].as_py().encode(), batch.column(2)[k].values
                own, tag = batch.column(0)[k].as_py(), parts.field(0)[0].as_py() >> 40 << 40
                places = (parts.field(0).to_numpy() - tag).tolist()
                spans = zip(places, parts.field(1).to_pylist(), parts.field(2).to_pylist(), strict=True)
                rows = ((key, own, tag + start, part) for span in spans for key, start, part in _by_context(raw, *span, length))
                for some in batched(rows, _ROWS):
                    yield pa.record_batch([pa.array(c) for c in zip(*some, strict=True)], ["context", "id", "place", "bytes"])

    # With the columns of the last join, so that Spark shuffles the texts once for both.
    parts = docs.join(wanted, ["id", "tag"]).select("id", "text", "parts", "rest")
    parts = parts.mapInArrow(tidy(fetch), "context long, id long, place long, bytes binary").repartition("context")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[tuple]) -> pa.RecordBatch:
            out = list(_repeated(rows, length))
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 3, ["id", "place", "number"])

        rows, group, size, last = [], [], 0, None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for context, *row in zip(*columns, strict=True):
                if context != last:
                    rows += group if len(group) > 1 else []  # what stands alone repeats nothing
                    group, last = [], context
                    if size > _JOINED and rows:
                        yield judged(rows)
                        rows, size = [], 0
                group.append(tuple(row))
                size += len(row[2]) + 1 if len(group) > 1 else 0
        rows += group if len(group) > 1 else []
        if rows:
            yield judged(rows)

    parts = parts.sortWithinPartitions("context").mapInArrow(tidy(compare), "id long, place long, number long")
    spans = found.where("repeats").select("id", "place", F.col("number").cast("long")).union(parts)
    spans = spans.groupBy("id", text_of.alias("tag")).agg(F.collect_list(F.struct("place", "number")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for k in range(batch.num_rows):
                data = np.frombuffer(batch.column(1)[k].as_py().encode(), np.uint8)
                if batch.column(2)[k].is_valid:
                    parts = batch.column(2)[k].values
                    start = parts.field(0).to_numpy() & ((1 << 40) - 1)
                    end = start + parts.field(1).to_numpy() + length - 1
                    depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                    gone = np.cumsum(depth[:-1]) > 0
                    if whole_characters:
                        gone = _whole_characters(data, gone)
                    runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    removed.append(int(gone.sum()))
                    kept.append(data[~gone].tobytes())
                else:
                    runs.append(0)
                    removed.append(0)
                    kept.append(data.tobytes())
                sizes.append(len(data))
            yield pa.record_batch({
                "id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "rest": batch.column(3),
            })

    kinds = docs.schema["rest"].dataType.simpleString()
    rows = docs.join(spans, ["id", "tag"], "left").select("id", "text", "spans", "rest")
    rows = rows.mapInArrow(tidy(remove), f"id long, n_bytes long, n_removed long, n_spans long, kept binary, rest {kinds}")
    return rows.select(
        F.nullif("id", F.lit(_NO_ID)).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept",
        *[F.col("rest")[c].alias(c) for c in carry],
    )
