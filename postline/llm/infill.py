"""Rearrange texts so that a model learns to fill in what stands between two parts.

A text is cut at two line ends into prefix, middle and suffix, and written with the middle
last, each part behind its mark.  All texts of a block are moved at once: the distance that
a byte travels is constant within a part, so the changes of distance between parts, summed
up, give every byte's new place.  Reading the same distances the other way restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.llm.text import Block, blocks

#: Marks of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes whose distances are held at once.
MOVED_AT_ONCE = 1 << 20


def _distances(at: np.ndarray, distance: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places 0 to ``size`` in slices with the distance of every byte; it changes to ``distance`` at ``at``."""
    change, held = np.diff(distance, prepend=0), 0
    for first in range(0, size, MOVED_AT_ONCE):
        last = min(first + MOVED_AT_ONCE, size)
        i, j = np.searchsorted(at, (first, last))
        steps = np.zeros(last - first, np.int64)
        np.add.at(steps, at[i:j] - first, change[i:j])
        steps[0] += held
        moved = np.cumsum(steps)
        held = moved[-1]
        yield first, moved + np.arange(first, last)


def _find(block: Block, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where ``mark`` occurs within a text, and in which one."""
    at = np.flatnonzero(block.data == mark[0])
    at = at[at + len(mark) <= len(block.data)]
    for k in range(1, len(mark)):
        at = at[block.data[at + k] == mark[k]]
    text = np.searchsorted(block.offsets, at, "right") - 1
    inside = at + len(mark) <= block.offsets[text + 1]
    return at[inside], text[inside]


def _parts(sizes: np.ndarray, marks: tuple[int, int, int], suffix_first: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in the rearranged text, by the parts' ``sizes`` in that order."""
    prefix, _, suffix = sizes
    p, s, m = marks
    begin = np.where(suffix_first, [s + suffix + p, s + suffix + p + prefix + m, np.full_like(prefix, s)],
                     [np.full_like(prefix, p), p + prefix + s + suffix + m, p + prefix + s])
    plain = np.stack([np.zeros_like(prefix), prefix, prefix + sizes[1]])
    return np.where(marked, begin, plain)


def _rearrange(block: Block, draws: np.ndarray, wanted: np.ndarray, suffix_first: np.ndarray, marks: list[bytes]):
    start, end = block.offsets[:-1], block.offsets[1:]
    breaks = np.flatnonzero(block.data == 10)
    first = np.searchsorted(breaks, start)
    lines = np.searchsorted(breaks, end) - first
    lines += (end > start) & (block.data[np.maximum(end, 1) - 1] != 10) if len(block.data) else 0
    marked = wanted & (end > start)
    for mark in marks:
        marked[_find(block, mark)[1]] = False
    cuts = np.sort(draws % (lines + 1), axis=0)
    inner = np.concatenate([breaks + 1, [0]])[np.minimum(first + np.maximum(cuts, 1) - 1, len(breaks))]
    cuts = np.where(cuts == 0, start, np.where(cuts == lines, end, inner))
    cuts = np.where(marked, cuts, end)
    edges = np.stack([start, *cuts, end])
    lengths = tuple(map(len, marks))
    begin = _parts(np.diff(edges, axis=0), lengths, suffix_first, marked)
    offsets = np.concatenate([[0], np.cumsum(end - start + sum(lengths) * marked)])
    begin += offsets[:-1]
    out = np.empty(offsets[-1], np.uint8)
    for at, places in _distances(edges[:3].T.ravel(), (begin - edges[:3]).T.ravel(), len(block.data)):
        out[places] = block.data[at : at + len(places)]
    for part, mark in zip((0, 2, 1), marks, strict=True):
        for k, byte in enumerate(mark):
            out[begin[part][marked] - len(mark) + k] = byte
    later = np.flatnonzero((block.data & 0xC0) == 0x80)  # bytes that begin no character
    characters = np.diff(edges, axis=0) - np.diff(np.searchsorted(later, edges), axis=0)
    return lines, marked, characters, out, offsets


def _restore(block: Block, marked: np.ndarray, suffix_first: np.ndarray, marks: list[bytes]):
    start, end = block.offsets[:-1], block.offsets[1:]
    places = []
    for mark in marks:
        at, text = _find(block, mark)
        place = np.full(len(block), -1)
        place[text[::-1]] = at[::-1]  # the first of each text
        places.append(place)
    if (np.stack(places)[:, marked] < 0).any():
        raise ValueError("a rearranged text lacks one of its marks")
    p, s, m = (np.where(marked, place, end) for place in places)
    begin = np.where(marked, [p + len(marks[0]), m + len(marks[2]), s + len(marks[1])], [start, end, end])
    sizes = np.where(marked, [np.where(suffix_first, m, s), end, np.where(suffix_first, p, m)], end) - begin
    offsets = np.concatenate([[0], np.cumsum(sizes.sum(axis=0))])
    at = offsets[:-1] + np.concatenate([np.zeros_like(sizes[:1]), np.cumsum(sizes, axis=0)[:2]])
    out = np.empty(offsets[-1], np.uint8)
    for first, places in _distances(at.T.ravel(), (begin - at).T.ravel(), len(out)):
        out[first : first + len(places)] = block.data[places]
    return out, offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    long = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return long.cast(pa.string())


def _encoded(marks: tuple[str, str, str]) -> list[bytes]:
    out = [mark.encode() for mark in marks]
    ends = {mark[k:] for mark in out for k in range(1, len(mark))}
    if not all(out) or len(set(out)) < 3 or any(mark[:k] in ends for mark in out for k in range(1, len(mark) + 1)):
        raise ValueError("marks must differ, and none may begin as another ends")
    return out


def rearrange(
    docs: DataFrame,
    *,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the
    text unchanged, as for ``100 - percent`` of a hundred documents, null and empty texts (their
    output is empty) and texts that hold a mark.  Draws depend on seed and id only, so rows
    with one id are cut alike; a missing id draws like the text ``null``.  Rows keep their
    number; other columns are not read.
    """
    encoded = _encoded(marks)
    key = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), draw(0).alias("a"), draw(1).alias("b"),
        (draw(2) % 100 < percent).alias("wanted"), (draw(3) % 100 < suffix_first_percent).alias("suffix_first"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, wanted, suffix_first = (c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
            for block in blocks(batch.column(1)):
                rows = slice(block.first, block.first + len(block))
                lines, marked, characters, out, offsets = _rearrange(
                    block, np.stack([a[rows], b[rows]]), wanted[rows], suffix_first[rows], encoded
                )
                yield pa.record_batch({
                    "id": batch.column(0).slice(block.first, len(block)),
                    "n": lines,
                    "form": pa.array(np.where(marked, np.where(suffix_first[rows], "spm", "psm"), "plain"), pa.string()),
                    "prefix_chars": pa.array(characters[0], pa.int64(), mask=~marked),
                    "middle_chars": pa.array(characters[1], pa.int64(), mask=~marked),
                    "output": _strings(out, offsets),
                })

    kind = docs.schema[id_col].dataType.simpleString()
    made = rows.mapInArrow(cut, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_col)


def restore(rearranged: DataFrame, *, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``restored``, the text that ``output`` was made from, by ``form`` and the marks alone.

    Outputs of form ``plain`` are the text.  A null output gives an empty text; an output
    that lacks a mark of its form fails the job.  A column ``restored`` is replaced.
    """
    encoded = _encoded(marks)
    rearranged = rearranged.drop("restored")
    text, form = rearranged.columns.index("output"), rearranged.columns.index("form")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(form).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(text)):
                found = forms[block.first : block.first + len(block)]
                out = _restore(block, (found == "psm") | (found == "spm"), found == "spm", encoded)
                rows = batch.slice(block.first, len(block))
                yield pa.record_batch([*rows.columns, _strings(*out)], [*rows.schema.names, "restored"])

    return rearranged.mapInArrow(read, rearranged.withColumn("restored", F.lit("")).schema)
