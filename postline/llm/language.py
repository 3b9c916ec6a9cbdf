"""Tell a text's language from piece probabilities, summed over all ways to segment its words.

Every language is a unigram model over the pieces of a fixed public vocabulary:
a word's probability is the sum, over all segmentations into pieces, of the
product of their probabilities.  The forward algorithm computes it; the same sums,
run from both ends, give the expected piece counts from which the models
are learned.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.lookup import Lookup
from postline.llm.pieces import LETTER, byte_classes
from postline.llm.text import ALPHANUMERIC, Block, blocks, lower_ascii, running_hash, span_hash, words
from postline.llm.worker import held, tidy

#: Each language learns from about this many of its documents, picked by a hash of the row.
TRAINING_DOCUMENTS = 300
#: Of the words in them, this many teach, the most frequent first.  Longer ones than so many bytes don't.
TRAINING_WORDS, TRAINING_WORD_BYTES = 200_000, 256
#: Words whose scores a worker remembers.
REMEMBERED_WORDS = 250_000
#: Bytes of words that are segmented at once.
SEGMENTED_AT_ONCE = 1 << 17
_PASSES, _LEAST = 3, 1e-9


@dataclass
class Paths:
    """All pieces inside some words: each leads from one position to a later one.

    A word of n bytes has n + 1 positions, kept one after another.  Pieces are in order of how
    many bytes of their word lie before their end, so that every step only needs earlier steps.
    """

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    steps: np.ndarray  # where the pieces of the next end begin
    first: np.ndarray  # position before the first byte, per word
    last: np.ndarray

    def forward(self, chances: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log probabilities of all beginnings, a row per position; those of the first positions are ``known``."""
        out = np.full((int(self.last[-1]) + 1, chances.shape[1]), -np.inf)
        out[self.first] = 0
        out[: len(known)] = known
        for i, j in zip(self.steps[max(len(known) - 1, 0) :], self.steps[max(len(known), 1) :]):
            if i < j:
                end = self.end[i:j]
                runs = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
                parts = out[self.start[i:j]] + chances[self.code[i:j]]
                most = np.maximum.reduceat(parts, runs)
                parts -= np.repeat(most, np.diff(np.append(runs, j - i)), axis=0)
                out[end[runs]] = most + np.log(np.add.reduceat(np.exp(parts), runs))
        return out

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """Log probabilities of all endings."""
        out = np.full((int(self.last[-1]) + 1, chances.shape[1]), -np.inf)
        out[self.last] = 0
        for i, j in zip(self.steps[-2::-1], self.steps[:0:-1]):
            start = self.start[i:j]  # of one step all differ
            out[start] = np.logaddexp(out[start], chances[self.code[i:j]] + out[self.end[i:j]])
        return out


class Segmenter:
    """Pieces of the vocabulary inside words; a word is read with a space before it."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = np.concatenate(([0], ends[:-1]))
        self._codes = Lookup()
        self._codes.add(span_hash(running_hash(data), starts, ends), np.arange(len(pieces), dtype=np.int32))
        self.longest = max(map(len, pieces))
        self._present = np.zeros(1 << 20, bool)  # by the first bits of the hash: most spans are no piece
        self._present[span_hash(running_hash(data), starts, ends) >> np.uint64(44)] = True

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self._present[hashes >> np.uint64(44)])
        codes = self._codes.get(hashes[at])
        return at[codes >= 0], codes[codes >= 0]

    def paths(self, text: np.ndarray, sizes: np.ndarray) -> Paths:
        """The pieces inside words that stand in ``text`` one after another."""
        word, begin = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        place = np.arange(len(text)) - begin[word]
        left, sums, at = sizes[word] - place, running_hash(text), np.arange(len(text))
        found = []
        for n in range(1, min(self.longest, int(sizes.max())) + 1):
            at = at[left[at] >= n]
            hit, codes = self._find(span_hash(sums, at, at + n))
            found.append((at[hit], np.full(len(hit), n), codes))
        start, length, code = (np.concatenate(x) for x in zip(*found, strict=True))
        before_end, start = place[start] + length, start + word[start]
        order = np.lexsort((start + length, before_end))
        start, end, code = start[order], (start + length)[order], code[order]
        steps = np.searchsorted(before_end[order], np.arange(1, int(sizes.max()) + 2))
        return Paths(start, end, code, steps, begin + np.arange(len(sizes)), begin + np.arange(len(sizes)) + sizes)

    def groups(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, Paths]]:
        """Groups of words of similar length and their pieces; no word may be longer than a group."""
        sizes = ends - starts + 1
        order = np.argsort(sizes, kind="stable")
        group = np.cumsum(sizes[order]) // SEGMENTED_AT_ONCE
        for words_ in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
            n = sizes[words_]
            begin = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat(starts[words_] - 1 - begin, n)
            text = data[np.maximum(at, 0)]
            text[begin] = 0x20
            yield words_, self.paths(text, n)

    def long_word(self, word: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log probabilities of one word of any length, read in parts that overlap by the longest piece."""
        text = np.concatenate([np.full(1, 0x20, np.uint8), word])
        known, first = np.zeros((1, chances.shape[1])), 0
        while True:
            last = min(first + SEGMENTED_AT_ONCE, len(text))
            values = self.paths(text[first:last], np.array([last - first])).forward(chances, known)
            if last == len(text):
                return values[-1]
            known, first = values[-self.longest :], last - self.longest + 1


@dataclass
class Languages:
    """The learned languages and log probabilities, ready to send to tasks."""

    names: list[str]
    chances: np.ndarray  # logarithms, pieces x languages
    pieces: list[bytes]


def learn(examples: DataFrame, vocabulary_file: str, *, documents: int = TRAINING_DOCUMENTS) -> Languages:
    """Fit the piece probabilities of every language.

    ``examples`` has the columns ``text`` and ``lang``; rows where either is
    null are ignored.  Learns from about ``documents`` texts of each language, and from the
    ``TRAINING_WORDS`` most frequent words in them; only their counts reach the driver.
    """
    lines = (line.split() for line in Path(vocabulary_file).read_bytes().splitlines() if line.strip())
    pieces = [base64.b64decode(piece) for piece, _ in lines]
    examples = examples.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in examples.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], np.zeros((len(pieces), 0)), pieces)
    share = F.create_map(*[F.lit(x) for name in names for x in (name, documents / sizes[name])])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block, ALPHANUMERIC)
                short = np.flatnonzero(found.ends - found.starts <= TRAINING_WORD_BYTES)
                raw = lower_ascii(block.data).tobytes()
                document = np.searchsorted(found.offsets, short, "right") - 1
                yield pa.record_batch({
                    "lang": batch.column(1).take(pa.array(document + block.first)),
                    "word": pa.array([raw[a:b] for a, b in zip(found.starts[short], found.ends[short], strict=True)], pa.binary()),
                })

    sample = examples.where(drawn < share[F.col("lang")])
    counted = sample.mapInArrow(tidy(count), "lang string, word binary").groupBy("word", "lang").count()
    counted = counted.orderBy(F.desc("count"), "word", "lang").limit(TRAINING_WORDS).collect()
    place = {word: k for k, word in enumerate(sorted({bytes(r["word"]) for r in counted}))}
    times = np.zeros((len(place), len(names)))
    for r in counted:
        times[place[bytes(r["word"])], names.index(r["lang"])] = r["count"]

    data = np.frombuffer(b"".join(place), np.uint8)
    sizes = np.array([len(w) for w in place], np.int64)
    groups = list(Segmenter(pieces).groups(data, np.cumsum(sizes) - sizes, np.cumsum(sizes)))
    chances = np.full((len(pieces), len(names)), -np.log(len(pieces)))
    for _ in range(_PASSES):
        expected = np.zeros_like(chances)
        for rows, paths in groups:
            before, after = paths.forward(chances, np.zeros((0, len(names)))), paths.backward(chances)
            whole = np.repeat(before[paths.last], np.diff(np.append(paths.first, len(before))), axis=0)
            weight = np.repeat(times[rows], np.diff(np.append(paths.first, len(before))), axis=0)
            share_ = np.exp(before[paths.start] + chances[paths.code] + after[paths.end] - whole[paths.start]) * weight[paths.start]
            for k in range(len(names)):
                expected[:, k] += np.bincount(paths.code, share_[:, k], len(pieces))
        expected += 0.01
        chances = np.log(np.maximum(expected / expected.sum(axis=0), _LEAST))
    return Languages(names, chances, pieces)


class Scorer:
    """Log probabilities of whole texts under every language."""

    def __init__(self, model: Languages):
        self._model, self._segmenter = model, Segmenter(model.pieces)
        self._forget()

    def _forget(self) -> None:
        self._known, self._scores = Lookup(), np.zeros((1 << 12, len(self._model.names)), np.float32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        out = np.zeros((len(starts), len(self._model.names)))
        short = np.flatnonzero(ends - starts < SEGMENTED_AT_ONCE)
        for rows, paths in self._segmenter.groups(data, starts[short], ends[short]):
            out[short[rows]] = paths.forward(self._model.chances, np.zeros((0, out.shape[1])))[paths.last]
        for i in np.flatnonzero(ends - starts >= SEGMENTED_AT_ONCE):
            out[i] = self._segmenter.long_word(data[starts[i] : ends[i]], self._model.chances)
        first, last = len(self._known), len(self._known) + len(starts)
        while last > len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
        self._scores[first:last] = out
        self._known.add(hashes, np.arange(first, last, dtype=np.int32))

    def score(self, block: Block) -> np.ndarray:
        """A row per text, a column per language."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        found = words(block, ALPHANUMERIC)
        codes = self._known.get(found.hashes)
        if len(new := np.flatnonzero(codes < 0)):
            distinct, first = np.unique(found.hashes[new], return_index=True)
            self._learn(lower_ascii(block.data), found.starts[new[first]], found.ends[new[first]], distinct)
            codes[new] = self._known.get(found.hashes[new])
        sums = np.zeros((len(codes) + 1, len(self._model.names)))
        np.cumsum(self._scores[codes], axis=0, dtype=np.float64, out=sums[1:])
        return sums[found.offsets[1:]] - sums[found.offsets[:-1]]


def identify(docs: DataFrame, model: Languages, *, text_col: str = "text", undetermined: str = "und") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior of that language if all are equally likely before.

    Null texts and texts without a letter get ``undetermined`` and 0, as does
    everything if no language was learned.  The predictions read only the text;
    all columns and rows are kept, and columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    at, names = docs.columns.index(text_col), [f"c{k}" for k in range(len(docs.columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held(key, lambda: Scorer(shared.value))
        known = np.array([*shared.value.names, undetermined], object)
        for batch in batches:
            for block in blocks(batch.column(at)):
                letters = np.concatenate(([0], np.cumsum(byte_classes(block.data) == LETTER)))[block.offsets]
                logs = scorer.score(block)
                if logs.shape[1]:
                    logs -= logs.max(axis=1, keepdims=True)
                    best, score = logs.argmax(axis=1), 1 / np.exp(logs).sum(axis=1)
                else:
                    best, score = np.zeros(len(block), int), np.zeros(len(block))
                none = np.diff(letters) == 0
                best[none], score[none] = len(known) - 1, 0
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(block.first, len(block)).columns, pa.array(known[best], pa.string()), pa.array(score)],
                    [*names, "lang_pred", "score"],
                )

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema, strict=True))
    out = docs.toDF(*names).mapInArrow(tidy(run, asks_model=True), f"{schema}, lang_pred string, score double")
    return out.toDF(*docs.columns, "lang_pred", "score")
