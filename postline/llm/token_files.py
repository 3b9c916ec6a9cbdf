"""Token ids of a corpus as compressed files that give quick access to single documents.

A folder holds a zstandard dictionary trained on id arrays, files of documents
in ascending id order, and a list of those files::

    dictionary          the shared dictionary
    files.json          width of an id in bytes, and per file: name, ids before it, documents, ids
    <name>.ids          magic, SHA-256 of the dictionary,
                        one zstandard frame per document (little-endian ids),
                        int64 arrays: document ids, frame positions (one more), id counts,
                        number of documents, magic

Each document is compressed on its own, so one read of the arrays at the end and
one of a frame fetch any document.  Tasks write files under names of their own;
only files of successful tasks get on the list, which is written last.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.byte_pairs import REMEMBERED_PIECES, KnownPieces
from postline.llm.pieces import pieces
from postline.llm.text import Block, blocks

MAGIC = b"IDFRAME1"
#: The dictionary is trained on this many documents, chosen by a hash of their ids,
#: and at most this many characters of each.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS, DICTIONARY_BYTES = 1000, 20_000, 65_536


#: How byte-level vocabularies spell bytes: visible Latin-1 characters stand for themselves,
#: the other bytes, in order, for the characters from 256.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLED = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class LibraryEncoder:
    """Encode whole texts with a byte-level BPE file of the ``tokenizers`` library.

    The library's model is asked once per distinct piece.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenize = tokenizer.model.tokenize
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._known = KnownPieces()

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's offsets in it."""
        if len(self._known) > REMEMBERED_PIECES:
            self._known = KnownPieces()
        starts, ends, hashes, offsets = pieces(block)
        codes = self._known.codes(hashes)
        if len(new := np.flatnonzero(codes < 0)):
            distinct, first = np.unique(hashes[new], return_index=True)
            spelled = block.data.tobytes().decode("latin-1").translate(_SPELLED)
            spans = zip(starts[new[first]].tolist(), ends[new[first]].tolist(), strict=True)
            made = [self._tokenize(spelled[a:b]) for a, b in spans]
            counts = np.fromiter(map(len, made), np.int64, len(made))
            ids = np.fromiter((token.id for tokens in made for token in tokens), np.int32, int(counts.sum()))
            self._known.add(distinct, ids, counts)
            codes[new] = self._known.codes(hashes[new])
        ids, at = self._known.ids(codes)
        return ids, at[offsets]


_encoders: dict[str, LibraryEncoder] = {}


def _encoder(tokenizer_json: str) -> LibraryEncoder:
    """The encoder of this Python worker."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = LibraryEncoder(tokenizer_json)
    return _encoders[key]


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


def _read(folder: str, name: str) -> bytes:
    system, path = _open(folder)
    with system.open_input_stream(f"{path}/{name}") as file:
        return file.read()


def _write(folder: str, name: str, content: bytes) -> None:
    system, path = _open(folder)
    with system.open_output_stream(f"{path}/{name}") as file:
        file.write(content)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content)


def _train(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A dictionary from a bounded sample; with few documents, simply their ids."""
    sample = docs.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    texts = [r[0] for r in sample.select(F.substring("text", 1, TRAINING_CHARACTERS)).collect()]
    encoder, samples = LibraryEncoder(tokenizer_json), []
    for block in blocks(pa.array(texts, pa.string())):
        ids, offsets = encoder.encode(block)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            samples.append(np.append(ids[a:b], end_id).astype(f"<u{encoder.width}").tobytes())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``folder``.

    ``folder`` is a path or URI that all executors reach.  Documents come in
    ascending order of ``id_col``, null ids first and written as the smallest
    64-bit integer; repeated ids stay next to each other.  Null and empty texts
    give just ``end_id``.  A table without rows gives a list without files.
    """
    spark = docs.sparkSession
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    docs = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)).cast("long")).alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dictionary = _train(docs, tokenizer_json, end_id)
    _write(folder, "dictionary", dictionary)
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(shared.value[0])
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(shared.value[1]), write_content_size=True)
        name, file = f"{uuid.uuid4().hex}.ids", None
        names, sizes, counts = [], [], []
        for batch in batches:
            for block in blocks(batch.column(1)):
                if file is None:
                    system, path = _open(folder)
                    file = system.open_output_stream(f"{path}/{name}")
                    file.write(MAGIC + hashlib.sha256(shared.value[1]).digest())
                ids, offsets = encoder.encode(block)
                ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{encoder.width}")
                offsets = offsets + np.arange(len(offsets))
                frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                file.write(b"".join(frames))
                sizes.append(np.fromiter(map(len, frames), np.int64, len(frames)))
                counts.append(np.diff(offsets))
                names.append(batch.column(0).slice(block.first, len(block)).to_numpy())
        if file is not None:
            counts = np.concatenate(counts).astype("<i8")
            places = np.cumsum(np.concatenate([[len(MAGIC) + 32], *sizes])).astype("<i8")
            for part in (np.concatenate(names).astype("<i8"), places, counts, np.array([len(counts)], "<i8")):
                file.write(part.tobytes())
            file.write(MAGIC)
            file.close()
            task = TaskContext.get().partitionId()
            yield pa.record_batch({"task": [task], "name": [name], "docs": [len(counts)], "ids": [int(counts.sum())]})

    files = docs.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, "task long, name string, docs long, ids long"
    )
    before, listed = 0, []
    for row in sorted(files.collect()):  # one row per file
        listed.append({"name": row.name, "before": before, "docs": row.docs, "ids": row.ids})
        before += row.ids
    width = LibraryEncoder(tokenizer_json).width
    _write(folder, "files.json", json.dumps({"width": width, "files": listed}).encode())


class TokenFile:
    """Documents of one file, read through the arrays at its end."""

    def __init__(self, folder: str, name: str, width: int, dictionary: bytes):
        system, path = _open(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        size = self._file.size()
        if self._file.read_at(len(MAGIC), 0) != MAGIC or self._file.read_at(len(MAGIC), size - len(MAGIC)) != MAGIC:
            raise ValueError(f"{name} is not a complete file of token ids")
        if self._file.read_at(32, len(MAGIC)) != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        end = size - len(MAGIC) - 8
        n = int(np.frombuffer(self._file.read_at(8, end), "<i8")[0])
        arrays = np.frombuffer(self._file.read_at(8 * (3 * n + 1), end - 8 * (3 * n + 1)), "<i8")
        self.names, self.places, self.counts = arrays[:n], arrays[n : 2 * n + 1], arrays[2 * n + 1 :]
        self._width = width
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def document(self, k: int) -> np.ndarray:
        """The ids of the ``k``-th document."""
        frame = self._file.read_at(int(self.places[k + 1] - self.places[k]), int(self.places[k]))
        return np.frombuffer(self._decompressor.decompress(frame), f"<u{self._width}")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of all documents of that id."""
        a, b = np.searchsorted(self.names, doc_id, "left"), np.searchsorted(self.names, doc_id, "right")
        return [self.document(k) for k in range(a, b)]


def _over_files(spark: SparkSession, folder: str, schema: str, row) -> DataFrame:
    """Rows from ``row(ids)`` for each document, with its id and the ids before it."""
    index = json.loads(_read(folder, "files.json"))
    dictionary = spark.sparkContext.broadcast(_read(folder, "dictionary"))
    width, kind = index["width"], spark.createDataFrame([], schema).schema
    files = [(f["name"], f["before"]) for f in index["files"]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(kind)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(folder, name, width, dictionary.value)
                starts = before + np.cumsum(file.counts) - file.counts
                rows = []
                for k in range(len(file.names)):
                    rows.append((int(file.names[k]), int(starts[k]), *row(file.document(k))))
                    if len(rows) == 500 or k == len(file.names) - 1:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow
                        )
                        rows = []

    listed = spark.createDataFrame(files, "name string, before long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, kind)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` with the end id."""
    return _over_files(spark, folder, "doc_id long, start long, token_ids array<long>", lambda ids: (ids.astype(np.int64),))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as 32-bit integers."""
    return _over_files(
        spark, folder, "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda ids: (len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
    )
