"""Folder sources: one row per file, as a batch or as a stream.

* text bulletins: the whole file per row, line ends kept (``wholetext``);
* JSON postings: the whole file per row as ``body``, parsed afterwards so that
  a malformed file can be set aside and an array gives one row per object;
* PDFs: metadata and bytes per file, admitted by the case-sensitive ``*.pdf``
  name filter, with a declared schema (streams need one up front).

File paths come back decoded to plain characters, so names with spaces,
parentheses or ``+`` read as written.  Streams track the files they have read
in their checkpoint: a restart reads no file twice, and a file rewritten at a
path already read is not read again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.schema import BINARY_FILE_SCHEMA

PDF_GLOB = "*.pdf"
# Keep every file a stream has seen in its checkpoint log, so old files
# listed late are still read once and rewritten files are never re-read.
DEFAULT_MAX_FILE_AGE = "36500d"
# Names that Spark's readers pass over, and those of files that they unpack.
_HIDDEN = re.compile(r"\.|_[^=]*$|.*\._COPYING_$", re.DOTALL)
_PACKED = r"(?s)\.(gz|bz2|deflate|lz4|snappy|zst|passthrough)$"


def decoded_path(col: Column) -> Column:
    """A file URI from the file-metadata column, decoded to plain characters."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _reader(spark: SparkSession, streaming: bool, max_files_per_trigger: int | None):
    if not streaming:
        return spark.read
    r = spark.readStream.option("maxFileAge", DEFAULT_MAX_FILE_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def _whole_texts(df: DataFrame, column: str) -> DataFrame:
    return df.select(
        decoded_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias(column),
    )


def _literal(path: str) -> str:
    """A path as a pattern that fits only itself."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_whole_files(
    spark: SparkSession,
    folder: str,
    *,
    streaming: bool = False,
    column: str = "value",
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """``path, modification_time, <column>``: one row per non-empty file in ``folder``.

    A folder of a mounted file system is listed and read by the tasks, whatever its number of files; the list
    of other stores' files, and of those that a stream reads, passes through Spark's driver.
    """
    mounted = mounted_folder(spark, folder) if recursive and not streaming else None
    if mounted:
        names = list_mounted_files(spark, mounted)
        found = read_mounted_files(names.where(~F.col("path").rlike(_PACKED))).where("content is not null")
        found = found.select("path", "modification_time", F.col("content").cast("string").alias(column))
        packed = [_literal(row.path) for row in names.where(F.col("path").rlike(_PACKED)).collect()]
        if packed:
            found = found.unionByName(_whole_texts(spark.read.format("text").option("wholetext", True).load(packed), column))
        return found
    r = _reader(spark, streaming, max_files_per_trigger).format("text").option("wholetext", True)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    return _whole_texts(r.load(folder), column)


def read_text_bulletins(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Text bulletins: ``path, modification_time, value``."""
    return read_whole_files(spark, folder, column="value", **kw)


def read_json_files(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """JSON posting files: ``path, modification_time, body`` (parse with ``parse_posting_json``)."""
    return read_whole_files(spark, folder, column="body", **kw)


def read_pdf_files(
    spark: SparkSession,
    folder: str,
    *,
    streaming: bool = False,
    glob: str = PDF_GLOB,
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """PDF files: ``path, modification_time, length, content`` for names matching ``glob``."""
    r = _reader(spark, streaming, max_files_per_trigger).format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    if streaming:
        r = r.schema(BINARY_FILE_SCHEMA)
    df = r.load(folder)
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def read_binary_files(spark: SparkSession, folder: str, glob: str = PDF_GLOB) -> DataFrame:
    """The binary-file source as Spark returns it: ``path, modificationTime, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "modificationTime", "length", "content")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def default_store(spark: SparkSession) -> str:
    """What comes before ``/`` in full paths of the store that plain paths belong to."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/")).toString().rstrip("/")


def mounted_folder(spark: SparkSession, folder: str) -> str | None:
    """The plain path of a folder on a mounted file system; nothing for patterns and other stores."""
    plain = re.sub("^file:(//)?(?=/)", "", folder)
    local = plain != folder or (folder.startswith("/") and default_store(spark) == "file:")
    return os.path.normpath(plain) if local and plain == re.sub(r"[\\{}\[\]*?]", "", plain) and os.path.isdir(plain) else None


def list_mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every file below ``folder`` that is not hidden by its name, listed by tasks.

    The driver only looks for the first level with more folders than cores, to deal them out.
    """

    def below(parent: str) -> list[str]:
        with os.scandir(parent) as entries:
            return [entry.path for entry in entries if not _HIDDEN.match(entry.name) and entry.is_dir()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, deep in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                folders, names = [first], []
                while folders:
                    with os.scandir(folders.pop()) as entries:
                        for entry in entries:
                            if _HIDDEN.match(entry.name):
                                continue
                            if not entry.is_dir():
                                names.append("file:" + entry.path)
                            elif deep:
                                folders.append(entry.path)
                            if len(names) == 10_000:
                                yield pa.record_batch({"path": pa.array(names, pa.string())})
                                names = []
                yield pa.record_batch({"path": pa.array(names, pa.string())})

    cores = spark.sparkContext.defaultParallelism
    above, level = [], [folder]
    while level and len(level) <= cores:
        above, level = above + level, [path for parent in level for path in below(parent)]
    parts = [(path, False) for path in above] + [(path, True) for path in level]
    listed = spark.createDataFrame(parts, "path string, deep boolean").mapInArrow(walk, "path string")
    return listed.repartition(4 * cores)  # a single folder may hold most files


NAMED_FILE = "path string, modification_time timestamp, length bigint, content binary"


def read_mounted_files(names: DataFrame) -> DataFrame:
    """``path, modification_time, length, content`` of the files that the column ``path`` names.

    Each task reads the files whose names it holds: nothing is listed and no name reaches Spark's driver.
    Paths are ``file:/folder/name``, on a file system that all executors mount.  As in ``read_named_files``,
    files that are empty, gone or hidden by their name have a row with nulls.
    """

    # Defined here so that it ships to Python workers by value.
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"path": pa.string(), "modification_time": pa.timestamp("us", "UTC"), "length": pa.int64(), "content": pa.binary()}

        def row(path: str) -> tuple:
            if _HIDDEN.match(os.path.basename(path)):
                return path, None, None, None
            try:
                with open(path.removeprefix("file:"), "rb") as file:
                    content, written = file.read(), os.fstat(file.fileno()).st_mtime_ns // 1_000_000 * 1000
            except (FileNotFoundError, NotADirectoryError, IsADirectoryError):
                content = b""
            return (path, written, len(content), content) if content else (path, None, None, None)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.record_batch({k: pa.array(c, kind) for (k, kind), c in zip(kinds.items(), columns, strict=True)})

        for batch in batches:
            rows, size = [], 0
            for path in batch.column(0).to_pylist():
                rows.append(row(path))
                size += rows[-1][2] or 0
                if size > 4 << 20:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return names.select("path").mapInArrow(read, NAMED_FILE)


def read_named_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, modification_time, length, content`` of exactly these files; no folder is listed.

    ``paths`` are full (``file:/folder/name``, ``s3a://bucket/name``).  Files that are empty, gone or hidden
    by their name have a row with nulls.
    """
    none = spark.createDataFrame([], NAMED_FILE)

    def read(names: Sequence[str]) -> DataFrame:
        if not names:
            return none
        files = spark.read.format("binaryFile").load([_literal(name) for name in names])
        return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")

    try:
        found = read(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        with ThreadPoolExecutor(32) as pool:
            there = list(pool.map(lambda path: path_exists(spark, path), paths))
        found = read([path for path, exists in zip(paths, there, strict=True) if exists])
    with_bytes = {row.path for row in found.select("path").collect()}  # reads no content
    empty = [(path, None, None, None) for path in paths if path not in with_bytes]
    return found.unionByName(spark.createDataFrame(empty, NAMED_FILE)) if empty else found
