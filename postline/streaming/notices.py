"""Ingest files as arrival notices name them, so that no trigger has to list the landing folders.

A store's notifications ("file written") land in a log, which is the stream's source.  The stream's state
remembers every file it was told of; each micro-batch reads exactly the files named for the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.session import state_by_cores
from postline.sources.files import default_store, path_exists, read_mounted_files, read_named_files
from postline.sources.pdf import FORM_FEED_TEXT, Decoder, pdf_admitted
from postline.streaming.ingest import DEFAULT_TRIGGER, postings_of, quarantine_rows

_FILE = ["source_format", "source_path"]


def _full_path(path: Column, store: str) -> Column:
    """One spelling per file: with its store, and a local one as ``file:/folder/name``."""
    path = F.when(path.startswith("/"), F.concat(F.lit(store), path)).otherwise(path)
    return F.regexp_replace(path, "^file:///", "file:/")


def append_once(rows: DataFrame, table: str, number: int) -> None:
    """Append the rows of batch ``number`` to a table partitioned by ``batch``.

    A batch that is delivered again after a failure adds only files of which nothing has landed.  All rows
    of a file come from one task and so land together or not at all.
    """
    folder = f"{table.rstrip('/')}/batch={number}"
    if path_exists(rows.sparkSession, folder):
        landed = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*_FILE).distinct()
        rows = rows.join(landed, _FILE, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(folder)


def ingest_named(
    spark: SparkSession, named: list[tuple[str, str]], number: int, table: str, quarantine: str, decoder: Decoder | str
) -> None:
    """As ``ingest_files``, for a list of (format, path)."""
    files = spark.createDataFrame(named, "source_format string, path string")
    ingest_files(files, number, table, quarantine, decoder)


def ingest_files(named: DataFrame, number: int, table: str, quarantine: str, decoder: Decoder | str) -> None:
    """Read the files named by ``source_format, path`` and append their postings, and the unusable ones with the reason."""
    mounted = F.col("path").rlike("^file:/[^/]")
    elsewhere = named.where(~mounted).collect()

    def documents(source_format: str) -> DataFrame:
        files = read_mounted_files(named.where(mounted & (F.col("source_format") == source_format)))
        others = [row.path for row in elsewhere if row.source_format == source_format]
        return files.unionByName(read_named_files(named.sparkSession, others)) if others else files

    content = F.coalesce(F.col("content").cast("string"), F.lit(""))
    text = documents("text").select("path", "modification_time", content.alias("value"))
    json = documents("json").select("path", "modification_time", content.alias("body"))
    pdf = documents("pdf")
    append_once(postings_of(text, json, pdf, decoder=decoder), table, number)
    append_once(quarantine_rows(text, json, pdf, decoder=decoder), quarantine, number)


def start_notified_ingest(
    notices: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    decoder: Decoder | str = FORM_FEED_TEXT,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the posting stream over a streaming log of notices: ``source_format`` and ``path``.

    ``source_format`` is 'text', 'json' or 'pdf'; other notices, those without a path and PDF-folder files
    not named ``*.pdf`` are passed over.  A file is read once, however often and in whatever order it is
    named.  A file that is empty or gone when its notice is read is set aside as one without content.  Tasks read
    files of mounted file systems (``file:``) themselves.  The paths of other stores' files pass through the
    driver, one micro-batch at a time: bound them by the log's files per trigger.

    Both tables are partitioned by ``batch``, the number of the micro-batch.  They belong to the
    checkpoint: a new checkpoint needs new tables.
    """
    spark = notices.sparkSession
    known = F.col("source_format").isin("text", "json") | ((F.col("source_format") == "pdf") & pdf_admitted("path"))
    files = notices.where(known & F.col("path").isNotNull())
    files = files.select("source_format", _full_path(F.col("path"), default_store(spark)).alias("path"))

    def land(batch: DataFrame, number: int) -> None:
        batch = batch.persist()  # the files are read twice, the state is updated once
        try:
            if batch.count():
                ingest_files(batch, number, table, quarantine, decoder)
        finally:
            batch.unpersist()

    writer = files.dropDuplicates(["source_format", "path"]).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_by_cores(spark):
        return writer.foreachBatch(land).start()
