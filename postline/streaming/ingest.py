"""The ingest job: watch the text, JSON and PDF folders and append postings to Parquet.

Every query is a Structured Streaming query with its own checkpoint, writing
through Spark's Parquet file sink, whose commit log makes each micro-batch
land exactly once even when a batch is replayed after a failure.  Run with a
processing-time trigger to keep watching, or ``available_now=True`` to take
every file present and stop (a backfill with the same checkpoint semantics).

Three queries make up a deployment, each with its own checkpoint:

* ``start_posting_ingest``: one posting record per document;
* ``start_quarantine``: files that give no usable posting, with the reason;
* ``start_raw_archive``: every admitted raw document, for re-extraction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.operators import postings as P
from postline.plans.documents import json_reason, pdf_texts_judged, text_reason
from postline.schema import POSTING_COLUMNS, RECORD_COLUMNS
from postline.session import state_by_cores
from postline.sources import files
from postline.sources.pdf import FORM_FEED_TEXT, Decoder, pdf_admitted, pdf_to_text

DEFAULT_TRIGGER = "5 seconds"


@dataclass(frozen=True)
class LandingFolders:
    """Where each format lands."""

    text: str
    json: str
    pdf: str


def document_streams(
    spark: SparkSession, folders: LandingFolders, *, streaming: bool = True, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(text, json, pdf) file frames, streaming or batch, over the landing folders."""
    kw = {"streaming": streaming, "max_files_per_trigger": max_files_per_trigger}
    return (
        files.read_text_bulletins(spark, folders.text, **kw),
        files.read_json_files(spark, folders.json, **kw),
        files.read_pdf_files(spark, folders.pdf, **kw),
    )


def once_per_path(docs: DataFrame, watermark: str | None = None) -> DataFrame:
    """Keep the first arrival of every path in a stream of file notifications.

    Folder sources already read each path once; a stream of notifications (a
    queue of "file written" events, a replayed log) can name a path again when
    the file is rewritten or the event is redelivered.  The streaming state
    holds one key per path; with ``watermark`` (a delay such as "30 days") the
    state is bounded and a rewrite later than the delay counts as new.
    """
    if watermark:
        return docs.withWatermark("modification_time", watermark).dropDuplicatesWithinWatermark(["path"])
    return docs.dropDuplicates(["path"])


def postings_of(
    text: DataFrame,
    json: DataFrame,
    pdf: DataFrame,
    *,
    profile: str = "intended",
    decoder: Decoder | str = FORM_FEED_TEXT,
) -> DataFrame:
    """Posting records of the three document frames (batch or streaming alike)."""
    pdf_text = pdf_to_text(pdf, decoder)
    if profile == "literal":
        t = P.literal_record_from_text(text.where(F.col("value") != ""))
        parsed = P.parse_posting_json(json)
        # The first version landed malformed JSON as a row of nulls.
        j = parsed.select(*RECORD_COLUMNS)
        p = P.literal_record_from_pdf(pdf_text)
        return t.unionByName(j).unionByName(p)
    t = P.postings_from_text(text.where(F.col("value") != "")).select(*POSTING_COLUMNS)
    j = P.json_postings(P.parse_posting_json(json)).select(*POSTING_COLUMNS)
    p = P.postings_from_pdf(pdf_text).select(*POSTING_COLUMNS)
    return P.union_sources(t, j, p)


def quarantine_rows(
    text: DataFrame, json: DataFrame, pdf: DataFrame, *, decoder: Decoder | str = FORM_FEED_TEXT
) -> DataFrame:
    """Files of the three frames that give no usable posting, with the reason."""
    t = text.select(
        F.lit("text").alias("source_format"),
        F.col("path").alias("source_path"),
        "modification_time",
        text_reason(F.col("value")).alias("reason"),
    )
    j = json.select(
        F.lit("json").alias("source_format"),
        F.col("path").alias("source_path"),
        "modification_time",
        json_reason(F.col("body")).alias("reason"),
    )
    p = pdf_texts_judged(pdf, decoder, ["modification_time"]).select(
        F.lit("pdf").alias("source_format"), F.col("path").alias("source_path"), "modification_time", "reason"
    )
    return t.unionByName(j).unionByName(p).where(F.col("reason").isNotNull())


def raw_documents(text: DataFrame, json: DataFrame, pdf: DataFrame) -> DataFrame:
    """Every admitted raw document, unchanged: text and JSON as text, PDF as bytes."""
    t = text.select(
        F.lit("text").alias("source_format"),
        F.col("path").alias("source_path"),
        "modification_time",
        F.col("value").alias("text"),
        F.lit(None).cast("binary").alias("content"),
    )
    j = json.select(
        F.lit("json").alias("source_format"),
        F.col("path").alias("source_path"),
        "modification_time",
        F.col("body").alias("text"),
        F.lit(None).cast("binary").alias("content"),
    )
    p = pdf.select(
        F.lit("pdf").alias("source_format"),
        F.col("path").alias("source_path"),
        "modification_time",
        F.lit(None).cast("string").alias("text"),
        "content",
    )
    return t.unionByName(j).unionByName(p)


def documents_from_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a raw archive back into (text, json, pdf) document frames."""
    base = ["modification_time"]
    text = archive.where(F.col("source_format") == "text").select(
        F.col("source_path").alias("path"), *base, F.col("text").alias("value")
    )
    json = archive.where(F.col("source_format") == "json").select(
        F.col("source_path").alias("path"), *base, F.col("text").alias("body")
    )
    pdf = archive.where(F.col("source_format") == "pdf").select(
        F.col("source_path").alias("path"), *base, F.length("content").cast("long").alias("length"), "content"
    )
    return text, json, pdf


def write_stream(
    df: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Append a streaming frame to a Parquet folder with its own checkpoint."""
    w = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    if name:
        w = w.queryName(name)
    with state_by_cores(df.sparkSession):
        return w.start()


def start_posting_ingest(
    spark: SparkSession,
    folders: LandingFolders,
    table: str,
    checkpoint: str,
    *,
    profile: str = "intended",
    decoder: Decoder | str = FORM_FEED_TEXT,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the posting stream: three folders in, one Parquet posting table out."""
    text, json, pdf = document_streams(spark, folders, max_files_per_trigger=max_files_per_trigger)
    return start_ingest_of(
        text, json, pdf, table, checkpoint,
        profile=profile, decoder=decoder, trigger=trigger, available_now=available_now,
    )


def start_ingest_of(
    text: DataFrame,
    json: DataFrame,
    pdf: DataFrame,
    table: str,
    checkpoint: str,
    *,
    profile: str = "intended",
    decoder: Decoder | str = FORM_FEED_TEXT,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """The posting stream over any three streaming document frames."""
    records = postings_of(text, json, pdf, profile=profile, decoder=decoder)
    return write_stream(records, table, checkpoint, trigger=trigger, available_now=available_now)


def start_quarantine(
    spark: SparkSession,
    folders: LandingFolders,
    table: str,
    checkpoint: str,
    *,
    decoder: Decoder | str = FORM_FEED_TEXT,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the quarantine stream: bad files and why, beside the posting table."""
    text, json, pdf = document_streams(spark, folders)
    bad = quarantine_rows(text, json, pdf.where(pdf_admitted("path")), decoder=decoder)
    return write_stream(bad, table, checkpoint, trigger=trigger, available_now=available_now)


def start_raw_archive(
    spark: SparkSession,
    folders: LandingFolders,
    table: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the raw archive stream (its own checkpoint, append-only Parquet)."""
    text, json, pdf = document_streams(spark, folders)
    return write_stream(raw_documents(text, json, pdf), table, checkpoint, trigger=trigger, available_now=available_now)


def run_available_now(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to take every present file and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def reextract_from_archive(
    spark: SparkSession,
    archive: str,
    table_root: str,
    *,
    decoder: Decoder | str = FORM_FEED_TEXT,
) -> str:
    """Rebuild the posting table from the raw archive with the current rules.

    The new table is written to a fresh version folder under ``table_root``;
    only when it is complete does the ``_CURRENT`` pointer file move to it
    (a single small file replaced in one rename), so readers of
    ``current_table`` see the old table or the new one, never a mix.
    Returns the new version's folder.
    """
    text, json, pdf = documents_from_archive(spark.read.parquet(archive))
    records = postings_of(text.where(F.col("value") != ""), json, pdf, decoder=decoder)
    return publish_version(spark, records, table_root)


def _set_current(spark: SparkSession, table_root: str, version: str) -> None:
    """Point ``_CURRENT`` at ``version``: write a temporary pointer, then rename over the old one."""
    sc = spark.sparkContext
    jvm = sc._jvm
    hadoop_fs = jvm.org.apache.hadoop.fs
    conf = sc._jsc.hadoopConfiguration()
    root = hadoop_fs.Path(table_root)
    fs = root.getFileSystem(conf)
    tmp = hadoop_fs.Path(f"{table_root.rstrip('/')}/_CURRENT.{version.rsplit('-', 1)[-1]}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    final = hadoop_fs.Path(f"{table_root.rstrip('/')}/_CURRENT")
    ctx = hadoop_fs.FileContext.getFileContext(fs.getUri(), conf)
    overwrite = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
    overwrite[0] = hadoop_fs.Options.Rename.OVERWRITE
    ctx.rename(fs.makeQualified(tmp), fs.makeQualified(final), overwrite)


def publish_version(spark: SparkSession, df: DataFrame, table_root: str, *, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of a table and make it current in one step."""
    return publish(spark, table_root, lambda path: df.write.partitionBy(*partition_by).parquet(path))


def publish(spark: SparkSession, table_root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version's folder and make it current in one step."""
    import uuid

    version = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    write(version)
    _set_current(spark, table_root, version)
    return version


def current_version(spark: SparkSession, table_root: str) -> str:
    """The folder of the table version the ``_CURRENT`` pointer names."""
    sc = spark.sparkContext
    hadoop_fs = sc._jvm.org.apache.hadoop.fs
    pointer = hadoop_fs.Path(f"{table_root.rstrip('/')}/_CURRENT")
    fs = pointer.getFileSystem(sc._jsc.hadoopConfiguration())
    stream = fs.open(pointer)
    try:
        return sc._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the version of the posting table the ``_CURRENT`` pointer names."""
    return spark.read.parquet(current_version(spark, table_root))


def console_monitor(
    records: DataFrame, *, rows: int = 1000, available_now: bool = False, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Print the postings of every micro-batch, values untruncated, for watching a running job.

    Of a batch with more than ``rows`` postings, the first ``rows`` that come are printed after their
    number; no others reach the console's process.
    """

    def show(batch: DataFrame, number: int) -> None:
        batch = batch.persist()  # printing alone reads some partitions only, but state is kept for all
        try:
            print(f"batch {number}: {batch.count()} postings", flush=True)
            batch.show(rows, truncate=False)
        finally:
            batch.unpersist()

    w = records.writeStream.foreachBatch(show)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    with state_by_cores(records.sparkSession):
        return w.start()


def merge_text_postings(spark: SparkSession, table_root: str, texts: DataFrame) -> str:
    """Upsert fresh text postings into the versioned posting table: one current row per path.

    New rows are the intended records of each path's latest text, stamped with
    that text's modification time.  Paths not in the new rows keep their most
    recently ingested row.  The merged table is published as a new version in
    one step, so readers never see a half-merged table.  Fields are extracted
    before the per-path shuffle, which then moves records, not raw texts.
    """
    from postline.operators.versions import latest_per_key
    from postline.schema import LANDED_COLUMNS

    fresh = P.postings_from_text(texts, keep=["modification_time"])
    fresh = latest_per_key(fresh, ["source_path"], "modification_time").select(
        *POSTING_COLUMNS, F.col("modification_time").alias("ingested_at")
    )
    current = current_table(spark, table_root).select(*LANDED_COLUMNS)
    kept = latest_per_key(
        current.join(fresh.select("source_path"), "source_path", "left_anti"), ["source_path"], "ingested_at"
    ).select(*LANDED_COLUMNS)
    return publish_version(spark, fresh.select(*LANDED_COLUMNS).unionByName(kept), table_root)
