"""Event-time streams over bulletin arrivals: windowed counts and content de-duplication."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postline.functions.extract import extract_fields
from postline.streaming.ingest import run_available_now, write_stream

ARRIVAL_WATERMARK = "2 hours"
WINDOW = "1 hour"


def classcode_per_file(docs: DataFrame) -> DataFrame:
    """``source_path, modification_time, classcode`` for a frame of text documents."""
    out = extract_fields(docs, ["classcode"], keep=["path", "modification_time"])
    return out.select(F.col("path").alias("source_path"), "modification_time", "classcode")


def hourly_arrivals(docs: DataFrame, watermark: str = ARRIVAL_WATERMARK, window: str = WINDOW) -> DataFrame:
    """Files and distinct class codes per tumbling window of arrival time, as a stream.

    Event time is ``modification_time`` with a watermark ``watermark`` behind the
    latest time seen; rows older than the watermark when they arrive are
    dropped, and repeated (path, time) rows count once.  Windows are emitted in
    append mode once the watermark passes their end, so the state holds only
    the open windows.  Rows with a null path are heartbeats: they move event
    time forward (closing windows when a source goes quiet) and are not counted.
    The class-code set of a window is bounded by the number of class codes.

    Spark judges a row late against the watermark of the batch before, so a
    row is compared with every row at least two micro-batches earlier.
    """
    timed = docs.withWatermark("modification_time", watermark)
    # The heartbeat filter names the event-time column so that the optimizer
    # keeps it above the watermark: pushed into the scan, heartbeats would
    # never reach the watermark they exist to move.
    files = timed.where(F.col("path").isNotNull() | F.col("modification_time").isNull())
    # Codes are extracted first, so that no texts are shuffled.
    coded = extract_fields(files, ["classcode"], keep=["path", "modification_time"])
    agg = coded.dropDuplicates(["path", "modification_time"]).groupBy(F.window("modification_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("files"), F.collect_set("classcode").alias("classes")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), "files", F.size("classes").cast("long").alias("distinct_classes")
    )


def run_hourly_arrivals(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Run ``hourly_arrivals`` to a checkpointed Parquet table until the input is drained."""
    run_available_now(write_stream(hourly_arrivals(docs), root + "/windows", root + "/checkpoint", available_now=True))
    return spark.read.parquet(root + "/windows")


DEDUPE_OUTPUT = "path string, modification_time timestamp, content_hash string"
DEDUPE_STATE = "last_kept timestamp"


def dedupe_recent_content(docs: DataFrame, horizon: str = "30 days") -> DataFrame:
    """Drop files whose exact content already arrived (and was kept) within ``horizon``.

    Keyed by the SHA-256 of the text; the state per key is the time of the last
    kept copy, removed by an event-time timeout once the watermark is a
    horizon past it, so state stays bounded by the contents seen recently.
    Within a key, rows are taken in (time, path) order.
    """
    horizon_td = pd.Timedelta(horizon)

    # Defined here so that it ships to Python workers by value.
    def keep_new_content(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["modification_time", "path"])
        last = pd.Timestamp(state.get[0]) if state.exists else None
        kept_paths, kept_times = [], []
        for t, p in zip(rows["modification_time"], rows["path"]):
            t = pd.Timestamp(t)
            if last is None or t - last > horizon_td:
                kept_paths.append(p)
                kept_times.append(t)
                last = t
        if last is not None:
            state.update((last.to_pydatetime(),))
            state.setTimeoutTimestamp(int((last + horizon_td).timestamp() * 1000))
        if kept_paths:
            yield pd.DataFrame(
                {"path": kept_paths, "modification_time": kept_times, "content_hash": [key[0]] * len(kept_paths)}
            )

    hashed = docs.where(F.col("value") != "").select(
        "path", "modification_time", F.sha2("value", 256).alias("content_hash")
    )
    return (
        hashed.withWatermark("modification_time", horizon)
        .groupBy("content_hash")
        .applyInPandasWithState(
            keep_new_content, DEDUPE_OUTPUT, DEDUPE_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def run_content_dedupe(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Run ``dedupe_recent_content`` to a checkpointed Parquet table until drained."""
    run_available_now(write_stream(dedupe_recent_content(docs), root + "/kept", root + "/checkpoint", available_now=True))
    return spark.read.parquet(root + "/kept")
