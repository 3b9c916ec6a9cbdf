"""Streams over made-up folders: restarts, new and rewritten files, windows, de-duplication."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from postline.plans import documents
from postline.sources import files
from postline.streaming import ingest, notices, windows

# A made-up bulletin for the tests.
BULLETIN = "CLERK {n}\r\nClass Code:  00{n}\r\nOpen Date:  01-0{n}-15\r\nANNUAL SALARY\r\n$40,000 to $50,000\r\n"


def _write(path: str, data, binary: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb" if binary else "w", **({} if binary else {"encoding": "utf-8", "newline": ""})) as fh:
        fh.write(data)


def _folders(root: str) -> ingest.LandingFolders:
    f = ingest.LandingFolders(text=f"{root}/text", json=f"{root}/json", pdf=f"{root}/pdf")
    for d in (f.text, f.json, f.pdf):
        os.makedirs(d, exist_ok=True)
    return f


def _run(spark, folders, root, **kw):
    q = ingest.start_posting_ingest(spark, folders, f"{root}/table", f"{root}/ckpt", available_now=True, **kw)
    ingest.run_available_now(q)
    return spark.read.parquet(f"{root}/table")


def test_restart_new_and_rewritten_files(spark, scratch):
    folders = _folders(scratch)
    _write(f"{folders.text}/a.txt", BULLETIN.format(n=1))
    _write(f"{folders.text}/b b (2).txt", BULLETIN.format(n=2))
    _write(f"{folders.text}/empty.txt", "")
    _write(f"{folders.json}/j.json", '[{"file_name": "J1"}, {"file_name": "J2"}]')
    _write(f"{folders.json}/bad.json", '{"file_name": ')
    _write(f"{folders.pdf}/p.pdf", b"PDF TITLE\nClass Code: 7\f page", binary=True)
    _write(f"{folders.pdf}/q.PDF", b"ignored", binary=True)
    first = _run(spark, folders, scratch)
    assert first.count() == 5  # two texts, two JSON objects, one PDF
    assert sorted(r.source_format for r in first.collect()) == ["json", "json", "pdf", "text", "text"]
    assert _run(spark, folders, scratch).count() == 5  # restart: nothing new
    _write(f"{folders.text}/a.txt", BULLETIN.format(n=3))  # rewrite a processed file
    _write(f"{folders.text}/c.txt", BULLETIN.format(n=4))  # and add a new one
    after = _run(spark, folders, scratch)
    assert after.count() == 6
    assert sorted(r.classcode for r in after.where(F.col("source_format") == "text").collect()) == [
        "001",
        "002",
        "004",
    ]


def test_stream_equals_batch(spark, scratch):
    folders = _folders(scratch)
    for n in range(1, 5):
        _write(f"{folders.text}/t{n}.txt", BULLETIN.format(n=n))
    _write(f"{folders.json}/j.json", '{"file_name": "J", "salary_start": 10}')
    streamed = _run(spark, folders, scratch)
    text, json, pdf = ingest.document_streams(spark, folders, streaming=False)
    batch = ingest.postings_of(text, json, pdf)
    cols = [c for c in batch.columns if c != "source_path"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def _notified(spark, root: str, log: list[tuple]):
    """Add made-up notices to the log, run the stream until it has read them, and return what landed."""
    spark.createDataFrame(log, "source_format string, path string").write.mode("append").parquet(f"{root}/notices")
    stream = spark.readStream.schema("source_format string, path string").option("maxFilesPerTrigger", 2).parquet(f"{root}/notices")
    tables = (f"{root}/table", f"{root}/quarantine")
    ingest.run_available_now(notices.start_notified_ingest(stream, *tables, f"{root}/ckpt", available_now=True))
    landed, bad = (spark.read.parquet(t) for t in tables)
    return (
        sorted((r.source_path.removeprefix(f"file:{root}/"), r.classcode or "") for r in landed.collect()),
        sorted((r.source_path.removeprefix(f"file:{root}/"), r.reason) for r in bad.collect()),
    )


def test_named_files_are_read_once(spark, scratch):
    _write(f"{scratch}/in/a [1]*{{x}}.txt", BULLETIN.format(n=1))
    _write(f"{scratch}/in/b%20é+?.txt", BULLETIN.format(n=2))
    _write(f"{scratch}/in/unnamed.txt", BULLETIN.format(n=3))
    _write(f"{scratch}/in/empty.txt", "")
    _write(f"{scratch}/in/j.json", '[{"classcode": "J1"}, {"classcode": "J1"}]')
    _write(f"{scratch}/in/bad.json", '{"classcode": ')
    _write(f"{scratch}/in/p.pdf", b"CLERK\nClass Code: 7777\f page", binary=True)
    _write(f"{scratch}/in/q.pdf", b"\xff\xfe", binary=True)
    _write(f"{scratch}/in/r.PDF", b"not admitted", binary=True)
    a = ("text", f"{scratch}/in/a [1]*{{x}}.txt")
    first = [
        a, a, ("text", f"file://{a[1]}"), ("text", f"{scratch}/in/empty.txt"), ("text", f"{scratch}/in/gone.txt"),
        *[("json", f"{scratch}/in/{name}.json") for name in ("j", "bad")],
        *[("pdf", f"{scratch}/in/{name}") for name in ("p.pdf", "q.pdf", "r.PDF")], ("text", None), (None, a[1]), ("csv", a[1]),
    ]
    landed, bad = _notified(spark, scratch, first)
    assert [path for path, _ in landed] == ["in/a [1]*{x}.txt", "in/j.json", "in/j.json", "in/p.pdf"]
    assert [path for path, _ in bad] == ["in/bad.json", "in/empty.txt", "in/gone.txt", "in/q.pdf"]
    _write(a[1], BULLETIN.format(n=9))  # a rewrite of a file already read
    again = _notified(spark, scratch, [*first, ("text", f"{scratch}/in/b%20é+?.txt")])
    assert again == (sorted([*landed, ("in/b%20é+?.txt", "002")]), bad)


def test_folder_is_listed_by_tasks(spark, scratch, monkeypatch):
    names = ["top [1]*.txt", "a b/c%20+é.txt", "a b/empty.txt", "a b/_hidden.txt", "a b/_x=1.txt", ".d/e.txt", *[f"many/{k}/{k}.txt" for k in range(9)]]
    for name in names:
        _write(f"{scratch}/in/{name}", "" if "empty" in name else f"\ufeff{name}\r\n\tend")
    _write(f"{scratch}/in/many/0/packed.txt.gz", gzip.compress(b"packed\r\n"), binary=True)
    read = files.read_text_bulletins(spark, f"{scratch}/in")
    assert [os.path.basename(path) for path in read.inputFiles()] == ["packed.txt.gz"]  # the only one in the driver's list
    assert sorted(files.read_text_bulletins(spark, f"file://{scratch}/in/").collect()) == sorted(read.collect())
    monkeypatch.setattr(files, "mounted_folder", lambda *_: None)
    listed = files.read_text_bulletins(spark, f"{scratch}/in")
    assert sorted(read.collect()) == sorted(listed.collect()) and read.count() == 13


def test_console_prints_whole_postings(spark, scratch, capsys):
    folders = _folders(scratch)
    # A made-up bulletin with a long line.
    _write(f"{folders.text}/a.txt", BULLETIN.format(n=1) + "DUTIES\r\n" + "patrols parks " * 30 + "daily\r\n")
    _write(f"{folders.text}/b.txt", BULLETIN.format(n=2))
    text, json, pdf = ingest.document_streams(spark, folders)
    records = ingest.postings_of(ingest.once_per_path(text), json, pdf)  # with state over several partitions
    ingest.run_available_now(ingest.console_monitor(records, available_now=True))
    printed = capsys.readouterr().out
    assert "patrols parks " * 30 + "daily" in printed and "CLERK 1" in printed and "CLERK 2" in printed


def test_files_without_bytes_are_set_aside(spark):
    t0, schema = dt.datetime(2020, 1, 1), "path string, modification_time timestamp"
    texts = spark.createDataFrame([("a.txt", t0, "")], schema + ", value string")
    docs = spark.createDataFrame([("a.json", t0, "")], schema + ", body string")
    pdfs = [("empty.pdf", t0, b""), ("null.pdf", t0, None), ("bad.pdf", t0, b"\xff"), ("good.pdf", t0, b"Class Code: 1")]
    pdfs = spark.createDataFrame(pdfs, schema + ", content binary")
    found = {r.source_path: r.reason for r in ingest.quarantine_rows(texts, docs, pdfs).collect()}
    expected = {"a.txt": "empty", "a.json": "malformed_json", "empty.pdf": "no_content", "null.pdf": "no_content", "bad.pdf": "undecodable"}
    assert found == expected
    judged = documents.pdf_texts_judged(pdfs, documents.FORM_FEED_TEXT, ["modification_time"])
    batch = documents.quarantine_of(texts, docs, judged)
    assert {r.source_path: r.reason for r in batch.collect()} == expected


def test_state_has_one_partition_per_core(spark, scratch):
    cores, setting = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    assert cores < int(setting)
    schema = "path string, modification_time timestamp, value string"
    windows.run_hourly_arrivals(spark, _log(spark, scratch, [[("a", dt.datetime(2020, 1, 1), "Class Code: 1")]], schema), scratch)
    for operator in "01":
        assert len([name for name in os.listdir(f"{scratch}/checkpoint/state/{operator}") if name.isdigit()]) == cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == setting


def _log(spark, root, rows, schema):
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{root}/log/chunk-{i:05d}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(
        f"{root}/log"
    )


def test_content_dedupe_keeps_copies_older_than_horizon(spark, scratch):
    t0 = dt.datetime(2020, 1, 1)
    schema = "path string, modification_time timestamp, value string"
    rows = [
        [("a", t0, "same"), ("b", t0 + dt.timedelta(days=10), "same"), ("c", t0, "other")],
        [("d", t0 + dt.timedelta(days=31), "same"), ("e", t0 + dt.timedelta(days=40), "same"), ("f", t0, "")],
        [("g", t0 + dt.timedelta(days=80), "same")],
    ]
    kept = windows.run_content_dedupe(spark, _log(spark, scratch, rows, schema), scratch)
    assert sorted(r.path for r in kept.collect()) == ["a", "c", "d", "g"]


def test_hourly_windows_drop_late_rows_and_close_on_heartbeat(spark, scratch):
    t0 = dt.datetime(2020, 1, 1, 10, 0)
    schema = "path string, modification_time timestamp, length bigint, value string"
    code = "Class Code: {c}"
    # Spark judges lateness against the previous batch's watermark: an empty
    # batch after each data batch makes every row meet all earlier ones.
    rows = [
        [("a", t0 + dt.timedelta(minutes=5), 1, code.format(c=1)), ("a", t0 + dt.timedelta(minutes=5), 1, code.format(c=1))],
        [],
        [("b", t0 + dt.timedelta(hours=4), 1, code.format(c=2))],
        [],
        [("late", t0 + dt.timedelta(minutes=10), 1, code.format(c=3)), ("ok", t0 + dt.timedelta(hours=3), 1, code.format(c=3))],
        [],
        [(None, t0 + dt.timedelta(hours=9), None, None)],
        [],
    ]
    got = windows.run_hourly_arrivals(spark, _log(spark, scratch, rows, schema), scratch)
    result = sorted((r.window_start, r.files, r.distinct_classes) for r in got.collect())
    assert result == [
        (dt.datetime(2020, 1, 1, 10, 0), 1, 1),
        (dt.datetime(2020, 1, 1, 13, 0), 1, 1),
        (dt.datetime(2020, 1, 1, 14, 0), 1, 1),
    ]
