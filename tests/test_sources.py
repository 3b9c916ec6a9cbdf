"""JSON parsing, PDF decoding, the *.pdf name filter and folder sources on made-up files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postline.operators.postings import conform_schema, parse_posting_json
from postline.plans.documents import json_reason, json_schema_crawl, text_reason
from postline.plans.exams import exam_type_signals
from postline.schema import RECORD_COLUMNS
from postline.sources import files

# Made-up posting files for the tests.
BODIES = [
    ("a.json", '{"file_name": "CLERK", "classcode": "0042", "salary_start": 54308, "start_date": "2015-01-02"}'),
    ("b.json", '[{"file_name": "A"}, {"file_name": "B", "salary_end": 1.5}]'),
    ("c.json", '{"file_name": "C", "salary_start": "54,308", "end_date": "01/02/2015", "extra": 1}'),
    ("d.json", '{"file_name": "D", "salary_start": 1'),
]


def test_json_objects_arrays_mistyped_and_malformed(spark):
    df = spark.createDataFrame(BODIES, "path string, body string")
    rows = parse_posting_json(df).orderBy("source_path", "file_name").collect()
    assert [r.source_path for r in rows] == ["a.json", "b.json", "b.json", "c.json", "d.json"]
    a = rows[0]
    assert (a.file_name, a.classcode, a.salary_start, a.start_date) == ("CLERK", "0042", 54308.0, dt.date(2015, 1, 2))
    assert [r.file_name for r in rows[1:3]] == ["A", "B"] and rows[2].salary_end == 1.5
    c = rows[3]
    assert (c.file_name, c.salary_start, c.end_date, c.corrupt_record) == ("C", None, None, None)
    d = rows[4]
    assert d.file_name is None and d.corrupt_record == BODIES[3][1]
    conformed = conform_schema(parse_posting_json(df))
    assert conformed.columns == RECORD_COLUMNS and conformed.count() == 4


def test_json_and_text_reasons(spark):
    df = spark.createDataFrame(
        [("{}", " \r\n "), ("[1, 2]", "memo"), ("[{}]", "Class  Code: 1"), ("{", "CLASS CODE")], "body string, value string"
    )
    got = df.select(json_reason(F.col("body")).alias("j"), text_reason(F.col("value")).alias("t")).collect()
    assert [r.j for r in got] == [None, "malformed_json", None, "malformed_json"]
    assert [r.t for r in got] == ["empty", "not_bulletin", None, None]


def test_folder_sources_keep_bytes_and_names(spark, scratch):
    text_dir = os.path.join(scratch, "text")
    os.makedirs(text_dir)
    body = " CLERK\r\nClass Code: 0042\tx\r\n"
    with open(os.path.join(text_dir, "a b+c (1).txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    open(os.path.join(text_dir, "empty.txt"), "w").close()
    rows = files.read_text_bulletins(spark, text_dir).collect()
    assert len(rows) == 1
    assert rows[0].path.endswith("/a b+c (1).txt") and rows[0].value == body

    pdf_dir = os.path.join(scratch, "pdf")
    os.makedirs(pdf_dir)
    for name in ("a.pdf", "b.PDF", "c.txt"):
        with open(os.path.join(pdf_dir, name), "wb") as fh:
            fh.write(b"bytes of " + name.encode())
    got = files.read_binary_files(spark, pdf_dir).collect()
    assert [os.path.basename(r.path) for r in got] == ["a.pdf"]
    assert got[0].content == b"bytes of a.pdf" and got[0].length == len(b"bytes of a.pdf")


def test_catalog_table_sees_appends_after_refresh(spark, scratch):
    from postline.plans import landed
    from tests.conftest import data_dir

    location = f"{scratch}/table"
    spark.read.parquet(f"{data_dir('sf0.001')}/landed_postings.parquet").write.parquet(location)
    first = landed.catalog_table(spark, data_dir("sf0.001"), name="posting_table_test", location=location)
    n = first.count()
    spark.read.parquet(f"{data_dir('sf0.001')}/landed_postings.parquet").limit(3).write.mode("append").parquet(location)
    landed.refresh_table(spark, "posting_table_test")
    assert spark.table("posting_table_test").count() == n + 3
    again = landed.catalog_table(spark, data_dir("sf0.001"), name="posting_table_test")
    assert again.count() == n
    assert again.inputFiles()[0].endswith("sf0.001/landed_postings.parquet")
    spark.range(3).createOrReplaceTempView("posting_view_test")
    with pytest.raises(ValueError, match="in use"):
        landed.catalog_table(spark, data_dir("sf0.001"), name="posting_view_test")


def test_json_types_and_trailing_content(spark):
    """Bodies made up for this test: only text counts as text, and only one object or array as a file."""
    bodies = [
        '{"file_name": 12, "position": {"a": 1}, "notes": "\\u00e9"}',
        '[{"file_name": "A", "file_name": "Z"}]',
        '{"file_name": "A"}{"file_name": "B"}',
        '{"file_name": "A"}, {"file_name": "B"}',
        '[1, {"file_name": "A"}]',
        "null",
        "",
    ]
    df = spark.createDataFrame([(f"{k}", b) for k, b in enumerate(bodies)], "path string, body string")
    rows = parse_posting_json(df).orderBy("source_path").collect()
    assert [(r.file_name, r.position, r.notes, r.corrupt_record) for r in rows] == [
        (None, None, "é", None), ("Z", None, None, None), *[(None, None, None, b) for b in bodies[2:]]
    ]
    reasons = df.select("path", json_reason(F.col("body")).alias("r")).orderBy("path").collect()
    assert [r.r for r in reasons] == [None, None] + ["malformed_json"] * 5


def test_json_keys_and_types(spark, scratch):
    """Files made up for this test; the first version of a path and a malformed file do not count."""
    rows = [
        ("a", 1, '{"gone": 1}'),
        ("a", 2, '[{"notes": "x", "salary_end": 1.5}, {"notes": null, "salary_end": "2", "Notes": [1]}]'),
        ("b", 1, '{"notes": 1, "notes": "y", "more": {"k": true}, "flag": false}'),
        ("c", 1, '{"notes": '),
    ]
    df = spark.createDataFrame(rows, "path string, t int, body string")
    df.select("path", F.timestamp_seconds("t").alias("modification_time"), "body").write.parquet(f"{scratch}/posting_docs.parquet")
    got = {tuple(r) for r in json_schema_crawl(spark, scratch).collect()}
    assert got == {
        ("notes", "string", 2, 2, True), ("notes", "null", 1, 1, True), ("Notes", "array", 1, 1, False),
        ("salary_end", "number", 1, 1, True), ("salary_end", "string", 1, 1, False),
        ("more", "object", 1, 1, False), ("flag", "boolean", 1, 1, False),
    }


def test_exam_announcements(spark, scratch):
    """Bulletins made up for this test, with notices broken over lines."""
    rows = [
        ("a", 1, "This examination is to be given on an OPEN COMPETITIVE basis."),
        ("a", 2, "The Examination is to\r\nbe given only on an interdepartmental  promotional\nand open competitive BASIS. "
                 "This examination is to be given on a departmental promotional basis"),
        ("b", 1, "An examination is to be given soon. Open competitive on this basis."),
        ("c", 1, "examination is to be given on a basisless or continuous basis"),
        ("d", 1, ""),
    ]
    df = spark.createDataFrame(rows, "path string, t int, value string")
    df.select("path", F.timestamp_seconds("t").alias("modification_time"), "value").write.parquet(f"{scratch}/exam_bulletins.parquet")
    got = {(r.path, r.n): (r.wording, r.exam_type) for r in exam_type_signals(spark, scratch).collect()}
    assert got == {
        ("a", 1): ("EXAMINATION IS TO BE GIVEN ONLY ON AN INTERDEPARTMENTAL PROMOTIONAL AND OPEN COMPETITIVE BASIS", "OPEN_INT_PROM"),
        ("a", 2): ("EXAMINATION IS TO BE GIVEN ON A DEPARTMENTAL PROMOTIONAL BASIS", "DEPT_PROM"),
        ("c", 1): ("EXAMINATION IS TO BE GIVEN ON A BASISLESS OR CONTINUOUS BASIS", None),
    }
