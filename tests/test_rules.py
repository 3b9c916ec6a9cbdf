"""Every field rule against a plain-Python statement of it, on real and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postline.functions.extract import extract_fields
from tests import rules_by_hand as H
from tests.conftest import data_dir, odd_dir

FOLDERS = [data_dir("sf0.001")] + ([odd_dir()] if odd_dir() else [])


def _compare(spark, folder, profile, expected_rules):
    df = (
        spark.read.parquet(f"{folder}/bulletin_texts.parquet")
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("original", F.col("value"))
    )
    fields = list(expected_rules)
    got = extract_fields(df, fields, profile=profile, keep=["_id", "original"]).collect()
    assert got, "no rows"
    mismatches = []
    for row in got:
        for f in fields:
            want = expected_rules[f](row["original"])
            if row[f] != want:
                mismatches.append((f, row["_id"], row[f], want))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_intended_rules_match_plain_python(spark, folder):
    _compare(spark, folder, "intended", H.INTENDED)


@pytest.mark.parametrize("profile", ["intended", "literal"])
def test_very_long_lines_do_not_break_a_rule(spark, profile):
    """Made-up bulletins of one endless line each."""
    lines = ["Park Clerk " * 50_000, "a b " * 50_000, "1,234 " * 50_000, "Oral Interview......100% " * 20_000]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = extract_fields(df, ["selection"], profile=profile).collect()
    assert len(rows) == len(lines)


def test_selection_stages(spark):
    text = "The Board\nWritten Test . . . . . . 40%\nOral Interview.......Advisory\nNo Weight ....... here"
    row = extract_fields(spark.createDataFrame([(text,)], "value string"), ["selection"]).first()
    assert row.selection == "Written Test, Oral Interview"


# Field, text made up for this test, and the value worked out by hand.
LITERAL_CASES = [
    ("classcode", "Class Code:  0042", "0042"),
    ("classcode", "Class Code: 0042", None),
    ("start_date", "Open Date:  01-28-15", dt.date(2015, 1, 28)),
    ("start_date", "Open Date:  1-28-15", None),
    ("end_date", "Applications must be received by FRIDAY, May 8, 2015", dt.date(2015, 5, 8)),
    ("end_date", "Applications must be submitted by FRIDAY, MAY 8, 2015", None),
    ("salary_end", "$54,308 to $87,278", 87278.0),
    ("salary_end", "$54,308 to $87,278 and $60,000 to $91,000", 91000.0),
    ("salary_end", "$54,308 to $87,278 and $60,000 to ", 60000.0),
    ("salary_start", "$ 54,308 to $87,278", None),
    ("notes", "PROCESS NOTES\r\n\r\n1. a\n\n2. b\nDUTIES", "[1. a, , 2. b]"),
    ("notes", "NOTES:\n1. a\nDUTIES", "[]"),
    ("duties", "DUTIES\nFiles.\nREQUIREMENTS", "[Files.]"),
    ("selection", "Written Test . . 50%\nEssay. . .", "[Test]"),
    ("education_length", "Two-years college", "Two"),
    ("education_length", "TWO years college", None),
    ("experience_length", "two years of full time", "two"),
    ("experience_length", "two years of full-time", None),
    ("application_location", "APPLICATIONS WILL ONLY BE ACCEPTED ONLINE", "Online"),
    ("application_location", "Applications will be accepted on-line", "Mail or In Person"),
]


def test_literal_rules_on_worked_cases(spark):
    df = spark.createDataFrame([(k, text) for k, (_, text, _) in enumerate(LITERAL_CASES)], "k int, value string")
    fields = sorted({field for field, _, _ in LITERAL_CASES})
    rows = extract_fields(df, fields, profile="literal", keep=["k"]).collect()
    got = {r.k: r[LITERAL_CASES[r.k][0]] for r in rows}
    assert [(f, t, got[k]) for k, (f, t, _) in enumerate(LITERAL_CASES)] == LITERAL_CASES
