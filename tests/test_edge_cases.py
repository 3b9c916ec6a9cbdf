"""Hand-worked expectations for single rules on made-up bulletin snippets."""

from __future__ import annotations

import datetime as dt

import pytest

from postline.functions.extract import extract_fields

SAL = "ANNUAL SALARY\n"

CASES = [
    # (field, input, literal expectation, intended expectation)
    ("file_name", "\r\n CLERK\r\nx", "CLERK ", "CLERK"),
    ("file_name", "CLERK\tREVISED\r\nx", "CLERK\tREVISED ", "CLERK"),
    ("file_name", "", "", None),
    ("classcode", "Class Code:  0042", "0042", "0042"),
    ("classcode", "Class Code: 0042", None, "0042"),
    ("classcode", "Class Code:\t0042", None, "0042"),
    ("salary", SAL + "$40,000 to $50,000 and $45,000 to $60,000", (40000.0, 60000.0), (40000.0, 60000.0)),
    ("salary", SAL + "$70,000.50 (flat-rated)", (None, None), (70000.5, 70000.5)),
    ("salary", SAL + "$40,000 to $ 50,000", (None, None), (40000.0, 50000.0)),
    ("salary", SAL + "$60,000 to $70,000. Harbor pays $55,000", (60000.0, 55000.0), (55000.0, 70000.0)),
    ("salary", SAL + "$40,000 to $50,000 and\n$55,000 to $60,000", (40000.0, 55000.0), (40000.0, 60000.0)),
    ("start_date", "Open Date:  03-04-69", dt.date(1969, 3, 4), dt.date(1969, 3, 4)),
    ("start_date", "Open Date:  03-04-68", dt.date(2068, 3, 4), dt.date(2068, 3, 4)),
    ("start_date", "Open Date:  3-04-18", None, dt.date(2018, 3, 4)),
    ("start_date", "Open Date:  13-45-18", None, None),
    ("end_date", "Applications must be received by FRIDAY, MAY 1, 2020", dt.date(2020, 5, 1), dt.date(2020, 5, 1)),
    ("end_date", "Applications must be submitted online by MAY 1 2020", None, dt.date(2020, 5, 1)),
    ("end_date", "Applications must be received by MONDAY, FEBRUARY 30, 2020", None, None),
    ("notes", "NOTES:\na\nDUTIES\nb", "[]", "a"),
    ("notes", "NOTES\na\n\nb\nDUTIES\nc", "[a, , b]", "a\nb"),
    ("duties", "DUTIES\na", "[]", "a"),
    ("selection", "Written Test . . . . 50%", "[Test]", "Written Test"),
    ("selection", "Essay. . . . Advisory", None, "Essay"),
    ("experience_length", "Two years of full-time work", None, "Two"),
    ("experience_length", "one year of full time work", "one", "one"),
    ("education_length", "a four-year college", "four", "four"),
    ("application_location", "APPLICATION WILL ONLY BE ACCEPTED ONLINE", "Online", "Online"),
    ("application_location", "Applications will be accepted on-line", "Mail or In Person", "Online"),
]

INTENDED_ONLY = [
    ("req", "REQUIREMENT\na\nPROCESS NOTES\nb", "a"),
    ("job_type", "REQUIREMENT\npart-time work", "Part-time"),
    ("school_type", "REQUIREMENT\nnone\nNOTE:\nhigh school is desired", None),
    ("school_type", "REQUIREMENTS\n2. Graduation from high school.\nNOTES\nx", "HIGH SCHOOL"),
]


def _run(spark, text, fields, profile):
    df = spark.createDataFrame([(text,)], "value string")
    return extract_fields(df, fields, profile=profile).first()


def _value(spark, field, text, profile):
    if field == "salary":
        r = _run(spark, text, ["salary_start", "salary_end"], profile)
        return (r["salary_start"], r["salary_end"])
    return _run(spark, text, [field], profile)[field]


@pytest.mark.parametrize("field,text,literal,intended", CASES)
def test_both_profiles(spark, field, text, literal, intended):
    assert _value(spark, field, text, "intended") == intended
    assert _value(spark, field, text, "literal") == literal


@pytest.mark.parametrize("field,text,intended", INTENDED_ONLY)
def test_intended_sections(spark, field, text, intended):
    assert _value(spark, field, text, "intended") == intended


def test_literal_requirements_rule_and_record(spark):
    text = "REQUIREMENTS/MINIMUM QUALIFICATIONS\r\n1. a\r\n2. b\r\nNOTES\r\nx"
    assert _value(spark, "req_rule", text, "literal") == "[1. a, 2. b]"
    assert _value(spark, "req", text, "literal") is None


def test_null_text_gives_null_fields(spark):
    df = spark.createDataFrame([(None,)], "value string")
    row = extract_fields(df, ["file_name", "classcode", "application_location", "selection"]).first()
    assert all(v is None for v in row)
