"""Plan shape of the record paths, and properties of the rules on generated bulletins."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postline.functions.extract import extract_fields
from postline.functions.rules import INTENDED, LITERAL
from postline.operators.postings import parse_posting_json, postings_from_text
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_and_json_records_run_without_python_or_shuffle(spark):
    texts = spark.read.parquet(f"{data_dir()}/bulletin_texts.parquet")
    docs = spark.read.parquet(f"{data_dir()}/posting_docs.parquet")
    for df in (postings_from_text(texts), parse_posting_json(docs)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


PIECES = list("ab AZ09$,.-:\t\r\n \u00e9") + [
    "Class Code:",
    "Open Date:",
    "ANNUAL SALARY",
    "NOTES",
    "DUTIES",
    "REQUIREMENTS",
    "$40,000",
    " to ",
    "12-31-99",
    "must be received by",
]
ARBITRARY = st.lists(st.sampled_from(PIECES), max_size=80).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ARBITRARY, min_size=1, max_size=8))
def test_arbitrary_text_never_fails_and_salaries_never_invert(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = extract_fields(df, list(INTENDED)).collect()
    literal = extract_fields(df, list(LITERAL), profile="literal").collect()
    assert len(rows) == len(literal) == len(texts)
    for r in rows:
        if r.salary_start is not None:
            assert r.salary_start <= r.salary_end


def _render(title, code, opened, lo, hi, weeks, crlf):
    # A made-up bulletin laid out like the landing files.
    close = opened + dt.timedelta(weeks=weeks)
    lines = [
        title,
        "",
        f"Class Code:   {code}",
        f"Open Date:   {opened:%m-%d-%y}",
        "",
        "ANNUAL SALARY",
        "",
        f"${lo:,} to ${hi:,}",
        "",
        "DUTIES",
        "Keeps records.",
        "",
        "APPLICATION DEADLINE",
        f"Applications must be received by {close:%A}, {close:%B} {close.day}, {close.year}.",
    ]
    return ("\r\n" if crlf else "\n").join(lines)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.from_regex(r"[A-Z][A-Z ]{2,30}[A-Z]", fullmatch=True),
            st.from_regex(r"[0-9]{4}", fullmatch=True),
            st.dates(dt.date(1970, 1, 1), dt.date(2060, 12, 31)),
            st.integers(1000, 900000),
            st.integers(0, 90000),
            st.integers(0, 10),
            st.booleans(),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_render_then_extract_returns_the_inputs(spark, items):
    texts = [_render(t, c, d, lo, lo + extra, w, crlf) for t, c, d, lo, extra, w, crlf in items]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = extract_fields(df, ["file_name", "classcode", "start_date", "end_date", "salary_start", "salary_end", "duties"]).collect()
    for (t, c, d, lo, extra, w, _), r in zip(items, rows):
        assert r.file_name == t
        assert r.classcode == c
        assert r.start_date == d
        assert r.end_date == d + dt.timedelta(weeks=w)
        assert (r.salary_start, r.salary_end) == (float(lo), float(lo + extra))
        assert r.duties == "Keeps records."
