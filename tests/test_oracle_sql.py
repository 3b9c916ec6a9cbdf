"""Reports and rules in Spark against the same computation stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from postline.plans import bulletins as B
from postline.plans import documents as D
from postline.plans import landed as L
from tests.conftest import data_dir, odd_dir

PAIRS = [
    (L.posting_trend, L.POSTING_TREND_SQL),
    (L.salary_ranges, L.SALARY_RANGES_SQL),
    (L.deadline_trend, L.DEADLINE_TREND_SQL),
    (L.open_postings_on_date, L.OPEN_POSTINGS_ON_DATE_SQL),
    (L.deadline_within_days, L.DEADLINE_WITHIN_DAYS_SQL),
    (L.application_channel_by_year, L.APPLICATION_CHANNEL_BY_YEAR_SQL),
    (L.days_open_distribution, L.DAYS_OPEN_DISTRIBUTION_SQL),
    (L.latest_posting_per_class, L.LATEST_POSTING_PER_CLASS_SQL),
    (L.salary_change_history, L.SALARY_CHANGE_HISTORY_SQL),
    (L.validate_postings, L.VALIDATE_POSTINGS_SQL),
    (L.export_results, L.SALARY_RANGES_SQL),
    (L.catalog_table, L.CATALOG_TABLE_SQL),
    (B.extract_classcode, B.EXTRACT_CLASSCODE_SQL),
    (B.extract_application_location, B.EXTRACT_APPLICATION_LOCATION_SQL),
    (B.extract_experience, B.EXTRACT_EXPERIENCE_SQL),
    (B.extract_education, B.EXTRACT_EDUCATION_SQL),
    (B.extract_selection, B.EXTRACT_SELECTION_SQL),
    (B.extract_start_date, B.EXTRACT_START_DATE_SQL),
    (B.extract_requirements, B.EXTRACT_REQUIREMENTS_SQL),
    (B.extract_notes, B.EXTRACT_NOTES_SQL),
    (B.extract_duties, B.EXTRACT_DUTIES_SQL),
    (B.extract_job_type, B.EXTRACT_JOB_TYPE_SQL),
    (B.extract_school_type, B.EXTRACT_SCHOOL_TYPE_SQL),
    (B.extract_file_name, B.EXTRACT_FILE_NAME_SQL),
    (B.extract_position, B.EXTRACT_POSITION_SQL),
    (B.extract_salary, B.EXTRACT_SALARY_SQL),
    (B.extract_end_date, B.EXTRACT_END_DATE_SQL),
    (B.top_titles, B.TOP_TITLES_SQL),
    (B.education_mix, B.EDUCATION_MIX_SQL),
    (B.selection_stage_counts, B.SELECTION_STAGE_COUNTS_SQL),
    (B.experience_distribution, B.EXPERIENCE_DISTRIBUTION_SQL),
    (B.duties_term_frequency, B.DUTIES_TERM_FREQUENCY_SQL),
    (B.keyword_search, B.KEYWORD_SEARCH_SQL),
    (B.rewritten_paths, B.REWRITTEN_PATHS_SQL),
    (B.exact_duplicate_documents, B.EXACT_DUPLICATE_DOCUMENTS_SQL),
    (B.late_arrivals, B.LATE_ARRIVALS_SQL),
    (B.classcode_title_conflicts, B.CLASSCODE_TITLE_CONFLICTS_SQL),
    (D.source_glob_filter, D.SOURCE_GLOB_FILTER_SQL),
    (D.file_manifest, D.FILE_MANIFEST_SQL),
]

FOLDERS = [data_dir("sf0.001"), data_dir("sf0.01")] + ([odd_dir()] if odd_dir() else [])


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landed_postings", "bulletin_texts", "posting_docs", "pdf_blobs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql(spark, folder, query, sql):
    got = [tuple(_norm(v) for v in row) for row in query(spark, folder).collect()]
    want = duck(folder, sql)
    assert Counter(got) == Counter(want)
