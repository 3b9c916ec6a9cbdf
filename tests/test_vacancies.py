"""Promotions, requirement outlines, merged vacancies and the common vocabulary against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from postline.functions import vocabulary as V
from postline.functions.outline import conjunction, requirement_outline
from postline.operators.reachability import reachable
from postline.plans import audit, bulletins, documents, exams, vacancies
from postline.sources.tables import landed_postings
from postline.streaming.ingest import postings_of
from tests.conftest import data_dir, odd_dir

FOLDERS = [data_dir("sf0.001"), data_dir("sf0.01")] + ([odd_dir()] if odd_dir() else [])


def rows_of(df):
    return Counter(map(tuple, df.collect()))


# --- promotions -----------------------------------------------------------------


def breadth_first(edges):
    onward = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            onward[a].add(b)
    found = Counter()
    for start in list(onward):
        steps, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b in onward.get(a, ()):
                if b not in steps:
                    steps[b] = steps[a] + 1
                    queue.append(b)
        found.update((start, b, n) for b, n in steps.items() if b != start)
    return found


def test_reachable_pairs_match_a_breadth_first_search(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(50)]
    loops = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("b", "d"), ("d", "c0"), ("a", "b"), (None, "a"), ("a", None)]
    edges = spark.createDataFrame(chain + loops, "low string, high string")
    found = reachable(edges, "low", "high")
    assert found.columns == ["low", "high", "steps"]
    assert rows_of(found) == breadth_first(chain + loops)
    assert found.agg(F.max("steps")).first()[0] == 54
    assert reachable(edges.limit(0), "low", "high").collect() == []


def test_lower_classes_are_read_up_to_the_nearest_end(spark):
    texts = {
        "Two years as a Clerk; experience as a Senior\nClerk with the City; or": ["SENIOR CLERK"],
        "EXPERIENCE AS AN  Aide   WITH THE CITY and experience as a Cook with the City": ["AIDE", "COOK"],
        "experience as a Clerk. Also with the City": [],
        "experience as a cook or experience as an aide with the City": ["COOK OR EXPERIENCE AS AN AIDE", "AIDE"],
        "inexperience as a Clerk with the City": [],
        "experience as a with the City": [None],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "req string")
    assert {r[0]: r[1] for r in rows.select("req", exams.lower_classes(F.col("req"))).collect()} == texts


@pytest.mark.parametrize("folder", FOLDERS)
def test_promotion_paths(spark, folder):
    edges = set()
    for r in exams.latest_fields(spark, folder, ["position", "req"]).collect():
        if r.position and r.req:
            high = " ".join(re.sub(" REVISED$", "", r.position).split()).upper()
            for low in re.findall(r"\bexperience as an?\b(?=([^.,;]*?)\bwith the City\b)", r.req.replace("\n", " "), re.I):
                edges.add((" ".join(low.split()).upper(), high))
    assert rows_of(exams.promotion_paths(spark, folder)) == breadth_first(edges)


# --- requirements ---------------------------------------------------------------


def outline_by_hand(lines):
    """Reads line by line and carries the open set and subset."""
    lines = lines.split("\n")
    label = re.compile(r"(?:([0-9]{1,4})|([A-Za-z]))\.(?:\s+|$)")
    numbered = any(re.match(r"[0-9]{1,4}\.(?:\s|$)", line) for line in lines)
    sets = [] if numbered else [[1, [], []]]
    for line in lines:
        m = label.match(line)
        if m and m[1]:
            sets.append([int(m[1]), [line[m.end():]], []])
        elif not sets:
            continue
        elif m:
            sets[-1][2].append((m[2].upper(), [line[m.end():]]))
        else:
            (sets[-1][2][-1][1] if sets[-1][2] else sets[-1][1]).append(line)
    out = []
    for number, stem, subsets in sets:
        stem = " ".join(stem).strip() or None
        out += [(number, letter, stem, " ".join(text).strip() or None) for letter, text in subsets] or [(number, "A", None, stem)]
    return out


OUTLINES = [
    "Two years of work; and\nmore work",
    "1. One year; and\n2. Two years",
    "To qualify:\nA. ignored\n1. Either\na. this; OR\nb. that,  and\nwrapped\n2.\nB. only\n12345. no label",
    "a. first\nB. second",
    "Either\na. first\nA.D. 2000 is no label\nb.",
    "1. A. on one line\n1.5 years\n3.",
    "0001. x",
]


def test_outlines_match_a_line_by_line_reading(spark):
    rows = spark.createDataFrame([(t,) for t in [*OUTLINES, None]], "req string")
    found = {r[0]: r[1] for r in rows.select("req", requirement_outline(F.col("req"))).collect()}
    assert found.pop(None) is None
    for text, parts in found.items():
        assert list(map(tuple, parts)) == outline_by_hand(text), text
    ends = {"x; and": "and", "x,\nOR": "or", "x;and": None, "x and": None, "x; and so": None, "land": None}
    rows = spark.createDataFrame([(t,) for t in ends], "text string")
    assert {r[0]: r[1] for r in rows.select("text", conjunction(F.col("text"))).collect()} == ends


@pytest.mark.parametrize("folder", FOLDERS)
def test_requirement_subsets(spark, folder):
    expected = Counter()
    for r in exams.latest_fields(spark, folder, ["req"]).collect():
        for item, part in enumerate(outline_by_hand(r.req) if r.req else [], 1):
            end = re.search(r"[;,]\s+(and|or)$", part[3] or "", re.I)
            expected[(r.path, item, *part, end and end[1].lower())] += 1
    assert rows_of(exams.requirement_subsets(spark, folder)) == expected


# --- one record per vacancy -------------------------------------------------------


def merged_by_hand(postings):
    vacancies_ = defaultdict(list)
    for p in postings:
        if p["classcode"] is not None and p["start_date"] is not None:
            vacancies_[p["classcode"], p["start_date"]].append(p)
    out = Counter()
    for key, group in vacancies_.items():
        group.sort(key=lambda p: (["text", "json", "pdf"].index(p["source_format"]), p["source_path"], p["place"]))

        def first(field, group=group):
            return next((p[field] for p in group if p[field] is not None), None)

        pairs = [(p["salary_start"], p["salary_end"]) for p in group if None not in (p["salary_start"], p["salary_end"])]
        formats = ",".join(dict.fromkeys(p["source_format"] for p in group))
        out[(*key, len({p["source_path"] for p in group}), formats, first("position"), *(pairs or [(None, None)])[0],
             first("end_date"), first("application_location"), len(set(pairs)) > 1)] += 1
    return out


def test_conflicting_postings_merge_in_order_of_precedence(spark):
    day, later = dt.date(2020, 1, 2), dt.date(2020, 2, 3)
    rows = [
        ("1", day, None, 10.0, None, later, "Online", "text", "b", 0),
        ("1", day, "TEXT", None, None, None, None, "text", "c", 0),
        ("1", day, "JSON", 5.0, 6.0, day, "Mail", "json", "a", 1),
        ("1", day, None, 7.0, 6.0, day, None, "json", "a", 0),
        ("1", day, "PDF", 5.0, 6.0, None, None, "pdf", "a", 0),
        ("01", day, None, None, None, None, None, "pdf", "p", 0),
        ("2", day, "X", 1.0, 2.0, None, None, "json", "q", 0),
        ("2", day, "Y", 1.0, 2.0, None, None, "json", "Q", 0),
        (None, day, "no class", 1.0, 2.0, None, None, "text", "r", 0),
        ("3", None, "no date", 1.0, 2.0, None, None, "text", "r", 0),
    ]
    schema = (
        "classcode string, start_date date, position string, salary_start double, salary_end double, end_date date, "
        "application_location string, source_format string, source_path string, place int"
    )
    made = spark.createDataFrame(rows * 2, schema)
    found = rows_of(vacancies.merge_postings(made))
    assert found == merged_by_hand([r.asDict() for r in made.collect()])
    assert ("1", day, 3, "text,json,pdf", "TEXT", 7.0, 6.0, later, "Online", True) in found
    assert ("2", day, 2, "json", "Y", 1.0, 2.0, None, None, False) in found


@pytest.mark.parametrize("folder", FOLDERS)
def test_vacancy_records(spark, folder):
    postings = [r.asDict() | {"place": 0} for r in documents.postings_from_pdf(spark, folder).collect()]
    for r in bulletins.latest_fields(spark, folder, vacancies.VACANCY_FIELDS).collect():
        postings.append(r.asDict() | {"place": 0, "source_format": "text", "source_path": r.path})
    docs = spark.read.parquet(f"{folder}/posting_docs.parquet").orderBy("modification_time").collect()
    newest = spark.createDataFrame(list({r.path: r for r in docs}.values()), spark.read.parquet(f"{folder}/posting_docs.parquet").schema)
    for place, r in enumerate(vacancies.parse_posting_json(newest).where("corrupt_record is null").collect()):
        postings.append(r.asDict() | {"place": place, "source_format": "json"})
    assert rows_of(vacancies.vacancy_records(spark, folder)) == merged_by_hand(postings)


def test_vocabulary(spark):
    durations = {
        "1-2 years": 1.0, "Six months": 0.5, "TWO": 2.0, " 18 months or 3 years": 1.5, "2 years 6 months": 2.0, "2.5": 2.5,
        "Not specified": None, "bone": None, "": None, None: None, "someone, ten years": 10.0, "6months": 0.5, "eleven": None,
    }
    codes = {"7": "0007", " 123 ": "0123", "1234": "1234", "12345": "12345", "A1": "A1", " ": None, None: None}
    schools = {" high school\t": "HIGH SCHOOL", "n/a": None, "Not Specified": None, "": None}
    jobs = {"Full-time": "FULL_TIME", " part TIME ": "PART_TIME", "full_time": "FULL_TIME", "fulltime": None, "part-time only": None}
    for build, values in ((V.years, durations), (V.class_number, codes), (V.school_type, schools), (V.full_or_part_time, jobs)):
        rows = spark.createDataFrame([(t,) for t in values], "text string")
        assert {r[0]: r[1] for r in rows.select("text", build(F.col("text"))).collect()} == values


@pytest.mark.parametrize("folder", FOLDERS)
def test_standard_postings_keep_every_row(spark, folder):
    found = vacancies.standardize_postings(spark, folder)
    json = documents.source_json(spark, folder).where("corrupt_record is null")
    landed = landed_postings(spark, folder)
    assert found.count() == landed.count() + json.count()
    keys = ["source_path", "start_date", "end_date"]
    assert rows_of(found.select(*keys)) == rows_of(landed.select(*keys)) + rows_of(json.select(*keys))
    assert found.where("salary_low > salary_high").count() == 0


# --- what new rules change --------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_reextraction_diff(spark, folder, scratch):
    new = {r.path: r for r in bulletins.latest_fields(spark, folder, audit.COMPARED_FIELDS).collect()}
    old = {tuple(r): r for r in landed_postings(spark, folder).where("source_format = 'text'").collect()}.values()
    pairs = [(r, new[r.source_path]) for r in old if r.source_path in new]
    expected, changes = Counter(), Counter()
    for field in audit.COMPARED_FIELDS:
        values = [(a[field], b[field], a.source_path) for a, b in pairs]
        filled = sum(a is None and b is not None for a, b, _ in values)
        lost = sum(a is not None and b is None for a, b, _ in values)
        same = sum(a == b for a, b, _ in values)
        expected[(field, len(pairs), same, filled, lost, len(pairs) - same - filled - lost)] += 1
        changes.update((path, field) for a, b, path in values if a != b)
    found = audit.reextraction_diff(spark, folder, f"{scratch}/changes")
    assert rows_of(found) == expected
    assert rows_of(spark.read.parquet(f"{scratch}/changes").select("path", "field")) == changes
