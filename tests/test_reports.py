"""Bulletin reports against plain-Python computations over the same table rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from postline.plans import annotations as A
from postline.plans import bulletins as B
from postline.plans import documents as D
from tests import rules_by_hand as H
from tests.conftest import data_dir, odd_dir

FOLDERS = [data_dir("sf0.001")] + ([odd_dir()] if odd_dir() else [])


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _latest(rows, earliest=False):
    out = {}
    for r in rows:
        cur = out.get(r["path"])
        better = cur is None or (
            r["modification_time"] < cur["modification_time"] if earliest else r["modification_time"] > cur["modification_time"]
        )
        if better:
            out[r["path"]] = r
    return out


def _round(v):
    return round(v, 9) if isinstance(v, float) else v


def _got(df):
    return Counter(tuple(_round(v) for v in r) for r in df.collect())


def _want(rows):
    return Counter(tuple(_round(v) for v in r) for r in rows)


def _ranked(counts, k):
    out = []
    for key, n in counts.items():
        rank = 1 + sum(1 for m in counts.values() if m > n)
        if rank <= k:
            out.append((key, n, rank))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_titles(spark, folder):
    latest = _latest(_rows(folder, "bulletin_texts"))
    counts = Counter(t for t in (H.title(r["value"]) for r in latest.values()) if t is not None)
    assert _got(B.top_titles(spark, folder)) == _want(_ranked(counts, 20))


@pytest.mark.parametrize("folder", FOLDERS)
def test_selection_stage_counts(spark, folder):
    latest = _latest(_rows(folder, "bulletin_texts"))
    occ, paths, with_any = Counter(), defaultdict(set), 0
    for p, r in latest.items():
        stages = (H.selection(r["value"]) or "").split(", ") if H.selection(r["value"]) else []
        if stages:
            with_any += 1
        for s in stages:
            occ[s] += 1
            paths[s].add(p)
    want = [(s, occ[s], len(paths[s]), len(paths[s]) / with_any) for s in occ]
    assert _got(B.selection_stage_counts(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_experience_distribution(spark, folder):
    words = {w: i for i, w in enumerate(H.NUM.split("|"), 1)}
    groups = defaultdict(list)
    for r in _latest(_rows(folder, "bulletin_texts")).values():
        if r["value"] == "":
            continue
        e = H.experience(r["value"])
        groups[words[e.lower()] if e else None].append(H.salary(r["value"]))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = [(y, len(v), mean([s for s, _ in v]), mean([e for _, e in v])) for y, v in groups.items()]
    assert _got(B.experience_distribution(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_education_mix_and_coverage(spark, folder):
    rows = [r for r in _latest(_rows(folder, "bulletin_texts")).values() if r["value"] != ""]
    pairs = Counter()
    per_year = Counter()
    for r in rows:
        d = H.start_date(r["value"])
        y = d.year if d else None
        pairs[(y, H.school_type(r["value"]))] += 1
        per_year[y] += 1
    want = [(y, s, n, n / per_year[y]) for (y, s), n in pairs.items()]
    assert _got(B.education_mix(spark, folder)) == _want(want)
    cov = [(f, sum(1 for r in rows if H.INTENDED[f](r["value"]) is not None)) for f in B.COVERAGE_FIELDS]
    assert _got(B.extraction_coverage(spark, folder)) == _want([(f, n, n / len(rows)) for f, n in cov])


@pytest.mark.parametrize("folder", FOLDERS)
def test_classcode_title_conflicts(spark, folder):
    per_code = defaultdict(Counter)
    for r in _latest(_rows(folder, "bulletin_texts")).values():
        c, t = H.classcode(r["value"]), H.title(r["value"])
        if c is None or t is None:
            continue
        t = re.sub(r" REVISED\Z", "", t).upper()
        per_code[c][t] += 1
    want = []
    for c, titles in per_code.items():
        if len(titles) >= 2:
            top = sorted(titles.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            want.append((c, len(titles), sum(titles.values()), top))
    assert _got(B.classcode_title_conflicts(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rewritten_paths(spark, folder):
    by_path = defaultdict(list)
    for r in _rows(folder, "bulletin_texts"):
        by_path[r["path"]].append(r)
    want = []
    for p, rs in by_path.items():
        times = sorted({r["modification_time"] for r in rs})
        if len(times) >= 2:
            first = next(r for r in rs if r["modification_time"] == times[0])
            last = next(r for r in rs if r["modification_time"] == times[-1])
            want.append(
                (p, len(times), _naive(times[0]), _naive(times[-1]), H.salary(first["value"])[1], H.salary(last["value"])[1])
            )
    assert _got(B.rewritten_paths(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_duplicates_and_late_arrivals(spark, folder):
    latest = {p: r for p, r in _latest(_rows(folder, "bulletin_texts")).items() if r["value"] != ""}
    by_value = defaultdict(list)
    for p, r in latest.items():
        by_value[r["value"]].append(p)
    want = [(p, min(ps), len(ps)) for ps in by_value.values() if len(ps) > 1 for p in ps]
    assert _got(B.exact_duplicate_documents(spark, folder)) == _want(want)

    late = []
    for p, r in _latest(_rows(folder, "bulletin_texts"), earliest=True).items():
        start = H.start_date(r["value"])
        arrival = _naive(r["modification_time"])
        if start is not None and (arrival.date() - start).days > 90:
            late.append((p, start, arrival, (arrival.date() - start).days))
    assert _got(B.late_arrivals(spark, folder)) == _want(late)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_search_and_terms(spark, folder):
    latest = _latest(_rows(folder, "bulletin_texts"))
    want = []
    occ, docs = Counter(), defaultdict(set)
    for p, r in latest.items():
        duties = H.duties(r["value"])
        if duties is None:
            continue
        tokens = set(re.split(r"[^\w]+|_", duties.lower()))
        if {"inspects", "storage"} <= tokens:
            want.append((p, H.title(r["value"]), H.classcode(r["value"])))
        for w in re.findall(r"[^\W\d_]+", duties):
            occ[w.lower()] += 1
            docs[w.lower()].add(p)
    assert _got(B.keyword_search(spark, folder)) == _want(want)
    assert _got(B.keyword_search(spark, folder, ["INSPECTS", "Storage"])) == _want(want)
    top = [(w, n, len(docs[w])) for (w, n, _) in _ranked(occ, 100)]
    assert _got(B.duties_term_frequency(spark, folder)) == _want(top)


@pytest.mark.parametrize("folder", FOLDERS)
def test_requirement_sets(spark, folder):
    want = []
    for p, r in _latest(_rows(folder, "bulletin_texts")).items():
        req = H.requirements(r["value"])
        if req is None:
            continue
        current = None
        for line in req.split("\n"):
            m = re.match(r"(\d+)\.", line)
            if m:
                current = [int(m.group(1)), [line[m.end() :]]]
                want.append(current)
                current.append(p)
            elif current is not None:
                current[1].append(line)
    rows = []
    for set_id, lines, p in want:
        text = " ".join(lines).strip()
        m = re.search(r"[;,]\s*(and|or)\Z", text, re.I)
        rows.append((p, set_id, text, m.group(1).lower() if m else None))
    assert _got(B.requirement_sets(spark, folder)) == _want(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_manifest(spark, folder):
    acc = defaultdict(lambda: [0, set(), {}])
    for fmt, name in (("text", "bulletin_texts"), ("json", "posting_docs"), ("pdf", "pdf_blobs")):
        for r in _rows(folder, name):
            key = (fmt, _naive(r["modification_time"]).date())
            a = acc[key]
            a[0] += 1
            a[1].add(r["path"])
            a[2][(r["path"], r["modification_time"])] = r["length"]
    want = [(f, d, n, len(ps), sum(v.values()), n - len(v)) for (f, d), (n, ps, v) in acc.items()]
    assert _got(D.file_manifest(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine(spark, folder):
    want = []
    for p, r in _latest(_rows(folder, "bulletin_texts"), earliest=True).items():
        reason = None
        if not r["value"].strip():
            reason = "empty"
        elif not re.search(r"class\s*code", r["value"], re.I):
            reason = "not_bulletin"
        if reason:
            want.append(("text", p, _naive(r["modification_time"]), reason))
    for p, r in _latest(_rows(folder, "posting_docs"), earliest=True).items():
        try:
            v = json.loads(r["body"])
            ok = isinstance(v, dict) or (isinstance(v, list) and v and all(isinstance(x, dict) for x in v))
        except ValueError:
            ok = False
        if not ok:
            want.append(("json", p, _naive(r["modification_time"]), "malformed_json"))
    for p, r in _latest(_rows(folder, "pdf_blobs"), earliest=True).items():
        if not p.rsplit("/", 1)[-1].endswith(".pdf"):
            continue
        if not r["content"]:
            want.append(("pdf", p, _naive(r["modification_time"]), "no_content"))
            continue
        try:
            r["content"].decode("utf-8")
        except UnicodeDecodeError:
            want.append(("pdf", p, _naive(r["modification_time"]), "undecodable"))
    assert _got(D.quarantine_bad_inputs(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_annotation_agreement(spark, folder):
    ann = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in _rows(folder, "class_annotations")}
    ann = [dict(a) for a in ann]
    latest = _latest(_rows(folder, "bulletin_texts"))
    by_name = defaultdict(list)
    for p, r in latest.items():
        by_name[p.rsplit("/", 1)[-1]].append(r["value"])
    jt = {"Full-time": "FULL_TIME", "Part-time": "PART_TIME"}
    stats = {f: [0, 0] for f in ("classcode", "start_date", "school_type", "job_type")}
    for a in ann:
        for v in by_name.get(a["file_name"], []):
            for f, mine, theirs in (
                ("classcode", H.classcode(v), a["job_class_no"]),
                ("start_date", H.start_date(v), a["open_date"]),
                ("school_type", H.school_type(v), a["school_type"]),
                ("job_type", jt.get(H.job_type(v)), a["full_time_part_time"]),
            ):
                if mine is not None and theirs is not None:
                    stats[f][0] += 1
                    stats[f][1] += mine == theirs
    want = [(f, c, g, g / c if c else None) for f, (c, g) in stats.items()]
    assert _got(A.annotation_agreement(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_is_close(spark, folder):
    exact = defaultdict(lambda: (set(), set()))
    for r in _latest(_rows(folder, "bulletin_texts")).values():
        d = H.start_date(r["value"])
        t, c = exact[d.year if d else None]
        if H.title(r["value"]) is not None:
            t.add(H.title(r["value"]))
        if H.classcode(r["value"]) is not None:
            c.add(H.classcode(r["value"]))
    for row in B.approx_distinct_titles(spark, folder).collect():
        t, c = exact[row.open_year]
        assert abs(row.titles - len(t)) <= 0.05 * len(t)
        assert abs(row.classes - len(c)) <= 0.05 * len(c)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_annotations_against_dictionary(spark, folder):
    dictionary = {r["field_name"].lower(): r for r in _rows(folder, "field_dictionary")}
    want = []
    for a in _rows(folder, "class_annotations"):
        for field, value in a.items():
            d = dictionary.get(field)
            if d is None:
                continue
            text = None if value is None else (str(value) if not isinstance(value, float) else repr(value))
            if isinstance(value, dt.date):
                text = value.isoformat()
            allowed = d["allowable_values"]
            codes = allowed.split("|") if allowed and re.fullmatch(r"[A-Z0-9_ |]+", allowed) else None
            if text is None and d["accepts_nulls"] == "No":
                want.append((a["file_name"], a["requirement_set_id"], field, text, "null_not_allowed"))
            if text is not None and codes is not None and any(p not in codes for p in text.split("|")):
                want.append((a["file_name"], a["requirement_set_id"], field, text, "value_not_allowed"))
            if field == "job_class_no" and (text is None or not re.fullmatch(r"[0-9]{4}", text)):
                want.append((a["file_name"], a["requirement_set_id"], field, text, "bad_code"))
    assert _got(A.validate_annotations_against_dictionary(spark, folder)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_percentiles_within_one_percent_of_rank(spark, folder):
    import math

    from postline.plans import landed as L

    rows = {tuple(sorted(r.items())) for r in _rows(folder, "landed_postings")}
    by_year = defaultdict(list)
    for r in map(dict, rows):
        if r["salary_start"] is not None and r["start_date"] is not None:
            by_year[r["start_date"].year].append(r["salary_start"])
    got = {r.open_year: r for r in L.salary_percentiles_approx(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].n == n
        for q, v in ((0.25, got[year].p25), (0.5, got[year].p50), (0.75, got[year].p75), (0.9, got[year].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n


def test_annotation_export_fields_and_codes(spark):
    folder = data_dir("sf0.001")
    export = A.annotation_export(spark, folder)
    assert export.columns == A.EXPORT_FIELDS
    dictionary = {r["field_name"].lower(): r["allowable_values"] for r in _rows(folder, "field_dictionary")}
    rows = export.collect()
    for field in ("school_type", "full_time_part_time", "drivers_license_req"):
        allowed = set(dictionary[field].split("|"))
        assert {r[field] for r in rows} - {None} <= allowed
    latest = _latest(_rows(folder, "bulletin_texts"))
    with_req = {p for p, r in latest.items() if H.requirements(r["value"])}
    assert {r["file_name"] for r in rows} <= {p.rsplit("/", 1)[-1] for p in with_req}


# Made up for the test.
BULLETIN = """PUMP KEEPER

Class Code: 1234
Open Date: 01-02-15

ANNUAL SALARY

$98,971 (flat-rated)

The salary in the Department of Water and Power is $61,533 to $70,000.

DUTIES

A Pump Keeper keeps pumps.

REQUIREMENTS

{}

PROCESS NOTES

1. Some positions may require a valid California Class B driver's license.

SELECTION PROCESS

Interview . . . . . . . . 100%

THIS EXAMINATION IS TO BE GIVEN ONLY
ON AN OPEN COMPETITIVE BASIS
"""


def _export_of(spark, scratch, **requirements):
    at = dt.datetime(2020, 1, 1)
    rows = [(f"/in/{name}.txt", at, BULLETIN.format(text)) for name, text in requirements.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, value string").write.parquet(f"{scratch}/bulletin_texts.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/field_dictionary.parquet").write.parquet(f"{scratch}/field_dictionary.parquet")
    rows = A.annotation_export(spark, str(scratch)).collect()
    return {(r["file_name"], r["requirement_set_id"], r["requirement_subset_id"]): r for r in rows}


def test_annotation_export_of_plain_and_lettered_requirements(spark, tmp_path):
    found = _export_of(
        spark, tmp_path,
        plain="Six months of full-time paid experience as a Pump Helper with the City maintaining pumps.",
        lettered="1. Must be licensed as a:\na. Registered Nurse; or\nb. Physician Assistant; and\n"
        "2. Graduation from a four-year college or university with a degree in Botany, Forestry, or Soil Science.\n"
        "3. Completion of three courses in welding and twenty-four quarter or 16 semester units in plumbing. "
        "One of the courses must be recent.\n"
        "4. One year of experience as a Pump Helper or in a class at the level of Pump Helper which repairs pumps.",
    )
    assert set(found) == {("plain.txt", 1, None), *[("lettered.txt", *k) for k in ((1, "A"), (1, "B"), (2, None), (3, None), (4, None))]}
    plain, nurse = found["plain.txt", 1, None], found["lettered.txt", 1, "A"]
    assert (plain["experience_length"], plain["exp_job_class_title"]) == (0.5, "PUMP HELPER")
    assert plain["exp_job_class_function"] == "maintaining pumps"
    assert (plain["exam_type"], plain["drivers_license_req"], plain["driv_lic_type"]) == ("OPEN", "P", "B")
    assert (plain["entry_salary_gen"], plain["entry_salary_dwp"]) == ("$98,971 (flat-rated)", "$61,533-$70,000")
    assert nurse["addtl_lic"] == "Must be licensed as a: Registered Nurse"
    assert found["lettered.txt", 2, None]["education_major"] == "BOTANY|FORESTRY|SOIL SCIENCE"
    courses = found["lettered.txt", 3, None]
    assert (courses["course_count"], courses["course_length"], courses["course_subject"]) == (3, "24Q|16S", "WELDING")
    assert courses["misc_course_details"] == "One of the courses must be recent."
    assert found["lettered.txt", 4, None]["exp_job_class_alt_resp"] == "which repairs pumps"


def test_exam_type_is_learned_from_the_notice_outside_the_requirements(spark, tmp_path):
    at, other = dt.datetime(2020, 1, 1), "AN INTERDEPARTMENTAL PROMOTIONAL"
    text = BULLETIN.format("One year of full-time experience as a Pump Helper.")
    texts = {f"{k}.txt": text.replace("AN OPEN COMPETITIVE", other) if k % 2 else text for k in range(40)}
    rows = [(f"/in/{name}", at, value) for name, value in texts.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, value string").write.parquet(f"{tmp_path}/bulletin_texts.parquet")
    kinds = {name: "INT_DEPT_PROM" if other in value else "OPEN" for name, value in texts.items()}
    labels = spark.createDataFrame([(name, 1, kind) for name, kind in kinds.items()], "file_name string, requirement_set_id int, exam_type string")
    labels.write.parquet(f"{tmp_path}/class_annotations.parquet")
    found = A.exam_type_classifier(spark, str(tmp_path)).collect()
    assert {r["path"].rsplit("/", 1)[-1]: r["predicted"] for r in found} == kinds


def test_duties_words_are_not_grouped_by_bulletin(spark):
    plan = B.duties_term_frequency(spark, FOLDERS[0])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(word#" in plan and not re.search(r"hashpartitioning\(word#\d+, path#", plan)
