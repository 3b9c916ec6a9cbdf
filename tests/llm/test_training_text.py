"""Texts for infilling, samples like a target and main texts of pages, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from postline.llm import infill, main_text, target_sampling

SCHEMA = "doc_id long, text string, id string, form string, n int, score int, output string, rank string"
ODD = [None, "", "\n", "\n\n\n", "a", "a\n", "é\nü\n中文\n😀", "one<P>two\nthree", "<", "<S", "x<M", "\r\nA\r\n", "a\0b\nc",
       "line\n" * 3000, "é" * 5000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1, 2, "z", "r") for i, t in texts], SCHEMA)


def rearranged_by_hand(i, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'null' if i is None else i}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return len(lines), "plain", None, None, text
    if d % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent, suffix_first, at_once", [(100, 50, 1 << 20), (60, 100, 7), (0, 0, 1000)])
def test_rearranged_texts_match_cuts_by_hand_and_restore(spark, monkeypatch, percent, suffix_first, at_once):
    monkeypatch.setattr(infill, "MOVED_AT_ONCE", at_once)
    texts = [t for t in ODD if at_once > 7 or len(t or "") < 100]
    rows = [(k * 40 + i, t) for k in range(6) for i, t in enumerate(texts)] + [(None, "a\nb\nc"), (0, None), (0, None)]
    made = infill.rearrange(frame(spark, rows), percent=percent, suffix_first_percent=suffix_first)
    found = infill.restore(made).collect()
    expected = [(i, *rearranged_by_hand(i, t, percent, suffix_first), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert infill.restore(infill.rearrange(frame(spark, []))).collect() == []


def test_marks_that_could_be_confused_are_refused(spark):
    with pytest.raises(ValueError, match="marks"):
        infill.rearrange(frame(spark, []), marks=("aba", "bab", "c"))


def test_crc_of_spans_matches_the_library():
    data = np.random.default_rng(1).integers(0, 256, 1000, np.uint8)
    starts = np.array([0, 5, 5, 990, 100, 7])
    ends = np.array([0, 6, 500, 1000, 164, 72])
    found = target_sampling.crc32_of_spans(data, starts, ends)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends, strict=True)]


def sample_by_hand(docs, target, percent, least, longest, buckets):
    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]
        return len(w), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = np.zeros(buckets), np.zeros(buckets)
    for texts, counts in ((docs, s), (target, t)):
        for _, text in texts:
            np.add.at(counts, np.array(features(text)[1], int), 1)
    rows = []
    for i, text in docs:
        n, found = features(text)
        high, low = s.sum() + buckets, t.sum() + buckets
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * high / ((s[f] + 1) * low))) for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(found), weight, score, None, n >= least])
    fit = sorted((r for r in rows if r[5] and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: sum(r[5] for r in rows) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest, percent", [(1, 30), (3, 30), (1, 0), (2, 100)])
def test_sample_matches_a_full_sort(spark, longest, percent):
    random = np.random.default_rng(5)
    vocabulary = ["Sun", "moon", "über", "9", "中文", "x" * 70, "rain", "the"]
    docs = [(i, " ".join(random.choice(vocabulary, random.integers(0, 30)))) for i in range(120)]
    docs += [(500 + i, t) for i, t in enumerate(ODD)] + [(None, "sun " * 30)]
    target = [(1, "sun moon"), (2, "moon moon, RAIN"), (3, None)]
    found = target_sampling.draw_like(
        frame(spark, docs), frame(spark, target), longest=longest, percent=percent, least_words=5, buckets=50
    )
    assert sorted(map(tuple, found.collect()), key=str) == sample_by_hand(docs, target, percent, 5, longest, 50)


def test_sample_breaks_ties_by_id_and_takes_empty_tables(spark, monkeypatch):
    rows = spark.createDataFrame([(5, i) for i in range(1000, 0, -1)] + [(6, 7), (-4, 1)], "value long, id long")
    assert target_sampling.highest_cut(rows, rows["value"], 1) == 6
    assert target_sampling.highest_cut(rows, rows["value"], 2) == 5
    assert target_sampling.highest_cut(rows, rows["value"], 1002) == -4
    found = target_sampling.draw_like(frame(spark, []), frame(spark, []))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"] and found.collect() == []
    same = target_sampling.draw_like(frame(spark, [(3, "a b")] * 4), frame(spark, []), least_words=1, percent=50)
    assert [r["rank"] for r in same.orderBy("rank").collect()] == [1, 2, 3, 4]  # repeats of the last one drawn


LONG = "It was the best of times, it was the worst of times, and this is a paragraph of the text. "
PAGES = {
    "short paragraphs of an article": (
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>No.<p>" + LONG + "<br>On<b>e</b>\n more&nbsp;line<p>Yes."
        "<footer>Tags</footer></article><div>" + LONG + "</div>",
        ["A & B", "No.", LONG + "One more line", "Yes."],
    ),
    "a page without landmarks": (
        "<div id=header><a href=/>Home</a> Site</div><h1>Title</h1><p>" + LONG + "<p>Short.</p><h2>More to read</h2><ul><li>"
        "<a href=x>An article</a><li><a href=y>Another</a></ul><div class='user-comments'><p>" + LONG + "</div>",
        ["Title", LONG.strip(), "Short."],
    ),
    "a form around everything": ("<form id=f><article><p>Text.<ul><li>one<li>two</ul></article></form>", ["Text.", "one", "two"]),
    "names about the page": ("<body class='page has-sidebar'><div class='with-menu'><p>" + LONG + "</div>", [LONG.strip()]),
    "scripts, comments and hidden parts": (
        "<p>" + LONG + "<script>var t='</p>';</script><!-- <p>no --><span hidden>no</span><div style='display: none'>no</div>",
        [LONG.strip()],
    ),
    "a cookie notice in prose": ("<div class=cookieConsent><p>" + LONG + "</div><main><p>Only this.</main>", ["Only this."]),
    "an unknown language": ("<p>" + "kalimera " * 20 + "</p><p>ne</p>", [("kalimera " * 20).strip(), "ne"]),
    "broken markup": ('<p title="x>Hello there & good <b>day</b>s</p> 1 < 2 &am <p class=', ["Hello there & good days", "1 < 2 &am"]),
    "an article that was cut off": ("<article><p>" + LONG + "<p>And th", [LONG.strip(), "And th"]),
    "no text": ("<nav>Menu</nav><footer>" + LONG + "</footer>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text.main_text(page) == "\n\n".join(expected)


def test_pages_keep_rows_and_columns(spark):
    rows = [(1, None, 5, "old"), (1, None, 5, "old"), (2, "", 6, None), (3, "<p>" + LONG * 20_000, None, "old"), (None, "<p>a", 1, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, n int, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "n", "text"]
    expected = [(1, 5, ""), (1, 5, ""), (2, 6, ""), (3, None, (LONG * 20_000).strip()), (None, 1, "a")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_many_unclosed_elements_take_linear_time():
    assert main_text.main_text("<div>" * 50_000 + "a" + "</section>" * 50_000 + "<!--" * 50_000) == "a"
