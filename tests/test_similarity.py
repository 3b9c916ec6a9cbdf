"""Near copies and revision families against an all-pairs computation in Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from postline.plans import similarity as S
from postline.session import checkpoint_root
from tests.conftest import data_dir, odd_dir

FOLDERS = [data_dir("sf0.001")] + ([odd_dir()] if odd_dir() else [])


def _latest_texts(folder):
    rows = pq.read_table(f"{folder}/bulletin_texts.parquet", columns=["path", "modification_time", "value"]).to_pylist()
    latest = {}
    for r in rows:
        if r["path"] not in latest or r["modification_time"] > latest[r["path"]]["modification_time"]:
            latest[r["path"]] = r
    return {p: r["value"] for p, r in latest.items() if r["value"] != ""}


def _shingles(text):
    words = re.split(r"\s+", text.lower().strip())
    words = [w for w in words if w]
    if len(words) < 5:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def _pairs(folder):
    texts = _latest_texts(folder)
    sh = {p: _shingles(v) for p, v in texts.items()}
    paths = sorted(sh)
    out = {}
    for i, a in enumerate(paths):
        for b in paths[i + 1 :]:
            if sh[a] and sh[b]:
                out[(a, b)] = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
    return paths, out


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_against_all_pairs(spark, folder):
    _, exact = _pairs(folder)
    got = {(r.path_a, r.path_b): r.similarity for r in S.near_duplicate_bulletins(spark, folder).collect()}
    for pair, sim in got.items():
        assert exact[pair] >= 0.6
        assert abs(exact[pair] - sim) <= 1e-9
    for pair, sim in exact.items():
        if sim >= 0.8:
            assert pair in got


@pytest.mark.parametrize("folder, options", [*((f, {}) for f in FOLDERS), (FOLDERS[0], {"bands": 1, "rows": 40})])
def test_revision_groups_are_connected_components(spark, folder, options):
    """The last case finds hardly any pair by MinHash, so that links come from rare shingles."""
    paths, exact = _pairs(folder)
    parent = {p: p for p in paths}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), sim in exact.items():
        if sim >= 0.8:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in paths:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.path: (r.group_path, r.size) for r in S.revision_groups(spark, folder, **options).collect()}
    assert got == want


def _made_up_bulletins(spark, folder, passage):
    """200 made-up texts of words drawn at random around one passage that all share; returns their size in bytes."""
    rng = random.Random(5)
    rows = []
    for n in range(200):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(1000)]
        rows.append((f"/{n}.txt", dt.datetime(2020, 1, 1), " ".join([*words[:500], passage, *words[500:]])))
    schema = "path string, modification_time timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/bulletin_texts.parquet")
    return sum(len(value) for _, _, value in rows)


def _stored_bytes(spark):
    roots = {r.removeprefix("file:") for r in (checkpoint_root(spark), spark.sparkContext.getCheckpointDir())}
    return sum(os.path.getsize(os.path.join(d, f)) for r in roots for d, _, files in os.walk(r) for f in files)


@pytest.mark.parametrize("query, rows", [(S.revision_groups, 200), (S.near_duplicate_bulletins, 0)])
def test_little_more_than_the_texts_is_stored(spark, scratch, query, rows):
    size = _made_up_bulletins(spark, scratch, "applications are accepted online only " * 3)
    before = _stored_bytes(spark)
    assert query(spark, scratch).count() == rows
    assert size < _stored_bytes(spark) - before < 2 * size
