"""Every stage of the corpus pipeline on a few rows made up for this test: nulls, repeats and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the weather in the town was fine and all of the people went to the market with their children "
GERMAN = "das Wetter in der Stadt war gut und alle Leute gingen mit ihren Kindern auf den Markt "


@pytest.fixture()
def docs(spark):
    own = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(3)]
    texts = [(k, ENGLISH * 2 + own[0] if k % 2 else GERMAN * 2 + own[1], "en" if k % 2 else "de") for k in range(6)]
    texts += [(10, own[2], "en"), (10, own[2], "en"), (11, None, None), (12, "", "en"), (13, "12 34", None), (None, ENGLISH + "end", "en")]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in texts], SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    items = [(1, " ".join(f"word2x{k}" for k in range(20, 40))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_stages(spark, docs, folder):
    stages = dict(C.STAGES)
    assert ids(stages["language"](spark, docs, folder)) == sorted([*range(6), 10, 10, None], key=str)
    copies = stages["near copies"](spark, docs, folder)
    assert ids(copies) == sorted([0, 1, 10, 11, 12, 13, None], key=str)  # one of each group, repeated rows once
    repeats = stages["repeated passages"](spark, docs, folder)
    kept = {r.doc_id: r.text for r in repeats.where("doc_id is not null").collect()}
    assert set(kept) == {0, 1, 10, 13} and kept[10].startswith("word2x0 ")
    assert repeats.where(F.length("text") != F.col("n_chars")).count() == 0
    assert ids(stages["benchmark passages"](spark, docs, folder)) == sorted([*range(6), 11, 12, 13, None], key=str)
    assert stages["tokens"](spark, docs, folder).count() == docs.count()
    for name, stage in C.STAGES:
        found = stage(spark, docs.limit(0), folder)
        assert found.collect() == []
        assert name == "tokens" or found.columns == docs.columns
