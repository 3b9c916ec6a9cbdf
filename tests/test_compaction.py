"""A table of many small files turned into few, partitioned by year."""

from __future__ import annotations

import os
from collections import Counter

from postline.sources.tables import landed_postings
from postline.streaming import compaction, ingest
from tests.conftest import data_dir


def _files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_compaction_keeps_rows_and_switches_once(spark, scratch):
    landed = landed_postings(spark, data_dir("sf0.01"))
    # Made up: repeated rows, blank and broken text, no opening date.
    odd = landed.limit(3).selectExpr(
        "'' as file_name", "* except (file_name, start_date, notes)", "date(null) as start_date", "' a\r\nü ' as notes"
    ).select(*landed.columns)
    postings = landed.union(odd).union(odd)
    stream, root = f"{scratch}/stream", f"{scratch}/table"
    postings.repartition(40).write.parquet(stream)
    first = compaction.compact_postings(spark, spark.read.parquet(stream), root)
    before = compaction.compacted_table(spark, root)
    want = Counter((*r, r.start_date and r.start_date.year) for r in postings.collect())
    assert before.columns == [*landed.columns, "open_year"]
    assert _rows(before) == want
    assert len(_files(first)) < len(_files(stream))

    second = compaction.compact_postings(spark, before.drop("open_year"), root)
    assert first != second == ingest.current_version(spark, root)
    assert _rows(compaction.compacted_table(spark, root)) == want
    assert _rows(before) == want  # a reader that began before the switch still sees its version
    assert len(_files(second)) == len(_files(first))


def test_large_years_are_cut_and_settings_restored(spark, scratch):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    held = spark.conf.get(name)
    many = spark.range(200_000).selectExpr("id", "date '2020-01-01' as start_date", "sha2(string(id), 256) as classcode")
    version = compaction.compact_postings(spark, many.repartition(8), f"{scratch}/table", file_bytes=2 << 20)
    assert len(_files(version)) > 3
    assert spark.conf.get(name) == held
    assert compaction.compacted_table(spark, f"{scratch}/table").count() == 200_000


def test_table_without_opening_dates(spark, scratch):
    rows = spark.createDataFrame([(None, "1"), (None, "1")], "start_date date, classcode string")
    compaction.compact_postings(spark, rows, f"{scratch}/table")
    found = compaction.compacted_table(spark, f"{scratch}/table")
    assert found.dtypes[-1] == ("open_year", "int") and found.count() == 2
