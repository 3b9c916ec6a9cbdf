"""Reports kept current batch by batch equal those computed from the whole posting table."""

from __future__ import annotations

from collections import Counter

import pytest

from postline.plans import landed
from postline.sources.tables import landed_postings
from postline.streaming import reports
from postline.streaming.ingest import current_version, run_available_now
from tests.conftest import data_dir, odd_dir


def _rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", [data_dir("sf0.01")] + ([odd_dir()] if odd_dir() else []))
def test_reports_equal_a_full_run(spark, scratch, folder):
    table = landed_postings(spark, folder)
    table.repartition(5).write.parquet(f"{scratch}/a")
    table.limit(20).write.parquet(f"{scratch}/b")  # rows that an earlier batch brought already
    for parts in ("/a", "/{a,b}"):  # stopped and started again from its checkpoint
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 2).parquet(scratch + parts)
        run_available_now(reports.start_live_reports(stream, f"{scratch}/reports", f"{scratch}/checkpoint", available_now=True))
    for name in ("posting_trend", "salary_ranges", "deadline_trend"):
        found, expected = reports.report(spark, f"{scratch}/reports", name), getattr(landed, name)(spark, folder)
        assert found.columns == expected.columns
        assert _rows(found) == _rows(expected), name
    every = reports.all_reports(spark, f"{scratch}/reports")
    assert every.count() == every.select("report", "period", "position").distinct().count()


def test_a_batch_delivered_again_counts_once(spark, scratch):
    table = landed_postings(spark, data_dir("sf0.01")).distinct()
    first, second = table.where("crc32(source_path) % 2 = 0"), table.where("crc32(source_path) % 2 = 1")
    reports.add_batch(first, 0, scratch)
    reports.add_batch(second, 1, scratch)
    version = current_version(spark, scratch)
    reports.add_batch(second, 1, scratch)
    assert current_version(spark, scratch) == version
    assert _rows(reports.report(spark, scratch, "posting_trend")) == _rows(landed.posting_trend(spark, data_dir("sf0.01")))
    reports.add_batch(table.limit(0), 2, scratch)  # nothing new
    assert _rows(reports.report(spark, scratch, "salary_ranges")) == _rows(landed.salary_ranges(spark, data_dir("sf0.01")))
