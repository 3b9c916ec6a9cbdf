"""Turn the many small files of a posting stream into a table of few large ones, partitioned by opening year."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.streaming.ingest import current_table, publish_version

#: Size that files are cut or merged to, measured before columns are encoded and compressed.
FILE_BYTES = 512 << 20
OPEN_YEAR = "open_year"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def compact_postings(spark: SparkSession, postings: DataFrame, table_root: str, *, file_bytes: int = FILE_BYTES) -> str:
    """Write ``postings`` as the new version of the table at ``table_root``; returns the version's folder.

    Rows are gathered by opening year.  Adaptive execution then cuts a year that is larger than
    ``file_bytes`` into several files and lets one task write several small years, by the sizes it
    measured.  Within a file, rows lie by opening date and class, so that readers skip row groups.
    All rows stay, repeats and postings without an opening date included.

    The new version becomes current in one step.  Readers of the old one keep their files, and the
    stream's own folder is left as it is: what it appends meanwhile comes with the next run.
    """
    rows = postings.withColumn(OPEN_YEAR, F.year("start_date"))
    rows = rows.hint("rebalance", F.col(OPEN_YEAR)).sortWithinPartitions(OPEN_YEAR, "start_date", "classcode")
    with _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(file_bytes)):
        return publish_version(spark, rows, table_root, partition_by=[OPEN_YEAR])


def compacted_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version, with ``open_year`` as its last column (null without an opening date)."""
    return current_table(spark, table_root).withColumn(OPEN_YEAR, F.col(OPEN_YEAR).cast("int"))
