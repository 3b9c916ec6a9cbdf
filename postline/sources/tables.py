"""Read the landing tables: one Parquet table per folder of arrived files.

A landing table holds one row per file as it was seen in a folder
(``path``, ``modification_time``, size and content).  The same path can appear
several times: listed twice, or rewritten later with new content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BULLETIN_TEXTS = "bulletin_texts"
POSTING_DOCS = "posting_docs"
PDF_BLOBS = "pdf_blobs"
CLASS_ANNOTATIONS = "class_annotations"
FIELD_DICTIONARY = "field_dictionary"
LANDED_POSTINGS = "landed_postings"
EXAM_BULLETINS = "exam_bulletins"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the landing folder; columns are pruned by the later plan."""
    return spark.read.parquet(table_path(folder, name))


def bulletin_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BULLETIN_TEXTS)


def exam_bulletins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXAM_BULLETINS)


def posting_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTING_DOCS)


def pdf_blobs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PDF_BLOBS)


def class_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLASS_ANNOTATIONS)


def field_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FIELD_DICTIONARY)


def landed_postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_POSTINGS)
