"""Declared schemas and column orders of the posting record and its sources.

Schemas are fixed and declared; nothing is inferred from the data, so a
stream can start before its first file arrives and a file with odd values
cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a posting as sent in JSON files.
POSTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("file_name", T.StringType()),
    ("position", T.StringType()),
    ("classcode", T.StringType()),
    ("salary_start", T.DoubleType()),
    ("salary_end", T.DoubleType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("req", T.StringType()),
    ("notes", T.StringType()),
    ("duties", T.StringType()),
    ("selection", T.StringType()),
    ("experience_length", T.StringType()),
    ("job_type", T.StringType()),
    ("education_length", T.StringType()),
    ("school_type", T.StringType()),
    ("application_location", T.StringType()),
]
POSTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POSTING_FIELDS])
FIELD_TYPES: dict[str, T.DataType] = dict(POSTING_FIELDS)

# The common record every source is conformed to, in output order.
RECORD_COLUMNS: list[str] = [
    "file_name",
    "salary_start",
    "salary_end",
    "start_date",
    "end_date",
    "req",
    "classcode",
    "notes",
    "duties",
    "selection",
    "experience_length",
    "job_type",
    "education_length",
    "school_type",
    "application_location",
]

# The record plus the title and where the row came from.
POSTING_COLUMNS: list[str] = [*RECORD_COLUMNS, "position", "source_format", "source_path"]

# Fields extracted from bulletin text (everything but provenance).
TEXT_FIELDS: list[str] = [*RECORD_COLUMNS, "position"]

# One row per file from the binary-file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# A posting table row written by the ingest job, with its ingestion time.
LANDED_COLUMNS: list[str] = [*POSTING_COLUMNS, "ingested_at"]


def posting_type(name: str) -> str:
    """Spark SQL type name of a posting column."""
    if name in FIELD_TYPES:
        return FIELD_TYPES[name].simpleString()
    if name == "ingested_at":
        return "timestamp"
    return "string"
