"""Queries over the JSON and PDF landing tables and across all three formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, VariantType

from postline.functions.extract import extract_fields
from postline.operators import postings as P
from postline.operators.postings import json_objects
from postline.operators.rows import utc_date
from postline.operators.versions import earliest_per_path, latest_per_path
from postline.schema import POSTING_COLUMNS, POSTING_FIELDS
from postline.sources.pdf import FORM_FEED_TEXT, Decoder, pdf_admitted, pdf_to_text as _pdf_to_text
from postline.sources.tables import bulletin_texts, pdf_blobs, posting_docs

# A JSON object with any keys, and the JSON names of value types; all others are numbers.
_ANY_OBJECT = MapType(StringType(), VariantType())
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}

SOURCE_JSON_COLUMNS = [
    "source_path",
    "file_name",
    "position",
    "classcode",
    "salary_start",
    "salary_end",
    "start_date",
    "end_date",
    "req",
    "notes",
    "duties",
    "selection",
    "experience_length",
    "job_type",
    "education_length",
    "school_type",
    "application_location",
    "corrupt_record",
]


def source_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON file parsed against the posting schema, one row per object."""
    return P.parse_posting_json(posting_docs(spark, folder)).select(*SOURCE_JSON_COLUMNS)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """JSON postings as the common 15-column record, in output order."""
    return P.conform_schema(P.parse_posting_json(posting_docs(spark, folder)))


def source_glob_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Which paths of the PDF folder the case-sensitive ``*.pdf`` name filter admits."""
    paths = pdf_blobs(spark, folder).select("path").distinct()
    return paths.select("path", pdf_admitted("path").alias("admitted"))


def pdf_to_text(
    spark: SparkSession, folder: str, decoder: Decoder | str = FORM_FEED_TEXT
) -> DataFrame:
    """Text of every admitted PDF, or an error for files no decoder can read."""
    blobs = pdf_blobs(spark, folder).where(pdf_admitted("path"))
    return _pdf_to_text(blobs, decoder)


def postings_from_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """The posting record for every decodable admitted PDF."""
    return P.postings_from_pdf(pdf_to_text(spark, folder)).select(*POSTING_COLUMNS)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Text, JSON and PDF postings together; nothing de-duplicated."""
    text = P.postings_from_text(bulletin_texts(spark, folder)).select(*POSTING_COLUMNS)
    json = P.json_postings(P.parse_posting_json(posting_docs(spark, folder))).select(*POSTING_COLUMNS)
    pdf = P.postings_from_pdf(pdf_to_text(spark, folder)).select(*POSTING_COLUMNS)
    return P.union_sources(text, json, pdf)


# --- bad inputs -----------------------------------------------------------------

QUARANTINE_COLUMNS = ["source_format", "source_path", "modification_time", "reason"]


def text_reason(value: Column) -> Column:
    """Why a text file yields no posting: 'empty', 'not_bulletin', or null when fine."""
    return (
        F.when(~value.rlike(r"(?U)\S"), F.lit("empty"))
        .when(~value.rlike(r"(?i)class\s*code"), F.lit("not_bulletin"))
    )


def json_reason(body: Column) -> Column:
    """'malformed_json' unless the body is one JSON object or an array of objects."""
    objects = json_objects(body, _ANY_OBJECT)
    return F.when(F.coalesce(F.size(objects), F.lit(0)) < 1, F.lit("malformed_json"))


def pdf_texts_judged(blobs: DataFrame, decoder: Decoder | str, keep: Sequence[str]) -> DataFrame:
    """``path``, ``keep`` and the ``reason`` why a PDF yields no posting: 'no_content', 'undecodable' or null."""
    blobs = blobs.withColumn("no_bytes", F.coalesce(F.octet_length("content"), F.lit(0)) == 0)
    decoded = _pdf_to_text(blobs, decoder, keep=[*keep, "no_bytes"])
    reason = F.when(F.col("no_bytes"), "no_content").when(F.col("error").isNotNull(), "undecodable")
    return decoded.select("path", *keep, reason.alias("reason"))


def json_schema_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types that the JSON files hold, and whether the posting schema declares them.

    Counts the objects and files with each key and type, over the latest version
    of every path.  Files that are not one object or an array of objects are left
    out.  The types are found before any shuffle.
    """
    kinds = F.transform(
        json_objects(F.col("body"), _ANY_OBJECT),
        lambda x: F.transform(
            F.map_entries(x), lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("type"))
        ),
    )
    rows = latest_per_path(posting_docs(spark, folder).select("path", "modification_time", kinds.alias("kinds")))
    rows = rows.select("path", F.explode("kinds").alias("pairs"))
    rows = rows.select("path", "pairs", F.posexplode("pairs").alias("at", "pair"))
    later = F.slice("pairs", F.col("at") + 2, F.size("pairs"))  # of a repeated key the last value counts
    rows = rows.where(~F.exists(later, lambda e: e["key"] == F.col("pair.key")))
    shape = F.regexp_extract("pair.type", "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    rows = rows.select("path", F.col("pair.key").alias("key"), F.coalesce(named[shape], F.lit("number")).alias("json_type"))
    numbers = [n for n, t in POSTING_FIELDS if t == DoubleType()]
    texts = [n for n, t in POSTING_FIELDS if t != DoubleType()]
    declared = (F.col("key").isin(numbers) & F.col("json_type").isin("number", "null")) | (
        F.col("key").isin(texts) & F.col("json_type").isin("string", "null")
    )
    per_file = rows.groupBy("key", "json_type", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("key", "json_type").agg(
        F.sum("n").alias("objects"), F.count(F.lit(1)).alias("files")
    ).select("key", "json_type", "objects", "files", declared.alias("declared"))


def quarantine_of(texts: DataFrame, docs: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Bad files of each format with their reason, each path judged by its first version.

    ``pdfs`` comes judged (``pdf_texts_judged``), one version per path.

    Reasons are computed on the map side, so the once-per-path shuffle moves a
    short reason instead of the file's text.
    """
    t = earliest_per_path(
        texts.select("path", "modification_time", text_reason(F.col("value")).alias("reason"))
    ).select(F.lit("text").alias("source_format"), "path", "modification_time", "reason")
    j = earliest_per_path(
        docs.select("path", "modification_time", json_reason(F.col("body")).alias("reason"))
    ).select(F.lit("json").alias("source_format"), "path", "modification_time", "reason")
    p = pdfs.select(F.lit("pdf").alias("source_format"), "path", "modification_time", "reason")
    bad = t.unionByName(j).unionByName(p).where(F.col("reason").isNotNull())
    return bad.select("source_format", F.col("path").alias("source_path"), "modification_time", "reason")


def quarantine_bad_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that yields no usable posting, with the reason, first version of each path."""
    blobs = earliest_per_path(
        pdf_blobs(spark, folder).where(pdf_admitted("path")).select("path", "modification_time", "content")
    )
    pdfs = pdf_texts_judged(blobs, FORM_FEED_TEXT, ["modification_time"])
    return quarantine_of(bulletin_texts(spark, folder), posting_docs(spark, folder), pdfs)


# --- inventory and cross-format matching -----------------------------------------


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily inventory of arriving files per folder: files, versions, bytes and repeats."""
    cols = ["path", "modification_time", "length"]
    arrivals = (
        bulletin_texts(spark, folder).select(*cols, F.lit("text").alias("source_format"))
        .unionByName(posting_docs(spark, folder).select(*cols, F.lit("json").alias("source_format")))
        .unionByName(pdf_blobs(spark, folder).select(*cols, F.lit("pdf").alias("source_format")))
    )
    versions = arrivals.groupBy(
        "source_format", utc_date(F.col("modification_time")).alias("day"), "path", "modification_time"
    ).agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("length"))
    return versions.groupBy("source_format", "day").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("path").alias("distinct_paths"),
        F.sum("length").alias("bytes"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
    )


def cross_format_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """JSON postings and text bulletins announcing the same class and opening date."""
    js = (
        P.parse_posting_json(posting_docs(spark, folder))
        .where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .select(F.col("source_path").alias("json_path"), "classcode", "start_date")
        .distinct()
    )
    rows = extract_fields(
        bulletin_texts(spark, folder), ["classcode", "start_date"], keep=["path", "modification_time"]
    )
    texts = (
        latest_per_path(rows)
        .where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .select(F.col("path").alias("text_path"), "classcode", "start_date")
    )
    return js.join(texts, ["classcode", "start_date"]).select(
        "json_path", "text_path", "classcode", "start_date"
    ).distinct()


# --- The same computations stated in SQL (DuckDB dialect), for cross-checking -------

SOURCE_GLOB_FILTER_SQL = r"""
SELECT DISTINCT path, ends_with(regexp_extract(path, '[^/]*$'), '.pdf') AS admitted
FROM pdf_blobs
"""

FILE_MANIFEST_SQL = r"""
WITH a AS (
  SELECT 'text' AS source_format, path, modification_time, length FROM bulletin_texts
  UNION ALL SELECT 'json', path, modification_time, length FROM posting_docs
  UNION ALL SELECT 'pdf', path, modification_time, length FROM pdf_blobs
),
v AS (
  SELECT source_format, (modification_time AT TIME ZONE 'UTC')::DATE AS day, path, modification_time,
         count(*) AS n, max(length) AS length
  FROM a GROUP BY ALL
)
SELECT source_format, day, sum(n)::BIGINT AS rows, count(DISTINCT path)::BIGINT AS distinct_paths,
       sum(length)::BIGINT AS bytes, (sum(n) - count(*))::BIGINT AS repeated
FROM v GROUP BY 1, 2
"""
