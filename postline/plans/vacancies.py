"""Bring the postings of all three formats together: one vocabulary, one record per vacancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions import vocabulary as V
from postline.operators.postings import parse_posting_json
from postline.plans.bulletins import latest_fields
from postline.plans.documents import postings_from_pdf
from postline.session import work_dir
from postline.sources.tables import landed_postings, posting_docs

#: Where two sources speak of one vacancy, the first of these formats counts.
PRECEDENCE = ("text", "json", "pdf")
VACANCY_FIELDS = ["classcode", "start_date", "position", "salary_start", "salary_end", "end_date", "application_location"]


def merge_postings(postings: DataFrame) -> DataFrame:
    """One record per (classcode, start_date) out of postings with ``source_format``, ``source_path`` and ``place``.

    Postings rank by format, then path, then place in the file.  Each field is that of the first
    posting that states it, the two salaries always from one posting.  Every column is a minimum,
    maximum or distinct count, so partial results merge: tasks send one row per vacancy and
    file, repeated rows change nothing and a vacancy copied very often meets no single task.
    Postings without a class code or opening date belong to no vacancy.
    """
    rank = F.array_position(F.array(*[F.lit(f) for f in PRECEDENCE]), F.col("source_format"))

    def first(value: Column) -> Column:
        stated = F.struct(rank.alias("format"), "source_path", "place", value.alias("value"))
        return F.min(F.when(value.isNotNull(), stated))["value"]

    both = F.col("salary_start").isNotNull() & F.col("salary_end").isNotNull()
    salaries = F.when(both, F.struct("salary_start", "salary_end"))
    present = [F.when(F.max(F.col("source_format") == f), F.lit(f)) for f in PRECEDENCE]
    merged = postings.where("classcode is not null and start_date is not null").groupBy("classcode", "start_date").agg(
        F.count_distinct("source_path").alias("documents"),
        F.concat_ws(",", *present).alias("formats"),
        first(F.col("position")).alias("position"),
        first(salaries).alias("salaries"),
        first(F.col("end_date")).alias("end_date"),
        first(F.col("application_location")).alias("application_location"),
        F.coalesce(F.min(salaries) != F.max(salaries), F.lit(False)).alias("salary_conflict"),
    )
    return merged.select(
        "classcode", "start_date", "documents", "formats", "position", "salaries.salary_start", "salaries.salary_end",
        "end_date", "application_location", "salary_conflict",
    )


def vacancy_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per vacancy, merged from text, JSON and PDF postings; says where their salaries disagree.

    Text and JSON files count in their latest version.  Fields are extracted before any shuffle.
    """
    place = F.lit(0).alias("place")
    text = latest_fields(spark, folder, VACANCY_FIELDS)
    text = text.select(*VACANCY_FIELDS, F.lit("text").alias("source_format"), F.col("path").alias("source_path"), place)

    docs = posting_docs(spark, folder)
    newest = docs.groupBy(F.col("path").alias("source_path")).agg(F.max("modification_time").alias("modification_time"))
    json = parse_posting_json(docs, keep=["modification_time"], place="place").where("corrupt_record is null")
    json = json.select(*VACANCY_FIELDS, "source_path", "place", "modification_time")
    json = json.join(newest, ["source_path", "modification_time"])
    json = json.select(*VACANCY_FIELDS, F.lit("json").alias("source_format"), "source_path", "place")

    pdf = postings_from_pdf(spark, folder).select(*VACANCY_FIELDS, "source_format", "source_path", place)
    return merge_postings(text.unionByName(json).unionByName(pdf))


def standardized(postings: DataFrame) -> DataFrame:
    """Postings of any format in one vocabulary: years as numbers, fixed labels, ordered salaries."""
    return postings.select(
        "source_format",
        "source_path",
        V.class_number(F.col("classcode")).alias("class_no"),
        F.least("salary_start", "salary_end").alias("salary_low"),
        F.greatest("salary_start", "salary_end").alias("salary_high"),
        "start_date",
        "end_date",
        V.years(F.col("experience_length")).alias("experience_years"),
        V.years(F.col("education_length")).alias("education_years"),
        V.school_type(F.col("school_type")).alias("school_type"),
        V.full_or_part_time(F.col("job_type")).alias("full_time_part_time"),
    )


def standardize_postings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the posting table and the JSON postings in one vocabulary and read the table back.

    One row per posting, repeats kept.  ``output`` names a new folder for the table.
    """
    json = parse_posting_json(posting_docs(spark, folder)).where("corrupt_record is null")
    json = json.withColumn("source_format", F.lit("json"))
    rows = standardized(landed_postings(spark, folder)).unionByName(standardized(json))
    target = output or work_dir(spark, "standard-postings")
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)
