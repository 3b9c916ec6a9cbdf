"""Reports over bulletins in the fuller layout.

They name lower classes whose experience counts, list requirements as an outline of sets and
lettered subsets, and close with a notice of who may sit the examination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.extract import extract_fields
from postline.functions.outline import conjunction, requirement_outline
from postline.operators.reachability import reachable
from postline.operators.versions import latest_per_path
from postline.sources.tables import exam_bulletins

#: From the opening words to the next whole word "basis", within one sentence.
ANNOUNCEMENT = r"(?iU)examination is to be given[^.]*?\bbasis\b"

#: A class whose experience is asked for.  Reading on from each opening finds every name up to its own end.
LOWER_CLASS = r"(?iU)\bexperience\s+as\s+an?\b(?=([^.,;]*?)\bwith\s+the\s+City\b)"


def announcements(text: Column) -> Column:
    """The wording of every announcement in a text, in upper case."""
    one_line = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.transform(F.regexp_extract_all(one_line, F.lit(ANNOUNCEMENT), F.lit(0)), F.upper)


def exam_type_of(wording: Column) -> Column:
    """The examination type that an announcement means; null where it names no known basis."""

    def names(basis: str) -> Column:
        return wording.rlike(rf"(?U)\b{basis}\b")

    between, everyone = names("INTERDEPARTMENTAL PROMOTIONAL"), names("OPEN COMPETITIVE")
    return (
        F.when(between & everyone, "OPEN_INT_PROM")
        .when(between, "INT_DEPT_PROM")
        .when(everyone, "OPEN")
        .when(names("DEPARTMENTAL PROMOTIONAL"), "DEPT_PROM")
    )


def exam_type_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Every announcement of an examination's basis, numbered per bulletin, and the type it means.

    Line breaks may fall anywhere in an announcement.  Its type is null where it
    names none of the known bases.  Announcements are found before the latest
    version of each path is picked, so texts are not shuffled.
    """
    found = announcements(F.col("value")).alias("found")
    rows = latest_per_path(exam_bulletins(spark, folder).select("path", "modification_time", found))
    rows = rows.select("path", F.posexplode("found").alias("at", "wording"))
    return rows.select("path", (F.col("at") + 1).alias("n"), "wording", exam_type_of(F.col("wording")).alias("exam_type"))


def latest_fields(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """The given fields of every path's latest version, extracted before the rows are shuffled."""
    rows = extract_fields(exam_bulletins(spark, folder), fields, keep=["path", "modification_time"])
    return latest_per_path(rows)


def class_name(text: Column) -> Column:
    """A class title in upper case with single spaces; null if empty."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " "))), F.lit(""))


def lower_classes(requirements: Column) -> Column:
    """Names of the classes whose experience the requirements (lines or one line) ask for."""
    names = F.regexp_extract_all(F.regexp_replace(requirements, "\n", " "), F.lit(LOWER_CLASS), F.lit(1))
    return F.transform(names, class_name)


def promotion_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps from a class to one that asks for experience in it (from_class, to_class), each once."""
    rows = latest_fields(spark, folder, ["position", "req"])
    title = class_name(F.regexp_replace("position", r" REVISED\z", ""))
    steps = rows.select(F.explode(lower_classes(F.col("req"))).alias("from_class"), title.alias("to_class"))
    return steps.where("from_class is not null and to_class is not null").distinct()


def promotion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every class that can be reached from another by promotions, and the fewest that it takes."""
    return reachable(promotion_steps(spark, folder), "from_class", "to_class")


def requirement_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Requirements of every bulletin, one row per lettered subset, numbered in text order."""
    rows = latest_fields(spark, folder, ["req"]).select("path", F.posexplode(requirement_outline(F.col("req"))).alias("at", "part"))
    return rows.select(
        "path", (F.col("at") + 1).alias("item"), "part.set_id", "part.subset_id", "part.stem", "part.text",
        conjunction(F.col("part.text")).alias("conjunction"),
    )
