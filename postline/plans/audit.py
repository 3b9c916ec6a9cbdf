"""Compare the posting table with what the landing folders hold now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators.components import stored
from postline.operators.rows import distinct_rows, row_digest
from postline.plans.bulletins import latest_fields
from postline.plans.documents import json_reason
from postline.schema import POSTING_FIELDS
from postline.session import work_dir
from postline.sources.pdf import FORM_FEED_TEXT, Decoder, pdf_admitted, pdf_to_text
from postline.sources.tables import bulletin_texts, landed_postings, pdf_blobs, posting_docs

COMPARED_FIELDS = [name for name, _ in POSTING_FIELDS]


def field_changes(pairs: DataFrame, old: str, new: str, fields: list[str]) -> Column:
    """The fields in which struct column ``new`` differs from ``old``: field, change, old and new value as text.

    ``change`` is ``filled`` (null before), ``lost`` (null now) or ``changed``.
    """

    def compare(field: str) -> Column:
        before, after = F.col(f"{old}.{field}"), F.col(f"{new}.{field}")
        kind = F.when(before.isNull(), "filled").when(after.isNull(), "lost").otherwise("changed")
        change = F.struct(
            F.lit(field).alias("field"), kind.alias("change"),
            before.cast("string").alias("old_value"), after.cast("string").alias("new_value"),
        )
        return F.when(~before.eqNullSafe(after), change)

    return F.filter(F.array(*[compare(f) for f in fields]), lambda x: x.isNotNull())


def reextraction_diff(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How the current rules would change the text postings of earlier runs, counted per field.

    Every differing value is written, with its path, field, old and new value, to ``output`` (a new
    folder; by default in the work folder).  The posting table is only read.  Strings
    compare exactly.  Landed rows whose path is gone are left out.
    """
    landed = landed_postings(spark, folder).where("source_format = 'text'")
    landed = distinct_rows(landed, ["source_path", *COMPARED_FIELDS])
    landed = landed.select(F.col("source_path").alias("path"), F.struct(*COMPARED_FIELDS).alias("old"))
    current = latest_fields(spark, folder, COMPARED_FIELDS).select("path", F.struct(*COMPARED_FIELDS).alias("new"))
    pairs = landed.join(current, "path")
    pairs = stored(pairs.select("path", field_changes(pairs, "old", "new", COMPARED_FIELDS).alias("changes")), "comparison")

    changes = pairs.select("path", F.inline("changes"))
    changes.write.parquet(output or work_dir(spark, "changed-values"))

    kinds = ["filled", "lost", "changed"]
    counts = changes.groupBy("field").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    total = pairs.agg(F.count(F.lit(1)).alias("pairs"))  # one row, whatever there is
    fields = total.select("pairs", F.explode(F.array(*[F.lit(f) for f in COMPARED_FIELDS])).alias("field"))
    rows = fields.join(counts, "field", "left").na.fill(0, kinds)
    return rows.select("field", "pairs", (F.col("pairs") - sum(F.col(k) for k in kinds)).alias("same"), *kinds)


def reconcile_landed_postings(spark: SparkSession, folder: str, decoder: Decoder | str = FORM_FEED_TEXT) -> DataFrame:
    """Files that never landed, landed before their last rewrite or are gone, next to those in order.

    One row per file that has landed or whose first version gives a posting.  ``status`` is ``missing``
    (never landed), ``orphan`` (landed, but no longer in its folder), ``outdated`` (written again
    after it landed) or ``current``.  ``repeated_rows`` counts its landed rows that equal another one in
    all columns.  Files are judged in the scan, so that no text is shuffled; the posting table is only read.
    """
    key = ["source_format", "source_path"]

    def arrivals(files: DataFrame, source_format: str, usable: Column) -> DataFrame:
        return files.select(
            F.lit(source_format).alias("source_format"), F.col("path").alias("source_path"), "modification_time",
            F.coalesce(usable, F.lit(False)).alias("usable"),
        )

    pdfs = pdf_to_text(pdf_blobs(spark, folder), decoder, keep=["modification_time"])
    files = arrivals(bulletin_texts(spark, folder), "text", F.col("value") != "")
    files = files.unionByName(arrivals(posting_docs(spark, folder), "json", json_reason(F.col("body")).isNull()))
    files = files.unionByName(arrivals(pdfs, "pdf", pdf_admitted("path") & F.col("text").isNotNull()))
    files = files.groupBy(*key).agg(
        F.min_by("usable", "modification_time").alias("due"), F.max("modification_time").alias("last_written"),
        F.lit(True).alias("present"),
    )

    landed = landed_postings(spark, folder)
    landed = landed.select(*key, "ingested_at", row_digest(landed.columns).alias("digest"))
    landed = landed.groupBy(*key, "digest").agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("last_landed"))
    landed = landed.groupBy(*key).agg(
        F.sum("n").alias("landed_rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.max("last_landed").alias("last_landed"),
    )

    both = files.join(landed, key, "full").where("due or landed_rows is not null")
    status = (
        F.when(F.col("landed_rows").isNull(), "missing").when(F.col("present").isNull(), "orphan")
        .when(F.col("last_written") > F.col("last_landed"), "outdated").otherwise("current")
    )
    rows = both.select(*key, status.alias("status"), "last_written", "last_landed", "landed_rows", "repeated_rows")
    return rows.na.fill(0, ["landed_rows", "repeated_rows"])
