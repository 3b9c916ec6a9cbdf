"""Keep the dashboard's report tables up to date while postings arrive.

Every micro-batch adds its own partial counts, minima, maxima and sums to those of the batches before;
earlier postings are never read again.  The stream's state remembers a digest of every posting,
so that a row repeated in a later batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.operators.rows import row_digest
from postline.plans.landed import titled_postings
from postline.session import state_by_cores
from postline.sources.files import path_exists
from postline.streaming.ingest import current_version, publish

_READ = ["file_name", "position", "classcode", "source_format", "start_date", "end_date", "salary_start", "salary_end"]
_KEYS = ["report", "period", "position", "classcode"]
_PARTIAL = (
    "report string, period date, position string, classcode string, n bigint, low double, high double, "
    "total double, parts bigint, inverted bigint, batch bigint"
)


def partial_reports(postings: DataFrame) -> DataFrame:
    """What distinct postings add to each report: rows of ``_PARTIAL`` but for ``batch``."""
    month = F.trunc("start_date", "month").alias("period")
    trend = postings.where("start_date is not null").groupBy(month, "classcode").agg(F.count(F.lit(1)).alias("n"))

    middle = (F.col("salary_start") + F.col("salary_end")) / 2
    opening_year = F.trunc("start_date", "year").alias("period")
    salaries = titled_postings(postings).groupBy(F.col("title").alias("position"), opening_year).agg(
        F.count(F.lit(1)).alias("n"), F.min("salary_start").alias("low"), F.max("salary_end").alias("high"),
        F.sum(middle).alias("total"), F.count(middle).alias("parts"),
    )

    days = F.when(F.col("start_date") <= F.col("end_date"), F.datediff("end_date", "start_date"))
    closing_month = F.trunc("end_date", "month").alias("period")
    deadlines = postings.where("end_date is not null").groupBy(closing_month).agg(
        F.count(F.lit(1)).alias("n"), F.sum(days).cast("double").alias("total"), F.count(days).alias("parts"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("inverted"),
    )
    parts = [("posting_trend", trend), ("salary_ranges", salaries), ("deadline_trend", deadlines)]
    named = [df.withColumn("report", F.lit(name)) for name, df in parts]
    return named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True)


def merged(partials: DataFrame) -> DataFrame:
    """Partial rows of equal keys as one; merging in any order and grouping gives the same."""
    sums = [F.sum(c).alias(c) for c in ("n", "total", "parts", "inverted")]
    return partials.groupBy(*_KEYS).agg(F.min("low").alias("low"), F.max("high").alias("high"), *sums)


def finished(partials: DataFrame) -> dict[str, DataFrame]:
    """The report tables, with the columns of the batch queries of the same names."""

    def of(name: str, *keys: str) -> DataFrame:
        mean = F.sum("total") / F.nullif(F.sum("parts"), F.lit(0))
        return partials.where(F.col("report") == name).groupBy(*keys).agg(
            F.sum("n").alias("n"), F.count("classcode").alias("classes"), F.min("low").alias("low"),
            F.max("high").alias("high"), mean.alias("mean"), F.sum("inverted").alias("inverted"),
        )

    month = F.col("period").alias("month")
    return {
        "posting_trend": of("posting_trend", "period").select(
            month, F.col("n").alias("postings"), F.col("classes").alias("distinct_classes")
        ),
        "salary_ranges": of("salary_ranges", "position", "period").select(
            "position", F.year("period").alias("open_year"), F.col("n").alias("postings"), F.col("low").alias("lowest_start"),
            F.col("high").alias("highest_end"), F.col("mean").alias("mean_midpoint"),
        ),
        "deadline_trend": of("deadline_trend", "period").select(
            month, F.col("n").alias("closing"), F.col("mean").alias("mean_days_open"), "inverted"
        ),
    }


def _has_version(spark: SparkSession, table_root: str) -> bool:
    return path_exists(spark, f"{table_root.rstrip('/')}/_CURRENT")


def add_batch(postings: DataFrame, number: int, table_root: str) -> None:
    """Merge one batch of postings not seen before into the reports at ``table_root``.

    All tables switch together.  The number of the last batch is stored with them: a batch that is
    delivered again after a failure is already counted and changes nothing.
    """
    spark = postings.sparkSession
    partials = partial_reports(postings)
    if _has_version(spark, table_root):
        before = spark.read.schema(_PARTIAL).parquet(f"{current_version(spark, table_root)}/partials")
        last = before.agg(F.max("batch")).first()[0]
        if last is not None and last >= number:
            return
        partials = partials.unionByName(before.drop("batch"))

    def write(version: str) -> None:
        merged(partials).withColumn("batch", F.lit(number).cast("bigint")).write.parquet(f"{version}/partials")
        for name, table in finished(spark.read.schema(_PARTIAL).parquet(f"{version}/partials")).items():
            table.write.parquet(f"{version}/{name}")

    publish(spark, table_root, write)


def start_live_reports(
    postings: DataFrame, table_root: str, checkpoint: str, *, trigger: str = "1 minute", available_now: bool = False
) -> StreamingQuery:
    """Start the stream that keeps the reports at ``table_root`` current.

    ``postings`` is a streaming DataFrame of the posting table.  Table and checkpoint belong together: a
    new checkpoint needs a new table.  Versions that readers no longer use may be deleted from outside.
    """
    rows = postings.select(*_READ, row_digest(postings.columns).alias("digest")).dropDuplicates(["digest"]).drop("digest")
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: add_batch(batch, number, table_root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    with state_by_cores(postings.sparkSession):
        return writer.start()


def report(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """The current ``posting_trend``, ``salary_ranges`` or ``deadline_trend``."""
    return spark.read.parquet(f"{current_version(spark, table_root)}/{name}")


def all_reports(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows of all three reports in one table, from one version."""
    version = current_version(spark, table_root)
    trend, salaries, deadlines = (
        spark.read.parquet(f"{version}/{name}").withColumn("report", F.lit(name))
        for name in ("posting_trend", "salary_ranges", "deadline_trend")
    )
    salaries = salaries.withColumn("period", F.make_date("open_year", F.lit(1), F.lit(1))).drop("open_year")
    deadlines = deadlines.withColumnsRenamed({"month": "period", "closing": "postings"})
    rows = trend.withColumnRenamed("month", "period").unionByName(salaries, allowMissingColumns=True)
    return rows.unionByName(deadlines, allowMissingColumns=True).select(
        "report", "period", "position", "postings", "distinct_classes", "lowest_start", "highest_end", "mean_midpoint",
        "mean_days_open", "inverted",
    )
