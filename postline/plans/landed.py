"""Reports over the posting table (the Parquet table the ingest job appends to).

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame.  Rows equal in every column count once everywhere: a batch
appended twice must not double a count.  De-duplication shuffles only the
columns a report reads plus a digest of the rest (``distinct_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.operators.rows import distinct_rows
from postline.sources.tables import LANDED_POSTINGS, landed_postings, table_path
from postline.session import work_dir

DEFAULT_DATE = "2018-06-30"


def _landed(spark: SparkSession, folder: str, needed: list[str]) -> DataFrame:
    return distinct_rows(landed_postings(spark, folder), needed)


def _clean_title(df: DataFrame) -> DataFrame:
    title = F.coalesce(F.col("position"), F.col("file_name"))
    title = F.upper(F.regexp_replace(title, r"(?U)^\s+|\s+\z", ""))
    return df.withColumn("title", F.nullif(title, F.lit("")))


def titled_postings(landed: DataFrame) -> DataFrame:
    """Postings with an opening date and a cleaned ``title``."""
    return _clean_title(landed).where(
        F.col("title").isNotNull()
        & F.col("start_date").isNotNull()
        & ~((F.col("source_format") == "pdf") & F.col("position").isNull())
    )


def salary_ranges_of(landed: DataFrame) -> DataFrame:
    """Count, lowest start, highest end and mean midpoint per title and opening year.

    ``landed`` must already hold distinct rows with file_name, position,
    source_format, start_date, salary_start and salary_end.
    """
    rows = titled_postings(landed)
    midpoint = (F.col("salary_start") + F.col("salary_end")) / 2
    return rows.groupBy(
        F.col("title").alias("position"), F.year("start_date").alias("open_year")
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("salary_start").alias("lowest_start"),
        F.max("salary_end").alias("highest_end"),
        F.avg(midpoint).alias("mean_midpoint"),
    )


SALARY_RANGE_INPUT = ["file_name", "position", "source_format", "start_date", "salary_start", "salary_end"]


def salary_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Salary range offered per position and opening year."""
    return salary_ranges_of(_landed(spark, folder, SALARY_RANGE_INPUT))


def posting_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and distinct class codes per opening month."""
    rows = _landed(spark, folder, ["start_date", "classcode"]).where(F.col("start_date").isNotNull())
    return rows.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("classcode").alias("distinct_classes"),
    )


def deadline_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Postings closing per month, mean days open and inverted date pairs."""
    rows = _landed(spark, folder, ["start_date", "end_date"]).where(F.col("end_date").isNotNull())
    days = F.datediff("end_date", "start_date")
    ordered = F.col("start_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    return rows.groupBy(F.trunc("end_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("closing"),
        F.avg(F.when(ordered, days)).cast("double").alias("mean_days_open"),
        F.count(F.when(F.col("end_date") < F.col("start_date"), F.lit(1))).alias("inverted"),
    )


def open_postings_on_date(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Postings open for applications on ``date`` (open until filled counts as open)."""
    d = F.lit(date).cast("date")
    cols = ["source_path", "classcode", "position", "start_date", "end_date"]
    rows = distinct_rows(
        landed_postings(spark, folder).where(
            F.col("start_date").isNotNull()
            & (F.col("start_date") <= d)
            & (F.col("end_date").isNull() | (F.col("end_date") >= d))
        ),
        cols,
    )
    return rows.select(*cols)


def deadline_within_days(
    spark: SparkSession, folder: str, date: str = DEFAULT_DATE, days: int = 14
) -> DataFrame:
    """Postings whose deadline falls within ``days`` days after ``date``, soonest first."""
    d = F.lit(date).cast("date")
    end = F.date_add(d, days)
    rows = distinct_rows(
        landed_postings(spark, folder).where(F.col("end_date").between(d, end)),
        ["source_path", "classcode", "end_date"],
    )
    return rows.select(
        "source_path", "classcode", "end_date", F.datediff("end_date", d).alias("days_left")
    ).orderBy("days_left", "source_path")


def application_channel_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Online versus mail-or-in-person postings per opening year."""
    rows = _landed(spark, folder, ["start_date", "application_location"]).where(
        F.col("start_date").isNotNull()
    )
    return rows.groupBy(F.year("start_date").alias("open_year"), "application_location").agg(
        F.count(F.lit(1)).alias("postings")
    )


def days_open_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of days open in weekly buckets (negative buckets for inverted dates)."""
    rows = _landed(spark, folder, ["start_date", "end_date"]).where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    days = F.datediff("end_date", "start_date")
    return (
        rows.select(days.alias("days"))
        .groupBy(F.floor(F.col("days") / 7).cast("int").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )


def latest_posting_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent posting of each class with its salary range.

    Latest start date wins, then latest ingestion, then the smallest path.  A
    single aggregation with map-side partial results: a class code that
    appears in a large share of postings is reduced in every task before the
    shuffle.
    """
    cols = ["classcode", "start_date", "salary_start", "salary_end", "source_path", "ingested_at"]
    rows = _landed(spark, folder, cols).where(
        F.col("classcode").isNotNull() & F.col("start_date").isNotNull()
    )
    order = F.struct(
        (-F.unix_date("start_date")).alias("d"),
        (-F.unix_micros("ingested_at")).alias("t"),
        F.col("source_path").alias("p"),
    )
    best = F.min_by(F.struct("start_date", "salary_start", "salary_end", "source_path"), order)
    return rows.groupBy("classcode").agg(best.alias("b"), F.count(F.lit(1)).alias("postings")).select(
        "classcode", "b.start_date", "b.salary_start", "b.salary_end", "b.source_path", "postings"
    )


def salary_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each class's salary range over successive postings, as validity intervals.

    One posting per (class, opening date) is kept first, by an aggregation with
    map-side reduction, so the window that follows sees at most one row per
    class and day even when a class dominates the table.
    """
    cols = ["classcode", "start_date", "salary_start", "salary_end", "source_path", "ingested_at"]
    rows = _landed(spark, folder, cols).where(
        F.col("classcode").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("salary_start").isNotNull()
        & F.col("salary_end").isNotNull()
    )
    order = F.struct((-F.unix_micros("ingested_at")).alias("t"), F.col("source_path").alias("p"))
    per_day = rows.groupBy("classcode", "start_date").agg(
        F.min_by(F.struct("salary_start", "salary_end"), order).alias("s")
    ).select("classcode", "start_date", "s.salary_start", "s.salary_end")
    w = Window.partitionBy("classcode").orderBy("start_date")
    changed = (F.lag("salary_start").over(w).isNull()) | (
        (F.lag("salary_start").over(w) != F.col("salary_start"))
        | (F.lag("salary_end").over(w) != F.col("salary_end"))
    )
    versions = per_day.withColumn("_new", F.when(changed, 1).otherwise(0)).withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = versions.groupBy("classcode", "_version").agg(
        F.min("start_date").alias("valid_from"),
        F.first("salary_start").alias("salary_start"),
        F.first("salary_end").alias("salary_end"),
        F.count(F.lit(1)).alias("postings"),
    )
    w2 = Window.partitionBy("classcode").orderBy("valid_from")
    return merged.select(
        "classcode",
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
        "salary_start",
        "salary_end",
        "postings",
    )


def salary_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of starting salary per opening year.

    ``percentile_approx`` keeps a mergeable quantile sketch per year, so the
    per-year state is bounded by ``accuracy`` however many postings a year has.
    """
    rows = _landed(spark, folder, ["salary_start", "start_date"]).where(
        F.col("salary_start").isNotNull() & F.col("start_date").isNotNull()
    )
    q = F.percentile_approx("salary_start", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        rows.groupBy(F.year("start_date").alias("open_year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "open_year",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p90"),
        )
    )


VALIDATION_RULES = [
    "salary_inverted",
    "salary_missing",
    "dates_inverted",
    "start_missing",
    "classcode_format",
    "list_rendering",
]


def posting_violations(landed: DataFrame) -> DataFrame:
    """One row per (source_path, ingested_at, rule) that a posting row breaks."""
    checks = {
        "salary_inverted": F.col("salary_start") > F.col("salary_end"),
        "salary_missing": F.col("salary_start").isNull() | F.col("salary_end").isNull(),
        "dates_inverted": F.col("end_date") < F.col("start_date"),
        "start_missing": F.col("start_date").isNull(),
        "classcode_format": F.col("classcode").isNull() | ~F.col("classcode").rlike(r"^[0-9]{4}\z"),
        "list_rendering": F.col("notes").startswith("[")
        | F.col("duties").startswith("[")
        | F.col("selection").startswith("["),
    }
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    )
    return (
        landed.select("source_path", "ingested_at", F.explode(broken).alias("rule"))
        .distinct()
    )


VALIDATION_INPUT = [
    "source_path",
    "ingested_at",
    "salary_start",
    "salary_end",
    "start_date",
    "end_date",
    "classcode",
    "notes",
    "duties",
    "selection",
]


def validate_postings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the violations table (one row per broken rule) and return it read back."""
    rows = landed_postings(spark, folder).select(*VALIDATION_INPUT)
    violations = posting_violations(rows)
    target = output or work_dir(spark, "posting-violations")
    violations.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def export_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write salary ranges as CSV with a header for dashboards; return the file read back.

    Text is quoted and quotes escaped by doubling, so commas, quotes and line
    breaks inside titles survive the round trip.
    """
    result = salary_ranges(spark, folder)
    target = output or work_dir(spark, "salary-ranges-csv")
    options = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "quoteAll": "false"}
    result.write.mode("overwrite").options(**options).csv(target)
    schema = (
        "position string, open_year int, postings bigint, lowest_start double, "
        "highest_end double, mean_midpoint double"
    )
    return spark.read.options(**options).schema(schema).csv(target)


def catalog_table(
    spark: SparkSession, folder: str, name: str = "posting_table", location: str | None = None
) -> DataFrame:
    """Register the posting table by name, where it lies, and read it by name.

    ``location`` names another posting table than that of ``folder``.  Nothing is
    copied: files appended there later are seen after ``refresh_table``.
    """
    register_table(spark, name, location or table_path(folder, LANDED_POSTINGS))
    return spark.table(name)


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Register (or re-point) a catalog table over a Parquet folder.

    Only a name that points at files elsewhere is re-pointed; a table that owns its files, or a
    view, of that name is left alone and raises an error.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is already in use ({kind.lower()})")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def refresh_table(spark: SparkSession, name: str) -> None:
    """Make files appended to a registered table's folder visible to the next read."""
    spark.catalog.refreshTable(name)


DEFAULT_POSTINGS_SQL = """
SELECT source_format,
       year(start_date) AS open_year,
       count(*) AS postings,
       count(DISTINCT classcode) AS classes,
       avg(salary_end - salary_start) AS mean_salary_spread
FROM postings
GROUP BY source_format, year(start_date)
"""


def sql_postings(spark: SparkSession, folder: str, sql: str = DEFAULT_POSTINGS_SQL) -> DataFrame:
    """Run analyst SQL over the posting table, visible to it as ``postings``."""
    landed_postings(spark, folder).createOrReplaceTempView("postings")
    return spark.sql(sql)


# --- The same reports stated in SQL (DuckDB dialect), for cross-checking -------------
# Each reads the posting table as a view named landed_postings.

POSTING_TREND_SQL = """
SELECT date_trunc('month', start_date)::DATE AS month,
       count(*)::BIGINT AS postings,
       count(DISTINCT classcode)::BIGINT AS distinct_classes
FROM (SELECT DISTINCT * FROM landed_postings)
WHERE start_date IS NOT NULL
GROUP BY 1
"""

SALARY_RANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM landed_postings),
t AS (
  SELECT *, NULLIF(upper(regexp_replace(coalesce(position, file_name), '^\\s+|\\s+$', '', 'g')), '') AS title
  FROM r
)
SELECT title AS position,
       year(start_date)::INT AS open_year,
       count(*)::BIGINT AS postings,
       min(salary_start) AS lowest_start,
       max(salary_end) AS highest_end,
       avg((salary_start + salary_end) / 2) AS mean_midpoint
FROM t
WHERE title IS NOT NULL AND start_date IS NOT NULL
  AND NOT (source_format = 'pdf' AND position IS NULL)
GROUP BY 1, 2
"""

DEADLINE_TREND_SQL = """
SELECT date_trunc('month', end_date)::DATE AS month,
       count(*)::BIGINT AS closing,
       avg(CASE WHEN start_date IS NOT NULL AND start_date <= end_date THEN end_date - start_date END)::DOUBLE
         AS mean_days_open,
       count(*) FILTER (WHERE end_date < start_date)::BIGINT AS inverted
FROM (SELECT DISTINCT * FROM landed_postings)
WHERE end_date IS NOT NULL
GROUP BY 1
"""

OPEN_POSTINGS_ON_DATE_SQL = """
SELECT source_path, classcode, position, start_date, end_date
FROM (SELECT DISTINCT * FROM landed_postings)
WHERE start_date IS NOT NULL AND start_date <= DATE '2018-06-30'
  AND (end_date IS NULL OR end_date >= DATE '2018-06-30')
"""

DEADLINE_WITHIN_DAYS_SQL = """
SELECT source_path, classcode, end_date, (end_date - DATE '2018-06-30')::INT AS days_left
FROM (SELECT DISTINCT * FROM landed_postings)
WHERE end_date BETWEEN DATE '2018-06-30' AND DATE '2018-06-30' + 14
"""

APPLICATION_CHANNEL_BY_YEAR_SQL = """
SELECT year(start_date)::INT AS open_year, application_location, count(*)::BIGINT AS postings
FROM (SELECT DISTINCT * FROM landed_postings)
WHERE start_date IS NOT NULL
GROUP BY 1, 2
"""

DAYS_OPEN_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT (end_date - start_date) AS days
  FROM (SELECT DISTINCT * FROM landed_postings)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT floor(days / 7.0)::INT AS bucket, count(*)::BIGINT AS postings,
       min(days)::INT AS min_days, max(days)::INT AS max_days
FROM d GROUP BY 1
"""

LATEST_POSTING_PER_CLASS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM landed_postings WHERE classcode IS NOT NULL AND start_date IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY classcode ORDER BY start_date DESC, ingested_at DESC, source_path) AS rn,
         count(*) OVER (PARTITION BY classcode) AS n
  FROM r
)
SELECT classcode, start_date, salary_start, salary_end, source_path, n::BIGINT AS postings
FROM ranked WHERE rn = 1
"""

SALARY_CHANGE_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM landed_postings
  WHERE classcode IS NOT NULL AND start_date IS NOT NULL AND salary_start IS NOT NULL AND salary_end IS NOT NULL
),
d AS (
  SELECT classcode, start_date, salary_start, salary_end FROM (
    SELECT *, row_number() OVER (PARTITION BY classcode, start_date ORDER BY ingested_at DESC, source_path) AS rn
    FROM r
  ) WHERE rn = 1
),
g AS (
  SELECT *, CASE WHEN lag(salary_start) OVER w = salary_start AND lag(salary_end) OVER w = salary_end
                 THEN 0 ELSE 1 END AS new_version
  FROM d WINDOW w AS (PARTITION BY classcode ORDER BY start_date)
),
v AS (
  SELECT *, sum(new_version) OVER (PARTITION BY classcode ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS version
  FROM g
),
m AS (
  SELECT classcode, version, min(start_date) AS valid_from, any_value(salary_start) AS salary_start,
         any_value(salary_end) AS salary_end, count(*)::BIGINT AS postings
  FROM v GROUP BY 1, 2
)
SELECT classcode, valid_from, lead(valid_from) OVER (PARTITION BY classcode ORDER BY valid_from) AS valid_to,
       salary_start, salary_end, postings
FROM m
"""

VALIDATE_POSTINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM landed_postings)
SELECT DISTINCT source_path, ingested_at, rule FROM (
  SELECT source_path, ingested_at, 'salary_inverted' AS rule FROM r WHERE salary_start > salary_end
  UNION ALL SELECT source_path, ingested_at, 'salary_missing' FROM r
    WHERE salary_start IS NULL OR salary_end IS NULL
  UNION ALL SELECT source_path, ingested_at, 'dates_inverted' FROM r WHERE end_date < start_date
  UNION ALL SELECT source_path, ingested_at, 'start_missing' FROM r WHERE start_date IS NULL
  UNION ALL SELECT source_path, ingested_at, 'classcode_format' FROM r
    WHERE classcode IS NULL OR NOT regexp_full_match(classcode, '[0-9]{4}')
  UNION ALL SELECT source_path, ingested_at, 'list_rendering' FROM r
    WHERE starts_with(notes, '[') OR starts_with(duties, '[') OR starts_with(selection, '[')
)
"""

CATALOG_TABLE_SQL = "SELECT * FROM landed_postings"
