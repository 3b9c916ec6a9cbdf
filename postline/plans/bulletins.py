"""Per-field extraction and reports over the table of arrived text bulletins.

Fields are always extracted on the map side, before any shuffle, so a report
that needs three fields shuffles those three fields and the path, never the
multi-kilobyte bulletin text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.functions import rules as R
from postline.functions import text as TX
from postline.functions.extract import extract_fields
from postline.operators.postings import postings_from_text as _postings_from_text
from postline.operators.rows import rank_by_count, utc_date
from postline.operators.versions import earliest_per_path, latest_per_path
from postline.schema import POSTING_COLUMNS, TEXT_FIELDS
from postline.sources.tables import bulletin_texts

ROW_KEYS = ["path", "modification_time"]


# --- one field per row -------------------------------------------------------


def extract_field(
    spark: SparkSession, folder: str, fields: Sequence[str], profile: str = "intended"
) -> DataFrame:
    """``path, modification_time`` and the given fields for every bulletin row."""
    return extract_fields(bulletin_texts(spark, folder), fields, profile=profile, keep=ROW_KEYS)


def _single(field: str, profile: str = "intended", rename: str | None = None):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        df = extract_field(spark, folder, [field], profile)
        if rename:
            df = df.withColumnRenamed(field, rename)
        return df

    run.__name__ = f"extract_{field}_{profile}"
    run.__doc__ = f"Every bulletin row with its {field!r} by the {profile} rule."
    return run


extract_file_name = _single("file_name")
extract_position = _single("position")
extract_classcode = _single("classcode")
extract_start_date = _single("start_date")
extract_end_date = _single("end_date")
extract_requirements = _single("req")
extract_notes = _single("notes")
extract_duties = _single("duties")
extract_selection = _single("selection")
extract_experience = _single("experience_length")
extract_education = _single("education_length")
extract_application_location = _single("application_location")
extract_job_type = _single("job_type")
extract_school_type = _single("school_type")

extract_file_name_literal = _single("file_name", "literal")
extract_position_literal = _single("position", "literal")
extract_classcode_literal = _single("classcode", "literal")
extract_start_date_literal = _single("start_date", "literal")
extract_end_date_literal = _single("end_date", "literal")
extract_requirements_literal = _single("req_rule", "literal", rename="req")
extract_notes_literal = _single("notes", "literal")
extract_duties_literal = _single("duties", "literal")
extract_selection_literal = _single("selection", "literal")
extract_experience_literal = _single("experience_length", "literal")
extract_education_literal = _single("education_length", "literal")
extract_application_location_literal = _single("application_location", "literal")


def extract_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest amount of each bulletin's salary section."""
    return extract_field(spark, folder, ["salary_start", "salary_end"])


def extract_salary_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Salary by the shipped single-line pattern, inversions and misses included."""
    return extract_field(spark, folder, ["salary_start", "salary_end"], "literal")


def postings_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The intended posting record for every bulletin row, none dropped."""
    return _postings_from_text(bulletin_texts(spark, folder)).select(*POSTING_COLUMNS)


def extract_custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The record plus user extractors, evaluated in the same projection.

    The example extractors count the numbered requirement lines and pull the
    first e-mail-like contact out of the bulletin.
    """
    custom = {
        "requirement_items": lambda doc: F.size(
            TX.capture_all(TX.section(doc, R.REQUIREMENTS_HEADING, R.STOP_HEADINGS), r"(?m)^[ \t]*(\d+)\.")
        ),
        "contact_email": lambda doc: TX.capture(doc, r"([\w.+-]+@[\w-]+(?:\.[\w-]+)+)"),
    }
    return _postings_from_text(bulletin_texts(spark, folder), custom=custom)


# --- reports -------------------------------------------------------------------


def latest_fields(spark: SparkSession, folder: str, fields: Sequence[str], skip_empty: bool = False) -> DataFrame:
    """Each path once (its latest row) with the given intended fields.

    Fields are extracted before the de-duplicating shuffle, which then moves
    only the path, the time and the fields.
    """
    src = bulletin_texts(spark, folder)
    extra = ["_empty"] if skip_empty else []
    if skip_empty:
        src = src.withColumn("_empty", F.col("value") == "")
    rows = extract_fields(src, fields, keep=[*ROW_KEYS, *extra])
    latest = latest_per_path(rows)
    if skip_empty:
        latest = latest.where(~F.col("_empty")).drop("_empty")
    return latest


def top_titles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most posted titles (ties at the boundary kept) with their rank."""
    titles = latest_fields(spark, folder, ["position"]).where(F.col("position").isNotNull())
    counts = titles.groupBy("position").agg(F.count(F.lit(1)).alias("postings"))
    return rank_by_count(counts, "postings", k).select("position", "postings", "rank")


def selection_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each selection stage, bulletins using it, and its share."""
    src = bulletin_texts(spark, folder)
    stages = src.select(
        *ROW_KEYS, R.selection_stages(TX.strip_cr(F.col("value"))).alias("stages")
    )
    latest = latest_per_path(stages)
    with_stages = latest.where(F.size("stages") > 0)
    total = with_stages.agg(F.count(F.lit(1)).alias("_total"))
    per_path = with_stages.select("path", F.explode("stages").alias("stage")).groupBy("path", "stage").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_stage = per_path.groupBy("stage").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("bulletins")
    )
    return per_stage.crossJoin(F.broadcast(total)).select(
        "stage", "occurrences", "bulletins", (F.col("bulletins") / F.col("_total")).alias("share")
    )


def _number_word_value(word: Column) -> Column:
    """1 to 10 for the number words one..ten in any case, else null."""
    pairs = [x for i, w in enumerate(R.NUMBER_WORDS.split("|"), 1) for x in (F.lit(w), F.lit(i))]
    return F.create_map(*pairs)[F.lower(word)]


def experience_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bulletins and mean salary range per required years of full-time experience."""
    rows = latest_fields(
        spark, folder, ["experience_length", "salary_start", "salary_end"], skip_empty=True
    )
    years = _number_word_value(F.col("experience_length")).cast("int")
    return rows.groupBy(years.alias("years")).agg(
        F.count(F.lit(1)).alias("bulletins"),
        F.avg("salary_start").alias("mean_salary_start"),
        F.avg("salary_end").alias("mean_salary_end"),
    )


def education_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bulletins by required school type within each opening year."""
    rows = latest_fields(spark, folder, ["start_date", "school_type"], skip_empty=True)
    counts = rows.groupBy(F.year("start_date").alias("open_year"), "school_type").agg(
        F.count(F.lit(1)).alias("bulletins")
    )
    per_year = Window.partitionBy("open_year")
    return counts.select(
        "open_year",
        "school_type",
        "bulletins",
        (F.col("bulletins") / F.sum("bulletins").over(per_year)).alias("share"),
    )


COVERAGE_FIELDS = TEXT_FIELDS


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, how many bulletins the intended rule found a value in, and the share."""
    rows = latest_fields(spark, folder, COVERAGE_FIELDS, skip_empty=True)
    counts = rows.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f)).alias(f) for f in COVERAGE_FIELDS]
    )
    stacked = counts.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("found")) for f in COVERAGE_FIELDS])
        ).alias("c"),
    )
    return stacked.select(
        "c.field", "c.found", (F.col("c.found") / F.col("_n")).alias("share")
    )


def classcode_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Class codes printed with two or more titles, with the most common title."""
    rows = latest_fields(spark, folder, ["classcode", "position"])
    title = F.upper(F.regexp_replace("position", r" REVISED\z", ""))
    pairs = rows.select("classcode", title.alias("title")).where(
        F.col("classcode").isNotNull() & F.col("title").isNotNull()
    )
    per_title = pairs.groupBy("classcode", "title").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_title.groupBy("classcode").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("n").alias("bulletins"),
        F.min_by("title", F.struct((-F.col("n")).alias("n"), F.col("title").alias("t"))).alias("top_title"),
    )
    return per_code.where(F.col("titles") >= 2)


def rewritten_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths written again after first arrival, with the first and last salary end."""
    rows = extract_fields(bulletin_texts(spark, folder), ["salary_end"], keep=ROW_KEYS)
    per_path = rows.groupBy("path").agg(
        F.count_distinct("modification_time").alias("versions"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"),
        F.min_by("salary_end", "modification_time").alias("first_salary_end"),
        F.max_by("salary_end", "modification_time").alias("last_salary_end"),
    )
    return per_path.where(F.col("versions") >= 2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose latest text is byte-identical to another path's.

    Texts are compared by SHA-256 digest and length, so the grouping shuffle
    moves 40 bytes per file instead of the text.  Copy groups are summarised
    with map-side partial aggregation; the join back is a sort-merge join whose
    skewed partitions (one text copied very often) adaptive execution splits.
    """
    src = bulletin_texts(spark, folder).where(F.col("value") != "")
    digests = src.select(
        *ROW_KEYS, F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("chars")
    )
    latest = latest_per_path(digests)
    groups = (
        latest.groupBy("digest", "chars")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("group_path"))
        .where(F.col("copies") >= 2)
    )
    return latest.join(groups, ["digest", "chars"]).select("path", "group_path", "copies")


def late_arrivals(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Bulletins that arrived more than ``days`` days after their opening date."""
    rows = extract_fields(bulletin_texts(spark, folder), ["start_date"], keep=ROW_KEYS)
    first = earliest_per_path(rows)
    late = F.datediff(utc_date(F.col("modification_time")), F.col("start_date"))
    return first.where(F.col("start_date").isNotNull() & (late > days)).select(
        "path", "start_date", F.col("modification_time").alias("arrival"), late.cast("int").alias("days_late")
    )


def _letter_runs(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(r"(\p{L}+)"), 1)


def keyword_search(
    spark: SparkSession, folder: str, words: Sequence[str] = ("inspects", "storage")
) -> DataFrame:
    """Bulletins whose duties contain every given word as a whole word, any case."""
    wanted = [w.lower() for w in words]
    rows = latest_fields(spark, folder, ["duties", "position", "classcode"])
    tokens = F.split(F.lower(F.col("duties")), r"[^\p{L}\p{N}]+")
    cond = F.lit(True)
    for w in wanted:
        cond = cond & F.array_contains(tokens, w)
    return rows.where(F.col("duties").isNotNull() & cond).select("path", "position", "classcode")


def duties_term_frequency(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words in duties (ties kept), with the bulletins using each."""
    rows = latest_fields(spark, folder, ["duties"]).where(F.col("duties").isNotNull())
    words = rows.select(F.transform(_letter_runs(F.col("duties")), lambda run: F.lower(run)).alias("words"))
    # A path is one row, so its distinct words count its bulletin: no need to group by word and path.
    every = F.transform("words", lambda word: F.struct(word.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("bulletin")))
    once = F.transform(
        F.array_distinct("words"), lambda word: F.struct(word.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("bulletin"))
    )
    used = words.select(F.inline(F.concat(every, once)))
    per_word = used.groupBy("word").agg(F.sum("n").alias("occurrences"), F.sum("bulletin").alias("bulletins"))
    return rank_by_count(per_word, "occurrences", k).select("word", "occurrences", "bulletins")


def approx_distinct_titles(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles and class codes per opening year (HyperLogLog++)."""
    rows = latest_fields(spark, folder, ["start_date", "position", "classcode"])
    return rows.groupBy(F.year("start_date").alias("open_year")).agg(
        F.approx_count_distinct("position", rsd).alias("titles"),
        F.approx_count_distinct("classcode", rsd).alias("classes"),
    )


def requirement_sets_of(rows: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Split a ``req`` column (trimmed lines) into numbered sets: set_id, text, conjunction.

    Each set is one numbered line plus the unnumbered lines after it; text
    before the first numbered line is not a set.  Pure row-local work.
    """
    chunks = rows.select(*keep, F.posexplode(F.split("req", r"\n(?=\d+\.)")).alias("pos", "chunk"))
    numbered = chunks.where(F.col("chunk").rlike(r"^\d+\."))
    set_id = F.regexp_extract("chunk", r"^(\d+)\.", 1).try_cast("int")
    body = F.regexp_replace(F.regexp_replace("chunk", r"^\d+\.", ""), r"\n", " ")
    body = F.regexp_replace(body, r"(?U)^\s+|\s+\z", "")
    conj = F.lower(F.regexp_extract(body, r"(?i)[;,]\s*(and|or)\z", 1))
    return numbered.select(
        *keep,
        set_id.alias("set_id"),
        body.alias("text"),
        F.nullif(conj, F.lit("")).alias("conjunction"),
    )


def requirement_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered requirement sets of each bulletin, with their connecting word."""
    rows = latest_fields(spark, folder, ["req"]).where(F.col("req").isNotNull())
    return requirement_sets_of(rows)


def salary_ranges_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Salary range per position and opening year, straight from the bulletin texts.

    Each path counts once (its latest version).  Only the four fields the
    report needs are extracted and shuffled.
    """
    from postline.plans.landed import salary_ranges_of

    rows = latest_fields(spark, folder, ["position", "start_date", "salary_start", "salary_end"])
    return salary_ranges_of(
        rows.select(
            F.col("position").alias("file_name"),
            "position",
            F.lit("text").alias("source_format"),
            "start_date",
            "salary_start",
            "salary_end",
        )
    )


# --- Some of the rules stated in SQL (DuckDB dialect), for cross-checking ------------
# Each reads the landing table as a view named bulletin_texts.

EXTRACT_CLASSCODE_SQL = r"""
SELECT path, modification_time,
       NULLIF(regexp_extract(replace(value, chr(13), ''), '(?i)Class\s+Code:\s*(\d+)', 1), '') AS classcode
FROM bulletin_texts
"""

EXTRACT_APPLICATION_LOCATION_SQL = r"""
SELECT path, modification_time,
       CASE WHEN regexp_matches(value, '(?i)Applications? will (?:only )?be accepted on-?line') THEN 'Online'
            ELSE 'Mail or In Person' END AS application_location
FROM bulletin_texts
"""

EXTRACT_EXPERIENCE_SQL = r"""
SELECT path, modification_time,
       NULLIF(regexp_extract(replace(value, chr(13), ''),
         '(?i)\b(one|two|three|four|five|six|seven|eight|nine|ten)\s+years?\s+of\s+full[-\s]time', 1), '')
         AS experience_length
FROM bulletin_texts
"""

EXTRACT_EDUCATION_SQL = r"""
SELECT path, modification_time,
       NULLIF(regexp_extract(replace(value, chr(13), ''),
         '(?i)\b(one|two|three|four|five|six|seven|eight|nine|ten)[-\s]years?\s(?:college|university)', 1), '')
         AS education_length
FROM bulletin_texts
"""

EXTRACT_SELECTION_SQL = r"""
SELECT path, modification_time,
       NULLIF(array_to_string(regexp_extract_all(replace(value, chr(13), ''),
         '([A-Z][A-Za-z-]*(?: [A-Z][A-Za-z-]*)*)[ \t]*\.[. \t]{4,}(?:\d{1,3}%|Advisory|Qualifying)', 1), ', '), '')
         AS selection
FROM bulletin_texts
"""

EXTRACT_START_DATE_SQL = r"""
WITH m AS (
  SELECT path, modification_time,
         regexp_extract(replace(value, chr(13), ''),
           '(?i)Open\s+Date:\s*(\d{1,2})-(\d{1,2})-(\d{2})\b', ['mm', 'dd', 'yy']) AS s
  FROM bulletin_texts
)
SELECT path, modification_time,
       CASE WHEN s.yy <> '' THEN
         try_strptime(
           (CASE WHEN s.yy >= '69' THEN 1900 ELSE 2000 END + TRY_CAST(s.yy AS INT))::VARCHAR || '-' || s.mm || '-' || s.dd,
           '%Y-%m-%d')::DATE
       END AS start_date
FROM m
"""


# Sections in RE2 syntax: a heading line, then everything up to the next heading line.
_STOP_SQL = (
    r"ANNUAL SALARY|(?:PROCESS )?NOTES?|DUTIES|REQUIREMENT[A-Z/ ]*|SELECTIVE CERTIFICATION"
    r"|(?:WHERE|HOW) TO APPLY|APPLICATION (?:DEADLINE|PROCESS)|SELECTION PROCESS"
)


def _section_sql(heading: str) -> str:
    return (
        r"regexp_extract(replace(value, chr(13), ''), '(?ms)^[ \t]*(?:" + heading + r"):?[ \t]*\n(.*?)"
        r"(?:^[ \t]*(?:" + _STOP_SQL + r"):?[ \t]*$|\z)', 1)"
    )


def _clean_sql(expr: str) -> str:
    trimmed = r"regexp_replace(" + expr + r", '(?m)^[^\S\n]+|[^\S\n]+$', '', 'g')"
    squeezed = r"regexp_replace(" + trimmed + r", '\n{2,}', chr(10), 'g')"
    return r"NULLIF(regexp_replace(" + squeezed + r", '^\n+|\n+$', '', 'g'), '')"


EXTRACT_REQUIREMENTS_SQL = (
    "SELECT path, modification_time, "
    + _clean_sql(_section_sql(r"REQUIREMENT[A-Z/ ]*"))
    + " AS req FROM bulletin_texts"
)
EXTRACT_NOTES_SQL = (
    "SELECT path, modification_time, " + _clean_sql(_section_sql(r"NOTES?")) + " AS notes FROM bulletin_texts"
)
EXTRACT_DUTIES_SQL = (
    "SELECT path, modification_time, "
    + _clean_sql(_section_sql(r"DUTIES(?: AND RESPONSIBILITIES)?"))
    + " AS duties FROM bulletin_texts"
)
EXTRACT_JOB_TYPE_SQL = (
    "SELECT path, modification_time, CASE lower(regexp_extract("
    + _section_sql(r"REQUIREMENT[A-Z/ ]*")
    + r", '(?i)\b(full|part)[-\s]time', 1)) WHEN 'full' THEN 'Full-time' WHEN 'part' THEN 'Part-time' END"
    + " AS job_type FROM bulletin_texts"
)
EXTRACT_SCHOOL_TYPE_SQL = (
    "SELECT path, modification_time, upper(NULLIF(regexp_extract("
    + _section_sql(r"REQUIREMENT[A-Z/ ]*")
    + r", '(?i)(college or university|high school|apprenticeship)', 1), '')) AS school_type FROM bulletin_texts"
)
EXTRACT_FILE_NAME_SQL = r"""
SELECT path, modification_time,
       NULLIF(rtrim(regexp_extract(replace(value, chr(13), ''), '^\s*([^\n\t]*)', 1), ' '), '') AS file_name
FROM bulletin_texts
"""
EXTRACT_POSITION_SQL = EXTRACT_FILE_NAME_SQL.replace("AS file_name", "AS position")

EXTRACT_SALARY_SQL = (
    r"""
WITH s AS (
  SELECT row_number() OVER () AS rid, path, modification_time, """
    + _section_sql("ANNUAL SALARY")
    + r""" AS sec
  FROM bulletin_texts
),
a AS (
  SELECT rid, replace(unnest(regexp_extract_all(sec, '(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)', 1)), ',', '')::DOUBLE AS amount
  FROM s
)
SELECT any_value(s.path) AS path, any_value(s.modification_time) AS modification_time,
       min(a.amount) AS salary_start, max(a.amount) AS salary_end
FROM s LEFT JOIN a USING (rid)
GROUP BY s.rid
"""
)

EXTRACT_END_DATE_SQL = r"""
WITH m AS (
  SELECT path, modification_time,
         regexp_extract(replace(value, chr(13), ''),
           '(?i)must\s+be\s+(?:received|submitted)[^\n]{0,30}?by\s+(?:[a-z]+,?\s+)?([a-z]+)\s+(\d{1,2}),?\s+(\d{4})',
           ['month', 'day', 'year']) AS s
  FROM bulletin_texts
)
SELECT path, modification_time,
       CASE WHEN s.year <> '' THEN
         try_strptime(s.day || ' ' || upper(s.month[1]) || lower(s.month[2:]) || ' ' || s.year, '%d %B %Y')::DATE
       END AS end_date
FROM m
"""

_TITLE_SQL = r"NULLIF(rtrim(regexp_extract(replace(value, chr(13), ''), '^\s*([^\n\t]*)', 1), ' '), '')"
_CLASSCODE_SQL = r"NULLIF(regexp_extract(replace(value, chr(13), ''), '(?i)Class\s+Code:\s*(\d+)', 1), '')"

TOP_TITLES_SQL = (
    r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
c AS (
  SELECT position, count(*) AS postings
  FROM (SELECT """
    + _TITLE_SQL
    + r""" AS position FROM l)
  WHERE position IS NOT NULL GROUP BY 1
),
r AS (SELECT position, postings, 1 + (SELECT count(*) FROM c AS o WHERE o.postings > c.postings) AS rank FROM c)
SELECT position, postings::BIGINT AS postings, rank::INT AS rank FROM r WHERE rank <= 20
"""
)

EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH l AS (
  SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts WHERE value <> '' GROUP BY path
),
g AS (SELECT value, min(path) AS group_path, count(*) AS copies FROM l GROUP BY value HAVING count(*) >= 2)
SELECT l.path, g.group_path, g.copies::BIGINT AS copies FROM l JOIN g USING (value)
"""

LATE_ARRIVALS_SQL = r"""
WITH e AS (
  SELECT path, arg_min(value, modification_time) AS value, min(modification_time) AS arrival
  FROM bulletin_texts GROUP BY path
),
m AS (
  SELECT path, arrival,
         regexp_extract(replace(value, chr(13), ''),
           '(?i)Open\s+Date:\s*(\d{1,2})-(\d{1,2})-(\d{2})\b', ['mm', 'dd', 'yy']) AS s
  FROM e
),
d AS (
  SELECT path, arrival,
         CASE WHEN s.yy <> '' THEN
           try_strptime(
             (CASE WHEN s.yy >= '69' THEN 1900 ELSE 2000 END + TRY_CAST(s.yy AS INT))::VARCHAR || '-' || s.mm || '-' || s.dd,
             '%Y-%m-%d')::DATE
         END AS start_date
  FROM m
)
SELECT path, start_date, arrival, ((arrival AT TIME ZONE 'UTC')::DATE - start_date)::INT AS days_late
FROM d
WHERE start_date IS NOT NULL AND (arrival AT TIME ZONE 'UTC')::DATE - start_date > 90
"""

CLASSCODE_TITLE_CONFLICTS_SQL = (
    r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
p AS (
  SELECT """
    + _CLASSCODE_SQL
    + r""" AS classcode, upper(regexp_replace("""
    + _TITLE_SQL
    + r""", ' REVISED$', '')) AS title
  FROM l
),
t AS (SELECT classcode, title, count(*) AS n FROM p WHERE classcode IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2)
SELECT classcode, count(*)::BIGINT AS titles, sum(n)::BIGINT AS bulletins, arg_min(title, (-n, title)) AS top_title
FROM t GROUP BY classcode HAVING count(*) >= 2
"""
)

EDUCATION_MIX_SQL = (
    r"""
WITH l AS (
  SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path
),
x AS (
  SELECT regexp_extract(replace(value, chr(13), ''),
           '(?i)Open\s+Date:\s*(\d{1,2})-(\d{1,2})-(\d{2})\b', ['mm', 'dd', 'yy']) AS s,
         upper(NULLIF(regexp_extract("""
    + _section_sql(r"REQUIREMENT[A-Z/ ]*")
    + r""", '(?i)(college or university|high school|apprenticeship)', 1), '')) AS school_type
  FROM l WHERE value <> ''
),
y AS (
  SELECT year(CASE WHEN s.yy <> '' THEN
           try_strptime(
             (CASE WHEN s.yy >= '69' THEN 1900 ELSE 2000 END + TRY_CAST(s.yy AS INT))::VARCHAR || '-' || s.mm || '-' || s.dd,
             '%Y-%m-%d')::DATE END)::INT AS open_year,
         school_type
  FROM x
),
c AS (SELECT open_year, school_type, count(*) AS bulletins FROM y GROUP BY ALL)
SELECT open_year, school_type, bulletins::BIGINT AS bulletins,
       bulletins / sum(bulletins) OVER (PARTITION BY open_year) AS share
FROM c
"""
)

SELECTION_STAGE_COUNTS_SQL = r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
s AS (
  SELECT path,
         regexp_extract_all(replace(value, chr(13), ''),
           '([A-Z][A-Za-z-]*(?: [A-Z][A-Za-z-]*)*)[ \t]*\.[. \t]{4,}(?:\d{1,3}%|Advisory|Qualifying)', 1) AS stages
  FROM l
),
w AS (SELECT count(*) AS total FROM s WHERE len(stages) > 0),
u AS (SELECT path, unnest(stages) AS stage FROM s),
c AS (SELECT stage, count(*) AS occurrences, count(DISTINCT path) AS bulletins FROM u GROUP BY stage)
SELECT stage, occurrences::BIGINT AS occurrences, bulletins::BIGINT AS bulletins,
       bulletins / (SELECT total FROM w) AS share
FROM c
"""

EXPERIENCE_DISTRIBUTION_SQL = (
    r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
s AS (SELECT path, value, """
    + _section_sql("ANNUAL SALARY")
    + r""" AS sec FROM l WHERE value <> ''),
a AS (
  SELECT path, replace(unnest(regexp_extract_all(sec, '(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)', 1)), ',', '')::DOUBLE AS amount
  FROM s
),
m AS (SELECT path, min(amount) AS lo, max(amount) AS hi FROM a GROUP BY path),
e AS (
  SELECT lower(NULLIF(regexp_extract(replace(s.value, chr(13), ''),
           '(?i)\b(one|two|three|four|five|six|seven|eight|nine|ten)\s+years?\s+of\s+full[-\s]time', 1), '')) AS w,
         m.lo, m.hi
  FROM s LEFT JOIN m USING (path)
)
SELECT CASE w WHEN 'one' THEN 1 WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4 WHEN 'five' THEN 5
              WHEN 'six' THEN 6 WHEN 'seven' THEN 7 WHEN 'eight' THEN 8 WHEN 'nine' THEN 9 WHEN 'ten' THEN 10 END AS years,
       count(*)::BIGINT AS bulletins, avg(lo) AS mean_salary_start, avg(hi) AS mean_salary_end
FROM e GROUP BY 1
"""
)

DUTIES_TERM_FREQUENCY_SQL = (
    r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
d AS (SELECT path, """
    + _clean_sql(_section_sql(r"DUTIES(?: AND RESPONSIBILITIES)?"))
    + r""" AS duties FROM l),
w AS (SELECT path, lower(unnest(regexp_extract_all(duties, '(\p{L}+)', 1))) AS word FROM d WHERE duties IS NOT NULL),
c AS (SELECT word, count(*) AS occurrences, count(DISTINCT path) AS bulletins FROM w GROUP BY word),
r AS (SELECT *, rank() OVER (ORDER BY occurrences DESC) AS rk FROM c)
SELECT word, occurrences::BIGINT AS occurrences, bulletins::BIGINT AS bulletins FROM r WHERE rk <= 100
"""
)

KEYWORD_SEARCH_SQL = (
    r"""
WITH l AS (SELECT path, arg_max(value, modification_time) AS value FROM bulletin_texts GROUP BY path),
d AS (
  SELECT path, """
    + _clean_sql(_section_sql(r"DUTIES(?: AND RESPONSIBILITIES)?"))
    + " AS duties, "
    + _TITLE_SQL
    + " AS position, "
    + _CLASSCODE_SQL
    + r""" AS classcode
  FROM l
)
SELECT path, position, classcode FROM d
WHERE duties IS NOT NULL
  AND list_contains(string_split_regex(lower(duties), '[^\p{L}\p{N}]+'), 'inspects')
  AND list_contains(string_split_regex(lower(duties), '[^\p{L}\p{N}]+'), 'storage')
"""
)

REWRITTEN_PATHS_SQL = (
    r"""
WITH r AS (SELECT DISTINCT path, modification_time, length, value FROM bulletin_texts),
s AS (SELECT path, modification_time, """
    + _section_sql("ANNUAL SALARY")
    + r""" AS sec FROM r),
a AS (
  SELECT path, modification_time,
         replace(unnest(regexp_extract_all(sec, '(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)', 1)), ',', '')::DOUBLE AS amount
  FROM s
),
m AS (SELECT path, modification_time, max(amount) AS hi FROM a GROUP BY 1, 2),
v AS (SELECT s.path, s.modification_time, m.hi FROM s LEFT JOIN m USING (path, modification_time))
SELECT path, count(DISTINCT modification_time)::BIGINT AS versions,
       min(modification_time) AS first_seen, max(modification_time) AS last_seen,
       arg_min_null(hi, modification_time) AS first_salary_end, arg_max_null(hi, modification_time) AS last_salary_end
FROM v GROUP BY path HAVING count(DISTINCT modification_time) >= 2
"""
)
