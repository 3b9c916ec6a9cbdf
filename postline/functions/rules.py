"""Field rules for job bulletins, in two profiles.

``intended``
    The default.  Rules read the document with carriage returns removed, find
    sections by their heading lines, and return clean values (trimmed titles,
    newline-joined lines, min/max salary, tolerant date formats).

``literal``
    The rules exactly as the first version of the ingest job shipped them, kept
    for parity with tables that job already wrote (titles ending in a space,
    lists rendered as ``[a, b]``, single-line salary pattern, strict layouts).

Each rule is a function of a small context of precomputed columns (the raw
document, the CR-free document and its sections), so a record with many fields
computes each shared intermediate once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postline.functions import text as T

# --- Intended profile -------------------------------------------------------

# Number words accepted for years of experience or education.
NUMBER_WORDS = "one|two|three|four|five|six|seven|eight|nine|ten"

# Heading lines that end a section (case-sensitive, each a whole line).
STOP_HEADINGS = (
    r"ANNUAL SALARY|(?:PROCESS )?NOTES?|DUTIES|REQUIREMENT[A-Z/ ]*|SELECTIVE CERTIFICATION"
    r"|(?:WHERE|HOW) TO APPLY|APPLICATION (?:DEADLINE|PROCESS)|SELECTION PROCESS"
)

# Headings that open the sections the intended rules read.
SALARY_HEADING = r"ANNUAL SALARY"
REQUIREMENTS_HEADING = r"REQUIREMENT[A-Z/ ]*"
NOTES_HEADING = r"NOTES?"
DUTIES_HEADING = r"DUTIES(?: AND RESPONSIBILITIES)?"

TITLE = r"(?U)^\s*([^\n\t]*)"
CLASSCODE = r"(?i)Class\s+Code:\s*(\d+)"
AMOUNT = r"(\d{1,3}(?:,\d{3})+(?:\.\d\d)?)"
OPEN_DATE = r"(?i)Open\s+Date:\s*(\d{1,2}-\d{1,2}-\d{2})\b"
DEADLINE = (
    r"(?i)must\s+be\s+(?:received|submitted)[^\n]{0,30}?by\s+(?:[a-z]+,?\s+)?"
    r"([a-z]+)\s+(\d{1,2}),?\s+(\d{4})"
)
DEADLINE_TAIL = r"(?i)([a-z]+)\s+(\d{1,2}),?\s+(\d{4})$"
# A run of capitalised words is read once: either a dot leader and a weight follow, or it is passed over
# whole (an empty capture).  Very long lines thus take linear time and no stack.
CAPITALISED_RUN = r"[A-Z][A-Za-z-]*+(?: [A-Z][A-Za-z-]*+)*+"
SELECTION_STAGE = (
    rf"({CAPITALISED_RUN})[ \t]*\.[. \t]{{4,}}(?:\d{{1,3}}%|Advisory|Qualifying)|{CAPITALISED_RUN}"
)
EXPERIENCE = r"(?i)\b(" + NUMBER_WORDS + r")\s+years?\s+of\s+full[-\s]time"
EDUCATION = r"(?i)\b(" + NUMBER_WORDS + r")[-\s]years?\s(?:college|university)"
ONLINE = r"(?i)Applications? will (?:only )?be accepted on-?line"
JOB_TYPE = r"(?i)\b(full|part)[-\s]time"
SCHOOL_TYPE = r"(?i)(college or university|high school|apprenticeship)"

ONLINE_LABEL = "Online"
MAIL_LABEL = "Mail or In Person"

# --- Literal profile ----------------------------------------------------------
# What the first version of the job looked for.  Tables that it wrote depend on
# these exact words, on their case and on the white space around them.

LITERAL_NUMBER_WORD = "(" + "|".join(f"{w}|{w.capitalize()}" for w in NUMBER_WORDS.split("|")) + ")"
LITERAL_AMOUNT = r"\$(\d{1,3}(?:,\d{3})+)"
# A range on one line; a department's range after "and" may follow and then gives the upper end.
LITERAL_SALARY = rf"(?dU){LITERAL_AMOUNT}.+?to.+{LITERAL_AMOUNT}(?:\s+and\s+{LITERAL_AMOUNT}\s+to\s+)?"
LITERAL_DEADLINE = r"Applications must be received by [A-Za-z]+, ([A-Za-z]+ \d{1,2}, \d{4})"
LITERAL_STAGE = r"(?U)([A-Z][a-z]+)(?:\s\.\s)++"
LITERAL_EDUCATION = rf"(?U){LITERAL_NUMBER_WORD}[\s-]years?\s(?:college|university)"
LITERAL_EXPERIENCE = rf"(?U){LITERAL_NUMBER_WORD}\syears?\sof\sfull(?:-s|\s)time"
LITERAL_ONLINE = r"(?i)Applications? will only be accepted on-?line"
# Characters Python's str.strip() removes: Unicode whitespace plus the four
# information separators.
LITERAL_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


# --- Context ------------------------------------------------------------------


@dataclass(frozen=True)
class Intermediate:
    """A column computed once per document and shared by several rules."""

    name: str
    stage: int
    build: Callable[[dict[str, Column]], Column]


INTERMEDIATES: dict[str, Intermediate] = {
    "doc": Intermediate("doc", 1, lambda c: T.strip_cr(c["raw"])),
    "salary_section": Intermediate(
        "salary_section", 2, lambda c: T.section(c["doc"], SALARY_HEADING, STOP_HEADINGS)
    ),
    "req_section": Intermediate(
        "req_section", 2, lambda c: T.section(c["doc"], REQUIREMENTS_HEADING, STOP_HEADINGS)
    ),
    "notes_section": Intermediate(
        "notes_section", 2, lambda c: T.section(c["doc"], NOTES_HEADING, STOP_HEADINGS)
    ),
    "duties_section": Intermediate(
        "duties_section", 2, lambda c: T.section(c["doc"], DUTIES_HEADING, STOP_HEADINGS)
    ),
    "salary_amounts": Intermediate(
        "salary_amounts", 3, lambda c: T.capture_all(c["salary_section"], AMOUNT)
    ),
    "deadline_match": Intermediate(
        "deadline_match", 2, lambda c: T.capture(c["doc"], DEADLINE, 0)
    ),
    "open_date_match": Intermediate(
        "open_date_match", 2, lambda c: T.capture(c["doc"], OPEN_DATE)
    ),
    "literal_salary_match": Intermediate(
        "literal_salary_match", 1, lambda c: T.capture(c["raw"], LITERAL_SALARY, 0)
    ),
}

DEPENDS: dict[str, tuple[str, ...]] = {
    "doc": (),
    "salary_section": ("doc",),
    "req_section": ("doc",),
    "notes_section": ("doc",),
    "duties_section": ("doc",),
    "salary_amounts": ("salary_section",),
    "deadline_match": ("doc",),
    "open_date_match": ("doc",),
    "literal_salary_match": (),
}


@dataclass(frozen=True)
class Rule:
    """One output field: its type, the intermediates it reads and its expression."""

    field: str
    dtype: str
    needs: tuple[str, ...]
    build: Callable[[dict[str, Column]], Column]


def _salary(c: dict[str, Column], pick: int) -> Column:
    return T.amounts_min_max(c["salary_amounts"])[pick]


def _deadline(c: dict[str, Column]) -> Column:
    m = c["deadline_match"]
    return T.month_name_date(
        T.capture(m, DEADLINE_TAIL, 1), T.capture(m, DEADLINE_TAIL, 2), T.capture(m, DEADLINE_TAIL, 3)
    )


def selection_stages(doc: Column) -> Column:
    """Names of the stages listed before a dot leader and a weight, in order."""
    return F.array_remove(T.capture_all(doc, SELECTION_STAGE), "")


def _open_date(c: dict[str, Column]) -> Column:
    m = c["open_date_match"]
    return T.two_digit_year_date(T.dash_part(m, 0), T.dash_part(m, 1), T.dash_part(m, 2))


def _title(c: dict[str, Column]) -> Column:
    return F.nullif(F.rtrim(F.regexp_extract(c["doc"], TITLE, 1)), F.lit(""))


def _online(doc: Column, pattern: str) -> Column:
    return (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(doc.rlike(pattern), F.lit(ONLINE_LABEL))
        .otherwise(F.lit(MAIL_LABEL))
    )


def _job_type(c: dict[str, Column]) -> Column:
    word = F.lower(T.capture(c["req_section"], JOB_TYPE))
    return F.when(word == "full", F.lit("Full-time")).when(word == "part", F.lit("Part-time"))


INTENDED: dict[str, Rule] = {
    r.field: r
    for r in [
        Rule("file_name", "string", ("doc",), _title),
        Rule("position", "string", ("doc",), _title),
        Rule("classcode", "string", ("doc",), lambda c: T.capture(c["doc"], CLASSCODE)),
        Rule("salary_start", "double", ("salary_amounts",), lambda c: _salary(c, 0)),
        Rule("salary_end", "double", ("salary_amounts",), lambda c: _salary(c, 1)),
        Rule("start_date", "date", ("open_date_match",), _open_date),
        Rule("end_date", "date", ("deadline_match",), _deadline),
        Rule("req", "string", ("req_section",), lambda c: T.clean_lines(c["req_section"])),
        Rule("notes", "string", ("notes_section",), lambda c: T.clean_lines(c["notes_section"])),
        Rule("duties", "string", ("duties_section",), lambda c: T.clean_lines(c["duties_section"])),
        Rule(
            "selection",
            "string",
            ("doc",),
            lambda c: F.nullif(F.array_join(selection_stages(c["doc"]), ", "), F.lit("")),
        ),
        Rule("experience_length", "string", ("doc",), lambda c: T.capture(c["doc"], EXPERIENCE)),
        Rule("education_length", "string", ("doc",), lambda c: T.capture(c["doc"], EDUCATION)),
        Rule("job_type", "string", ("req_section",), _job_type),
        Rule(
            "school_type",
            "string",
            ("req_section",),
            lambda c: F.upper(T.capture(c["req_section"], SCHOOL_TYPE)),
        ),
        Rule("application_location", "string", ("doc",), lambda c: _online(c["doc"], ONLINE)),
    ]
}


def _literal_title(c: dict[str, Column]) -> Column:
    stripped = F.regexp_replace(c["raw"], LITERAL_STRIP, "")
    return F.regexp_replace(F.substring_index(stripped, "\n", 1), "\r", " ")


def _literal_salary(c: dict[str, Column], pick: int) -> Column:
    m = c["literal_salary_match"]
    if pick == 0:
        return T.grouped_amount(T.capture(m, LITERAL_SALARY, 1))
    return T.grouped_amount(F.coalesce(T.capture(m, LITERAL_SALARY, 3), T.capture(m, LITERAL_SALARY, 2)))


def _literal_open_date(c: dict[str, Column]) -> Column:
    m = T.after_label(c["raw"], "Open Date: ", r"\d{2}-\d{2}-\d{2}")
    return T.two_digit_year_date(T.dash_part(m, 0), T.dash_part(m, 1), T.dash_part(m, 2))


def _literal_deadline(c: dict[str, Column]) -> Column:
    m = T.capture(c["raw"], LITERAL_DEADLINE, 1)
    return F.try_to_date(m, "MMMM d, yyyy")


def _literal_selection(c: dict[str, Column]) -> Column:
    words = T.capture_all(c["raw"], LITERAL_STAGE)
    return F.when(F.size(words) > 0, T.bracket_list(words))


def _null(dtype: str) -> Callable[[dict[str, Column]], Column]:
    return lambda c: F.lit(None).cast(dtype)


LITERAL: dict[str, Rule] = {
    r.field: r
    for r in [
        Rule("file_name", "string", (), _literal_title),
        Rule("position", "string", (), _literal_title),
        Rule("classcode", "string", (), lambda c: T.after_label(c["raw"], "Class Code: ", r"\d+")),
        Rule("salary_start", "double", ("literal_salary_match",), lambda c: _literal_salary(c, 0)),
        Rule("salary_end", "double", ("literal_salary_match",), lambda c: _literal_salary(c, 1)),
        Rule("start_date", "date", (), _literal_open_date),
        Rule("end_date", "date", (), _literal_deadline),
        # The shipped record wires req to an empty function; the shipped but
        # unused requirements rule is available as "req_rule".
        Rule("req", "string", (), _null("string")),
        Rule(
            "req_rule",
            "string",
            (),
            lambda c: T.bracket_lines(T.between(c["raw"], "REQUIREMENTS/MINIMUM QUALIFICATIONS", "NOTES")),
        ),
        Rule("notes", "string", (), lambda c: T.bracket_lines(T.between(c["raw"], "NOTES", "DUTIES"))),
        Rule("duties", "string", (), lambda c: T.bracket_lines(T.between(c["raw"], "DUTIES", "REQ"))),
        Rule("selection", "string", (), _literal_selection),
        Rule("experience_length", "string", (), lambda c: T.capture(c["raw"], LITERAL_EXPERIENCE, 1)),
        Rule("education_length", "string", (), lambda c: T.capture(c["raw"], LITERAL_EDUCATION, 1)),
        Rule("job_type", "string", (), _null("string")),
        Rule("school_type", "string", (), _null("string")),
        Rule(
            "application_location",
            "string",
            (),
            lambda c: _online(c["raw"], LITERAL_ONLINE),
        ),
    ]
}

PROFILES: dict[str, dict[str, Rule]] = {"intended": INTENDED, "literal": LITERAL}
