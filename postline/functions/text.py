"""Generic Column builders for pulling fields out of a document column.

Every builder returns a built-in Spark expression (regular expressions,
string and array functions), so extraction runs inside the JVM under
whole-stage code generation and never ships rows to Python.

Java regular expressions are used throughout.  Two flags matter:

* ``(?d)`` (UNIX_LINES) makes ``.``, ``^`` and ``$`` treat only ``\\n`` as a
  line end, which matches how the documents are split into lines.
* ``(?U)`` (UNICODE_CHARACTER_CLASS) makes ``\\s``, ``\\d`` and ``\\w`` Unicode
  aware, so a no-break space counts as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(text: Column) -> Column:
    """The document with every carriage return removed (CRLF and LF files read alike)."""
    return F.regexp_replace(text, "\r", "")


def capture(text: Column, pattern: str, group: int = 1) -> Column:
    """First match's capture group, or null when the pattern does not occur."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def capture_all(text: Column, pattern: str, group: int = 1) -> Column:
    """Every non-overlapping match's capture group, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def after_label(text: Column, label: str, value: str) -> Column:
    """What matches ``value`` after the label and further white space, at its first occurrence."""
    return capture(text, rf"(?U){label}\s+({value})")


def between(text: Column, opening: str, closing: str) -> Column:
    """The shortest text between two words, each set off by white space; it may span lines."""
    return capture(text, rf"(?sU){opening}\s+(.+?)\s+{closing}")


def section_pattern(heading: str, stop: str) -> str:
    """Regex capturing the lines under a heading line up to the next stop heading.

    A heading is a whole line: optional blanks, the heading, an optional colon,
    optional blanks.  The capture ends before the first later line that is a stop
    heading, or at the end of the document.
    """
    return (
        r"(?dms)^[ \t]*(?:" + heading + r"):?[ \t]*\n(.*?)"
        r"(?:^[ \t]*(?:" + stop + r"):?[ \t]*$|\z)"
    )


def section(text: Column, heading: str, stop: str) -> Column:
    """Raw text of the first section under ``heading`` (null when absent)."""
    return capture(text, section_pattern(heading, stop))


def clean_lines(block: Column) -> Column:
    """Trim every line, drop blank lines, join the rest with LF; null if none remain."""
    trimmed = F.regexp_replace(block, r"(?dmU)^[^\S\n]+|[^\S\n]+$", "")
    squeezed = F.regexp_replace(trimmed, r"\n{2,}", "\n")
    return F.nullif(F.regexp_replace(squeezed, r"^\n+|\n+\z", ""), F.lit(""))


def bracket_lines(block: Column) -> Column:
    """Render a block as a bracketed list of its lines, split at LF, CR or CRLF.

    This is how a list of strings prints once stored in a string column:
    ``[a, , b]``.  A null block renders as ``[]``.
    """
    joined = F.regexp_replace(block, r"\r\n|\r|\n", ", ")
    return F.concat(F.lit("["), F.coalesce(joined, F.lit("")), F.lit("]"))


def bracket_list(items: Column) -> Column:
    """Render an array of strings as ``[a, b]``; null for a null array."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def grouped_amount(text: Column) -> Column:
    """A comma-grouped amount such as ``54,308`` or ``70,000.50`` as a double."""
    return F.regexp_replace(text, ",", "").try_cast("double")


def amounts_min_max(amounts: Column) -> tuple[Column, Column]:
    """Smallest and largest of an array of grouped amounts (nulls when empty)."""
    plain = F.split(F.regexp_replace(F.array_join(amounts, " "), ",", ""), " ")
    numbers = plain.cast("array<double>")
    present = F.size(amounts) > 0
    return F.when(present, F.array_min(numbers)), F.when(present, F.array_max(numbers))


def two_digit_year_date(month: Column, day: Column, yy: Column) -> Column:
    """Date from month, day and a two-digit year: 69-99 is 19xx, 00-68 is 20xx."""
    century = F.when(yy >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    return F.try_to_date(F.concat(century, yy, F.lit("-"), month, F.lit("-"), day), "yyyy-M-d")


def month_name_date(month: Column, day: Column, year: Column) -> Column:
    """Date from an English month name (any case), a day and a four-digit year."""
    return F.try_to_date(F.concat_ws(" ", month, day, year), "MMMM d yyyy")


def dash_part(text: Column, index: int) -> Column:
    """The index-th piece (0, 1 or 2) of an ``a-b-c`` string."""
    if index == 0:
        return F.substring_index(text, "-", 1)
    if index == 1:
        return F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    return F.substring_index(text, "-", -1)
