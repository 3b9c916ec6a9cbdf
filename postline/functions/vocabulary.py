"""One vocabulary for values that the sources write in different ways.

Text bulletins say ``Two`` and ``FULL-TIME``, JSON postings ``1-2 years`` and ``Full-time``.
These builders turn both into numbers and fixed labels, ignoring case and surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postline.functions.rules import NUMBER_WORDS
from postline.functions.text import capture

_AMOUNT = rf"[0-9]+(?:\.[0-9]+)?|\b(?:{NUMBER_WORDS})\b"


def trimmed(text: Column) -> Column:
    """Without white space around it; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), F.lit(""))


def number_value(text: Column) -> Column:
    """The value of digits or of a number word from one to ten; null for anything else."""
    words = F.array(*[F.lit(w) for w in NUMBER_WORDS.split("|")])
    return F.coalesce(text.try_cast("double"), F.nullif(F.array_position(words, F.lower(text)), F.lit(0)).cast("double"))


def years(text: Column) -> Column:
    """The first number of a duration in years: 1 for ``1-2 years``, 0.5 for ``Six months``."""
    number = capture(text, rf"(?i)({_AMOUNT})", 1)
    unit = F.lower(capture(text, rf"(?is)(?:{_AMOUNT}).*?(?<![a-z])(year|month)s?\b", 1))
    return number_value(number) / F.when(unit == "month", 12.0).otherwise(1.0)


def class_number(code: Column) -> Column:
    """A class code of one to three digits padded to four characters, others unchanged."""
    code = trimmed(code)
    return F.when(code.rlike(r"\A[0-9]{1,3}\z"), F.lpad(code, 4, "0")).otherwise(code)


def school_type(text: Column) -> Column:
    """In upper case; null where the text only says that nothing is specified."""
    label = F.upper(trimmed(text))
    return F.when(~label.isin("NOT SPECIFIED", "N/A"), label)


def full_or_part_time(text: Column) -> Column:
    """``FULL_TIME`` or ``PART_TIME``; null for other texts."""
    word = capture(trimmed(text), r"(?iU)\A(full|part)[-\s_]time\z", 1)
    return F.upper(F.concat(word, F.lit("_TIME")))
