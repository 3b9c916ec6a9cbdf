"""Read requirements written as an outline: numbered sets with lettered alternatives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postline.functions.vocabulary import trimmed

_NUMBER, _LETTER = r"([0-9]{1,4})\.(?:\s|\z)", r"([A-Za-z])\.(?:\s|\z)"


def _text(lines: Column, label: str) -> Column:
    """The lines as one, without a label in front."""
    return trimmed(F.regexp_replace(F.regexp_replace(lines, rf"(?U)\A{label}", ""), "\n", " "))


def _subsets(lines: Column) -> Column:
    """The subsets of one numbered set, or of lines without any number."""
    parts = F.split(lines, rf"(?U)\n(?={_LETTER})")
    opens = parts[0].rlike(rf"(?U)\A{_LETTER}")  # no text before the first letter
    number = F.coalesce(F.nullif(F.regexp_extract(lines, rf"(?U)\A{_NUMBER}", 1), F.lit("")).cast("int"), F.lit(1))
    stem = F.when(~opens & (F.size(parts) > 1), _text(parts[0], _NUMBER))
    rest = F.when(opens | (F.size(parts) == 1), parts).otherwise(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))))
    lettered = opens | (F.size(parts) > 1)

    def subset(part: Column) -> Column:
        letter = F.when(lettered, F.upper(F.substring(part, 1, 1))).otherwise("A")
        text = F.when(lettered, _text(part, _LETTER)).otherwise(_text(part, _NUMBER))
        return F.struct(number.alias("set_id"), letter.alias("subset_id"), stem.alias("stem"), text.alias("text"))

    return F.transform(rest, subset)


def requirement_outline(lines: Column) -> Column:
    """Requirements (trimmed lines) as an array of (set_id, subset_id, stem, text) in text order.

    A label is one to four digits or one letter at the start of a line, a dot, and white space or the
    line's end.  Digits open a set, a letter opens a subset of it, and other lines continue what is
    open.  ``stem`` is the set's text before its first subset.  A set without subsets is its own subset A.
    Lines before the first number are no requirement; without any number all lines are set 1.
    """
    sets = F.split(lines, rf"(?U)\n(?={_NUMBER})")
    numbered = F.filter(sets, lambda part: part.rlike(rf"(?U)\A{_NUMBER}"))
    return F.flatten(F.transform(F.when(F.size(numbered) > 0, numbered).otherwise(sets), _subsets))


def conjunction(text: Column) -> Column:
    """``and`` or ``or`` where a requirement ends in one after a semicolon or comma."""
    return F.nullif(F.lower(F.regexp_extract(text, r"(?iU)[;,]\s+(and|or)\z", 1)), F.lit(""))
