"""Rules that read the fields of the annotation export from requirements and whole bulletins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONES = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_WORDS = {w: i for i, w in enumerate(_ONES, 1)} | {
    f"{t} {w}".strip(): 10 * i + k for i, t in enumerate(_TENS, 2) for k, w in enumerate(["", *_ONES[:9]])
}
#: A number in digits or words, from 1 to 99 in words.
NUMBER = rf"(?:\d++(?:\.\d+)?|(?:{'|'.join(_TENS)})(?:[-\s](?:{'|'.join(_ONES[:9])})\b)?|(?:{'|'.join(reversed(_ONES))})\b)"
_LICENCE = r"(?i)driver['’]?s?['’]? licen[cs]e"
_AMOUNT = r"(\$[\d,]*\d)(?:\s*(?:to|-)\s*(\$[\d,]*\d))?"
# The word that opens a description of work.
_DOING = r"(?!including|having|being|following)\w{3,}ing"
# Where a list of subjects ends.
_LIST_END = (
    r"(?=\s*(?:[;.()]|\z|,?\s(?:from|at|which|that|including|with|may|is|are|or an?|and (?:an?|at least|completion|possession|"
    + NUMBER + r"))\b))"
)


def number(text: Column) -> Column:
    """The value of what ``NUMBER`` matches; null for anything else."""
    word = F.regexp_replace(F.lower(text), r"[-\s]+", " ")
    values = F.create_map(*[F.lit(x) for w, n in _WORDS.items() for x in (w, float(n))])
    return F.coalesce(word.try_cast("double"), F.try_element_at(values, word))


def first(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match; null without one."""
    return F.nullif(F.trim(F.regexp_extract(text, pattern, group)), F.lit(""))


def _joined(items: Column, by: str = "|") -> Column:
    return F.nullif(F.array_join(F.array_distinct(items), by), F.lit(""))


def _listed(text: Column) -> Column:
    """The items of "a, b, or c" in upper case with bars between them."""
    items = F.split(F.upper(text), r"\s*,\s*(?:OR\s+|AND\s+)?|\s+(?:AND/)?OR\s+")
    return _joined(F.filter(items, lambda x: x != ""))


def _sentences(text: Column) -> Column:
    return F.split(text, r"(?<=[.!?;])\s+")


# --- of one requirement -------------------------------------------------------------


def experience_years(text: Column) -> Column:
    """Years of experience; months count as parts of a year."""
    pattern = rf"(?i)\b({NUMBER})\s+(year|month)s?\s+of\b"
    return number(first(text, pattern)) / F.when(F.lower(first(text, pattern, 2)) == "month", 12.0).otherwise(1.0)


def major(text: Column) -> Column:
    """Subjects of a degree, or the trade of an apprenticeship."""
    degree = first(text, rf"(?i)\b(?:major(?:ing)?|degree|speciali[sz]ation|concentration) in (?:an? )?(.+?){_LIST_END}")
    return _listed(F.coalesce(degree, first(text, rf"(?i)\bapprenticeship (?:as|in) (?:an? )?(.+?){_LIST_END}")))


def class_title(text: Column) -> Column:
    """The class in which experience is asked for."""
    return F.upper(first(text, r"(?i:experience as an?) ([A-Z][A-Za-z ]*?)(?:\s(?:with|for|in|at|or)\b|[;,.]|\s*\z)"))


def other_class_duties(text: Column) -> Column:
    """What a class does that is accepted in place of the named one."""
    return first(text, r"(?i)\bin an? (?:class|position)\b[^;.]*?\blevel\b[^;.]*?,?\s((?:which|that|" + _DOING + r")\s[^;.]+)")


def job_function(text: Column) -> Column:
    """The work in which experience is asked for."""
    return first(text, r"(?i)\bexperience\b[^;.]*?\s(?:in\s+|(?=" + _DOING + r"\s))([^;.]+?)(?:,? and (?:successful )?completion\b|[;.]|\z)")


def course_count(text: Column) -> Column:
    return number(first(text, rf"(?i)\b({NUMBER})\s+(?:(?!years?\b|months?\b|of\b)[\w-]+\s+){{0,4}}?courses?\b")).cast("int")


def course_length(text: Column) -> Column:
    """Quarter and semester units, as in 24Q|18S."""
    parts = []
    for kind in ("quarter", "semester"):
        units = number(first(text, rf"(?i)\b({NUMBER})[-\s]+{kind}\b")).cast("int").cast("string")
        parts.append(F.concat(units, F.lit(kind[0].upper())))
    return F.nullif(F.concat_ws("|", *parts), F.lit(""))


def course_subject(text: Column) -> Column:
    return _listed(first(text, rf"(?i)\b(?:units|courses?)\b(?: from [^;.]*?)? (?:in|of) (.+?)(?: courses?)?{_LIST_END}"))


def course_details(text: Column) -> Column:
    """Further sentences about courses, after the one that asks for them."""
    about = F.filter(_sentences(text), lambda s: s.rlike(r"(?i)\b(?:courses?|coursework|units)\b"))
    return _joined(F.slice(about, 2, F.greatest(F.size(about), F.lit(1))), " ")


def other_licences(text: Column) -> Column:
    """Licences and certificates other than the driver's license."""
    clauses = F.filter(
        F.split(text, r"[;.]\s+|[;.]\z|,? and (?=an? )"),
        lambda s: s.rlike(r"(?i)\b(?:licen[cs]e[ds]?|certificates?|certification|registration)\b") & ~s.rlike(_LICENCE + "|high school"),
    )
    return _joined(F.transform(clauses, lambda s: F.regexp_replace(F.trim(s), r"(?i)[;,.]?\s*(?:\b(?:and|or))?\z", "")))


# --- of a whole bulletin ------------------------------------------------------------


def licence_sentences(doc: Column) -> Column:
    """The sentences that speak of a driver's license, one after another."""
    one_line = F.regexp_replace(doc, r"\s+", " ")
    return F.array_join(F.filter(_sentences(one_line), lambda s: s.rlike(_LICENCE)), "\n")


def licence_needed(sentences: Column) -> Column:
    """R where a driver's license is required, P where some positions may require one."""
    certain = F.exists(
        F.split(sentences, "\n"),
        lambda s: s.rlike(r"(?i)\b(?:required|requires?|must|possess(?:ion)?|valid)\b") & ~s.rlike(r"(?i)\bmay\b(?! not)"),
    )
    return F.when(certain, "R").when(sentences.rlike(r"(?i)\bmay (?:also )?(?:require|be required|need)"), "P")


def licence_classes(sentences: Column) -> Column:
    runs = F.regexp_extract_all(sentences, F.lit(r"\b[Cc]lass(?:es)? ((?:[\"“]?[ABCM]\b[\"”]?(?:,? (?:and/or|or|and) |, |/)?(?:[Cc]lass )?)+)"), F.lit(1))
    return _joined(F.array_sort(F.regexp_extract_all(F.array_join(runs, " "), F.lit(r"\b([ABCM])\b"), F.lit(1))))


def salary_text(doc: Column, before: str) -> Column:
    """The first salary after ``before``: a range, or one amount that is flat-rated."""
    low, high = first(doc, before + _AMOUNT), first(doc, before + _AMOUNT, 2)
    return F.coalesce(F.concat(low, F.lit("-"), high), F.concat(low, F.lit(" (flat-rated)")))


def department_salary(doc: Column) -> Column:
    """The first salary of a department that pays its own."""
    return salary_text(doc, r"(?i)\bsalar(?:y|ies)(?: ranges?)? (?:in|at|for) the Department of [^$.]{0,80}")
