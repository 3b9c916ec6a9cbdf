"""Plain-Python statements of the field rules, used as brute-force expectations.

Sections are found line by line here (the library uses one regular
expression per section), so the two implementations check each other.
"""

from __future__ import annotations

import datetime as dt
import re

NUM = "one|two|three|four|five|six|seven|eight|nine|ten"
STOP = re.compile(
    r"[ \t]*(?:ANNUAL SALARY|(?:PROCESS )?NOTES?|DUTIES|REQUIREMENT[A-Z/ ]*|SELECTIVE CERTIFICATION"
    r"|(?:WHERE|HOW) TO APPLY|APPLICATION (?:DEADLINE|PROCESS)|SELECTION PROCESS):?[ \t]*"
)
MONTHS = {
    m: i
    for i, m in enumerate(
        [
            "january",
            "february",
            "march",
            "april",
            "may",
            "june",
            "july",
            "august",
            "september",
            "october",
            "november",
            "december",
        ],
        1,
    )
}


def _date(y: int, m: int, d: int) -> dt.date | None:
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _yy(yy: int) -> int:
    return 1900 + yy if yy >= 69 else 2000 + yy


def doc(value: str) -> str:
    return value.replace("\r", "")


def section(value: str, heading: str) -> str | None:
    lines = doc(value).split("\n")
    head = re.compile(r"[ \t]*(?:" + heading + r"):?[ \t]*")
    for i, line in enumerate(lines):
        if head.fullmatch(line):
            if i == len(lines) - 1:
                return None
            body = []
            for nxt in lines[i + 1 :]:
                if STOP.fullmatch(nxt):
                    break
                body.append(nxt)
            return "\n".join(body) or None
    return None


def clean(block: str | None) -> str | None:
    if block is None:
        return None
    kept = [ln.strip() for ln in block.split("\n") if ln.strip()]
    return "\n".join(kept) or None


def title(value: str) -> str | None:
    d = doc(value).lstrip()
    first = re.split(r"[\n\t]", d, maxsplit=1)[0].rstrip(" ")
    return first or None


def classcode(value: str) -> str | None:
    m = re.search(r"Class\s+Code:\s*(\d+)", doc(value), re.I | re.A)
    return m.group(1) if m else None


def salary(value: str) -> tuple[float | None, float | None]:
    sec = section(value, "ANNUAL SALARY")
    if sec is None:
        return None, None
    amounts = [float(a.replace(",", "")) for a in re.findall(r"\d{1,3}(?:,\d{3})+(?:\.\d\d)?", sec)]
    if not amounts:
        return None, None
    return min(amounts), max(amounts)


def start_date(value: str) -> dt.date | None:
    m = re.search(r"Open\s+Date:\s*(\d{1,2})-(\d{1,2})-(\d{2})(?![0-9A-Za-z_])", doc(value), re.I | re.A)
    if not m:
        return None
    return _date(_yy(int(m.group(3))), int(m.group(1)), int(m.group(2)))


def end_date(value: str) -> dt.date | None:
    m = re.search(
        r"must\s+be\s+(?:received|submitted)[^\n]{0,30}?by\s+(?:[a-z]+,?\s+)?([a-z]+)\s+(\d{1,2}),?\s+(\d{4})",
        doc(value),
        re.I | re.A,
    )
    if not m or m.group(1).lower() not in MONTHS:
        return None
    return _date(int(m.group(3)), MONTHS[m.group(1).lower()], int(m.group(2)))


def requirements(value: str) -> str | None:
    return clean(section(value, r"REQUIREMENT[A-Z/ ]*"))


def notes(value: str) -> str | None:
    return clean(section(value, r"NOTES?"))


def duties(value: str) -> str | None:
    return clean(section(value, r"DUTIES(?: AND RESPONSIBILITIES)?"))


def selection(value: str) -> str | None:
    stages = re.findall(
        r"([A-Z][A-Za-z-]*(?: [A-Z][A-Za-z-]*)*)[ \t]*\.[. \t]{4,}(?:\d{1,3}%|Advisory|Qualifying)", doc(value)
    )
    return ", ".join(stages) or None


def experience(value: str) -> str | None:
    m = re.search(r"\b(" + NUM + r")\s+years?\s+of\s+full[-\s]time", doc(value), re.I | re.A)
    return m.group(1) if m else None


def education(value: str) -> str | None:
    m = re.search(r"\b(" + NUM + r")[-\s]years?\s(?:college|university)", doc(value), re.I | re.A)
    return m.group(1) if m else None


def application_location(value: str) -> str:
    return "Online" if re.search(r"Applications? will (?:only )?be accepted on-?line", value, re.I) else "Mail or In Person"


def job_type(value: str) -> str | None:
    sec = section(value, r"REQUIREMENT[A-Z/ ]*")
    m = re.search(r"\b(full|part)[-\s]time", sec or "", re.I | re.A)
    if not m:
        return None
    return "Full-time" if m.group(1).lower() == "full" else "Part-time"


def school_type(value: str) -> str | None:
    sec = section(value, r"REQUIREMENT[A-Z/ ]*")
    m = re.search(r"(college or university|high school|apprenticeship)", sec or "", re.I)
    return m.group(1).upper() if m else None


INTENDED = {
    "file_name": title,
    "position": title,
    "classcode": classcode,
    "salary_start": lambda v: salary(v)[0],
    "salary_end": lambda v: salary(v)[1],
    "start_date": start_date,
    "end_date": end_date,
    "req": requirements,
    "notes": notes,
    "duties": duties,
    "selection": selection,
    "experience_length": experience,
    "education_length": education,
    "application_location": application_location,
    "job_type": job_type,
    "school_type": school_type,
}
