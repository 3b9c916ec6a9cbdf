"""Apply field rules (and user-supplied extractors) to a document column in one pass.

``extract_fields`` plans the work as at most three narrow projections: the
CR-free document, then the sections every requested field needs, then the
fields.  Spark keeps those projections apart because each intermediate is an
expensive expression read by several fields, so every regular expression runs
once per document however many fields use its result.  All projections stay
inside one whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions.rules import DEPENDS, INTERMEDIATES, PROFILES

Extractor = Callable[[Column], Column]


def _needed(names: Iterable[str]) -> set[str]:
    out: set[str] = set()

    def add(n: str) -> None:
        for d in DEPENDS[n]:
            add(d)
        out.add(n)

    for n in names:
        add(n)
    return out


def extract_fields(
    df: DataFrame,
    fields: Iterable[str],
    *,
    text: str = "value",
    profile: str = "intended",
    keep: Iterable[str] = (),
    custom: Mapping[str, Extractor] | None = None,
) -> DataFrame:
    """Add the requested fields, extracted from column ``text``, to ``keep`` columns.

    ``fields`` name rules of ``profile`` ("intended" or "literal").  ``custom``
    maps extra output names to functions of the CR-free document column; they
    are evaluated in the same projection as the built-in fields.
    """
    rules = PROFILES[profile]
    fields = list(fields)
    custom = dict(custom or {})
    unknown = [f for f in fields if f not in rules]
    if unknown:
        raise KeyError(f"unknown fields for profile {profile!r}: {unknown}")
    needs = [n for f in fields for n in rules[f].needs]
    if custom:
        needs.append("doc")
    needed = _needed(needs)

    keep = [k for k in keep if k != text]
    ctx: dict[str, Column] = {"raw": F.col(text)}
    carried = [*keep, text]
    cur = df
    for stage in (1, 2, 3):
        names = sorted(n for n in needed if INTERMEDIATES[n].stage == stage)
        if not names:
            continue
        built = [INTERMEDIATES[n].build(ctx).alias(f"_{n}") for n in names]
        cur = cur.select(*[F.col(c) for c in carried], *built)
        for n in names:
            ctx[n] = F.col(f"_{n}")
            carried.append(f"_{n}")

    outputs = [rules[f].build(ctx).cast(rules[f].dtype).alias(f) for f in fields]
    outputs += [fn(ctx["doc"]).alias(name) for name, fn in custom.items()]
    return cur.select(*[F.col(k) for k in keep], *outputs)
