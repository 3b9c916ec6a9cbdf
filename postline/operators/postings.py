"""Turn documents of each format into posting records.

* text bulletins: every field extracted by the rules (``postings_from_text``);
* JSON files: parsed against the declared 16-field schema (``parse_posting_json``);
* PDF files: decoded to text (``postline.sources.pdf``), then extracted like text;

and bring them to one record (``conform_schema``, ``union_sources``).
All of it is narrow, row-local work: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postline.functions.extract import Extractor, extract_fields
from postline.schema import POSTING_COLUMNS, POSTING_FIELDS, RECORD_COLUMNS, TEXT_FIELDS

TEXT = "text"
JSON = "json"
PDF = "pdf"


def postings_from_text(
    df: DataFrame,
    *,
    text: str = "value",
    path: str = "path",
    keep: Iterable[str] = (),
    custom: Mapping[str, Extractor] | None = None,
) -> DataFrame:
    """The intended posting record for every row of a text-bulletin table; none dropped."""
    keep = list(keep)
    out = extract_fields(df, TEXT_FIELDS, text=text, keep=[path, *keep], custom=custom)
    extra = list((custom or {}).keys())
    return out.select(
        *[F.col(c) for c in RECORD_COLUMNS],
        F.col("position"),
        F.lit(TEXT).alias("source_format"),
        F.col(path).alias("source_path"),
        *[F.col(c) for c in keep],
        *[F.col(c) for c in extra],
    )


def literal_record_from_text(df: DataFrame, *, text: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """The 15-column record with the rules exactly as first shipped."""
    keep = list(keep)
    out = extract_fields(df, RECORD_COLUMNS, text=text, profile="literal", keep=keep)
    return out.select(*[F.col(c) for c in RECORD_COLUMNS], *[F.col(c) for c in keep])


def postings_from_pdf(pdf_text: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """The intended record for every decoded PDF (rows with an error give none).

    ``pdf_text`` has ``path`` and ``text`` (see ``postline.sources.pdf``); the
    file name is the path, everything else is extracted from the page text.
    """
    keep = list(keep)
    ok = pdf_text.where(F.col("text").isNotNull())
    out = extract_fields(ok, [f for f in TEXT_FIELDS if f != "file_name"], text="text", keep=["path", *keep])
    return out.select(
        F.col("path").alias("file_name"),
        *[F.col(c) for c in RECORD_COLUMNS if c != "file_name"],
        F.col("position"),
        F.lit(PDF).alias("source_format"),
        F.col("path").alias("source_path"),
        *[F.col(c) for c in keep],
    )


def literal_record_from_pdf(pdf_text: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """The shipped 15-column record for decoded PDFs: path as file name, no location."""
    keep = list(keep)
    ok = pdf_text.where(F.col("text").isNotNull())
    fields = [c for c in RECORD_COLUMNS if c not in ("file_name", "application_location")]
    out = extract_fields(ok, fields, text="text", profile="literal", keep=["path", *keep])
    cols: list[Column] = []
    for c in RECORD_COLUMNS:
        if c == "file_name":
            cols.append(F.col("path").alias("file_name"))
        elif c == "application_location":
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols, *[F.col(c) for c in keep])


# --- JSON -------------------------------------------------------------------------

_DATE_FIELDS = {"start_date", "end_date"}
# Text is read with its JSON type, since a number or object is no text; dates are
# text, parsed strictly as yyyy-MM-dd afterwards.
_JSON_READ_SCHEMA = T.StructType(
    [
        T.StructField(n, T.VariantType() if t == T.StringType() or n in _DATE_FIELDS else t, True)
        for n, t in POSTING_FIELDS
    ]
)


def json_objects(body: Column, kind: T.DataType) -> Column:
    """The objects of a body that is exactly one object or one array of objects, else null.

    The body is read as the only element of an array: whatever follows the first
    object or array then breaks the syntax or makes a second element.
    """
    only = F.concat(F.lit("["), body, F.lit("]"))
    one = F.from_json(only, T.ArrayType(kind))
    many = F.from_json(only, T.ArrayType(T.ArrayType(kind)))
    objects = F.when(body.rlike(r"^\s*\["), F.when(F.size(many) == 1, many[0])).when(F.size(one) == 1, one)
    return F.when(~F.exists(objects, lambda x: x.isNull()), objects)


def json_text(value: Column) -> Column:
    """A JSON string's text; null for values of other types."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_posting_json(
    df: DataFrame, *, body: str = "body", path: str = "path", keep: Iterable[str] = (), place: str | None = None
) -> DataFrame:
    """One row per JSON posting object, with the 16 declared fields.

    A body holding one object gives one row; a top-level array gives one row
    per element, in order.  Unknown keys are ignored and a value of the wrong
    type becomes null without touching the other fields.  A body that cannot
    be parsed gives one all-null row whose ``corrupt_record`` holds the body,
    so it can be set aside instead of landing as an empty posting.  ``place``
    names a column for an object's place in its file, from 0.
    """
    keep = list(keep)
    parsed = json_objects(F.col(body), _JSON_READ_SCHEMA)
    null_object = F.array(F.lit(None).cast(_JSON_READ_SCHEMA))
    rows = df.select(
        F.col(path).alias("source_path"),
        *[F.col(c) for c in keep],
        F.when(parsed.isNull(), F.col(body)).alias("corrupt_record"),
        F.posexplode(F.when(parsed.isNull(), null_object).otherwise(parsed)).alias("_pos", "_obj"),
    )
    fields: list[Column] = []
    for n, _ in POSTING_FIELDS:
        v = F.col(f"_obj.{n}")
        if _JSON_READ_SCHEMA[n].dataType == T.VariantType():
            v = json_text(v)
        if n in _DATE_FIELDS:
            v = F.try_to_date(v, "yyyy-MM-dd")
        fields.append(v.alias(n))
    places = [F.col("_pos").alias(place)] if place else []
    return rows.select("source_path", *keep, *fields, "corrupt_record", *places)


def conform_schema(json_rows: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """JSON postings as the common 15-column record, malformed files left out."""
    keep = list(keep)
    ok = json_rows.where(F.col("corrupt_record").isNull())
    return ok.select(*[F.col(c) for c in RECORD_COLUMNS], *[F.col(c) for c in keep])


def json_postings(json_rows: DataFrame, *, keep: Iterable[str] = ()) -> DataFrame:
    """JSON postings as the intended record (values unchanged, provenance added)."""
    keep = list(keep)
    ok = json_rows.where(F.col("corrupt_record").isNull())
    return ok.select(
        *[F.col(c) for c in RECORD_COLUMNS],
        F.col("position"),
        F.lit(JSON).alias("source_format"),
        F.col("source_path"),
        *[F.col(c) for c in keep],
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """All postings of every format in one record set; duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
