"""Hand annotations of bulletins: agreement with the rules, validation, export, learning.

The annotation export has one row per requirement set (and subset) of a
bulletin, keyed by the bulletin's file name.  Bulletins are paired with it by
the last segment of their path.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions import requirements as Q
from postline.functions.extract import extract_fields
from postline.operators.rows import distinct_rows, spread_after_shuffle
from postline.operators.versions import latest_per_path
from postline.plans.bulletins import ROW_KEYS, latest_fields, requirement_sets_of
from postline.plans.exams import announcements, exam_type_of
from postline.session import checkpoint_root
from postline.sources.tables import bulletin_texts, class_annotations, field_dictionary

log = logging.getLogger(__name__)

# The 25 fields of the annotation export, in export order (lower case, as columns).
EXPORT_FIELDS = [
    "file_name",
    "job_class_title",
    "job_class_no",
    "requirement_set_id",
    "requirement_subset_id",
    "job_duties",
    "education_years",
    "school_type",
    "education_major",
    "experience_length",
    "full_time_part_time",
    "exp_job_class_title",
    "exp_job_class_alt_resp",
    "exp_job_class_function",
    "course_count",
    "course_length",
    "course_subject",
    "misc_course_details",
    "drivers_license_req",
    "driv_lic_type",
    "addtl_lic",
    "exam_type",
    "entry_salary_gen",
    "entry_salary_dwp",
    "open_date",
]

SCHOOL_TYPES = ["COLLEGE OR UNIVERSITY", "HIGH SCHOOL", "APPRENTICESHIP"]
JOB_TYPES = ["FULL_TIME", "PART_TIME"]
EXAM_TYPES = ["OPEN", "INT_DEPT_PROM", "DEPT_PROM", "OPEN_INT_PROM"]


def file_name_of(path: Column) -> Column:
    """Last segment of a file path."""
    return F.substring_index(path, "/", -1)


# --- agreement --------------------------------------------------------------------


def annotation_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, how often the rules agree with the hand annotations."""
    ann = distinct_rows(
        class_annotations(spark, folder),
        ["file_name", "job_class_no", "open_date", "school_type", "full_time_part_time"],
    )
    bul = latest_fields(spark, folder, ["classcode", "start_date", "school_type", "job_type"])
    bul = bul.select(
        file_name_of(F.col("path")).alias("bulletin_name"),
        "classcode",
        "start_date",
        F.col("school_type").alias("rule_school_type"),
        F.when(F.col("job_type") == "Full-time", F.lit("FULL_TIME"))
        .when(F.col("job_type") == "Part-time", F.lit("PART_TIME"))
        .alias("rule_job_type"),
    )
    pairs = ann.join(bul, ann["file_name"] == bul["bulletin_name"])
    fields = [
        ("classcode", "classcode", "job_class_no"),
        ("start_date", "start_date", "open_date"),
        ("school_type", "rule_school_type", "school_type"),
        ("job_type", "rule_job_type", "full_time_part_time"),
    ]
    aggs = []
    for name, rule_col, ann_col in fields:
        both = F.col(rule_col).isNotNull() & F.col(ann_col).isNotNull()
        aggs.append(F.count(F.when(both, 1)).alias(f"{name}_compared"))
        aggs.append(F.count(F.when(both & (F.col(rule_col) == F.col(ann_col)), 1)).alias(f"{name}_agreed"))
    counts = pairs.agg(*aggs)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("field"),
                        F.col(f"{name}_compared").alias("compared"),
                        F.col(f"{name}_agreed").alias("agreed"),
                    )
                    for name, _, _ in fields
                ]
            )
        ).alias("f")
    )
    return stacked.select(
        "f.field",
        "f.compared",
        "f.agreed",
        F.when(F.col("f.compared") > 0, F.col("f.agreed") / F.col("f.compared")).alias("rate"),
    )


# --- validation against the field dictionary -------------------------------------


def validate_annotations_against_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every annotated value checked against the dictionary: nulls, listed codes, class number.

    The annotation table is unpivoted to (row, field, value) and joined with the
    dictionary.  The dictionary side is cut to the 25 export fields first (its
    field names are unique), so the broadcast holds at most 25 rows.
    """
    ann = class_annotations(spark, folder)
    cols = [c for c in EXPORT_FIELDS if c in ann.columns]
    long = ann.select(
        F.col("file_name").alias("_file_name"),
        F.col("requirement_set_id").alias("_set_id"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("kv"),
    ).select("_file_name", "_set_id", "kv.field", "kv.value")
    dictionary = (
        field_dictionary(spark, folder)
        .select(F.lower("field_name").alias("field"), "allowable_values", "accepts_nulls")
        .where(F.col("field").isin(cols))
    )
    codes = F.when(
        F.col("allowable_values").rlike(r"^[A-Z0-9_ |]+\z"), F.split("allowable_values", r"\|")
    )
    joined = long.join(F.broadcast(dictionary.withColumn("codes", codes)), "field", "left")
    pieces = F.split("value", r"\|")
    outside = F.exists(pieces, lambda p: ~F.array_contains(F.col("codes"), p))
    violations = F.array_compact(
        F.array(
            F.when(F.col("value").isNull() & (F.col("accepts_nulls") == "No"), F.lit("null_not_allowed")),
            F.when(F.col("value").isNotNull() & F.col("codes").isNotNull() & outside, F.lit("value_not_allowed")),
            F.when(
                (F.col("field") == "job_class_no")
                & (F.col("value").isNull() | ~F.col("value").rlike(r"^[0-9]{4}\z")),
                F.lit("bad_code"),
            ),
        )
    )
    return joined.select(
        F.col("_file_name").alias("file_name"),
        F.col("_set_id").alias("requirement_set_id"),
        "field",
        "value",
        F.explode(violations).alias("violation"),
    )


# --- export -------------------------------------------------------------------------


# Marks around the letter of a subset, which survive the joining of lines.
_LETTER, _TEXT = "\x1e", "\x1f"


def _requirements(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per requirement set, or per lettered subset of it: set_id, subset_id, text.

    Requirements without any number are set 1.  What a set says before its first letter holds for all its
    subsets and opens their texts.
    """
    req = F.when(F.col("req").rlike(r"(?m)^\d+\."), F.col("req")).otherwise(F.concat(F.lit("1. "), F.col("req")))
    lettered = F.regexp_replace(req, r"(?m)^(\d+\.)?[ \t]*(([A-Za-z])\3?)[.)][ \t]+", f"$1{_LETTER}$2{_TEXT}")
    sets = requirement_sets_of(rows.withColumn("req", lettered), keep=keep)
    parts = F.split("text", _LETTER)
    stem = F.trim(parts[0])
    subsets = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(
            F.upper(F.substring_index(p, _TEXT, 1)).alias("id"),
            F.trim(F.concat(stem, F.lit(" "), F.substring_index(p, _TEXT, -1))).alias("text"),
        ),
    )
    whole = F.array(F.struct(F.lit(None).cast("string").alias("id"), stem.alias("text")))
    sets = sets.withColumn("subset", F.explode(F.when(F.size(parts) > 1, subsets).otherwise(whole)))
    return sets.select(*keep, "set_id", F.col("subset.id").alias("subset_id"), F.col("subset.text").alias("text"))


def annotation_export(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-field export drafted from extracted bulletins, one row per requirement set and subset.

    Education, experience, courses and other licences are read from the requirement; title, class,
    duties, driver's license, examination type, salaries and opening date from the whole bulletin.
    What a bulletin does not state is null.  Columns follow the field dictionary's names in lower case.
    """
    whole = {
        "licence": Q.licence_sentences,
        "exam_type": lambda doc: F.get(F.array_compact(F.transform(announcements(doc), exam_type_of)), F.lit(0)),
        "first_salary": lambda doc: Q.salary_text(doc, r"(?i)\bANNUAL SALARY:?\s*"),
        "department_salary": Q.department_salary,
    }
    fields = ["position", "classcode", "duties", "req", "start_date", "salary_start", "salary_end"]
    rows = latest_per_path(extract_fields(bulletin_texts(spark, folder), fields, keep=ROW_KEYS, custom=whole))
    keep = ["path", *[f for f in fields if f != "req"], *whole]
    sets = _requirements(rows.where(F.col("req").isNotNull()), keep)
    text = F.col("text")
    school = F.upper(Q.first(text, r"(?i)(college or university|high school|apprenticeship)"))
    edu = Q.first(text, rf"(?i)\b({Q.NUMBER})[-\s]years?\s(?:college|university)")
    ftpt = F.lower(Q.first(text, r"(?i)\b(full|part)[-\s]time"))
    salary = F.concat(F.lit("$"), F.format_number("salary_start", 0), F.lit("-$"), F.format_number("salary_end", 0))
    out = sets.select(
        file_name_of(F.col("path")).alias("file_name"),
        F.upper("position").alias("job_class_title"),
        F.col("classcode").alias("job_class_no"),
        F.col("set_id").alias("requirement_set_id"),
        F.col("subset_id").alias("requirement_subset_id"),
        F.col("duties").alias("job_duties"),
        Q.number(edu).cast("float").alias("education_years"),
        school.alias("school_type"),
        Q.major(text).alias("education_major"),
        Q.experience_years(text).cast("float").alias("experience_length"),
        F.when(ftpt == "full", "FULL_TIME").when(ftpt == "part", "PART_TIME").alias("full_time_part_time"),
        Q.class_title(text).alias("exp_job_class_title"),
        Q.other_class_duties(text).alias("exp_job_class_alt_resp"),
        Q.job_function(text).alias("exp_job_class_function"),
        Q.course_count(text).alias("course_count"),
        Q.course_length(text).alias("course_length"),
        Q.course_subject(text).alias("course_subject"),
        Q.course_details(text).alias("misc_course_details"),
        Q.licence_needed(F.col("licence")).alias("drivers_license_req"),
        Q.licence_classes(F.col("licence")).alias("driv_lic_type"),
        Q.other_licences(text).alias("addtl_lic"),
        "exam_type",
        F.coalesce("first_salary", salary).alias("entry_salary_gen"),
        F.col("department_salary").alias("entry_salary_dwp"),
        F.col("start_date").alias("open_date"),
    )
    return _keep_allowed_codes(out, field_dictionary(spark, folder)).select(*EXPORT_FIELDS)


# Drafted export fields whose values must come from a dictionary code list.
_CODED = ["school_type", "full_time_part_time", "drivers_license_req", "exam_type"]


def _keep_allowed_codes(export: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Blank drafted values that the dictionary's code list for their field does not allow.

    The dictionary is folded into one row of code lists (one per coded field)
    before it meets the export, so the broadcast is a single row.
    """
    codes = F.when(F.col("allowable_values").rlike(r"^[A-Z0-9_ |]+\z"), F.split("allowable_values", r"\|"))
    rows = dictionary.select(F.lower("field_name").alias("field"), codes.alias("codes")).where(
        F.col("field").isin(_CODED)
    )
    folded = rows.agg(*[F.max(F.when(F.col("field") == c, F.col("codes"))).alias(f"_codes_{c}") for c in _CODED])
    joined = export.crossJoin(F.broadcast(folded))
    kept = {
        c: F.when(
            F.col(f"_codes_{c}").isNull() | F.array_contains(F.col(f"_codes_{c}"), F.col(c)), F.col(c)
        ).alias(c)
        for c in _CODED
    }
    return joined.select(*[kept.get(c, F.col(c)) for c in EXPORT_FIELDS])


# --- learned fields -----------------------------------------------------------------


def holdout_flag(file_name: Column) -> Column:
    """Deterministic split: true when the first byte of SHA-256(file_name) is even."""
    first_byte = F.conv(F.substring(F.sha2(file_name, 256), 1, 2), 16, 10).cast("int")
    return (first_byte % 2) == 0


def _bulletin_features(spark: SparkSession, folder: str, whole_text: bool) -> DataFrame:
    """One row per distinct path with non-empty text: its words, or those of its requirements and title, and hints."""
    fields = ["school_type", "job_type"] if whole_text else ["req", "school_type", "job_type", "position"]
    custom = {"empty": lambda doc: F.col("value") == ""} | ({"words": lambda doc: doc} if whole_text else {})
    rows = latest_per_path(extract_fields(bulletin_texts(spark, folder), fields, keep=ROW_KEYS, custom=custom))
    rows = rows.where(~F.col("empty"))
    if not whole_text:
        rows = rows.withColumn("words", F.concat_ws(" ", F.coalesce("req", F.lit("")), F.coalesce("position", F.lit(""))))
    hints = F.concat_ws(
        " ",
        F.concat(F.lit("ruleschool_"), F.coalesce(F.regexp_replace("school_type", " ", "_"), F.lit("none"))),
        F.concat(F.lit("rulejob_"), F.coalesce(F.lower("job_type"), F.lit("none"))),
    )
    return rows.select(
        "path",
        file_name_of(F.col("path")).alias("bulletin_name"),
        F.concat_ws(" ", "words", hints).alias("doc"),
        F.col("school_type").alias("rule_school_type"),
        F.when(F.col("job_type") == "Part-time", F.lit("PART_TIME"))
        .when(F.col("job_type") == "Full-time", F.lit("FULL_TIME"))
        .alias("rule_job_type"),
    )


def _featurizer() -> Pipeline:
    """Words and word pairs of a document, hashed and IDF-weighted."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            NGram(n=2, inputCol="tokens", outputCol="bigrams"),
            HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=1 << 14),
            HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 14),
            VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def _train_and_predict(
    spark: SparkSession,
    folder: str,
    labels: DataFrame,
    balance: bool,
    whole_text: bool,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Fit on training files, predict every bulletin; returns (predictions, holdout, classes).

    Training rows are the bulletins paired with a label by file name; files
    whose name hashes to the holdout half are kept out of fitting and scored
    afterwards.  Fitting is a distributed aggregation (IDF document counts,
    logistic-regression gradients) whose state is bounded by the feature size.
    """
    # Features are read by several fits and by the prediction: materialise them
    # once in the shared checkpoint folder instead of re-extracting each time.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    features = spread_after_shuffle(_bulletin_features(spark, folder, whole_text), "path").checkpoint()
    labelled = labels.join(features, labels["file_name"] == features["bulletin_name"]).select(
        "path", "file_name", "doc", "y"
    )
    labelled = labelled.withColumn("holdout", holdout_flag(F.col("file_name")))
    train = labelled.where(~F.col("holdout"))
    if train.limit(1).count() == 0:
        raise ValueError("no labels to learn from: class_annotations names no bulletin outside the holdout half")
    featurizer = _featurizer().fit(train)
    indexer = StringIndexer(inputCol="y", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    classes = list(indexer.labels)
    fit_rows = indexer.transform(featurizer.transform(train))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.01)
    if balance:
        counts = train.groupBy("y").agg(F.count(F.lit(1)).alias("_n"))
        total = train.agg(F.count(F.lit(1)).alias("_t"))
        weights = counts.crossJoin(total).select(
            "y", (F.col("_t") / (F.col("_n") * F.lit(float(len(classes))))).alias("weight")
        )
        # One weight per class: the broadcast side has as many rows as classes.
        fit_rows = fit_rows.join(F.broadcast(weights), "y")
        lr.setWeightCol("weight")
    model = lr.fit(fit_rows)
    predicted = model.transform(featurizer.transform(features))
    label_of = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    out = predicted.select(
        "path",
        "bulletin_name",
        label_of.alias("predicted"),
        vector_to_array("probability").alias("probs"),
        "rule_school_type",
        "rule_job_type",
    )
    holdout = labelled.where(F.col("holdout")).select("path", "y").join(
        out.select("path", "predicted", "probs"), "path"
    )
    return out, holdout, classes


def _school_labels(spark: SparkSession, folder: str) -> DataFrame:
    ann = class_annotations(spark, folder).where(F.col("school_type").isin(SCHOOL_TYPES))
    order = F.struct(
        F.when(F.col("requirement_set_id") == 1, 0).otherwise(1).alias("first"),
        F.col("requirement_set_id").alias("set"),
        F.col("school_type").alias("s"),
    )
    return ann.groupBy("file_name").agg(F.min_by("school_type", order).alias("y"))


def _job_labels(spark: SparkSession, folder: str) -> DataFrame:
    ann = class_annotations(spark, folder).where(F.col("full_time_part_time").isin(JOB_TYPES))
    order = F.struct(
        F.when(F.col("requirement_set_id") == 1, 0).otherwise(1).alias("first"),
        F.col("requirement_set_id").alias("set"),
        F.col("full_time_part_time").alias("s"),
    )
    return ann.groupBy("file_name").agg(F.min_by("full_time_part_time", order).alias("y"))


def _exam_labels(spark: SparkSession, folder: str) -> DataFrame:
    ann = class_annotations(spark, folder).withColumn("u", F.upper("exam_type")).where(
        F.col("u").isin(EXAM_TYPES)
    )
    order = F.struct(
        F.when(F.col("requirement_set_id") == 1, 0).otherwise(1).alias("first"),
        F.col("requirement_set_id").alias("set"),
        F.col("u").alias("s"),
    )
    return ann.groupBy("file_name").agg(F.min_by("u", order).alias("y"))


def classifier_metrics(holdout: DataFrame, classes: list[str], train_majority: str | None = None) -> dict:
    """Holdout accuracy, per-class recall and macro-F1 (and the majority baseline's)."""
    rows = holdout.groupBy("y", "predicted").agg(F.count(F.lit(1)).alias("n")).collect()
    confusion = {(r["y"], r["predicted"]): r["n"] for r in rows}
    labels_seen = sorted({k[0] for k in confusion} | set(classes))
    total = sum(confusion.values())
    correct = sum(n for (y, p), n in confusion.items() if y == p)

    def f1_for(pred_of) -> float:
        f1s = []
        for c in labels_seen:
            tp = sum(n for (y, p), n in confusion.items() if y == c and pred_of(p) == c)
            fp = sum(n for (y, p), n in confusion.items() if y != c and pred_of(p) == c)
            fn = sum(n for (y, p), n in confusion.items() if y == c and pred_of(p) != c)
            f1s.append(0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn))
        return sum(f1s) / len(f1s) if f1s else 0.0

    recall = {}
    for c in labels_seen:
        pos = sum(n for (y, _), n in confusion.items() if y == c)
        tp = confusion.get((c, c), 0)
        recall[c] = None if pos == 0 else tp / pos
    metrics = {
        "holdout_rows": total,
        "accuracy": None if total == 0 else correct / total,
        "macro_f1": f1_for(lambda p: p),
        "recall": recall,
    }
    if train_majority is not None:
        metrics["baseline_macro_f1"] = f1_for(lambda p: train_majority)
    return metrics


def _majority(labels: DataFrame) -> str | None:
    r = (
        labels.where(~holdout_flag(F.col("file_name")))
        .groupBy("y")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "y")
        .first()
    )
    return None if r is None else r["y"]


def school_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted school type (or NONE without requirements text) for every bulletin."""
    labels = _school_labels(spark, folder)
    out, holdout, classes = _train_and_predict(spark, folder, labels, balance=False, whole_text=False)
    log.info("school_type_classifier holdout: %s", classifier_metrics(holdout, classes))
    return out.select(
        "path",
        F.coalesce(F.col("predicted"), F.col("rule_school_type"), F.lit("NONE")).alias("predicted"),
        F.coalesce(F.array_max("probs"), F.lit(0.0)).alias("score"),
    )


def job_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted FULL_TIME or PART_TIME experience, scored by the probability of PART_TIME."""
    labels = _job_labels(spark, folder)
    out, holdout, classes = _train_and_predict(spark, folder, labels, balance=True, whole_text=False)
    log.info("job_type_classifier holdout: %s", classifier_metrics(holdout, classes))
    part = classes.index("PART_TIME") + 1 if "PART_TIME" in classes else None
    rule = F.coalesce(F.col("rule_job_type"), F.lit("FULL_TIME"))
    score = F.element_at("probs", part) if part else F.when(rule == "PART_TIME", 1.0).otherwise(0.0)
    return out.select("path", F.coalesce("predicted", rule).alias("predicted"), score.alias("score"))


def exam_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted examination type (open or promotional kinds) for every bulletin."""
    labels = _exam_labels(spark, folder)
    out, holdout, classes = _train_and_predict(spark, folder, labels, balance=True, whole_text=True)
    log.info(
        "exam_type_classifier holdout: %s",
        classifier_metrics(holdout, classes, train_majority=_majority(labels)),
    )
    return out.select("path", "predicted", F.coalesce(F.array_max("probs"), F.lit(0.0)).alias("score"))
