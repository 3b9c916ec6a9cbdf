"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps with the columns of
``documents``; the last returns their tokens.  ``run`` writes every stage's result to the
shared work folder and hands the written table to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm import byte_pairs, language, ngram_join, positions, repeats
from postline.llm.queries import BYTE_RANKS, MANY_LANGUAGES, vocabulary
from postline.operators.components import stored
from postline.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A batch of texts takes memory in the executor and in its Python worker.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let tasks exchange texts with Python ``BATCH_ROWS`` at a time; the session keeps this setting."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rows = int(spark.conf.get(BATCH_SETTING))
        if not 0 < rows <= BATCH_ROWS:
            spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, folder)

    return run


def _by_id(docs: DataFrame) -> DataFrame:
    """Add a key that also finds documents without an id."""
    return docs.withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose likeliest language is less likely than the others together."""
    model = language.learn(docs, vocabulary(MANY_LANGUAGES))
    found = language.identify(docs.select(*COLUMNS), model)
    return found.where("lang_pred != 'und' and score >= 0.5").select(*COLUMNS)


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by an n-gram similarity of 0.8 or more keep the one of smallest id, and repeated rows once."""
    groups = ngram_join.ngram_components(docs, size=5, percent=80)
    first = _by_id(groups.where("doc_id = component_id or doc_id is null")).select("key").distinct()
    return _by_id(docs).join(first, "key", "left_semi").dropDuplicates(["key", "text"]).select(*COLUMNS)


@in_small_batches
def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document holds; drop documents of which nothing is left."""
    found = repeats.remove_repeats(docs, length=100, carry=("lang", "source"), whole_characters=True)
    found = found.where(F.length("kept") > 0).withColumn("text", F.col("kept").cast("string"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage, or a whole shorter item, of the benchmark."""
    hits = positions.contamination(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0")
    return _by_id(docs).join(_by_id(hits).select("key").distinct(), "key", "left_anti").select(*COLUMNS)


@in_small_batches
def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document left."""
    return byte_pairs.encode(docs, vocabulary(BYTE_RANKS))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
