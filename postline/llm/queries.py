"""The corpus operators over the tables ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark``.

Every function takes (spark, folder), reads whole tables and returns whole
results.  Vocabulary files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm import byte_pairs, infill, language, licenses, main_text, neighbours, ngram_join, positions, repeats
from postline.llm import resampling, target_sampling, token_files, url_reputation
from postline.session import work_dir
from postline.sources.tables import read_table

BYTE_RANKS, BYTE_TOKENIZER, MANY_LANGUAGES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256_of_list(values: Column, by: str) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), by), 256)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their four-word n-grams, directly or over others."""
    return ngram_join.ngram_components(read_table(spark, folder, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = vocabulary(BYTE_RANKS)
    tokens = byte_pairs.decode(byte_pairs.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_list(F.col("token_ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of ten-word passages of the benchmark."""
    found = positions.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(F.array_sort(F.col("item_ids").cast("array<string>")), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of the documents, drawn by likeness to those labelled good and not toxic."""
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return resampling.resample(read_table(spark, folder, "documents"), good, share=0.8)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return url_reputation.judge_urls(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn(docs.where(~held_out), vocabulary(MANY_LANGUAGES))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read back their place, number and checksum."""
    files = work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), files, vocabulary(BYTE_TOKENIZER))
    return token_files.token_checksums(spark, files)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of every document for learning to fill in a middle part, and digests of the new and the restored text."""
    made = infill.restore(infill.rearrange(read_table(spark, folder, "documents"), seed=7))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return target_sampling.draw_like(docs, benchmark, percent=10, least_words=20, buckets=10_000, seed=2024)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
