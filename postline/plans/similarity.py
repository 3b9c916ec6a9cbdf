"""Near-copies of bulletins (revisions, reposts) and clusters of similar duties.

Similarity is the Jaccard index of 5-word shingle sets, kept as 64-bit hashes of
the shingles.  Exact copies share one representative, so a text copied many
times is compared once.  Candidate pairs among distinct texts come from banded
MinHash locality-sensitive hashing; every candidate's similarity is then computed
from the two shingle sets.  Families of revisions also look for pairs that this
missed, through rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.operators.components import connected_components, stored
from postline.operators.rows import spread_after_shuffle
from postline.operators.versions import latest_per_path
from postline.plans.bulletins import latest_fields
from postline.sources.tables import bulletin_texts

SHINGLE_WORDS = 5
# Shingles are counted in so many classes to tell common ones from rare ones.
SHINGLE_CLASSES = 1 << 20
# Two alike texts must share so many of their rarest shingles, or all that the smaller one has to share.
RARE_IN_COMMON = 10


def shingles(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of the distinct ``width``-word shingles of the lower-cased text split on whitespace.

    A shingle's hash is made from the hashes of its words.  A text shorter than ``width`` words is one
    shingle of all its words; one without words has none (null).
    """

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        grams = F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(width)]))
        return F.when(F.size(words) >= width, F.array_distinct(grams)).when(F.size(words) > 0, F.array(F.xxhash64(words)))

    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda word: word != "")
    # Bound as a lambda's argument, the hashes of the words are computed once per text.
    return F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), of_words)[0]


def _distinct_texts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(each path with the ``id`` of its latest text, the ids in use, the shingles of every row by ``id``).

    Shingles are taken in the scan and stored where they arise.  Only paths, times and digests are
    shuffled to find each path's latest text and the one row that stands for all rows with that text.
    """
    rows = stored(
        bulletin_texts(spark, folder)
        .where(F.col("value") != "")
        .select(
            "path",
            "modification_time",
            F.sha2("value", 256).alias("digest"),
            F.monotonically_increasing_id().alias("id"),
            shingles(F.col("value")).alias("shingles"),
        ),
        "shingles",
    )
    versions = rows.select("path", "modification_time", "digest", "id")
    latest = latest_per_path(versions, F.struct("modification_time", "id")).select("path", "digest", "id")
    first = latest.groupBy("digest").agg(F.min("id").alias("id"))
    paths = stored(latest.drop("id").join(first, "digest").select("path", "id"), "paths")
    return paths, stored(paths.select("id").distinct(), "ids"), rows.select("id", "shingles").where(F.size("shingles") > 0)


def _mix(x: Column) -> Column:
    """xorshift64: a cheap bijection of 64-bit values that spreads every input bit."""
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    return x.bitwiseXOR(F.shiftleft(x, 17))


def _seeds(n: int, seed: int = 17) -> list[int]:
    import random

    rng = random.Random(seed)
    return [rng.getrandbits(63) for _ in range(n)]


def minhash_signature(texts: DataFrame, key: str, hashes: int) -> DataFrame:
    """``key, sig``: the MinHash signature (``hashes`` values) of each set of shingle hashes.

    Hash function i is the shingle's hash XOR a fixed random seed, mixed by
    xorshift (a bijection), so the family costs a few bit operations per
    shingle.  The minimum per function is a plain aggregate in generated code,
    and each task reduces a text's shingles to one row before the shuffle.
    """
    exploded = texts.select(key, F.explode("shingles").alias("h"))
    mins = [F.min(_mix(F.col("h").bitwiseXOR(F.lit(s)))).alias(f"h{i}") for i, s in enumerate(_seeds(hashes))]
    return exploded.groupBy(key).agg(*mins).select(key, F.array(*[F.col(f"h{i}") for i in range(hashes)]).alias("sig"))


def _candidate_pairs(texts: DataFrame, ids: DataFrame, bands: int, rows: int) -> DataFrame:
    """Pairs of the texts ``ids`` sharing at least one LSH band, with their shingle Jaccard.

    A band is ``rows`` consecutive signature values; two texts are candidates
    when all values of some band agree, which happens with probability
    1 - (1 - J^rows)^bands for Jaccard similarity J.  Candidates are then
    verified on the shingle sets themselves.
    """
    sig = minhash_signature(texts, "id", bands * rows).join(ids, "id", "left_semi")
    keyed = sig.select(
        "id",
        F.posexplode(
            F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
        ).alias("band", "bucket"),
    )
    left = keyed.select(F.col("id").alias("a"), "band", "bucket")
    right = keyed.select(F.col("id").alias("b"), "band", "bucket")
    pairs = left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    return _with_similarity(pairs, texts)


def _with_similarity(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of texts ``a, b`` with the Jaccard index of their shingle sets.

    Pairs are stored first: where they are few, Spark then sends them to the sets instead of shuffling those.
    """
    pairs = stored(pairs, "pairs")
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "members")
    sets = texts.join(members, "id", "left_semi").select("id", "shingles")
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
        .select("a", "b", (common / (F.size("sa") + F.size("sb") - common)).alias("similarity"))
    )


def _rarest_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """``id, size, rarest``: each text's rarest shingles, as many as a text so similar may lack and ``RARE_IN_COMMON`` more.

    Any order that is the same for all texts is right.  This one sorts by how often shingles of the same class
    occur: a table of fixed size that sets phrases of many texts apart from the others.
    """
    each = texts.select(F.explode("shingles").alias("h"))
    counts = each.groupBy(F.col("h").bitwiseAND(SHINGLE_CLASSES - 1).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    frequency = np.zeros(SHINGLE_CLASSES, dtype=np.int64)
    counted = counts.toArrow()
    frequency[counted["class"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for hashes in batch["shingles"]:
                lacking = len(hashes) - int(np.ceil(len(hashes) * min_similarity - 1e-6))
                order = np.lexsort((hashes, frequency[hashes & (SHINGLE_CLASSES - 1)]))
                kept.append(hashes[order[: lacking + RARE_IN_COMMON]])
            yield pd.DataFrame({"id": batch["id"], "size": batch["shingles"].map(len), "rarest": kept})

    return texts.select("id", "shingles").mapInPandas(rarest, "id long, size int, rarest array<long>")


def _pairs_by_rare_shingles(texts: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of texts of different groups, every pair at least ``min_similarity`` alike among them.

    Of n shingles such a pair shares at least ``min_similarity * n``.  So if every text keeps its rarest
    shingles, as many as it may lack and c more, the pair has c of those in common.
    """
    kept = _rarest_shingles(texts, min_similarity).join(groups, "id", "left_semi")
    holders = F.count(F.lit(1)).over(Window.partitionBy("h"))
    shared = kept.select("id", "size", F.explode("rarest").alias("h")).withColumn("holders", holders).where("holders > 1")
    rare = stored(shared.select("id", "size", "h"), "rare").join(groups, "id")
    left, right = rare.alias("l"), rare.alias("r")
    sizes = F.least("l.size", "r.size") >= F.greatest("l.size", "r.size") * min_similarity - 1e-6
    common = F.least(F.lit(RARE_IN_COMMON), F.ceil(F.least("l.size", "r.size") * min_similarity - 1e-6))
    pairs = left.join(right, (F.col("l.h") == F.col("r.h")) & (F.col("l.group") < F.col("r.group")) & sizes)
    counted = pairs.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"), common.alias("common")).count()
    return counted.where("count >= common").select("a", "b")


def near_duplicate_bulletins(
    spark: SparkSession, folder: str, min_similarity: float = 0.7, bands: int = 10, rows: int = 4
) -> DataFrame:
    """Pairs of paths (path_a < path_b) whose texts are near copies.

    Pairs sharing an identical text have similarity 1 and are always listed.
    The result is, by definition, quadratic in the size of a family of copies.
    """
    paths, ids, texts = _distinct_texts(spark, folder)
    near = _candidate_pairs(texts, ids, bands, rows).where(F.col("similarity") >= min_similarity)
    da = paths.select(F.col("path").alias("pa"), F.col("id").alias("a"))
    db = paths.select(F.col("path").alias("pb"), F.col("id").alias("b"))
    across = near.join(da, "a").join(db, "b").select("pa", "pb", "similarity")
    copies = da.join(db, da["a"] == db["b"]).where(F.col("pa") < F.col("pb")).select(
        "pa", "pb", F.lit(1.0).alias("similarity")
    )
    # Every path has one text and every pair of texts comes once, so no pair of paths comes twice.
    return across.unionByName(copies).select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "similarity"
    )


def _grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` with the ``group`` that links put each text in."""
    found = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
    return ids.join(found, "id", "left").select(*ids.columns, F.coalesce("component", "id").alias("group"))


def revision_groups(
    spark: SparkSession, folder: str, min_similarity: float = 0.8, bands: int = 20, rows: int = 4
) -> DataFrame:
    """Families of revisions: paths linked by near copies, transitively.

    group_path is the smallest path of the family, size its number of paths.
    MinHash finds nearly all families at once; what it may have missed is then looked for
    between families only, through rare shingles, so that no link is lost.
    """
    paths, ids, texts = _distinct_texts(spark, folder)
    alike = F.col("similarity") >= min_similarity
    links = stored(_candidate_pairs(texts, ids, bands, rows).where(alike).select("a", "b"), "links")
    groups = stored(_grouped(ids, links), "groups")
    missed = _with_similarity(_pairs_by_rare_shingles(texts, groups, min_similarity), texts).where(alike)
    per_path = _grouped(paths, links.unionByName(missed.select("a", "b")))
    families = per_path.groupBy("group").agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("size"))
    return per_path.join(families, "group").select("path", "group_path", "size")


def duties_topic_clusters(spark: SparkSession, folder: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Group bulletins by the wording of their duties (TF-IDF features, k-means).

    Tokenising, weighting and assigning clusters are row-local; fitting IDF and
    k-means are distributed aggregations whose state is bounded by the feature
    dimension and k.  Returns each path with its cluster number.
    """
    rows = spread_after_shuffle(latest_fields(spark, folder, ["duties"]).where(F.col("duties").isNotNull()), "path")
    tokens = RegexTokenizer(inputCol="duties", outputCol="words", pattern=r"[^\p{L}]+").transform(rows)
    tokens = StopWordsRemover(inputCol="words", outputCol="terms").transform(tokens)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16).transform(tokens)
    features = IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)
    model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed).fit(features)
    return model.transform(features).select("path", "cluster")
