"""Join documents whose sets of word n-grams overlap, as a blocked sparse matrix product.

The incidence matrix has a row per distinct n-gram set and a column per n-gram,
frequent columns last.  Multiplying it with its transpose counts overlaps; two
facts keep the product small without losing a pair above the threshold:

* Two sets above it share a column within the first few of each row (as many
  as a row may miss, plus one), so only that block is multiplied for all rows.
* The counts so far and the columns left bound the whole overlap.  Pairs that
  cannot reach the threshold are discarded; only the others are multiplied over
  all their columns.

Components need no quadratic list of pairs either.  First each row meets a few
pivots, which joins large groups of near copies.  Columns that few rows of several
components hold are then multiplied out.  Rows that meet in a column of many holders first get a
new first block, of their rarest columns among them.  What a row holds alone, no partner shares:
that rules out copies changed too much to link with anyone, names better pivots for the
others, and leaves few pairs between different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.text import BLANK_SEPARATED, blocks, shingles, words
from postline.llm.worker import tidy
from postline.operators.components import connected_components, stored

#: Columns of up to twice as many holders are multiplied out, so that a row meets at most as many others in each.
FEW_HOLDERS = 64
#: An n-gram is frequent when more documents hold it, but at least this share of all.  The list of
#: frequent n-grams is broadcast; it has at most (mean set size / share) entries.
FREQUENT_SHARE = 0.0001
COUNTED_TOGETHER = 10_000
#: Columns also fall into parts by their hash, this many or, in large sets, one for every 4 to 8 columns.
#: Two rows share at most the smaller count in every part, which rules out most pairs without a look at
#: their columns.
PARTS = 128
#: Pivots of a column, and how many of all its columns' pivots a row meets: those it shares most columns
#: with.  Near copies often miss the threshold with one pivot; every further one leaves fewer apart.
PIVOTS = 4
#: Sets of a class up to this many may be looked up by broadcasting their ids (8 bytes each).
BROADCAST_IDS = 1_000_000


def _sets(text: pa.Array, size: int, frequent: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each document's distinct n-grams as sorted 63-bit hashes; the top bit marks frequent ones."""
    for block in blocks(text):
        grams, offsets = shingles(words(block, BLANK_SEPARATED), size)
        grams = grams >> np.uint64(1)
        if frequent is not None and len(frequent):
            at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
            grams = grams | ((frequent[at] == grams).astype(np.uint64) << np.uint64(63))
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = np.sort(grams[a:b])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def frequent_ngrams(docs: DataFrame, text: str, size: int, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Sorted hashes of the n-grams that more than ``FEW_HOLDERS`` and at least ``share`` of all documents hold.

    Every document counts.  Tasks report the n-grams that ``COUNTED_TOGETHER`` documents hold more than
    once, so that one of few holders may be missed; the order of columns then differs, not the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = chain.from_iterable(_sets(batch.column(0), size) for batch in batches)
        for some in batched(sets, COUNTED_TOGETHER):
            every = np.sort(np.concatenate(some))
            at = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else every.astype(int)
            n = np.diff(np.concatenate((at, [len(every)])))
            yield pa.record_batch({"gram": every[at[n > 1]].view(np.int64), "n": n[n > 1]})

    found = docs.select(text).mapInArrow(tidy(count), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = found.where(F.col("n") >= max(FEW_HOLDERS + 1, share * docs.count())).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def _needed(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100)


def _possible(overlap: Column, left: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether ``overlap`` and ``left`` more common columns can reach the threshold."""
    return (overlap + left) * (100 + percent) >= percent * (n_a + n_b)


def _in_reach(percent: int) -> Column:
    """Whether the sizes of ``x`` and ``y`` and the places of a column they share let them reach the threshold."""
    x, y = F.col("x.n"), F.col("y.n")
    # At most this column, all columns before it and all after it are shared.
    shared = F.least(x - F.col("x.rest"), y - F.col("y.rest"))
    return (
        (x >= _needed(y, percent)) & (y >= _needed(x, percent)) & _possible(shared, F.least("x.rest", "y.rest"), x, y, percent)
        & _possible(F.least("x.common", "y.common"), F.lit(0), x, y, percent)
    )


def _pairs(both: DataFrame) -> DataFrame:
    """A row per column that the classes ``x`` and ``y`` share, with their sizes and the columns left."""
    return both.select(
        F.col("x.class").alias("a"), F.col("y.class").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"),
        F.least("x.rest", "y.rest").alias("left"),
    )


def _parts(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each part; the number of parts is a power of two."""
    number = max(PARTS, 1 << max(len(grams) // 4, 1).bit_length() - 1)
    return np.bincount((grams % np.uint64(number)).astype(np.int64), minlength=number)


def _as_coarse(parts: str, other: str) -> Column:
    """``parts`` with both halves added up if ``other`` has fewer.

    Lengths that still differ, as sizes do only below a threshold of 50 percent, make the
    bound weaker but not wrong: parts without a counterpart count as shared.
    """
    half = (F.size(parts) / 2).cast("int")
    halves = F.slice(parts, F.lit(1), half), F.slice(parts, half + 1, half)
    whole = F.col(parts).cast("array<int>")
    return F.when(F.size(parts) > F.size(other), F.zip_with(*halves, lambda x, y: x.cast("int") + y)).otherwise(whole)


def _surviving(pairs: DataFrame, classes: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """Sum the counts of the first block per pair and discard pairs that cannot reach the threshold.

    With ``most``, every ``b`` keeps that many partners only, those of largest counts.
    """
    possible = partial(_possible, n_a=F.col("n_a"), n_b=F.col("n_b"), percent=percent)
    sums = pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("overlap"),
        F.min("left").alias("left"),
        F.first("n_a").alias("n_a"),
        F.first("n_b").alias("n_b"),
    )
    sums = sums.where(possible(F.col("overlap"), F.col("left")))
    if most:
        best = Window.partitionBy("b").orderBy(F.desc("overlap"), "a")
        sums = sums.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    for end in "ab":
        sums = sums.join(classes.select(F.col("class").alias(end), F.col("parts").alias(f"parts_{end}")), end)
    a, b = _as_coarse("parts_a", "parts_b"), _as_coarse("parts_b", "parts_a")
    shared = F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return sums.where(possible(shared, F.lit(0))).select("a", "b")


def _all_columns(wanted: DataFrame, docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """(class, grams): the whole sets of the ``wanted`` classes, read again from one of their texts."""
    wanted = stored(classes.join(wanted, "class").select("class", F.col("first").alias("id")), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x.view(np.int64) for x in _sets(batch.column(1), size)]
            ids = batch.column(0).to_numpy()
            keep = [k for k, x in enumerate(own) if _class_of(x.view(np.uint64)) == ids[k]]
            offsets = np.cumsum([0, *(len(own[k]) for k in keep)]).astype(np.int32)
            values = np.concatenate([*(own[k] for k in keep), np.zeros(0, np.int64)])
            yield pa.record_batch({"class": ids[keep], "grams": pa.ListArray.from_arrays(offsets, values)})

    rows = docs.join(wanted, "id").select("class", "text").mapInArrow(tidy(columns), "class long, grams array<long>")
    return stored(rows.dropDuplicates(["class"]), "sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes that meet the threshold over all their columns."""
    left, right = (sets.select(F.col("class").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b")
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where(
        _possible(overlap, F.lit(0), F.size("grams_a"), F.size("grams_b"), percent)
    ).select("a", "b")


def _with_pivots(entries: DataFrame, percent: int, order: Column) -> DataFrame:
    """Pairs of a column's first classes in the given order with all its other classes."""
    entry = F.struct("class", "component", "n", "rest", "common")
    ordered = Window.partitionBy("gram").orderBy(order, "class").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pivots = F.array(*[F.nth_value(entry, k + 1).over(ordered) for k in range(PIVOTS)])
    pairs = entries.select(entry.alias("y"), pivots.alias("pivots")).select("y", F.explode("pivots").alias("x"))
    return _pairs(pairs.where((F.col("x.component") != F.col("y.component")) & _in_reach(percent)))


def _multiplied(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that share a column."""
    # The smaller set of a pair shares more of its columns than the threshold says, so it needs fewer of them here.
    few = F.col("rest") + 1 >= F.ceil(F.col("n") * (2 * percent) / (100 + percent))
    a, b = entries.where(few).alias("x"), entries.alias("y")
    return _pairs(a.join(
        b,
        (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.struct("x.n", "x.class") < F.struct("y.n", "y.class"))
        & _in_reach(percent),
    ))


def _rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """The first block of some classes, columns that fewest of them hold first, without those held alone."""
    grams = sets.select("class", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    grams = grams.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    rarest = Window.partitionBy("class").orderBy("holders", "gram")
    alone = F.count_if(F.col("holders") == 1).over(Window.partitionBy("class"))
    grams = grams.select("*", (F.col("n") - F.row_number().over(rarest)).alias("rest"), (F.col("n") - alone).alias("common"))
    # Even with the smallest partner that its size allows, a class needs that many columns in common.
    fit = _possible(F.col("common"), F.lit(0), F.col("n"), _needed(F.col("n"), percent), percent)
    return grams.where((F.col("rest") + 1 >= _needed(F.col("n"), percent)) & (F.col("holders") > 1) & fit).drop("holders")


def _apart(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """Entries of columns that several components hold, with their component."""
    entries = entries.drop("component").join(joined.withColumnRenamed("node", "class"), "class", "left")
    entries = entries.withColumn("component", F.coalesce("component", "class"))
    same = Window.partitionBy("gram")
    entries = entries.select("*", F.min("component").over(same).alias("low"), F.max("component").over(same).alias("high"))
    return stored(entries.where("low != high").drop("low", "high"), "entries")


def _class_of(grams: np.ndarray) -> int:
    """One id for equal sets: a sum of their hashes, the same with or without the frequent bit."""
    plain = grams & np.uint64((1 << 63) - 1)
    return int(((plain ^ (plain >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).view(np.int64))


def ngram_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by n-gram sets with a Jaccard similarity of ``percent`` or more.

    Words are runs of non-blank characters, with A-Z lower-cased; a document of
    fewer than ``size`` words has its whole sequence as its only n-gram.
    Returns a row per input row: ``id_col``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links) and ``class_id``
    (smallest id with the same set).  Null, empty and blank texts have no
    n-grams, link with nothing and are their own component.  Repeated rows
    come back repeated.  Other input columns are not read.  Sets are compared
    by 63-bit hashes of their n-grams.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, "text", size))

    def first_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of copies, a task hands on the columns once
        for batch in batches:
            n, classes, heads, parts = [], [], [], []
            for grams in _sets(batch.column(1), size, frequent.value):
                n.append(len(grams))
                classes.append(_class_of(grams))
                if len(grams) and classes[-1] not in seen:
                    seen.add(classes[-1])
                    heads.append(grams[: len(grams) + 1 - -(-percent * len(grams) // 100)].view(np.int64))
                    parts.append(_parts(grams))
                else:
                    heads.append(np.zeros(0, np.int64))
                    parts.append(None)
            offsets = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column(0),
                "n": pa.array(n, pa.int64()),
                "class": pa.array(classes, pa.int64()),
                "head": pa.ListArray.from_arrays(offsets, np.concatenate([*heads, np.zeros(0, np.int64)])),
                "parts": pa.array(parts, pa.list_(pa.int32())),
            })

    schema = "id long, n long, class long, head array<long>, parts array<int>"
    rows = stored(docs.mapInArrow(tidy(first_block), schema), "incidence")
    classes = stored(
        rows.where("n > 0").groupBy("class").agg(F.min("id").alias("first"), F.max("parts").alias("parts")), "classes"
    )
    entries = rows.select("class", "n", F.posexplode("head").alias("at", "gram"))
    entries = entries.select("gram", "class", "n", (F.col("n") - F.col("at") - 1).alias("rest"))
    same = Window.partitionBy("gram")
    entries = entries.select("*", F.min("class").over(same).alias("low"), F.max("class").over(same).alias("high"))
    entries = stored(entries.where("low != high").drop("low", "high").dropDuplicates(["gram", "class"]), "entries")

    entries = entries.withColumn("component", F.col("class")).withColumn("common", F.col("n"))
    pairs = stored(_surviving(_with_pivots(entries, percent, F.col("class")), classes, percent, most=PIVOTS), "pairs")
    ends = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    links = stored(_linked(pairs, _all_columns(ends, docs, classes, size), percent), "links")
    joined = connected_components(links, "a", "b")

    entries = _apart(entries, joined)
    holders = entries.groupBy("gram").agg((F.count(F.lit(1)) > 2 * FEW_HOLDERS).alias("many"))
    entries = stored(entries.join(holders, "gram"), "entries")
    rare = _surviving(_multiplied(entries.where("not many"), percent), classes, percent)

    # If two rows share many-holder columns only, both are among these rows, whose new blocks find the pair.
    crowded = entries.where("many").select("class").distinct()
    sets = _all_columns(crowded, docs, classes, size)
    entries = _apart(_rarest_first(sets, percent), joined)
    central = F.desc(F.col("common") / F.col("n"))
    pairs = stored(_surviving(_with_pivots(entries, percent, central), classes, percent, most=PIVOTS).union(rare), "pairs")
    ends = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    links = stored(links.union(_linked(pairs, _all_columns(ends, docs, classes, size), percent)), "links")
    joined = connected_components(links, "a", "b")

    pairs = _surviving(_multiplied(_apart(entries, joined), percent), classes, percent)
    joined = connected_components(links.union(_linked(pairs, sets, percent)), "a", "b")

    named = classes.select("class", F.col("first").alias("class_id")).join(
        joined.withColumnRenamed("node", "class"), "class", "left"
    ).withColumn("component", F.coalesce("component", "class"))
    lowest = named.groupBy("component").agg(F.min("class_id").alias("component_id"))
    named = named.join(lowest, "component").select("class", "class_id", "component_id")
    return rows.select("id", "n", "class").join(named, "class", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
    )
