"""Row-set helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _encoded(c: str) -> Column:
    s = F.col(c).cast("string")
    # Length-prefixed so that column boundaries cannot shift; "~" marks null.
    return F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~"))


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of an unambiguous encoding of the given columns."""
    return F.sha2(F.concat_ws("|", *[_encoded(c) for c in columns]), 256)


def distinct_rows(df: DataFrame, needed: Iterable[str]) -> DataFrame:
    """``df.distinct()`` projected to ``needed`` columns, shuffling only those.

    Rows equal in every column count once.  Instead of shuffling whole rows
    (posting rows carry long duties and notes), the columns a report does not
    read are folded into a 32-byte digest before the de-duplicating shuffle,
    and the aggregation de-duplicates map-side first.
    """
    needed = list(dict.fromkeys(needed))
    others = [c for c in df.columns if c not in needed]
    if not others:
        return df.select(*needed).distinct()
    return (
        df.select(*needed, row_digest(others).alias("_row_digest"))
        .distinct()
        .drop("_row_digest")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def spread_after_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into at least as many partitions as cores.

    Adaptive execution folds a small shuffle output into few partitions; CPU-
    heavy work that follows (tokenising, hashing, model fitting) would then run
    on few cores.  An explicit partition count is kept as asked.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, key)


def rank_by_count(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """Keep rows whose count ranks within the top ``k`` (ties kept), adding ``rank``.

    rank = 1 + number of rows with a larger count.  Computed from the histogram
    of count values, which has at most sqrt(2 * total) rows, so the only
    single-partition step works on that small histogram.  The join back
    broadcasts the count values of rank <= k: at most k rows.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return counts.join(F.broadcast(ranks), count_col)
