"""Pick one version of each file (or key) out of a table of arrivals.

These run as a hash aggregation with map-side partial aggregation: each task
keeps one candidate row per key before the shuffle, so a key that was listed
or rewritten very often (a hot key) costs one row per task, not one row per
copy, and no key is ever gathered whole into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Column | str, latest: bool) -> DataFrame:
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(list(keys))
    chooser = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(chooser(F.struct(*[F.col(c) for c in rest]), order_col).alias("_row"))
    return picked.select(*keys, "_row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The row with the greatest ``order`` for each key."""
    return _pick(df, keys, order, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The row with the smallest ``order`` for each key."""
    return _pick(df, keys, order, latest=False)


def latest_per_path(df: DataFrame, order: str = "modification_time") -> DataFrame:
    """Each path once, as its most recent version."""
    return latest_per_key(df, ["path"], order)


def earliest_per_path(df: DataFrame, order: str = "modification_time") -> DataFrame:
    """Each path once, as first seen (later rewrites and repeats ignored)."""
    return earliest_per_key(df, ["path"], order)
