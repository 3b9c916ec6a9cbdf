"""Which nodes of a directed graph can be reached from which others, with the fewest steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.session import work_dir


def reachable(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Pairs (source, target, steps) of different nodes joined by a path; ``steps`` is the fewest.

    Every round extends only the pairs found in the last one by a step and keeps those
    never seen before, so loops end by themselves and a pair is found at its shortest distance.  Each
    round's pairs are written to the shared work folder: a lost executor repeats one round at most.
    Edges with a null end and edges from a node to itself are left out.
    """
    spark = edges.sparkSession
    kind = edges.schema[source].dataType.simpleString()
    schema = f"source {kind}, target {kind}"
    root = work_dir(spark, "reachable")

    def found(step: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/steps={step}")

    first = edges.select(F.col(source).alias("source"), F.col(target).alias("target"))
    first.where("source != target").distinct().write.parquet(f"{root}/steps=1")
    step = 1
    onward = found(1).select(F.col("source").alias("target"), F.col("target").alias("next"))
    while not found(step).isEmpty():
        seen = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(root)
        longer = found(step).join(onward, "target").select("source", F.col("next").alias("target"))
        new = longer.where("source != target").distinct().join(seen, ["source", "target"], "left_anti")
        step += 1
        new.write.parquet(f"{root}/steps={step}")
    pairs = spark.read.schema(f"{schema}, steps int").option("basePath", root).parquet(root)
    return pairs.select(F.col("source").alias(source), F.col("target").alias(target), "steps")
