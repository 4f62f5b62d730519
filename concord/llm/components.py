"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so later steps neither recompute it nor lose it with an executor."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of `edges` (columns a, b): rows (id, component).

    Every round gives a node the smallest component among its neighbours and
    then that component's own component, which halves long chains. Counts of
    nodes and edges stay as they are, partial minima are taken before each
    shuffle, and the loop ends when a round changes nothing. Null ids and loops
    are ignored; an empty list gives an empty result.
    """
    both = edges.where("a is not null and b is not null and a <> b").select("a", "b")
    both = stored(both.union(both.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels.id == near.a).select("id", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("id").alias("up"), F.col("component").alias("top"))
        new = closer.join(above, closer.component == above.up, "left").select("id", "was", F.least("component", "top").alias("component"))
        new = stored(new, "labels")
        labels = new.select("id", "component")
        if new.where("was <> component").isEmpty():
            return labels
