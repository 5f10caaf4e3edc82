"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.session import written


def components(links: DataFrame) -> DataFrame:
    """Rows (id, label): the smallest id that each linked id reaches over ``links`` (a, b).

    Each round is two steps. First every id links its larger neighbours to the
    smallest id around it, then its smaller neighbours and itself. Components
    turn into stars in a logarithmic number of rounds. The smallest neighbour
    comes from a partial aggregation, so a very large star is no hot task.
    """
    def ordered(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    edges = written(ordered(links), "links")
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = ordered(edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        after = written(ordered(small.select("a", F.col("low").alias("b"))
                                .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))), "links")
        # Done when every id but the centres has one link, and it leads to a centre.
        leaves = after.groupBy("a").count()
        inner = after.join(leaves.select(F.col("a").alias("b")), "b", "left_semi")
        if leaves.where("count > 1").isEmpty() and inner.isEmpty():
            centres = after.select("b").distinct()
            return after.toDF("id", "label").unionByName(centres.select(F.col("b").alias("id"), F.col("b").alias("label")))
        edges = after
