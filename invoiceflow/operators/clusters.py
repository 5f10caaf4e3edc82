"""Groups of rows that are linked directly or over others, from a table of shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_key_clusters(edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id among all that share a ``key`` with each other, over any number of steps.

    Ids and keys form a bipartite graph (one edge ``id, key`` for each key of an
    id, so a key shared by many ids adds no pairs). Minimum ids spread across it
    until nothing changes: each round is two partial aggregations, then every id
    takes its label's own label, which shortens long chains to a logarithmic
    number of rounds. Labels are checkpointed each round.
    """
    from invoiceflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        spread = (edges.join(key_label, "key")
                  .groupBy("id").agg(F.min("klabel").alias("nlabel"))
                  .join(labels.withColumnRenamed("label", "old"), "id")
                  .select("id", F.least("old", "nlabel").alias("label"), "old"))
        hop = spread.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        new = (spread.join(hop, "label", "left")
               .select("id", F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
               .checkpoint())
        changed = new.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("id", "label")
        if changed == 0:
            return labels
