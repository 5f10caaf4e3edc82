"""Exact copies of texts, with the most frequent ones settled before any shuffle.

Texts are equal when they are the same after lower-casing A-Z; null counts as
empty. Of equal texts the row with the largest id stays; of several rows with
that id, exactly one. Null ids are smaller than any other.

A Misra-Gries summary of each partition finds every digest that may be
frequent. The merged candidates are counted exactly, and the winners (at most
``counters`` rows) are broadcast, so rows of frequent texts never meet in one
task. All other digests hold a small share of the rows each and are shuffled.

An empty table gives an empty result. Further columns come along only if
named in ``keep``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoiceflow.llm.batches import small_batches
from invoiceflow.session import job_output_dir


def _digests(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Each row with the SHA-256 of its text's bytes with A-Z lower-cased; a column ``_text`` goes."""
    for batch in small_batches(batches, text):
        texts = batch.column(text).cast(pa.binary()).to_pylist()
        digest = [hashlib.sha256((t or b"").lower()).digest() for t in texts]
        kept = [c for c in batch.schema.names if c != "_text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(digest, pa.binary())], names=[*kept, "_digest"])


def merge_counters(counts: dict[bytes, int], more: Iterable[tuple[bytes, int]], counters: int) -> dict[bytes, int]:
    """Misra-Gries merge: add up, then lower all by the first count that doesn't fit."""
    for k, n in more:
        counts[k] = counts.get(k, 0) + n
    if len(counts) <= counters:
        return counts
    over = sorted(counts.values(), reverse=True)[counters]
    return {k: n - over for k, n in counts.items() if n > over}


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests: all that hold more than 1 in ``counters`` + 1 rows of a partition are considered."""
    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            here = batch.column(0).value_counts()
            counts = merge_counters(counts, zip(here.field(0).to_pylist(), here.field(1).to_pylist(), strict=True), counters)
        # A single row can't be told from a text that occurs once.
        found = {k: n for k, n in counts.items() if n > 1}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["_digest", "n"])

    return (digests.select("_digest").mapInArrow(summary, "_digest binary, n long")
            .groupBy("_digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "_digest").limit(counters).select("_digest"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = (), counters: int = 1000) -> DataFrame:
    """Every row's id and ``keep``, with keep_id, group_size, kept and text_sha256 of its group of equal texts."""
    spark = docs.sparkSession
    text = f"_keep_{text_col}" if text_col in keep else "_text"  # a text that is kept is sent once
    rows = docs.select(F.col(id_col).alias("_id"), *[F.col(c).alias(f"_keep_{c}") for c in keep],
                       F.monotonically_increasing_id().alias("_row"), *([] if text_col in keep else [F.col(text_col).alias(text)]))
    schema = rows.drop("_text").schema.simpleString()[len("struct<"):-1]
    path = job_output_dir(spark, "text_digests")
    rows.mapInArrow(lambda x: _digests(x, text), f"{schema}, _digest binary").write.parquet(path)
    digests = spark.read.parquet(path)

    best = [F.max(F.struct("_id", "_row")), F.count("*")]
    candidates = spark.createDataFrame(frequent_digests(digests, counters).collect(), "_digest binary")
    winners = (digests.join(F.broadcast(candidates), "_digest").groupBy("_digest")
               .agg(best[0].alias("_best"), best[1].alias("group_size")))
    winners = spark.createDataFrame(winners.collect(), winners.schema)  # at most ``counters`` rows
    frequent = digests.join(F.broadcast(winners), "_digest")
    same = Window.partitionBy("_digest")
    rest = (digests.join(F.broadcast(winners.select("_digest")), "_digest", "left_anti")
            .withColumns({"_best": best[0].over(same), "group_size": best[1].over(same)}))
    return frequent.unionByName(rest).select(
        F.col("_id").alias(id_col), F.col("_best._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
