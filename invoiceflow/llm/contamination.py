"""Passages of benchmark items in documents, found by winnowed fingerprints.

A word is a run of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Every ten consecutive words of an item are a window; an item of
fewer words is one window. A document is contaminated where a window occurs.

Each ten-word stretch keeps the smallest hash of its six five-word grams.
Equal stretches keep equal hashes, so every shared window meets in the join
of fingerprints; hits are then extended to whole windows and compared.

Benchmark items are the query set. They are taken in blocks of at most about
``block_bytes`` of text; each block is broadcast, and documents pass all
blocks in one job without a shuffle. Null texts and ids: a null text has no
words; an item with a null id contaminates but is not listed. Repeated rows
repeat their result, and empty tables give no hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import hash_grams, hash_words, sliding_min, small_batches

WINDOW, GRAM = 10, 5
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _at(words: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the k words from each start."""
    return hash_grams(words[starts[:, None] + np.arange(k)].ravel(), k)[::k] if len(starts) else np.zeros(0, np.uint64)


class WindowTable:
    """The windows of one block of items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, bytes | None]]):
        words, offsets = hash_words([t for _, t in items], WORD_BYTE)
        self.names = [i for i, _ in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        prints = []
        for i in range(len(items)):
            own = words[offsets[i]:offsets[i + 1]]
            if k := min(len(own), WINDOW):
                hashes = hash_grams(own, k)
                found.setdefault(k, []).append((hashes, np.full(len(hashes), i)))
            if k == WINDOW:
                prints.append(sliding_min(hash_grams(own, GRAM), WINDOW - GRAM + 1))
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.tables = {}
        for k, parts in found.items():
            hashes, item = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((item, hashes))
            keys, first = np.unique(hashes[order], return_index=True)
            self.tables[k] = keys, np.append(first, len(order)), item[order]

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of each occurrence of a window within a text."""
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))  # words to the end of the text
        out = [(np.zeros(0, np.int64),) * 3]
        for k, (keys, first, item) in self.tables.items():
            if k == WINDOW:
                least = sliding_min(hash_grams(words, GRAM), WINDOW - GRAM + 1)
                change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.zeros(0, np.int64)
                known = np.isin(least[change], self.prints)
                run = np.diff(np.append(change, len(least)))
                starts = np.flatnonzero(np.repeat(known, run))
            else:
                starts = np.arange(max(0, len(words) - k + 1))
            starts = starts[left[starts] >= k]
            hashes = _at(words, starts, k) if k == WINDOW else hash_grams(words, k)[starts]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            starts, at = starts[hit], at[hit]
            times = first[at + 1] - first[at]
            begin = np.repeat(first[at] - np.cumsum(times) + times, times)
            out.append((np.repeat(starts, times), np.full(times.sum(), k), item[begin + np.arange(times.sum())]))
        start, length, item = (np.concatenate(x) for x in zip(*out, strict=True))
        return start, length, item


def _mark(batches: Iterable[pa.RecordBatch], table: WindowTable, text: str) -> Iterator[pa.RecordBatch]:
    """Fill in the last three columns: number of words, bounds of hit runs, items."""
    for batch in small_batches(batches, text):
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        words, offsets = hash_words(columns[text].cast(pa.binary()).to_pylist(), WORD_BYTE)
        start, length, item = table.find(words, offsets)
        doc = np.searchsorted(offsets, start, side="right") - 1
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length, -1)
        earlier, items = columns["spans"].to_pylist(), columns["items"].to_pylist()
        for i, bounds in enumerate(earlier):
            np.add.at(edges, offsets[i] + np.array(bounds[::2], np.int64), 1)
            np.add.at(edges, offsets[i] + np.array(bounds[1::2], np.int64), -1)
        hit = np.cumsum(edges[:-1]) > 0
        for pair in np.unique(np.stack([doc, item]), axis=1).T if len(doc) else ():
            if (name := table.names[pair[1]]) is not None:
                items[pair[0]].append(name)
        spans = []
        for i in range(batch.num_rows):
            own = hit[offsets[i]:offsets[i + 1]]
            spans.append(np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).view(np.int8))) if own.any() else [])
        columns |= {"n_words": pa.array(np.diff(offsets), pa.int64()), "spans": pa.array(spans, pa.list_(pa.int64())),
                    "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """The columns ``keep`` with n_words, spans (start and end of each run of hit words, in turn) and items."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    text = text_col if text_col in keep else "_text"
    out = docs.select(*keep, *([] if text_col in keep else [F.col(text_col).alias(text)]), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = out.schema.simpleString()[len("struct<"):-1]
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        table = spark.sparkContext.broadcast(WindowTable([(r["item"], (r["text"] or "").encode()) for r in block]))
        out = out.mapInArrow(lambda batches, table=table: _mark(batches, table.value, text), schema)
    return out.drop("_text").withColumn("items", F.array_sort(F.array_distinct("items")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate(F.sequence(F.lit(0), F.size("spans") - 1), F.lit(0).cast("long"),
                        lambda n, i: n + F.get("spans", i) * F.when(i % 2 == 1, 1).otherwise(-1))
    return found.select("doc_id", "n_words", F.when(F.size("spans") > 0, n_hit).otherwise(0).cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
