"""Spelling variants: rare words grouped under the frequent word that is one edit away.

A word is a longest run of Latin letters with A-Z lower-cased. One inserted,
deleted or replaced letter changes the counts of letters in a word by two at
most, so the words near another lie in a small box around its letter counts.
Words of each length are held in k-d trees over these counts. A word searches
the trees of its own length and of the next one; boxes too far away are pruned,
and the order of letters is checked for what is left.

The upper part of each tree is laid out from a sample of words (``sample`` at
most, about) and deals the words out into cells, which are searched in
parallel; every word is in exactly one cell, and asks all cells in reach.

A word's form is its near word of largest count, provided that this count is
``ratio`` times its own; of equal counts the word that sorts first is taken.
Null and empty texts have no words, repeated rows count again, and an empty
table gives an empty result. Other columns of the table are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.components import written

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
AXES, LEAF, CELL = 32, 48, 40_000
#: a-z have an axis each; the letters from U+00C0 on share six.
AXIS = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])
#: Counts as rows of bits, so that the distance of two counts is the number of bits that differ.
STEPS = np.array([0, 1, 3, 7, 15], np.uint64)


@dataclass
class Words:
    """Words of one length: their letters, letter counts, and the counts as bits."""

    letters: np.ndarray
    counts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Words:
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
        counts, rows = np.zeros((len(words), AXES), np.int32), np.arange(len(words))
        for column in letters.T:
            counts[rows, AXIS[column]] += 1
        steps = STEPS[np.minimum(counts, 4)].reshape(len(words), 2, AXES // 2)
        return cls(letters, counts, np.bitwise_or.reduce(steps << (np.arange(AXES // 2, dtype=np.uint64) * np.uint64(4)), axis=2))


@dataclass
class Node:
    """A box of letter counts: split where ``counts[axis] <= most``, or a leaf with its points or its number."""

    points: np.ndarray
    axis: int = -1
    most: int = 0
    below: Node | None = None
    above: Node | None = None


def grow(counts: np.ndarray, points: np.ndarray, size: float) -> Node:
    """A k-d tree over some rows of ``counts``, split at the letter and count that halve them best, down to ``size``."""
    if len(points) <= size:
        return Node(points)
    here = counts[points]
    share = np.stack([(here <= t).mean(axis=0) for t in range(4)])
    most, axis = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
    if share[most, axis] in (0, 1):
        return Node(points)
    low = here[:, axis] <= most
    return Node(points, int(axis), int(most), grow(counts, points[low], size), grow(counts, points[~low], size))


def reach(node: Node, counts: np.ndarray, limit: int) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves whose box is at most ``limit`` away from some rows of ``counts``, with those rows."""
    stack = [(node, np.arange(len(counts)), np.zeros(len(counts), np.int32), {})]
    while stack:
        node, rows, far, box = stack.pop()
        if node.axis < 0:
            yield node, rows
            continue
        q, (low, high) = counts[rows, node.axis], box.get(node.axis, (0, 1 << 30))
        before = np.maximum(low - q, 0) + np.maximum(q - high, 0)
        for child, sides in ((node.below, (low, min(high, node.most))), (node.above, (max(low, node.most + 1), high))):
            now = far - before + np.maximum(sides[0] - q, 0) + np.maximum(q - sides[1], 0)
            keep = now <= limit
            if keep.any():
                stack.append((child, rows[keep], now[keep], box | {node.axis: sides}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters ``b`` is the same row of ``a`` with one letter replaced, or with one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def near_pairs(tree: Node, held: Words, asked: Words, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``asked``, row of ``held``) that are one edit apart; ``held`` words are as long, or longer by one."""
    limit = 2 if held.letters.shape[1] == asked.letters.shape[1] else 1
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, rows in reach(tree, asked.counts, limit):
        bits = held.bits[leaf.points]
        for i in range(0, len(rows), step := max(1, at_once // len(bits))):
            part = rows[i:i + step]
            apart = (np.bitwise_count(asked.bits[part, None, 0] ^ bits[None, :, 0])
                     + np.bitwise_count(asked.bits[part, None, 1] ^ bits[None, :, 1]))
            q, p = np.nonzero(apart <= limit)
            q, p = part[q], leaf.points[p]
            good = one_edit(asked.letters[q], held.letters[p])
            found.append((q[good], p[good]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _search(cell: pa.Table) -> pa.Table:
    """Near words of one cell: for each word its number of them, and the most frequent one with its count."""
    words, n, held = cell["word"].to_pylist(), np.asarray(cell["n"]), np.asarray(cell["held"])
    size = np.array([len(w) for w in words])
    home = np.flatnonzero(held)
    # Words in order of preference as a form, so that the smallest place is the best one.
    place = np.empty(len(words), np.int64)
    place[order := np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(home):
        long = size[home[0]]
        inside = Words.of([words[i] for i in home])
        tree = grow(inside.counts, np.arange(len(home)), LEAF)
        for other in (long, long - 1):
            if len(ask := np.flatnonzero((size == other) & ~held)):
                q, p = near_pairs(tree, inside, Words.of([words[i] for i in ask]))
                # Words of one length all ask; between two lengths only the shorter one does.
                for a, b in ((ask[q], home[p]), (home[p], ask[q]))[:1 + (other < long)]:
                    near += np.bincount(a, minlength=len(words))
                    np.minimum.at(best, a, place[b])
    some = np.flatnonzero(near)
    form = order[best[some]]
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "near": pa.array(near[some]),
                     "form": pa.array([words[i] for i in form], pa.string()), "form_n": pa.array(n[form], pa.int64())})


def count_words(docs: DataFrame, shortest: int, id_col: str = "doc_id", text_col: str = "text", change: Column | None = None) -> DataFrame:
    """How often each word of ``shortest`` letters or more occurs; ``change``, if given, makes the word to count from columns ``id`` and ``run``."""
    text = F.translate(F.col(text_col), UPPER, UPPER.lower())
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("run"))
    return (runs.select((F.col("run") if change is None else change).alias("word")).where(F.length("word") >= shortest)
            .groupBy("word").agg(F.count("*").alias("n")))


def near_words(words: DataFrame, sample: int = 50_000, cell: int = CELL) -> DataFrame:
    """For each of ``words`` (word, n; all different) that has any: near, the number of words one edit away, and the best form of them."""
    total = words.count()
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / max(1, total))).select("word").toPandas()["word"]
    trees: dict[int, Node] = {}
    cells = 0
    for long, group in drawn.groupby(drawn.str.len()):
        counts = Words.of(group.tolist()).counts
        trees[long] = grow(counts, np.arange(len(group)), max(1.0, cell * len(drawn) / max(1, total)))
        stack = [trees[long]]
        while stack:  # leaves are numbered, and forget the sample
            node = stack.pop()
            node.points = np.array([cells])
            cells += node.axis < 0
            stack += [x for x in (node.below, node.above) if x]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word to its own cell, and as a question to each cell in reach."""
        for batch in batches:
            words = batch.column(0).to_pylist()
            sizes = np.array([len(w) for w in words])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                counts = Words.of([words[i] for i in rows]).counts
                for long, limit, held in ((size, 0, True), (size, 2, False), (size + 1, 1, False)):
                    for leaf, some in reach(trees.get(long, Node(np.array([-long]))), counts, limit):
                        part = batch.take(pa.array(rows[some]))
                        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(some), held)), pa.array(np.full(len(some), leaf.points[0]), pa.int64())],
                                                         names=["word", "n", "held", "cell"])

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a cell is small, but long work
    found = (words.select("word", "n").mapInArrow(deal, "word string, n long, held boolean, cell long").repartition(tasks, "cell")
             .groupBy("cell").applyInArrow(_search, "word string, near long, form string, form_n long"))
    return (found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each of ``words`` (word, n; all different) with its form, the last form reached from there (root), n_near and form_n."""
    words = written(words, "spelling_words")
    all_of = words.join(near_words(words), "word", "left")
    counts = F.col("form_n") >= F.col("n") * ratio
    rows = written(all_of.select("word", F.when(counts, F.col("form")).alias("form"), "n", F.coalesce("near", F.lit(0).cast("long")).alias("n_near"),
                                 F.when(counts, F.col("form_n")).alias("form_n")), "spelling_near")
    # Counts grow along forms, so they never turn in a circle; each turn doubles the way covered.
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(on, "root", "left_semi").isEmpty():
            break
        steps = written(steps.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return rows.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, of which one in 31 has first lost a letter."""
    mark = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    place = (mark % F.length("run")).cast("int")
    cut = F.concat(F.substring(F.col("run"), F.lit(1), place), F.substring(F.col("run"), place + 2, F.length("run")))
    words = count_words(spark.read.parquet(f"{folder}/documents.parquet"), 7, change=F.when(mark % 31 == 0, cut).otherwise(F.col("run")))
    return group_variants(words.where("n >= 2"))
