"""Phrases of two to five words that stand together more often than chance has it, for each language.

Texts are lower-cased (A-Z), split into pieces at punctuation and line ends,
and pieces into words at spaces and tabs. A phrase is a candidate if it occurs
``least`` times or more within pieces. Cut after its first words, it scores by
its count, times all words, over the product of the counts of both parts; the
lowest cut counts. A phrase that only ever occurs inside a longer candidate is
left out.

Counts are held in weighted acyclic automata. Each task reads its shard of the
texts and sorts the phrases found; in that order an automaton is built phrase
by phrase, every state that can't change any more being shared with an equal
one, and every arc holding the count of the phrase that it ends. The shards'
automata are dealt out by ranges of prefixes (a hash of the first two words),
united, and their counts summed. Parts are looked up by composing phrases with
these counts, which is a join on the part.

No phrase is frequent unless its words and neighbouring pairs of words are. Two
passes count those first, by 64-bit hashes, and bits of bounded size tell the
next pass what may be frequent. The bits can let through too much but never
too little; the counts themselves are of the words as they stand.

Null texts are empty, a null language is ``und``, and repeated rows count
again. An empty table gives an empty result. Only text and language are read.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoiceflow.llm.batches import BASE, hash_spans, mix, small_batches, word_spans
from invoiceflow.session import bounded, written
from invoiceflow.llm.sieve import Sieve, sieve

UNKNOWN = "und"
ENDS = b".,;:!?\n\v\f\r"
WORD_BYTE = np.array([b not in ENDS + b" \t" for b in range(256)])
END_BYTE = np.array([b in ENDS for b in range(256)])
State = tuple[tuple[str, int, int], ...]


@dataclass
class Slice:
    """Words of some texts: where they are, a hash of each with its language, and whether the next one is in the same piece."""

    raw: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    offsets: np.ndarray
    languages: list[str]
    words: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Slice:
        raw, start, stop, offsets = word_spans(batch.column(1).cast(pa.binary()).to_pylist(), WORD_BYTE)
        languages = batch.column(0).to_pylist()
        seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        text = np.repeat(np.arange(len(languages)), np.diff(offsets))
        seed = np.array([seeds[x] for x in languages], np.uint64)[text]
        ends = np.concatenate([[0], np.cumsum(END_BYTE[raw])])[start]
        return cls(raw, start, stop, offsets, languages, mix(hash_spans(raw, start, stop) + seed), (ends[1:] == ends[:-1]) & (text[1:] == text[:-1]))

    def pairs(self, frequent: Sieve) -> tuple[np.ndarray, np.ndarray]:
        """Places of words that may be frequent and whose next word may be so too, and the hashes of these pairs."""
        some = frequent.keep(self.words)
        at = np.flatnonzero(self.joined & some[:-1] & some[1:]) if len(some) else np.zeros(0, np.int64)
        return at, mix(self.words[at] * np.uint64(BASE) + self.words[at + 1])

    def phrases(self, frequent: Sieve, linked: Sieve, longest: int) -> Iterator[tuple[tuple[str, ...], int, int]]:
        """(language, words ...), how often, and a hash of the first two words: from each place the longest phrase that may be frequent."""
        n = len(self.words)
        at, pairs = self.pairs(frequent)
        good = linked.keep(pairs)
        more, prefix = np.zeros(n + longest, bool), self.words.copy()
        more[at[good]], prefix[at[good]] = True, pairs[good]
        size, going, key = frequent.keep(self.words).astype(np.int64), np.ones(n, bool), self.words.copy()
        padded = np.append(self.words, np.zeros(longest, np.uint64))
        for i in range(1, longest):
            going &= more[i - 1:n + i - 1]
            size += going
            key = np.where(going, mix(key * np.uint64(BASE) + padded[i:n + i]), key)
        # Single words are counted wherever they stand; longer phrases start with one that has been counted.
        for places, sizes, keys in ((np.flatnonzero(size > 0), None, self.words), (np.flatnonzero(size > 1), size, key)):
            _, first, times = np.unique(keys[places], return_index=True, return_counts=True)
            first = places[first]
            text = np.searchsorted(self.offsets, first, side="right") - 1
            whole, start, stop = self.raw.tobytes(), self.start, self.stop
            for p, k, t, count in zip(first.tolist(), (sizes[first] if sizes is not None else np.ones_like(first)).tolist(), text.tolist(), times.tolist(), strict=True):
                yield (self.languages[t], *[whole[start[i]:stop[i]].decode() for i in range(p, p + k)]), count, int(prefix[p] if k > 1 else self.words[p])


def count_transducer(phrases: Iterable[tuple[tuple[str, ...], int]]) -> list[State]:
    """A minimal acyclic automaton of sorted phrases; its start is the last state.

    A state is its arcs (word, count, next state). The count is that of all
    phrases given that start with the words up to this arc.
    """
    known: dict[State, int] = {(): 0}
    top: list[tuple[str, int, int]] = []
    path: list[list] = []  # arcs whose states may still grow

    def close(depth: int) -> None:
        while len(path) > depth:
            word, count, arcs = path.pop()
            (path[-1][2] if path else top).append((word, count, known.setdefault(tuple(arcs), len(known))))

    for words, count in phrases:
        common = 0
        while common < min(len(path), len(words)) and path[common][0] == words[common]:
            common += 1
        close(common)
        for arc in path:
            arc[1] += count
        path.extend([word, count, []] for word in words[common:])
    close(0)
    return [*known, tuple(top)]


def counted(states: list[State]) -> Iterator[tuple[tuple[str, ...], int]]:
    """All phrases of an automaton with their counts."""
    stack = [((), len(states) - 1)]
    while stack:
        before, state = stack.pop()
        for word, count, after in states[state]:
            yield (words := (*before, word)), count
            if after:
                stack.append((words, after))


def _tally(parts: Iterable[np.ndarray], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Distinct values with their counts. Values may come again after ``most`` others, so memory is bounded."""
    values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merged() -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(values)
        ordered = values[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        return ordered[new], np.add.reduceat(counts[order], new) if len(new) else counts

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["value", "n"])

    for part in parts:
        value, n = np.unique(part, return_counts=True)
        values, counts = np.concatenate([values, value]), np.concatenate([counts, n])
        if len(values) > most:
            values, counts = merged()
            if len(values) > most // 2:
                yield rows()
                values, counts = values[:0], counts[:0]
    values, counts = merged()
    yield rows()


def _frequent(rows: DataFrame, find: Callable[[Slice], np.ndarray], least: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tally(find(Slice.of(b)) for b in small_batches(batches, "text"))

    return written(rows.mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase_values")


def phrase_counts(docs: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = 100, longest: int = 5,
                  shard: int = 300_000) -> DataFrame:
    """Rows (lang, phrase, size, n): all words and phrases up to ``longest`` words that occur ``least`` times; size 0 counts all words."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(language_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = spark.sparkContext.broadcast(sieve(_frequent(rows, lambda s: s.words, least)))
    pairs = spark.sparkContext.broadcast(sieve(_frequent(rows, lambda s: s.pairs(words.value)[1], least)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Automata of the phrases of some texts, one for each range of prefixes and kind of phrase."""
        found: dict[int, Counter] = {}

        def built() -> pa.RecordBatch:
            states = [pickle.dumps(count_transducer(sorted(x.items()))) for x in found.values()]
            return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(states, pa.binary())], names=["range", "states"])

        for batch in small_batches(batches, "text"):
            part = Slice.of(batch)
            for language, n in zip(part.languages, np.diff(part.offsets).tolist(), strict=True):
                found.setdefault(ranges, Counter())[language,] += n
            for phrase, n, prefix in part.phrases(words.value, pairs.value, longest):
                found.setdefault(min(len(phrase), 3) * ranges + prefix % ranges, Counter())[phrase] += n
            if sum(map(len, found.values())) > shard:
                yield built()
                found.clear()
        yield built()

    def united(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The summed counts of each range, from automata sorted by range."""
        now, total = None, Counter()

        def rows() -> pa.RecordBatch:
            good = [(x[0], " ".join(x[1:]), len(x) - 1, n) for x, n in total.items() if n >= least or len(x) == 1]
            columns = list(zip(*good, strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                                               pa.array(columns[3], pa.int64())], names=["lang", "phrase", "size", "n"])

        for batch in batches:
            for place, states in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if place != now:
                    yield rows()
                    now, total = place, Counter()
                for phrase, n in counted(pickle.loads(states)):
                    if len(phrase) >= place // ranges:  # shorter ones are counted in ranges of their own
                        total[phrase] += n
        yield rows()

    return written(rows.mapInArrow(shards, "range long, states binary").repartition(ranges, "range").sortWithinPartitions("range")
                   .mapInArrow(united, "lang string, phrase string, size int, n long"), "phrase_counts")


def collocations(docs: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: lang, rank, phrase, a (its count), l and r (of its parts), n (all words), score."""
    counts = phrase_counts(docs, text_col, language_col, least, longest)
    total = bounded(counts.where("size = 0").select("lang", F.col("n").alias("all")))
    cuts = (counts.where("size > 1").withColumnRenamed("n", "a").select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}))
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    exact = "cast(1000 * cast(a as decimal(38, 0)) * all div (cast(l as decimal(38, 0)) * r) as bigint)"
    scored = written(cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).join(total, "lang").withColumn("score", F.expr(exact)), "phrase_cuts")

    # What a longer phrase covers whole is covered by one that is longer by a word.
    ends = scored.where("k = 1").select("lang", F.col("right").alias("phrase"), "a").unionByName(
        scored.where("k = size - 1").select("lang", F.col("left").alias("phrase"), "a"))
    best = (scored.groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(ends.distinct(), ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score"))
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The first of each part of a language, then the first of those: no task ranks a whole language.
    first = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*order))
    best = best.withColumn("place", first).where(F.col("place") <= most)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stand together most in the documents of each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
