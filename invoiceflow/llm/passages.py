"""Removal of passages of 35 words or more that occur more than once.

A window is 35 consecutive words of one text. Every word in a window that also
starts elsewhere, in the same text or another, is removed. Windows are judged
on the texts as given and never cross texts.

Repeats are found by suffix automata. An automaton over all texts would not
fit anywhere, so the reference is dealt out in shards by content:

- Each window names its smallest eight-word gram as anchor. Equal windows have
  equal anchors, so the windows of an anchor only ever meet each other.
- Neighbouring windows of one anchor are a passage. Equal passages are counted
  and take part once, so copies cost nothing further. Where an anchor has one
  passage only, the count settles it.
- The different passages of an anchor are its reference shard. One task builds
  their automaton, with a count of places for each state, and streams the
  passages through it: the state reached by the last 35 words tells how often
  they occur.

Passages of an anchor that has more than ``part`` are dealt out to several
automata. Each sends on its distinct windows, and a window that several send on
is a repeat as well.

Null and empty texts have no words. Repeated ids and rows are handled row by
row, and an empty table gives an empty result. Only id and text are read, so
further columns never clash. Words and passages are compared by 64-bit hashes,
passages only within an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import BASE, hash_words, mix, powers, sliding_min, small_batches
from invoiceflow.session import bounded, written

LENGTH, GRAM, PART = 35, 8, 2000
STARTS = LENGTH - GRAM + 1  # grams in a window, and so windows that can share an anchor
WORD_BYTE = np.array([chr(b) not in " \t\n\r\v\f" for b in range(256)])
PASSAGE = "anchor long, passage long"


def passages(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in several texts: text, first window, number of windows, hashes of anchor and passage."""
    n = len(words) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    up, down = powers(len(words)), powers(len(words), pow(BASE, -1, 1 << 64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    grams = mix((total[GRAM:] - total[:-GRAM]) * down[:len(words) - GRAM + 1])
    place, ends = np.uint64(24), (1 << 24) - 1  # the low bits hold the place, so of equal grams the first counts
    low = sliding_min((grams >> place << place) | (np.arange(len(grams), dtype=np.uint64) & np.uint64(ends)), STARTS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    start = np.flatnonzero(np.arange(n) + LENGTH <= offsets[text + 1])
    low, text = low[start], text[start]
    new = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (text[1:] != text[:-1])])[:len(start)])
    size = np.diff(np.append(new, len(start)))
    first = start[new]
    anchor = grams[first + ((low[new].astype(np.int64) - first) & ends)]
    name = mix((total[first + size + LENGTH - 1] - total[first]) * down[first] + size.astype(np.uint64))
    return text[new], first - offsets[text[new]], size, anchor.view(np.int64), name.view(np.int64)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        text, first, size, anchor, name = passages(*hash_words(batch.column("text").cast(pa.binary()).to_pylist(), WORD_BYTE, lower=False))
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(first, pa.int32()), pa.array(size, pa.int32()),
                                          pa.array(anchor), pa.array(name)], names=["key", "first", "size", "anchor", "passage"])


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the passages asked for in each text."""
    for batch in small_batches(batches, "text"):
        words, offsets = hash_words(batch.column("text").cast(pa.binary()).to_pylist(), WORD_BYTE, lower=False)
        asked = batch.column("asked")
        rows = asked.flatten()
        at = np.repeat(offsets[:-1], np.diff(asked.offsets.to_numpy())) + np.asarray(rows.field("first"))
        stop = at + np.asarray(rows.field("size")) + LENGTH - 1
        yield pa.RecordBatch.from_arrays([*[rows.field(c) for c in ("anchor", "passage", "places", "part", "parts")],
                                          pa.array([words[a:b].tobytes() for a, b in zip(at.tolist(), stop.tolist(), strict=True)], pa.binary())],
                                         names=["anchor", "passage", "places", "part", "parts", "words"])


class SuffixAutomaton:
    """All substrings of several sequences, with the number of places at which each occurs."""

    def __init__(self, sequences: list[list[int]], places: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]
        for sequence, n in zip(sequences, places, strict=True):
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)
                self.places[last] += n
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _extend(self, last: int, symbol: int) -> int:
        """The state of the sequence read so far with one more symbol."""
        nexts, link, length = self.next, self.link, self.length
        new = -1
        if symbol not in nexts[last]:
            new = self._add({}, length[last] + 1, 0)
            while last >= 0 and symbol not in nexts[last]:
                nexts[last][symbol] = new
                last = link[last]
            if last < 0:
                return new
        known = nexts[last][symbol]
        if length[known] != length[last] + 1:
            split = self._add(nexts[known].copy(), length[last] + 1, link[known])
            link[known] = split
            while last >= 0 and nexts[last].get(symbol) == known:
                nexts[last][symbol] = split
                last = link[last]
            known = split
        if new < 0:
            return known
        link[new] = known
        return new

    def _add(self, nexts: dict[int, int], length: int, link: int) -> int:
        self.next.append(nexts)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.link) - 1

    def occurrences(self, sequence: list[int], length: int) -> list[int]:
        """How often each ``length`` consecutive symbols of a sequence of the reference occur in it."""
        state, found = 0, []
        for i, symbol in enumerate(sequence, 1):
            state = self.next[state][symbol]
            while self.length[self.link[state]] >= length:
                state = self.link[state]
            if i >= length:
                found.append(self.places[state])
        return found


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the repeated windows in each passage, from passages sorted by anchor and part; and windows to compare with other parts."""
    def solve(rows: list[tuple]) -> Iterator[tuple]:
        sequences = [np.frombuffer(r[5], np.int64).tolist() for r in rows]
        automaton, sent = SuffixAutomaton(sequences, [r[2] for r in rows]), set()
        for (anchor, passage, _, _, parts, raw), sequence in zip(rows, sequences, strict=True):
            bits = 0
            for i, n in enumerate(automaton.occurrences(sequence, LENGTH)):
                bits |= (n > 1) << i
                if parts > 1 and (window := hashlib.blake2b(raw[i * 8:(i + LENGTH) * 8], digest_size=16).digest()) not in sent:
                    # Repeats are known here, but another part may have the window once.
                    sent.add(window)
                    yield anchor, passage, 0 if n > 1 else 1 << i, window
            yield anchor, passage, bits, None

    def table(rows: Iterable[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                          names=["anchor", "passage", "bits", "window"])

    held: list[tuple] = []
    out: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if held and (row[0], row[3]) != (held[0][0], held[0][3]):
                out.extend(solve(held))
                held = []
                if len(out) > 20_000:
                    yield table(out)
                    out = []
            held.append(row)
    yield table([*out, *(solve(held) if held else [])])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text, the bounds of what goes, and what stays."""
    for batch in small_batches(batches, "text"):
        n, spans, kept = [], [], []
        for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist(), strict=True):
            words = text.split()
            n.append(len(words))
            edges = np.zeros(len(words) + 1, np.int64)
            if found:
                first, bits = np.array([(r["first"], r["bits"]) for r in found], np.int64).T
                row, window = np.nonzero(bits[:, None] >> np.arange(STARTS) & 1)
                np.add.at(edges, first[row] + window, 1)
                np.add.at(edges, first[row] + window + LENGTH, -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept.append(b" ".join(compress(words, stays.tolist()) if found else words))
            spans.append(np.flatnonzero(np.diff(np.concatenate([[True], stays, [True]]).view(np.int8))))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept).cast(pa.string())],
                                         names=["_id", "n_words", "spans", "kept"])


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part: int = PART) -> DataFrame:
    """Every row's id with n_words, spans (first and last word + 1 of each removed run, in turn) and kept, the words that stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(" "), text)))
    rows = docs.select(F.col(id_col).alias("_id"), key.alias("key"), text.alias("text"))
    runs = written(rows.select("key", "text").mapInArrow(_runs, f"key binary, first int, size int, {PASSAGE}"), "passage_runs")
    twice = written(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "passage_anchors")
    shared = runs.join(bounded(twice), "anchor")
    kinds = written(shared.groupBy("anchor", "passage").agg(F.count("*").alias("places"), F.min(F.struct("key", "first", "size")).alias("at")),
                    "passage_kinds")
    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor", F.ceil(F.col("count") / part).alias("parts"))
    several = bounded(written(several, "passage_anchors"))
    alone = kinds.join(several, "anchor", "left_anti").select("anchor", "passage", F.expr("shiftleft(1L, at.size) - 1").alias("bits"))

    asked = (kinds.join(several, "anchor").withColumn("part", F.pmod("passage", "parts"))
             .groupBy("at.key").agg(F.collect_list(F.struct("at.first", "at.size", "anchor", "passage", "places", "part", "parts")).alias("asked")))  # of one text
    sequences = (rows.select("key", "text").join(asked, "key")
                 .mapInArrow(_words, f"{PASSAGE}, places long, part long, parts long, words binary"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = written(sequences.repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part")
                     .mapInArrow(_repeats, f"{PASSAGE}, bits long, window binary"), "passage_marks")
    across = (marked.where("window is not null").groupBy("window").agg(F.collect_list(F.struct("anchor", "passage", "bits")).alias("at"))  # one of each part
              .where(F.size("at") > 1).select(F.explode("at").alias("at")).select("at.*"))
    bits = (marked.where("window is null").select("anchor", "passage", "bits").unionByName(across).where("bits <> 0")
            .groupBy("anchor", "passage").agg(F.bit_or("bits").alias("bits")))
    found = written(alone.unionByName(bits), "passage_bits")

    places = shared.join(bounded(found), ["anchor", "passage"]).groupBy("key").agg(F.collect_set(F.struct("first", "bits")).alias("found"))
    return (rows.join(places, "key", "left").select("_id", "text", "found")
            .mapInArrow(_cut, f"_id {rows.schema['_id'].dataType.simpleString()}, n_words long, spans array<long>, kept string")
            .withColumnRenamed("_id", id_col))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and the digest of the words left without them."""
    found = remove_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: x - s)  # of an even number of bounds: ends less starts
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
