"""Removal of passages of 400 bytes or more that occur more than once.

Every byte covered by a 400-byte string that starts at two places, in one text
or in two, is removed. Strings are judged on the texts as given, overlaps
count, and matches never cross texts. Null counts as empty.

Repeats are found in a collection of short strings, whose Burrows-Wheeler
order and longest common prefixes are built column by column: each round puts
one symbol in front of every string, moves the strings to their new order and
carries the common prefixes along. Neighbours that share 400 symbols are
repeats. Two steps keep the collection small and spread it over the cluster:

- Each 400-byte window names its smallest 64-byte gram as anchor. Equal
  windows have equal anchors, so only windows of repeated anchors take part.
- The windows around an anchor are cut into blocks of 64 starts. The bytes
  that all windows of a block share stand as one symbol, and strings meet only
  where that symbol is the same. Spark sorts them by it, through its shuffle
  files, and each task reads them in sequence.

Strings around an anchor with more than ``PART`` places are dealt out in parts.
Each part finds its own repeats and sends on one row for each distinct window;
windows that several parts send on are repeats as well.

Texts that occur more than once are settled before this: all of their windows
are repeated, and one copy of each text takes part. An empty table gives an
empty result, and repeated ids are handled row by row.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import BASE, mix, powers, sliding_min, small_batches, utf8_bytes
from invoiceflow.session import bounded, written

LENGTH, GRAM, BLOCK, PART = 400, 64, 64, 2000
EDGE = BLOCK - 1
#: Stands for the missing symbols beyond the ends of a text; equal to nothing.
NOTHING = 256


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with one anchor: first and last start, the anchor's place and its hash."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    n = len(raw) - GRAM + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * powers(len(raw))[:-1])])
    hashes = mix((total[GRAM:] - total[:-GRAM]) * powers(len(raw), pow(BASE, -1, 1 << 64))[:n])
    place, ends = np.uint64(28), (1 << 28) - 1  # the low bits hold the end of the place: of equal hashes the first counts
    low = sliding_min((hashes >> place << place) | (np.arange(n, dtype=np.uint64) & np.uint64(ends)), LENGTH - GRAM + 1).astype(np.int64)
    start = np.arange(len(low))
    at = start + ((low - start) & ends)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return first, np.append(first[1:], len(at)) - 1, at[first], hashes[at[first]]


def repeated_windows(core: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of its BLOCK windows each string shares with another one, and which it is the first to have, as booleans.

    ``core`` numbers the bytes common to all windows of a string; ``left`` and
    ``right`` hold the EDGE symbols before and after them.
    """
    m = len(core)
    order, common = np.arange(m), np.zeros(m + 1, np.int64)  # common[i]: prefix shared by neighbours i - 1 and i
    found, first = np.zeros((m, BLOCK), dtype=bool), np.zeros((m, BLOCK), dtype=bool)

    def insert(symbols: np.ndarray, length: int) -> None:
        """Put a symbol of some length in front of every string."""
        nonlocal order, common
        here = symbols[order]
        moved = np.argsort(here, kind="stable")
        now = here[moved]
        same = np.flatnonzero((now[1:] == now[:-1]) & (now[1:] != NOTHING)) + 1
        after = np.zeros(m + 1, np.int64)
        if len(same):
            bounds = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            after[same] = length + np.minimum.reduceat(common, bounds)[::2]
        order, common = order[moved], after

    for i in range(EDGE - 1, -1, -1):
        insert(right[:, i], 1)
    insert(core + NOTHING + 1, LENGTH - EDGE)
    for i in range(EDGE, -1, -1):
        found[order, i] = np.maximum(common[:-1], common[1:]) >= LENGTH
        first[order, i] = common[:-1] < LENGTH
        if i:
            insert(left[:, i - 1], 1)
    return found, first


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            if len(text) >= LENGTH:
                first, last, at, hashes = anchors(text)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(at), pa.binary()), pa.array(hashes.view(np.int64)),
                                                  pa.array(first), pa.array(last), pa.array(at)],
                                                 names=["digest", "anchor", "first", "last", "at"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings around the repeated anchors of each text."""
    for batch in small_batches(batches, "text"):
        rows = []
        for key, text, runs in zip(*[batch.column(c).to_pylist() for c in ("digest", "text", "runs")], strict=True):
            text = text.encode()
            starts = {(r["at"] - q * BLOCK - EDGE, r["parts"]) for r in runs
                      for q in range((r["at"] - r["last"]) // BLOCK, (r["at"] - r["first"]) // BLOCK + 1)}
            for s, parts in starts:
                core, whole = hashlib.blake2b(text[s + EDGE:s + LENGTH], digest_size=16).digest(), None
                if parts > 1:
                    whole = core + parts.to_bytes(8)
                    part = zlib.crc32(key + s.to_bytes(8, signed=True)) % parts
                    core = hashlib.blake2b(whole + part.to_bytes(8), digest_size=16).digest()
                rows.append((core, text[max(s, 0):s + EDGE], text[s + LENGTH:s + LENGTH + EDGE], key, whole, s))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.binary()) for c in columns[:5]], pa.array(columns[5], pa.int64())],
                                         names=["core", "before", "after", "digest", "whole", "start"])


def _sent_on(table: pa.Table, found: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct window of strings dealt out in parts; with its place unless it is known as a repeat."""
    dealt = np.asarray(table["whole"].combine_chunks().is_valid())
    inside = np.ones_like(first)  # the window ends within its text
    inside[:, :EDGE] &= left != NOTHING
    inside[:, 1:] &= right != NOTHING
    rows, windows = np.nonzero(first & inside & dealt[:, None])
    whole, digest, start = (table[c].to_pylist() if len(rows) else [] for c in ("whole", "digest", "start"))
    both = np.concatenate([left, right], axis=1).astype(np.uint8)
    names = [hashlib.blake2b(whole[r] + bytes([w]) + both[r, w:w + EDGE].tobytes(), digest_size=16).digest()
             for r, w in zip(rows.tolist(), windows.tolist(), strict=True)]
    known = found[rows, windows].tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array([None if k else digest[r] for r, k in zip(rows.tolist(), known, strict=True)], pa.binary()),
         pa.array([[start[r] + w] for r, w in zip(rows.tolist(), windows.tolist(), strict=True)], pa.list_(pa.int64())),
         pa.array(names, pa.binary())], names=["digest", "starts", "window"])


def _shared(batches: Iterable[pa.RecordBatch], at_once: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Starts of repeated windows in strings sorted by their core, and the windows to compare with other parts.

    Strings of one core are taken together.
    """
    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        m = table.num_rows
        names = np.frombuffer(b"".join(table["core"].to_pylist()), np.uint64).reshape(-1, 2)
        core = np.cumsum(np.concatenate([[False], (names[1:] != names[:-1]).any(axis=1)]))
        left, right = np.full((m, EDGE), NOTHING, np.int16), np.full((m, EDGE), NOTHING, np.int16)
        for name, into, at_end in (("before", left, True), ("after", right, False)):
            raw, offsets = utf8_bytes(table[name].to_pylist())
            size = np.diff(offsets)
            row = np.repeat(np.arange(m), size)
            into[row, np.arange(len(raw)) - offsets[row] + (EDGE - size[row] if at_end else 0)] = raw
        found, first = repeated_windows(core, left, right)
        row, window = np.nonzero(found)
        starts = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(m + 1)).astype(np.int32)),
                                          pa.array(np.array(table["start"])[row] + window))
        some = pa.array(found.any(axis=1))
        digest = table["digest"].combine_chunks().filter(some)
        yield pa.RecordBatch.from_arrays([digest, starts.filter(some), pa.nulls(len(digest), pa.binary())], names=["digest", "starts", "window"])
        for i in range(0, m, PART):
            part = slice(i, i + PART)
            yield _sent_on(table.slice(i, PART), found[part], first[part], left[part], right[part])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= at_once:
            table = pa.Table.from_batches(held)
            last = table["core"][-1]
            cut = table.num_rows - 1
            while cut and table["core"][cut - 1] == last:
                cut -= 1
            if cut:
                yield from solve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield from solve(pa.Table.from_batches(held))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = [t or b"" for t in batch.columns[-1].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                                          pa.array([len(t) for t in texts], pa.int64()), pa.array([t.decode() for t in texts])],
                                         names=[*batch.schema.names[:-1], "digest", "n_bytes", "text"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated windows, and the bounds of what goes."""
    for batch in small_batches(batches, "text"):
        kept, spans = [], []
        for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts").to_pylist(), strict=True):
            edges = np.zeros(len(text) + 1, np.int64)
            at = np.concatenate([np.asarray(s, np.int64) for s in starts])
            np.add.at(edges, at, 1)
            np.add.at(edges, at + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            spans.append(np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).view(np.int8))))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.int64()))],
                                         names=["digest", "kept", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part: int = PART) -> DataFrame:
    """Every row's id with n_bytes, spans (start and end of each removed run, in turn) and kept_sha256 of the bytes that stay."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    kind = rows.schema["_id"].dataType.simpleString()
    hashed = rows.mapInArrow(_digests, f"_id {kind}, digest binary, n_bytes long, text string")
    members = written(hashed.drop("text"), "repeat_members")
    groups = members.groupBy("digest").agg(F.count("*").alias("copies"))
    texts = written(hashed.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(F.first("text").alias("text")), "repeat_texts")

    found = written(texts.mapInArrow(_anchor_rows, "digest binary, anchor long, first long, last long, at long"), "repeat_anchors")
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor", F.ceil(F.col("count") / part).alias("parts"))
    runs = found.join(bounded(written(twice, "repeat_anchors")), "anchor").groupBy("digest").agg(F.collect_list(F.struct("first", "last", "at", "parts")).alias("runs"))  # of one text
    runs = written(runs, "repeat_runs")
    some = written(texts.join(bounded(runs.select("digest")), "digest", "left_semi").join(runs, "digest"), "repeat_texts")
    strings = some.mapInArrow(_blocks, "core binary, before binary, after binary, digest binary, whole binary, start long")
    marked = written(strings.repartition("core").sortWithinPartitions("core")
                     .mapInArrow(_shared, "digest binary, starts array<long>, window binary"), "repeat_marks")
    across = (marked.where("window is not null").groupBy("window").agg(F.collect_list(F.struct("digest", "starts")).alias("at"))  # one of each part
              .where(F.size("at") > 1).select(F.explode("at").alias("at")).select("at.*").where("digest is not null"))
    shared = (marked.where("window is null").select("digest", "starts").unionByName(across)
              .groupBy("digest").agg(F.collect_list("starts").alias("starts")))
    cut = (some.select("digest", "text").join(shared, "digest").mapInArrow(_cut, "digest binary, kept binary, spans array<long>")
           .select("digest", "spans", F.sha2("kept", 256).alias("kept_sha256")))

    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    all_of = members.join(groups, "digest").join(written(cut, "repeat_cuts"), "digest", "left")
    return all_of.select(
        F.col("_id").alias(id_col), "n_bytes",
        F.when(whole, F.array(F.lit(0).cast("long"), "n_bytes")).otherwise(F.coalesce("spans", F.array().cast("array<long>"))).alias("spans"),
        F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left without it."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    ends = F.aggregate(F.filter("spans", lambda x, i: i % 2 == 1), F.lit(0).cast("long"), lambda s, x: s + x)
    starts = F.aggregate(F.filter("spans", lambda x, i: i % 2 == 0), F.lit(0).cast("long"), lambda s, x: s + x)
    return found.select("doc_id", "n_bytes", (ends - starts).alias("n_removed"),
                        F.floor(F.size("spans") / 2).alias("n_spans"), "kept_sha256")
