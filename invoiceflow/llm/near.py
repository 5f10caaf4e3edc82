"""Groups of near copies: texts linked where their word shingles have a Jaccard similarity of 0.75 or more.

Words are separated by ASCII white space, with A-Z lower-cased; a shingle is
five consecutive words, and a text of fewer words is one shingle. A text that
is null or has no word has no shingle and is linked with nothing. Texts with
the same set of shingles are one set in all that follows, so exact copies
never form pairs. Repeated ids and rows are handled as separate rows; a null
id gives way to any other as name of a component.

Candidates come from prefixes. Shingles are ordered by how many texts have them,
as far as known, and then by hash, so passages that many documents share come
last. If two sets x and y are linked, they have at least ``o = ceil(3/7 (|x| + |y|))``
shingles in common, and one of these is among the first ``|x| - o + 1`` and
``|y| - o + 1``. So a set that has a little less in common with a large group of near
copies than a link takes meets its members only where they share a rarer shingle
too. How common a shingle is, is counted within each task: this only sets the order,
which is the same for all sets, and never the result.

Large groups of near copies never become all pairs. First each set that has
shingles of many sets is compared with a few partners of other components only. What is left to compare are pairs of sets of different
components, which are all compared; so no link between components is lost.

Two steps compare a pair. A sketch of each set, of one or two bits a shingle,
tells how many shingles differ at least, which rules out most pairs that aren't
linked and never one that is. Only the sets of the other pairs are moved whole.

Sets are named by 64-bit hashes of their shingles: among a billion different
texts, the chance that any two get the same name is about 3 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from invoiceflow.llm.batches import hash_grams, hash_words, small_batches
from invoiceflow.llm.components import components
from invoiceflow.llm.sieve import Sieve, sieve
from invoiceflow.session import bounded, written

SHINGLE = 5
PERCENT = 75
#: Shingles met this often or more in tasks that met them several times are ordered after rarer ones.
COMMON = (4, 32, 256)
#: Partners that each set is compared with, turn by turn, before all remaining pairs are.
TURNS = (1, 4, 16)
#: Only shingles of more sets than this make partners; the others give few pairs anyway.
MANY = 8
WORD_BYTE = np.array([chr(b) not in " \t\n\r\v\f" for b in range(256)])


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, offsets = hash_words(texts, WORD_BYTE)
    grams = hash_grams(words, SHINGLE)
    return [np.unique(grams[a:b - SHINGLE + 1]) if b - a >= SHINGLE else hash_grams(words[a:b], b - a) if b > a else words[:0]
            for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; None for the empty set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), signed=True) if len(shingles) else None


def _repeated(batches: Iterable[pa.RecordBatch], at_once: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a task have, and how many."""
    def several(sets: list[np.ndarray]) -> pa.RecordBatch:
        value, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(value[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["value", "n"])

    held: list[np.ndarray] = []
    for _, _, _, sets in _new_sets(batches):
        held += sets
        if sum(map(len, held)) > at_once:
            yield several(held)
            held = []
    yield several(held)


def prefix(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The shingles by which a set looks for others, rare ones first.

    ``classes`` tells how common each shingle is, from 0 for rare ones.
    """
    n = len(shingles)
    return shingles[np.lexsort((shingles, classes))[:n - (n * PERCENT + 99) // 100 + 1]]


def sketch(shingles: np.ndarray) -> bytes:
    """For each value of a shingle's last bits, whether the number of shingles that end so is odd."""
    bits = 64 << max(0, len(shingles).bit_length() - 6)
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """How many shingles at least are in only one of two sets, going by their sketches."""
    a, b = int.from_bytes(x, "little"), int.from_bytes(y, "little")
    if len(x) < len(y):
        a, b = b, a
    bits, fewer = 8 * max(len(x), len(y)), 8 * min(len(x), len(y))
    while bits > fewer:
        bits //= 2
        a = (a >> bits) ^ (a & ((1 << bits) - 1))
    return (a ^ b).bit_count()


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the size and name of its set; the first row of a set in a task has the sketch too."""
    met: set[int | None] = {None}
    for batch in small_batches(batches, "_text"):
        sets = shingle_sets(batch.columns[-1].cast(pa.binary()).to_pylist())
        names, sketches = [*map(set_name, sets)], []
        for name, x in zip(names, sets, strict=True):
            sketches.append(None if name in met else sketch(x))
            met.add(name)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([len(x) for x in sets], pa.int64()),
                                          pa.array(names, pa.int64()), pa.array(sketches, pa.binary())],
                                         names=[*batch.schema.names[:-1], "n_shingles", "set", "sketch"])


def _new_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[int], list[np.ndarray]]]:
    """Each slice with the places, names and shingles of sets that this task hasn't met before."""
    met: set[int] = set()
    for batch in small_batches(batches, "_text"):
        sets = shingle_sets(batch.columns[-1].cast(pa.binary()).to_pylist())
        new = {}
        for i, x in enumerate(sets):
            if len(x) and (name := set_name(x)) not in met:
                met.add(name)
                new[i] = name
        yield batch, list(new), list(new.values()), [sets[i] for i in new]


def _prefixes(batches: Iterable[pa.RecordBatch], common: list[Sieve]) -> Iterator[pa.RecordBatch]:
    for _, _, names, sets in _new_sets(batches):
        sizes = np.array([len(x) for x in sets], np.int64)
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        classes = np.split(sum((c.keep(every).astype(np.int64) for c in common), np.zeros(len(every), np.int64)), np.cumsum(sizes)[:-1])
        found = [prefix(x, c) for x, c in zip(sets, classes, strict=False)]
        length = np.array([len(x) for x in found], np.int64)
        columns = [np.repeat(np.array(c, np.int64), length) for c in (names, sizes)]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, every[:0]]).view(np.int64)),
                                          *map(pa.array, (*columns, place))], names=["shingle", "set", "size", "place"])


def _shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, names, sets in _new_sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["set", "shingles"])


@F.pandas_udf(LongType())
def _least_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([least_apart(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the other columns of ``sets`` for either, named ``_a`` and ``_b``."""
    for x in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in sets.columns if c != "set"]), x)
    return pairs


def _linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough."""
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    close = written(_both(bounded(written(pairs, "near_pairs")), sketches)
                    .where((total - _least_apart("sketch_a", "sketch_b")) * (100 + PERCENT) >= total * 2 * PERCENT)
                    .select("a", "b", "text_hash_a", "text_hash_b", total.alias("total")), "near_close")
    needed = written(close.select(F.explode(F.array("text_hash_a", "text_hash_b")).alias("text_hash")).distinct(), "near_needed")
    sets = written(texts.join(bounded(needed), F.xxhash64("_text") == F.col("text_hash"), "left_semi")
                   .mapInArrow(_shingles, "set long, shingles binary").dropDuplicates(["set"]), "near_sets")
    return (_both(bounded(close.select("a", "b", "total")), sets).withColumn("common", _common("shingles_a", "shingles_b"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * PERCENT).select("a", "b"))


def _candidates(rows: DataFrame) -> DataFrame:
    """Prefix shingles that several sets have, with their number of sets."""
    rows = rows.repartition("shingle").dropDuplicates(["shingle", "set"])  # several tasks may have met a set
    return rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")


def _alike(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return (a * 100 >= b * PERCENT) & (b * 100 >= a * PERCENT)


def _counts() -> Column:
    """Whether a shingle of sets a and b, going by its place in either, is among those of which linked sets must share one."""
    room = 1 - F.ceil((F.col("size_a") + F.col("size_b")) * PERCENT / (100 + PERCENT))
    return _alike(F.col("size_a"), F.col("size_b")) & (F.col("place_a") < F.col("size_a") + room) & (F.col("place_b") < F.col("size_b") + room)


def _apart(shared: DataFrame, links: DataFrame | None, turn: int) -> DataFrame:
    """Shingles that several components have, with each set's component, and two sets drawn for each shingle."""
    if links is None:
        rows = shared.withColumns({"label": F.col("set"), "members": F.lit(1).cast("long")})
    else:
        found = components(links)
        found = found.join(found.groupBy("label").agg(F.count("*").alias("members")), "label").withColumnRenamed("id", "set")
        rows = shared.join(found, "set", "left").withColumns({"label": F.coalesce("label", "set"), "members": F.coalesce("members", F.lit(1))})
    drawn = F.struct(F.xxhash64("set", "shingle", F.lit(turn)).alias("draw"), "members", "label", "set", "size")
    ends = rows.groupBy("shingle").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high"),
                                       (F.min("label") < F.max("label")).alias("several"))
    return written(rows.join(ends.where("several").drop("several"), "shingle"), "near_shared")


def _partners(rows: DataFrame, most: int) -> DataFrame:
    """For each set up to ``most`` of the sets drawn for its shingles, from larger components than its own.

    Those that it shares more shingles with come first, rare ones counting more.
    """
    drawn = rows.select("set", "size", "members", "label", "n", F.explode(F.array("low", "high")).alias("other"))
    larger = F.struct("members", "label") < F.struct("other.members", "other.label")
    able = _alike(F.col("size"), F.col("other.size"))
    weights = (drawn.where(larger & (F.col("label") != F.col("other.label")) & able)
               .groupBy(F.col("set").alias("a"), F.col("other.set").alias("b")).agg(F.sum(1 / F.col("n")).alias("weight")))
    order = Window.partitionBy("a").orderBy(F.desc("weight"), "b")
    return weights.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("a", "b")


def _crossing(rows: DataFrame) -> DataFrame:
    """Pairs of sets of different components, once for each shingle of which linked sets must share one."""
    def side(frame: DataFrame, x: str) -> DataFrame:
        return frame.withColumnsRenamed({c: f"{c}_{x}" for c in ("label", "set", "size", "place")})

    # Components first, by the best that their sets of one size have, so a large one is not spread out in vain.
    best = rows.groupBy("shingle", "label", "size").agg(F.min("place").alias("place"))
    two = (side(best, "a").join(side(best, "b"), "shingle").where((F.col("label_a") < F.col("label_b")) & _counts())
           .select("shingle", "label_a", "size_a", "label_b", "size_b"))
    rows = rows.select("shingle", "label", "set", "size", "place")
    return (two.join(side(rows, "a"), ["shingle", "label_a", "size_a"]).join(side(rows, "b"), ["shingle", "label_b", "size_b"]).where(_counts())
            .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id and ``keep`` with n_shingles and component_id, the smallest id reachable over links."""
    rows = docs.select(F.col(id_col).alias("_id"), *[F.col(c).alias(f"_keep_{c}") for c in keep],
                       F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.simpleString()[len("struct<"):-1]
    members = written(rows.mapInArrow(_members, f"{schema}, n_shingles long, set long, sketch binary"), "near_members")
    texts = rows.select("_text")
    share = docs.sparkSession.sparkContext.broadcast
    counts = written(texts.mapInArrow(_repeated, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON[0]), "near_common")
    common = share([sieve(counts.where(F.col("n") >= n)) for n in COMMON])
    shared = written(_candidates(texts.mapInArrow(lambda x: _prefixes(x, common.value), "shingle long, set long, size long, place long")), "near_shared")
    sketches = written(members.where("sketch is not null").select("set", "n_shingles", "text_hash", "sketch").dropDuplicates(["set"]), "near_sketches")

    links, many = None, shared.where(F.col("n") > MANY)
    for turn, most in enumerate(TURNS):
        found = written(_linked(_partners(_apart(many, links, turn), most), sketches, texts), "near_links")
        links = found if links is None else links.unionByName(found)
    links = links.unionByName(written(_linked(_crossing(_apart(shared, links, len(TURNS))).distinct(), sketches, texts), "near_links"))
    labels = components(links).withColumnRenamed("id", "set")

    grouped = members.where("set is not null").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    names = grouped.groupBy("label").agg(F.min("_id").alias("component_id"))
    alone = members.where("set is null").withColumn("component_id", F.col("_id"))
    columns = [F.col("_id").alias(id_col), "n_shingles", "component_id", *[F.col(f"_keep_{c}").alias(c) for c in keep]]
    return grouped.join(names, "label").select(*columns).unionByName(alone.select(*columns))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
