"""License notices in texts, found by MinHash over overlapping windows of words.

Words are runs of letters and digits with A-Z lower-cased; a shingle is two
consecutive words. Windows of several widths overlap by half, so every notice
lies whole in a window at most four times its length. Windows and notices
share their smallest shingle under one of many hash functions with a chance
that the number of functions puts above ``CHANCE``. Each notice found that way
is then compared shingle by shingle, and counts where at least
``CONTAINED`` of its shingles stand in the window, and as many of those that
tell it from similar wordings of other licenses (such as the version).

The result has a row for each license that a text names; one without a version
is left out where the text also names a version of it. Null and empty texts,
and an empty table, give none. A text found twice gives its rows twice.
Texts are read whole; further columns are ignored unless named in ``keep``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import hash_grams, hash_words, mix, small_batches
from invoiceflow.llm.contamination import WORD_BYTE
from invoiceflow.llm.notices import known_notices

CHANCE, CONTAINED, GRAM = 0.999, 0.85, 2


def bands(similarity: float, rows: int = 1, chance: float = CHANCE) -> int:
    """How many bands of ``rows`` hash functions make sets this similar meet with at least ``chance``."""
    return math.ceil(math.log(1 - chance) / math.log(1 - similarity ** rows))


class NoticeFinder:
    """Wordings of licenses by the width of the windows that find them."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names, texts = zip(*[(name, text) for name in sorted(notices) for text in notices[name]], strict=True)
        words, offsets = hash_words([t.encode() for t in texts], WORD_BYTE)
        sizes = np.diff(offsets) - GRAM + 1
        if min(sizes) < 1:
            raise ValueError("a notice needs two words at least")
        self.sets = [np.unique(hash_grams(words[a:b], GRAM)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        # Half windows of 1, 2, 4 ... shingles: a notice lies in two neighbouring ones together.
        self.halves = np.array([1 << max(0, int(n) - 2).bit_length() for n in sizes])
        self.needed = np.array([bands(CONTAINED * len(s) / (2 * h + (1 - CONTAINED) * len(s))) for s, h in zip(self.sets, self.halves, strict=True)])
        self.seeds = mix(np.arange(1, max(self.needed) + 1).astype(np.uint64))
        self.all = np.concatenate(self.sets)
        self.starts = np.cumsum([0, *map(len, self.sets)])[:-1]
        self.lowest = [np.minimum.reduceat(mix(self.all ^ seed), self.starts) for seed in self.seeds]
        self.apart = self._apart()

    def _apart(self) -> list[list[np.ndarray]]:
        """For each wording, the shingles that tell it from each similar one of another license."""
        shingles, at = np.unique(self.all, return_inverse=True)
        holds = np.zeros((len(self.sets), len(shingles)), np.float32)
        holds[np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets]), at] = 1
        shares = holds @ holds.T / holds.sum(axis=1)[:, None]
        found = [{} for _ in self.sets]
        for i, j in np.argwhere((shares >= CONTAINED) & (shares < 1)):
            if self.names[i] != self.names[j]:
                only = shingles[(holds[i] > 0) & (holds[j] == 0)]
                found[i][only.tobytes()] = only
        return [list(f.values()) for f in found]

    def find(self, grams: np.ndarray, owner: np.ndarray) -> dict[tuple[int, str], float]:
        """The largest contained share of each license's wordings (owner, license); owner is -1 where a shingle crosses texts."""
        shares = np.add.reduceat(np.isin(self.all, grams).astype(np.int64), self.starts) / [len(s) for s in self.sets]
        possible = np.flatnonzero(shares >= CONTAINED)  # the others are in none of these texts
        pairs: set[tuple[int, int]] = set()
        for k in range(max(self.needed[possible], default=0)):
            low, here = mix(grams ^ self.seeds[k]), possible[self.needed[possible] > k]
            for half in range(int(self.halves[here].max()).bit_length()):
                if half:
                    low = np.minimum(low[::2], np.append(low[1::2], np.full(len(low) % 2, ~np.uint64(0))))
                sought = here[self.halves[here] == 1 << half]
                if len(sought):
                    windows = np.minimum(low, np.append(low[1:], ~np.uint64(0)))
                    for i in sought:
                        pairs.update((int(w) << half, int(i)) for w in np.flatnonzero(windows == self.lowest[k][i]))
        best: dict[tuple[int, str], float] = {}
        for start, i in pairs:
            part, own = (x[start:start + 2 * self.halves[i]] for x in (grams, owner))
            if np.isin(self.sets[i], part).mean() < CONTAINED:
                continue
            for text in np.unique(own[own >= 0]):
                here = part[own == text]
                share = np.isin(self.sets[i], here).mean()
                if share >= CONTAINED and all(np.isin(a, here).mean() >= CONTAINED for a in self.apart[i]):
                    key = int(text), self.names[i]
                    best[key] = max(share, best.get(key, 0.0))
        versions = {(text, name.rpartition("-")[0]) for text, name in best}
        return {k: v for k, v in best.items() if k not in versions}


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, keep: tuple[str, ...] = ("doc_id",),
                 text_col: str = "text") -> DataFrame:
    """Rows of ``keep``, license and contained: the largest share of a wording's shingles in one window."""
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = rows.drop("_text").schema.simpleString()[len("struct<"):-1]
    shared = docs.sparkSession.sparkContext.broadcast(NoticeFinder(notices or known_notices()))  # follows the wordings only

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = shared.value
        for batch in small_batches(batches, "_text"):
            words, offsets = hash_words(batch.columns[-1].cast(pa.binary()).to_pylist(), WORD_BYTE)
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            owner = np.where(text[1:] == text[:-1], text[1:], -1)
            found = sorted(finder.find(hash_grams(words, GRAM), owner).items()) if len(owner) else []
            at = pa.array([k[0] for k, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[c.take(at) for c in batch.columns[:-1]], pa.array([k[1] for k, _ in found], pa.string()),
                 pa.array([v for _, v in found], pa.float64())], names=[*batch.schema.names[:-1], "license", "contained"])

    return rows.mapInArrow(run, f"{schema}, license string, contained double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
