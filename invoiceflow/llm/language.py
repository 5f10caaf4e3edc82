"""Language of texts by known words, backing off to shorter letter sequences.

A word seen in training scores by the logarithm of its frequency in each
language. A word not seen scores by the longest letter sequences in it that
were seen: sequences of five letters, else of four, and so on.

Training reads labelled rows only. It may use a sample of them: at most about
``rows_per_language`` rows of each language, chosen by a hash of the text, so
the choice is the same in every run. Prediction reads every whole text.

A text that is null or has no letter is ``und`` with score 0. With no
labelled row at all every text is ``und``. Ties go to the language whose name
sorts first. Repeated rows repeat their result; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import small_batches

WORD = re.compile(r"[^\W\d_]+")
LONGEST, PART = 5, 64
UNKNOWN = "und"


def letters_only(word: str) -> list[str]:
    """The parts of a word between signs, such as fractions, that count as word characters but are no letters."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


@dataclass
class LanguageModel:
    """Languages, and rows of log frequencies for known words and letter sequences."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    seen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def word(self, w: str) -> np.ndarray:
        """Log frequency per language of a word, known or not."""
        if (i := self.words.get(w)) is not None:
            return self.table[i]
        marked = f"<{w}>"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            rows = [i for k in range(len(marked) - n + 1) if (i := self.grams.get(marked[k:k + n])) is not None]
            if rows:
                return self.table[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability."""
        words = WORD.findall((text or "").lower())
        if not any(c.isalpha() for w in words for c in w) or not self.languages:
            return UNKNOWN, 0.0
        if len(self.seen) > 200_000:
            self.seen.clear()
        for w in set(words):
            if w not in self.seen:
                self.seen[w] = sum(map(self.word, letters_only(w)), np.zeros(len(self.languages), np.float32))
        total = np.zeros(len(self.languages))
        for i in range(0, len(words), 4096):
            total += np.sum([self.seen[w] for w in words[i:i + 4096]], axis=0)
        chance = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def _log_frequencies(counts: DataFrame, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The ``most`` frequent units, and their smoothed log frequency in each language."""
    wide = counts.groupBy("unit").agg(
        *[F.sum(F.when(F.col("language") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)],
        F.sum("n").alias("n"))
    rows = wide.orderBy(F.desc("n"), "unit").limit(most).toPandas()
    n = rows[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64) + 0.5
    return rows["unit"].tolist(), np.log(n / n.sum(axis=0)).astype(np.float32)


def train_language_model(docs: DataFrame, language_col: str = "lang", text_col: str = "text",
                         rows_per_language: int = 4000, known_words: int = 50_000,
                         known_grams: int = 100_000) -> LanguageModel:
    """Count words and letter sequences of the labelled rows in each language."""
    rows = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text")).dropna()
    size = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(size)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(v) for x in languages for v in (x, min(1.0, rows_per_language / size[x]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))
    words = (chosen.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("unit"))
             .where("unit <> ''").groupBy("language", "unit").agg(F.count("*").alias("n")))
    # Long words are read in parts; each sequence counts in the part that it starts in.
    marked = F.concat(F.lit("<"), "unit", F.lit(">"))
    parts = words.select("language", "n", marked.alias("marked")).select("language", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.length("marked") - 1) / PART)),
        lambda i: F.substr("marked", (i * PART + 1).cast("int"), F.lit(PART + LONGEST - 1)))).alias("part"))
    grams = F.flatten(F.array(*[
        F.when(F.length("part") >= n,
               F.transform(F.sequence(F.lit(1), F.least(F.lit(PART), F.length("part") - (n - 1))), lambda i, n=n: F.substr("part", i, F.lit(n))))
        .otherwise(F.array().cast("array<string>")) for n in range(1, LONGEST + 1)]))
    sequences = parts.select("language", F.explode(grams).alias("unit"), "n").groupBy("language", "unit").agg(F.sum("n").alias("n"))
    known, word_rows = _log_frequencies(words.where("n > 1"), languages, known_words)
    seen, gram_rows = _log_frequencies(sequences, languages, known_grams)
    return LanguageModel(languages, {w: i for i, w in enumerate(known)},
                         {g: i + len(known) for i, g in enumerate(seen)}, np.concatenate([word_rows, gram_rows]))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with lang_pred and score of every whole text; a text that is kept is sent once."""
    inner = text_col if text_col in keep else "_text"
    rows = docs.select(*keep, *([] if text_col in keep else [F.col(text_col).alias(inner)]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by known_words and known_grams
    schema = docs.select(*keep).schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, inner):
            found = [shared.value.predict(t) for t in batch.column(inner).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*keep, "lang_pred", "score"])

    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id: the CRC-32 of its text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2))
    held_out = docs.withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    return predict_language(held_out, model, keep=("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score")
