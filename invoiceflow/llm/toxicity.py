"""Toxicity of texts by a string kernel that forgives gaps and inserted characters.

Two phrases are alike as far as their words share letter triples in order,
where the letters may stand up to six places apart and wider triples count
less. A support vector machine learns in this kernel from phrases of one to
three words out of labelled sentences, with landmark phrases in place of all
pairs (Nyström). Labels say only that something in a text is toxic, so the
phrase that speaks most for it is chosen anew after each fit; single words
that stand out under the label make the first guess. A text scores by its
worst phrase, turned into a probability on the labels.

Letters are lower-cased, other characters within a word are dropped, and
letters spelled out with spaces between are joined. Texts that are null or
have no letter score like a clean text. If no word stands out in the labels,
every text gets the share of toxic labels. Repeated rows repeat their result;
further columns are ignored unless named in ``keep``. Training uses about
``most_rows`` labelled rows, chosen by a hash of the text; scoring reads every
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import small_batches
from invoiceflow.llm.components import written
from invoiceflow.llm.language import fold

SPAN, DECAY, PHRASE = 6, 0.7, 3
GAPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]
#: Letter triples are told apart by a number of this many bits.
BITS = 15
#: Digits and signs often written for a letter.
LOOKS_LIKE = str.maketrans("013457@$", "oieastas", "{}")
SPELLED = re.compile(r"(?<!\S)[^\W\d_](?:[ .\-_*][^\W\d_]){2,}(?!\S)")
NO_WORD = -1e3


def _letter_codes() -> np.ndarray:
    """A number for each character: a-z, the two ends of a word, other letters; 0 for all else."""
    codes = np.array([29 + i % 99 if chr(i).isalpha() else 0 for i in range(1 << 16)], np.uint32)
    codes[97:123], codes[ord("{")], codes[ord("}")] = np.arange(1, 27), 27, 28
    return codes


CODES = _letter_codes()


def words_of(text: str | None) -> list[str]:
    """The words of a text in order, signs that look like letters replaced."""
    return SPELLED.sub(lambda m: re.sub(r"\W|_", "", m[0]), text or "").lower().translate(LOOKS_LIKE).split()


@dataclass
class Letters:
    """The letters of many texts one after another, and the words they belong to."""

    codes: np.ndarray
    word: np.ndarray  # of each letter
    text: np.ndarray  # of each word
    size: np.ndarray  # of each word in the kernel, squared

    @classmethod
    def of(cls, bags: list[list[str]]) -> Letters:
        flat = np.frombuffer("".join([f"{{{'}{'.join(bag)}}}" for bag in bags if bag]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = CODES[np.minimum(flat, len(CODES) - 1)]
        codes = codes[codes > 0]
        word = np.cumsum(codes == 27) - 1
        length = np.bincount(word, minlength=0) if len(word) else np.zeros(0, int)
        size = sum(np.maximum(length - b, 0) * DECAY ** (2 * b) for _, b in GAPS) * (length > 2)
        return cls(codes, word, np.repeat(np.arange(len(bags)), [len(bag) for bag in bags]), size)

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each way to leave gaps: the number of the triple at each letter, and what it counts (0 beyond its word)."""
        first, second = self.codes * np.uint32(1 << 14), self.codes * np.uint32(1 << 7)
        for b in range(2, SPAN + 1):
            n = max(0, len(self.codes) - b)
            share = (self.word[:n] == self.word[b:b + n]) * np.float32(DECAY ** b)
            ends = first[:n] + self.codes[b:b + n]
            for a in range(1, b):
                # Products of 32 bits wrap, which spreads the triples over the numbers.
                yield ((ends + second[a:a + n]) * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.intp), share


@dataclass
class ToxicityModel:
    """A weight for each letter triple, the offset, and the slope and level that make a probability."""

    weights: np.ndarray
    offset: float = 0.0
    slope: float = 0.0
    level: float = 0.0

    def worst(self, texts: list[str | None]) -> tuple[np.ndarray, list[str]]:
        """The highest decision among each text's phrases (above 0 means toxic), and that phrase."""
        bags = [words_of(t) for t in texts]
        letters = Letters.of(bags)
        best, phrases = np.full(len(bags), NO_WORD), [""] * len(bags)
        if not len(letters.text):
            return best, phrases
        total = np.zeros(len(letters.codes), np.float32)
        for triple, share in letters.triples():
            total[:len(triple)] += share * self.weights[triple]
        sums = np.append(0, np.cumsum(np.bincount(letters.word, total, len(letters.text))))
        sizes = np.append(0, np.cumsum(letters.size))
        decision, width = np.full(len(letters.text), NO_WORD), np.ones(len(letters.text), int)
        for k in range(1, min(PHRASE, len(letters.text)) + 1):
            size = sizes[k:] - sizes[:-k]
            found = np.where((letters.text[k - 1:] == letters.text[:len(size)]) & (size > 1e-6),
                             (sums[k:] - sums[:-k]) / np.sqrt(np.maximum(size, 1e-6)) + self.offset, NO_WORD)
            better = found > decision[:len(size)]
            decision[:len(size)][better], width[:len(size)][better] = found[better], k
        starts = np.flatnonzero(np.append(True, np.diff(letters.text) > 0))
        owners = letters.text[starts]
        best[owners] = np.maximum.reduceat(decision, starts)
        for i, start, end in zip(owners, starts, np.append(starts[1:], len(decision)), strict=True):
            at = int(np.argmax(decision[start:end]))
            phrases[i] = " ".join(bags[i][at:at + width[start + at]])
        return best, phrases

    def probability(self, worst: np.ndarray) -> np.ndarray:
        """Chance of a toxic label for a text with this worst phrase."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.clip(worst, 0, 3) + self.level, -30, 30)))


def _weighted_triples(phrases: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, triple and normalised weight of every triple, phrase by phrase."""
    letters = Letters.of([p.split() for p in phrases])
    found = [(letters.text[letters.word[:len(triple)]], triple, share) for triple, share in letters.triples()]
    owner, triple, share = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    order = order[share[order] > 0]
    size = np.sqrt(np.maximum(np.bincount(letters.text, letters.size, len(phrases)), 1e-6))
    return owner[order], triple[order], (share[order] / size[owner[order]]).astype(np.float32)


def _likeness(phrases: list[str], marks: np.ndarray) -> np.ndarray:
    """The kernel of each phrase with each landmark; ``marks`` has a row for each triple."""
    owner, triple, share = _weighted_triples(phrases)
    out = np.zeros((len(phrases), marks.shape[1]), np.float32)
    if len(owner):
        starts = np.flatnonzero(np.append(True, np.diff(owner) > 0))
        out[owner[starts]] = np.add.reduceat(marks[triple] * share[:, None], starts)
    return out


def fit_machine(phrases: list[str], toxic: np.ndarray, landmarks: list[str], steps: int = 50) -> ToxicityModel:
    """Support vector machine over phrases on Nyström features of the landmarks; both labels weigh the same."""
    owner, triple, share = _weighted_triples(landmarks)
    marks = np.zeros((1 << BITS, len(landmarks)), np.float32)
    np.add.at(marks, (triple, owner), share)
    values, vectors = np.linalg.eigh(_likeness(landmarks, marks).astype(np.float64))
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([_likeness(phrases[i:i + 50], marks) for i in range(0, len(phrases), 50)]) @ root  # a few phrases at a time
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    x = np.append(x, np.ones((len(x), 1)), axis=1)
    keep_small = np.diag([*[1e-4] * (x.shape[1] - 1), 1e-8])
    u = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton steps on the squared hinge loss
        near = (x @ u) * y < 1
        part = x[near] * share[near, None]
        after = np.linalg.solve(part.T @ x[near] + keep_small, part.T @ y[near])
        if np.allclose(after, u):
            break
        u = after
    u, b = u[:-1], u[-1]
    return ToxicityModel((marks @ (root @ u)).astype(np.float32), float(b))


def train_toxicity(docs: DataFrame, label_col: str = "toxic", text_col: str = "text", most_rows: int = 20_000,
                   landmarks: int = 400, turns: int = 3) -> ToxicityModel:
    """Learn from rows with a 0/1 label, in ``turns`` fits after the first guess, each with as many landmark phrases at most.

    Toxic texts are taught by their worst phrase, also with a character
    inserted, if the last fit finds it toxic; clean texts by the phrase that looks worst.
    """
    # Each column on its own, so that labels joined to texts are counted without moving the texts.
    rows = docs.select(F.col(label_col).alias("toxic"), F.col(text_col).alias("text")).dropna(subset=["toxic"]).dropna(subset=["text"])
    size = rows.count()
    rows = written(rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * min(1.0, most_rows / max(1, size))), "toxicity_rows")

    # Copies of a text would make any of its words stand out, so each sentence counts once.
    sentences = (rows.select("toxic", F.explode(F.split("text", r"[.!?\n]+")).alias("text"))
                 .groupBy("text").agg(F.max("toxic").alias("toxic")))

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [(int(y), w) for y, t in zip(*[c.to_pylist() for c in batch.columns], strict=True)
                     for w in set(words_of(t)) if any(map(str.isalpha, w))]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.string())],
                                             names=["toxic", "word"])

    counts = written(sentences.select("toxic", "text").mapInArrow(bags, "toxic int, word string")
                     .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "toxic_words")
    sums = counts.agg(F.sum("bad"), F.sum("n")).first()
    share = (sums[0] or 0) / max(1, sums[1] or 0)
    level = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    surplus = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    standing_out = (surplus > 8) & (F.col("bad") * 2 > F.col("n"))
    bad = [r["word"] for r in counts.where(standing_out).orderBy(F.desc(surplus), "word").limit(landmarks // 2).collect()]
    if not bad:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), level=level)
    clean = [r["word"] for r in counts.where(F.col("bad") * 2 < F.col("n")).orderBy(F.desc("n"), "word").limit(landmarks * 5).collect()]
    toxic, taught = set(bad), dict.fromkeys(clean)
    for turn in range(turns + 1):
        shown = sorted(toxic)
        broken = sorted({p[:i] + "x" + p[i:] for p in shown for i in [1 + len(p) // 3, 1 + len(p) // 2]})
        phrases = [*shown, *broken, *(p for p in taught if p not in toxic)]
        marks = [*shown[::1 + 2 * len(shown) // landmarks], *list(taught)[:landmarks // 4], *list(taught)[-(landmarks // 4):]]
        model = fit_machine(phrases, np.arange(len(phrases)) < len(shown) + len(broken), list(dict.fromkeys(marks)))
        # About ``most_rows`` short phrases.
        scored = score_toxicity(rows, model, keep=("toxic",)).select("toxic", "worst", "phrase").toPandas()
        if turn < turns:
            sure = scored[scored["worst"] > 0]
            toxic = set(sure.loc[sure["toxic"] == 1, "phrase"]) - set(sure.loc[sure["toxic"] == 0, "phrase"]) or toxic
            taught |= dict.fromkeys(scored[scored["toxic"] == 0].sort_values(["worst", "phrase"])["phrase"].tail(landmarks * 5))
            taught.pop("", None)

    x, y = np.clip(scored["worst"].to_numpy(), 0, 3), scored["toxic"].to_numpy(np.float64)
    design, fit = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, level])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        fit += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * fit), -2, 2)
    model.slope, model.level = float(max(fit[0], 0)), float(fit[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with worst (the highest decision among the phrases), phrase (which one) and score, the chance of a toxic label."""
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight for each letter triple
    schema = rows.drop("_text").schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            worst, phrases = shared.value.worst(batch.columns[-1].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(worst), pa.array(phrases, pa.string()), pa.array(shared.value.probability(worst))],
                                             names=[*batch.schema.names[:-1], "worst", "phrase", "score"])

    return rows.mapInArrow(run, f"{schema}, worst double, phrase string, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.join(labels.where(fold("doc_id", 5) != 0), "doc_id"))
    held_out = docs.withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    return (score_toxicity(held_out, model, keep=("doc_id", "held_out"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
