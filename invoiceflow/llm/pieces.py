"""Encoding texts into byte-pair pieces of a SentencePiece model, and back.

Words are encoded in vectorised merge rounds: all symbols of all new words
lie in one flat array; each round finds every word's best-ranked neighbouring
pair, merges its occurrences from the left, and closes the gaps, until no
word has a pair left. Words already met are looked up.

Null and empty texts give the end id alone. Extra columns are ignored, so
their names never clash. Rows are independent: repeated rows repeat their
result, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.batches import WordIds, small_batches

SPACE = "▁"
#: Spaces stay with the word after them: no piece of the model joins a word to what follows it.
SEGMENT = re.compile(" *[^ ]+| +")
NONE = np.iinfo(np.int32).max
#: Text encoded at once and words remembered bound a worker's memory; they don't change the ids.
SLICE_BYTES, WORDS_KEPT = 512 << 10, 100_000


class PieceModel:
    """The vocabulary and merge table of a byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        self.end = vocabulary.eos_id()
        texts = [vocabulary.id_to_piece(i) for i in range(n)]
        plain = [not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)) for i in range(n)]
        self.byte_ids = {int(texts[i][1:-1], 16): i for i in range(n) if vocabulary.is_byte(i)}
        pieces = {texts[i]: i for i in range(n) if plain[i]}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces that reach across words")
        # Characters that occur only inside longer pieces take symbols after the vocabulary.
        self.symbols = dict(pieces)
        for ch in sorted({c for p in pieces for c in p} - set(pieces)):
            self.symbols[ch] = len(self.symbols) + n
        self.size = n + len(self.symbols) + 1
        self.other = self.size - 1
        scores = sorted({vocabulary.get_score(i) for i in pieces.values()}, reverse=True)
        rank_of = {s: r for r, s in enumerate(scores)}
        pairs = sorted((self.symbols[p[:i]] * self.size + self.symbols[p[i:]], rank_of[vocabulary.get_score(t)], t)
                       for p, t in pieces.items() for i in range(1, len(p))
                       if p[:i] in self.symbols and p[i:] in self.symbols)
        self.keys, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        # A merge whose result may join a neighbour at the same or a better rank is done one at a time.
        own = np.full(self.size, -1, dtype=np.int64)
        own[self.merged] = self.ranks
        self.single = np.zeros(self.size, dtype=bool)
        for side in (self.keys // self.size, self.keys % self.size):
            self.single[side[self.ranks <= own[side]]] = True
        self.bytes_of = [t.replace(SPACE, " ").encode() if p else b"" for t, p in zip(texts, plain, strict=True)]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; rank NONE where they don't merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of each word; a space stands for the word mark."""
        words = [w.replace(" ", SPACE) for w in words]
        letters = "".join(words)
        sym = np.fromiter((self.symbols.get(c, self.other) for c in letters), np.int64, len(letters))
        place = np.arange(len(letters))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(sym), NONE, dtype=np.int64)
        into = np.zeros(len(sym), dtype=np.int64)
        rank[:-1], into[:-1] = self.pair(sym[:-1], sym[1:])
        rank[:-1][word[1:] != word[:-1]] = NONE
        done = []
        while len(sym):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.concatenate([first, [len(sym)]]))
            best_here = np.repeat(best, size)
            open_ = best_here != NONE
            if not open_.all():
                done.append((word[~open_], place[~open_], sym[~open_]))
                sym, place, word, rank, into, best_here = (x[open_] for x in (sym, place, word, rank, into, best_here))
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == best_here)
            # Of overlapping pairs every second one merges, counted from the left.
            fresh = np.concatenate([[True], np.diff(hit) != 1])
            start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            first_of_word = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            one = self.single[into[hit]]
            # One careful pair holds back its whole word.
            lead = np.maximum.accumulate(np.where(first_of_word, np.arange(len(hit)), 0))
            hit = hit[np.where(one[lead], first_of_word, ((np.arange(len(hit)) - start) % 2 == 0) & ~one)]
            sym[hit] = into[hit]
            keep = np.ones(len(sym), dtype=bool)
            keep[hit + 1] = False
            at = (np.cumsum(keep) - 1)[hit]
            sym, place, word, rank, into = (x[keep] for x in (sym, place, word, rank, into))
            again = np.unique(np.concatenate([at, np.maximum(at - 1, 0)]))
            rank[again] = NONE
            again = again[again < len(sym) - 1]
            again = again[word[again] == word[again + 1]]
            rank[again], into[again] = self.pair(sym[again], sym[again + 1])
        return self._ids(words, letters, done)

    def _ids(self, words: list[str], letters: str, done: list) -> list[np.ndarray]:
        word, place, sym = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(place, kind="stable")
        word, place, sym = word[order], place[order], sym[order]
        unknown = np.flatnonzero(sym >= len(self.bytes_of))
        if len(unknown):  # characters outside the vocabulary become their bytes
            spelled = [[self.byte_ids[b] for b in letters[place[i]].encode()] for i in unknown]
            times = np.ones(len(sym), dtype=np.int64)
            times[unknown] = [len(s) for s in spelled]
            word, unknown_at = np.repeat(word, times), np.repeat(sym >= len(self.bytes_of), times)
            sym = np.repeat(sym, times)
            sym[unknown_at] = np.concatenate(spelled)
        return np.split(sym, np.searchsorted(word, np.arange(1, len(words))))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; control ids have none, and the mark before the first word goes."""
        raw = b"".join(map(self.bytes_of.__getitem__, ids))
        return raw.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> tuple[PieceModel, WordIds]:
    pieces = PieceModel(model)
    return pieces, WordIds(pieces.encode_words, limit=WORDS_KEPT)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, ids): the piece ids of each whole text, with the end id last."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = _loaded(model)
        for batch in small_batches(batches, "text", SLICE_BYTES):
            texts = [t.replace(SPACE, " ") if t else "" for t in batch.column(1).to_pylist()]
            ids = known.lists([SEGMENT.findall(" " + t) if t else [] for t in texts], pieces.end)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encode_pieces`` with their text again, as column decoded."""
    schema = encoded.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = _loaded(model)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                text = [pieces.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else None
                        for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{schema}, decoded string")


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to."""
    model = model_bytes()
    both = decode_pieces(encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
