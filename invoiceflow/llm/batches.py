"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15 | 1
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds about ``max_bytes`` at most.

    One longer value forms a slice of its own, so memory follows the longest
    value and not the batch size of the session.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        col = batch.column(batch.schema.get_field_index(column))
        sizes = np.asarray(pc.fill_null(pc.binary_length(col), 0))
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8_bytes(values: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes one after another, and the offsets of each value (null: empty)."""
    values = [v or b"" for v in values]
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int64)
    return np.frombuffer(b"".join(values), dtype=np.uint8), offsets


def word_spans(texts: list[bytes | None], word_byte: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, each word's start and stop in them, and each text's offsets into the words.

    A word is a longest run of bytes marked in ``word_byte`` (256 booleans),
    after lower-casing A-Z unless ``lower`` is off; words never cross texts.
    """
    between = bytes([int(np.argmin(word_byte))])  # keeps the words of neighbouring texts apart
    raw, bounds = utf8_bytes([(t or b"") + between for t in texts])
    raw = ASCII_LOWER[raw] if lower else raw
    inside = word_byte[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return raw, edge[::2], edge[1::2], np.searchsorted(edge[::2], bounds).astype(np.int64)


def hash_spans(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its stop."""
    up = powers(len(raw))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    # Multiplying by the complementary power makes the hash independent of the position.
    inverse = powers(len(raw), pow(BASE, -1, 1 << 64))
    return mix((total[stop] - total[start]) * inverse[start] + (stop - start).astype(np.uint64))


def hash_words(texts: list[bytes | None], word_byte: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and each text's offsets into them; words as in :func:`word_spans`."""
    raw, start, stop, offsets = word_spans(texts, word_byte, lower)
    return hash_spans(raw, start, stop), offsets


def hash_grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive words, ignoring where texts end."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(BASE) + words[i:i + n])
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in time independent of the width."""
    n = len(values)
    if n < width:
        return values[:0]
    pad = -n % width
    block = np.concatenate([values, np.full(pad, values.dtype.type(np.iinfo(values.dtype).max))]).reshape(-1, width)
    left = np.minimum.accumulate(block, axis=1).ravel()
    right = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


class WordIds:
    """Token ids of texts, encoding each distinct word once while it is remembered.

    ``encode`` gives the ids of a list of new words. Up to ``limit`` words are
    kept in each of two generations: when the younger is full it becomes the
    older, and words met again move back, so frequent words stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], limit: int = 300_000):
        self.encode, self.limit, self.known, self.older = encode, limit, {}, {}

    def _remember(self, words: set[str]) -> None:
        """Have the ids of all ``words`` in ``known``."""
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        absent = {w for w in words if w not in self.known}
        self.known.update((w, self.older[w]) for w in absent if w in self.older)
        if new := [w for w in absent if w not in self.known]:
            self.known.update(zip(new, (np.asarray(x, "<i4").tobytes() for x in self.encode(new)), strict=True))

    def lists(self, texts: list[list[str]], end: int) -> pa.ListArray:
        """One list of 32-bit ids for each list of words, closed by ``end``."""
        self._remember({w for words in texts for w in words})
        last = np.array([end], "<i4").tobytes()
        found = [b"".join(map(self.known.__getitem__, words)) + last for words in texts]
        offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))

    def gathered(self, texts: pa.ListArray, end: int) -> pa.ListArray:
        """Like ``lists`` for a column of lists of words: only distinct words become objects, their ids are copied by place."""
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._remember(set(words))
        found = [self.known[w] for w in words]
        size = np.array([len(f) // 4 for f in found], np.int64)
        each = np.asarray(coded.indices)
        n = size[each]
        place = np.concatenate([[0], np.cumsum(n)])
        bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(texts)))])
        offsets = place[bounds] + np.arange(len(bounds))  # every text before has an end id
        out = np.full(offsets[-1], end, np.int32)
        ends = np.zeros(len(out), bool)
        ends[offsets[1:] - 1] = True
        out[~ends] = np.frombuffer(b"".join(found), "<i4")[np.repeat((np.cumsum(size) - size)[each] - place[:-1], n) + np.arange(place[-1])]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out))
