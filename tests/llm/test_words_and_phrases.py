"""Phrases, repeated passages and spelling variants against brute force, over small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from invoiceflow.llm import passages, phrases, spelling
from tests.llm.test_operators import IDS, SCHEMA, TEXTS, _prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TAGS = [("de", "en", None)[i % 3] for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, x, 1, "d", 2, "t") for i, t, x in zip(IDS, TEXTS, TAGS, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _collocations(rows: list[tuple[str | None, str | None]], least: int, most: int) -> Counter:
    count, total, found = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    common = [p for p, n in count.items() if len(p) > 2 and n >= least]
    inner = {(p[0], *p[i:j]) for p in common for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and count[(p[0], *p[i:j])] <= count[p]}
    for p in set(common) - inner:
        parts = [(count[p[:k]], count[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, k = min((1000 * count[p] * total[p[0]] // (a * b), k) for k, (a, b) in enumerate(parts))
        found[p[0]].append((-score, -count[p], " ".join(p[1:]).encode(), *parts[k]))
    return Counter((lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for lang, x in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(x)[:most], 1))


def test_collocations(spark, docs, none):
    assert Counter(map(tuple, phrases.collocations(docs, least=2, most=50).collect())) == _collocations(list(zip(TAGS, TEXTS, strict=True)), 2, 50)
    draw = random.Random(5)
    rows = [(lang, " ".join(draw.choice(["a", "B", "c,", "ß", "d\n"]) for _ in range(60))) for lang in ("x", "y") for _ in range(20)]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert Counter(map(tuple, phrases.collocations(frame, least=5).collect())) == _collocations(rows, 5, 2000)
    assert phrases.collocations(none).isEmpty()


def test_automaton_shares_equal_ends():
    rows = {("a", "x"): 1, ("a", "x", "y"): 2, ("b", "x"): 1, ("b", "x", "y"): 2, ("c",): 4}
    states = phrases.count_transducer(sorted(rows.items()))
    assert dict(phrases.counted(states)) == {("a",): 3, ("a", "x"): 3, ("a", "x", "y"): 2, ("b",): 3, ("b", "x"): 3, ("b", "x", "y"): 2, ("c",): 4}
    assert len(states) == 4  # the end, after x, after a or b, and the start


def test_values_counted_in_parts_add_up():
    draw = random.Random(7)
    parts = [[draw.randrange(50) for _ in range(30)] for _ in range(9)]
    total = Counter()
    for batch in phrases._tally((phrases.np.array(p, "uint64") for p in parts), most=40):
        for value, n in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            total[value] += n
    assert total == Counter(x for p in parts for x in p)


def test_repeated_passages(docs, none):
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for i, w in zip(IDS, words, strict=True):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert sum(n for _, _, n, _ in want) > 4000
    for part in (passages.PART, 1):  # passages of one anchor together, and dealt out
        found = passages.remove_passages(docs, part=part).collect()
        assert Counter((r.doc_id, r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r.kept) for r in found) == want
    assert passages.remove_passages(none).isEmpty()


def test_suffix_automaton_counts_places():
    draw = random.Random(3)
    texts = [[draw.randrange(3) for _ in range(draw.randint(4, 40))] for _ in range(12)]
    automaton = passages.SuffixAutomaton(texts, [1] * len(texts))
    seen = Counter(tuple(t[i:i + 4]) for t in texts for i in range(len(t) - 3))
    for t in texts:
        assert automaton.occurrences(t, 4) == [seen[tuple(t[i:i + 4])] for i in range(len(t) - 3)]


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1:])


def _variants(count: dict[str, int]) -> Counter:
    near = {w: [x for x in count if _one_edit(w, x)] for w in count}
    form = {w: best for w, x in near.items() if x and count[best := min(x, key=lambda x: (-count[x], x))] >= 10 * count[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return Counter((w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items())


def test_spelling_variants(spark, docs, none):
    draw = random.Random(11)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(3, 6))) for _ in range(400)}
    count = {w: draw.choice([1, 1, 2, 12, 15, 150, 2000]) for w in sorted(words)} | {"x" * 300: 1, "x" * 299: 10, "x" * 301: 100}
    frame = spark.createDataFrame(list(count.items()), "word string, n long")
    assert Counter(map(tuple, spelling.group_variants(frame).collect())) == _variants(count)
    near = {w: sum(_one_edit(w, x) for x in count) for w in count}
    for sample, cell in ((400, 20), (5, 1)):  # many cells, and words of lengths that the sample lacks
        found = spelling.near_words(frame, sample=sample, cell=cell).collect()
        assert {r.word: r.near for r in found} == {w: n for w, n in near.items() if n}
    runs = Counter(x for t in TEXTS for x in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(x) >= 6)
    assert dict(map(tuple, spelling.count_words(docs, 6).collect())) == runs
    assert spelling.group_variants(spelling.count_words(none, 1)).isEmpty()


def test_long_texts_have_whole_passages(spark):
    """Made-up prose of two texts whose ends are the same; the first is much longer."""
    end = _prose(8, 50)
    rows = [(1, f"{_prose(9, 60_000)} {end}"), (2, f"{_prose(10, 5)} {end}")]
    found = {r.doc_id: r.spans for r in passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [60_000, 60_050], 2: [5, 55]}
