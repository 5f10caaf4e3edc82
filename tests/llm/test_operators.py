"""Each operator against brute force or the library it follows, over small rows made up for the test.

The rows hold null, empty, repeated and very long texts, a null and a repeated
id, and further columns whose names operators use inside.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from invoiceflow.llm import contamination, exact, language, licenses, near, personal_data, pieces, repeats, token_files, toxicity
from invoiceflow.llm.components import components
from invoiceflow.session import job_output_dir

SCHEMA = "doc_id long, text string, lang string, set long, digest string, n long, _text string"


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


TEXTS = [
    None, "", " \n ", "one two", "One TWO", "...!?", "é▁x 🙂 中文 \t a  b", "x" * 3000, "ab " * 4000, _prose(1, 9000),
    _prose(2, 300), _prose(2, 300).upper(), _prose(2, 290) + " an end of its own", "start " + _prose(2, 299), _prose(3, 200) + _prose(2, 60),
    _prose(4, 120), _prose(4, 120), "<|endoftext|> it's 42", "All rights reserved. a@b.com%x@c.de +1 (930) 555-2361 4111-1111 1111 1111 300.1.1.1 1.2.3.4",
]
IDS = [None, 5, 5, *range(10, 10 + len(TEXTS) - 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 1, "d", 2, "t") for i, t in zip(IDS, TEXTS, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _by_text(found) -> Counter:
    return Counter(map(tuple, found.collect()))


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for i, t in zip(IDS, TEXTS, strict=True):
        groups[_lower(t)].append(i)
    best = {k: max(v, key=lambda i: -1 if i is None else i) for k, v in groups.items()}
    for counters in (1, 1000):
        found = exact.exact_copies(docs, keep=("text",), counters=counters).collect()
        assert len(found) == len(TEXTS)
        assert all((r.keep_id, r.group_size) == (best[_lower(r.text)], len(groups[_lower(r.text)])) for r in found)
        assert all(r.text_sha256 == hashlib.sha256(_lower(r.text)).hexdigest() for r in found)
        assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256: 1 for r in found})
    assert exact.exact_copies(none).isEmpty()


def test_frequent_digests_survive_merging():
    counts: dict[bytes, int] = {}
    for i in range(100):
        counts = exact.merge_counters(counts, [(b"hot", 2), (str(i).encode(), 1), (str(-i).encode(), 1)], 2)
    assert b"hot" in counts and len(counts) <= 2


def test_near_copies(docs, none):
    words = [_lower(t).split() for t in TEXTS]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((IDS[i] for i, x in enumerate(group) if x == g and IDS[i] is not None), default=None) for g in group}
    want = Counter((IDS[i], len(s), names[group[i]]) for i, s in enumerate(sets))
    assert _by_text(near.near_copies(docs)) == want
    assert near.near_copies(none).isEmpty()


def test_sketches_never_count_too_many_differences():
    draw = np.random.default_rng(1)
    for n, other, both in ((3, 4, 2), (60, 70, 55), (500, 520, 450), (900, 1100, 880), (40, 4000, 10)):
        x = np.unique(draw.integers(0, 1 << 63, n + other, dtype=np.uint64))
        a, b = x[:n], x[n - both:n - both + other]
        apart = len(np.setxor1d(a, b))
        assert near.least_apart(near.sketch(a), near.sketch(b)) == near.least_apart(near.sketch(b), near.sketch(a)) <= apart
        assert near.least_apart(near.sketch(a), near.sketch(a)) == 0


def test_only_texts_that_may_be_linked_are_compared_whole(spark):
    """Two texts that share no more than a passage are told apart without moving their shingles."""
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"), "invoiceflow-out", "near_sets")
    before = set(folder.glob("*"))
    rows = spark.createDataFrame([(i, f"{_prose(50 + i // 2, 40)} {_prose(100 + i, 200)}") for i in range(30)], "doc_id long, text string")
    assert {r.component_id for r in near.near_copies(rows).collect()} == set(range(30))
    assert sum(spark.read.parquet(str(f)).count() for f in set(folder.glob("*")) - before) == 0


def test_texts_just_short_of_a_link_do_not_meet_a_whole_group(spark, monkeypatch):
    """Texts that have nearly enough in common with each of many near copies aren't paired with all of them."""
    def edited(i: int, places: range) -> str:
        words = _prose(7, 150).split()
        for at in places:
            words[at] = f"word{i}at{at}"
        return " ".join(words)

    copies, others = 60, 30
    rows = [(i, edited(i, range(10 + i, 11 + i))) for i in range(copies)] + [(i, edited(i, range(10 + i % 10, 150, 28))) for i in range(copies, copies + others)]
    crossing, left = near._crossing, []
    monkeypatch.setattr(near, "_crossing", lambda rows: left.append(rows) or crossing(rows))
    found = near.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < copies else i for i in range(copies + others)}
    a, b = (left[0].select("shingle", *[left[0][c].alias(f"{c}_{x}") for c in left[0].columns if c != "shingle"]) for x in "ab")
    assert a.join(b, "shingle").where("label_a < label_b").where(near._counts()).count() < copies * others / 10


def test_components_of_a_long_path(spark):
    ids = random.Random(1).sample(range(-500, 500), 400)
    links = [(a, b) for a, b in zip(ids[:-1], ids[1:], strict=True) if b != ids[200]]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: min(ids[:200]) for i in ids[:200]} | {i: min(ids[200:]) for i in ids[200:]}


def test_repeated_passages(docs, none):
    texts = [(t or "").encode() for t in TEXTS]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for i, t in zip(IDS, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        want[i, len(t), int(gone.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    for part in (repeats.PART, 1):  # strings of one passage together, and dealt out
        found = repeats.remove_repeats(docs, part=part).collect()
        assert Counter((r.doc_id, r.n_bytes, sum(r.spans[1::2]) - sum(r.spans[::2]), r.kept_sha256) for r in found) == want
    assert repeats.remove_repeats(none).isEmpty()


def test_contamination(spark, docs, none):
    items = [(1, " ".join(_prose(2, 300).split()[40:60])), (2, "one two"), (2, None), (None, _prose(4, 20)), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, t in items:
        w = word.findall(_lower(t).decode())
        for k in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[k:k + min(10, len(w))])].add(i)
    want = Counter()
    for i, t in zip(IDS, TEXTS, strict=True):
        w, hit, found = word.findall(_lower(t).decode()), set(), set()
        for x, who in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hit.update(range(k, k + len(x)))
                    found |= who
        want[i, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    for size in (16 << 20, 50):  # one block of items, and several
        found = contamination.find_contamination(docs, benchmark, block_bytes=size).collect()
        assert Counter((r.doc_id, r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), tuple(r["items"])) for r in found) == want
    assert contamination.find_contamination(none, benchmark).isEmpty()


def test_pieces_equal_the_library(docs, none):
    import sentencepiece

    model = pieces.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [library.encode(t or "", add_eos=True) for t in TEXTS]
    found = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    assert _by_text(found.selectExpr("doc_id", "cast(ids as string)", "decoded")) == Counter(
        (i, str(x), library.decode(x)) for i, x in zip(IDS, want, strict=True))
    assert pieces.encode_pieces(none, model).isEmpty()


def test_token_files(spark, docs, none):
    from tokenizers import Tokenizer

    fast = Tokenizer.from_str(token_files.tokenizer_json())
    want = {(i, zlib.crc32(np.array([*x.ids, 1], "<u4").tobytes())) for i, x in
            zip(IDS, fast.encode_batch([t or "" for t in TEXTS], add_special_tokens=False), strict=True)}
    path = job_output_dir(spark, "test_tokens")
    token_files.write_token_files(docs, token_files.tokenizer_json(), path, end_id=1)
    rows = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    assert {(r.doc_id, r.crc) for r in rows} == want and len(rows) == len(TEXTS)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i in IDS)
    empty = job_output_dir(spark, "test_tokens")
    token_files.write_token_files(none, token_files.tokenizer_json(), empty, end_id=1)
    assert token_files.read_token_files(spark, empty).isEmpty()


def test_rare_white_space_in_token_files(spark):
    from tokenizers import Tokenizer

    fast = Tokenizer.from_str(token_files.tokenizer_json())
    texts = ["a\x0bb c\x0c", "  first\n\nlast ", "one <|endoftext|> two", "\x0c", "\u2003wide\u00a0space\u2003"]
    path = job_output_dir(spark, "test_tokens")
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), token_files.tokenizer_json(), path, end_id=1)
    found = {r.doc_id: list(r.ids) for r in token_files.read_token_files(spark, path).collect()}
    assert found == {i: [*fast.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_signs_are_no_letters():
    model = language.LanguageModel(["x"], {"ab": 0}, {}, np.zeros((1, 1), np.float32))
    assert model.predict("½ ² 7 _")[0] == "und" and model.predict("½ab")[0] == "x"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(re.sub(r"[^0-9]", "", x)) <= 19 and _luhn(re.sub(r"[^0-9]", "", x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub(r"[^0-9]", "", x)) <= 15),
}


def test_personal_data(spark, none):
    """Made-up contacts: apart from each other, and run together so that one match swallows the next and fails."""
    texts = [*TEXTS, "🙂 card 4111-1111 1111 1111, call +1 (930) 555-2361; at 1.2.3.4 not 300.1.1.1, 4111 1111 1111 1112"]
    want = Counter()
    for t in texts:
        found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (form, holds)) in enumerate(FORMS.items())
                 for m in re.finditer(form, t or "") if holds(m[0])]
        want[",".join(x for *_, x in sorted(found))] += 1
    assert {"phone", "card", "ip", "email"} <= set(re.findall("[a-z]+", " ".join(want)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select(personal_data.listed(personal_data.F.col("base"))).collect()
    assert Counter(r[0] for r in found) == want
    assert personal_data.find_personal_data(none).isEmpty()


def test_context_finds_unseen_identifiers(spark):
    """Made-up mails: an account number stands where an address usually does."""
    rows = [(i, f"please write to u{i}@mail.example now") for i in range(300)] + [(999, "please write to acc12345678 now"), (1000, "the word abc12345678")]
    found = {r.doc_id: len(r.spans) - len(r.base) for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[999] == 1 and found[1000] == 0


def test_found_identifiers_are_right_and_whole(spark):
    """Made-up keys, member numbers and part numbers: the contexts of the first two recur around seeds, that of the last doesn't."""
    dice = random.Random(3)
    code = lambda: f"{dice.choice('KLMN')}{dice.randrange(10 ** 9, 10 ** 10)}"
    rows, want = [], set()
    for i in range(1500):
        kind, value = i % 5, code()
        mail = f"u{i}@mail.example"
        text, found = [(f"contact = '{mail}' set", mail), (f"{_prose(i, 9)} reach member {mail} today", mail), (f"contact = '{value}' set", value),
                       (f"{_prose(i, 9)} reach member {value} today", value), (f"{_prose(i, 9)} see part {value} today", None)][kind if kind in (0, 1, 4) or i % 25 < 5 else kind - 2]
        if i % 100 == 7:
            text, found = f'api_key: "{value}" {_prose(i, 5)}', value
        rows.append((i, text))
        if found:
            want.add((i, text.index(found), text.index(found) + len(found)))
    table = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got, base = ({(r.doc_id, s.start, s.end) for r in table for s in r[c]} for c in ("spans", "base"))
    added, hidden = got - base, want - base
    assert len(hidden) > 100 and len(added & hidden) > 0.9 * len(hidden) and len(added & hidden) > 0.95 * len(added)


def test_many_matches_in_one_text(spark):
    """Made-up addresses in a list without white space, and far more than one block of them."""
    text = ",".join(f"u{i}@m.example" for i in range(3000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start:s.end] for s in row.base] == text.split(",")


def test_identifiers_with_letters_hyphens_and_in_lists(spark):
    """Made-up mails and identifiers: the second of two has the first among the words before it."""
    rows = [(i, f"please write to u{i}@mail.example, v{i}@mail.example now") for i in range(300)]
    texts = ["AB1234567", "AB123456C", "123-45-6789", "AB1234567, 123-45-6789", "well-known-word", "A1-B2"]
    rows += [(1000 + i, f"please write to {t} now") for i, t in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
    assert {r.doc_id - 1000: [(s.start - 16, s.end - 16) for s in r.spans] for r in found} == {
        0: [(0, 9)], 1: [(0, 9)], 2: [(0, 11)], 3: [(0, 9), (11, 22)], 4: [], 5: []}


def test_license_notices(docs, none):
    found = licenses.find_notices(docs).collect()
    assert [(r.doc_id, r.license) for r in found] == [(IDS[-1], "all-rights-reserved")]
    assert licenses.find_notices(none).isEmpty()
    finder = licenses.NoticeFinder(licenses.known_notices())
    assert len(finder.seeds) >= licenses.bands(0.5)


def test_usual_license_wordings(spark):
    """Each license by a short notice, a file header or its text, within other words."""
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    wordings = {
        "Licensed under the MIT License": "mit", "This project is MIT licensed.": "mit", "Licensed under the Apache License 2.0": "apache-2.0",
        "available under the terms of the Apache License": "apache", "distributed under the GPL": "gpl", "released under GPLv3": "gpl-3.0",
        "licensed under the GNU General Public License, version 2": "gpl-2.0", gnu.format("", 2): "gpl-2.0", gnu.format("", 3): "gpl-3.0",
        gnu.format("Lesser ", "2.1"): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3.0", "Published under CC0 1.0": "cc0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0", "under the ISC license": "isc",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
        licenses.known_notices()["gpl-2.0"][-1]: "gpl-2.0", licenses.known_notices()["mit"][-1]: "mit",
        "He studied under MIT professors and got a driving license": None,
    }
    rows = [(i, f"{_prose(i, 40)} {text} {_prose(-i, 40)}") for i, text in enumerate(wordings)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, x) for i, x in enumerate(wordings.values()) if x]


def test_toxic_phrases_with_gaps_and_inserted_characters(spark):
    """Made-up labelled sentences: one phrase makes a text toxic, wherever it stands and however it is broken up."""
    rows = [(i % 4 == 0, f"{_prose(i, 30)} you {'grubby weasel' if i % 4 == 0 else 'kind neighbour'} {_prose(-i, 20 * (i % 3))}") for i in range(1200)]
    model = toxicity.train_toxicity(spark.createDataFrame([(int(y), t) for y, t in rows], "toxic int, text string"))
    bad = ["grubby weasel", "such a gruxbby wea-sel", "w e a s e l and g r u b b y", "GRUBBY  WEASEL!", _prose(5, 30_000) + " grubby weasel"]
    good = ["kind neighbour", "", None, "½ 7 !", _prose(6, 30_000), "добрый день", "{}"]
    score = model.probability(model.worst([*bad, *good])[0])
    assert score[:len(bad)].min() > 0.5 > score[len(bad):].max()


def test_language_and_toxicity_on_held_out_rows(spark, data_root, docs, none):
    folder = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    assert found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.97
    labelled = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{labelled}/labels.parquet")
    scored = toxicity.document_toxicity(spark, labelled).where("held_out").join(labels, "doc_id")
    caught, right = scored.selectExpr("sum(predicted * toxic) / sum(toxic)", "sum(predicted * toxic) / sum(predicted)").first()
    assert caught > 0.8 and right > 0.8
    model = language.train_language_model(table)
    assert {r.lang_pred for r in language.predict_language(docs, model).where("doc_id is null or doc_id = 5").collect()} == {"und"}
    assert language.predict_language(none, language.train_language_model(none)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none.withColumn("toxic", personal_data.F.lit(0)))).isEmpty()


def test_toxicity_training_reads_the_texts_twice(spark):
    # Made-up words: "grobnik" marks the texts labelled toxic.
    rows = [(f"plain words number {i} here" + (" you grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, "text string, toxic int").mapInArrow(counted, "text string, toxic int")
    model = toxicity.train_toxicity(docs)
    assert model.slope > 0
    assert read.value <= 2 * len(rows)
