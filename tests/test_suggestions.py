"""Suggestions checked against a direct Python computation of the same scores."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import duckdb

from invoiceflow.operators.gtu import product_gtu
from invoiceflow.plans import reports
from invoiceflow.sources.tables import Tables


def _words(text):
    return {w for w in re.split(r"[^\w]+|_", text.lower()) if w}


def test_gtu_suggestion_matches_direct_scoring(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    products = duckdb.sql(f"select product_id, name, group_id from '{folder}/products.parquet'").fetchall()
    t = Tables(spark, folder)
    codes = {r.product_id: r.gtu for r in product_gtu(t.products, t.gtu_rules).collect() if r.gtu is not None}
    feats = {pid: _words(name) | {f"group:{g}"} for pid, name, g in products}
    n, total = defaultdict(int), defaultdict(int)
    for pid, code in codes.items():
        for w in feats[pid]:
            n[(w, code)] += 1
            total[w] += 1
    want = {}
    for pid, ws in feats.items():
        if pid in codes:
            continue
        score = defaultdict(float)
        for w in ws:
            for (w2, code), k in ((key, v) for key, v in n.items() if key[0] == w):
                score[code] += k / total[w2]
        if score:
            best = max(score.values())
            want[pid] = {c for c, s in score.items() if abs(s - best) < 1e-9}
    got = {r.product_id: r.suggested_gtu for r in reports.suggest_gtu_code(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[p] in want[p] for p in got)


def _direct_mapping(items, examples, n_products):
    """Best product per item by summed log(n / df) over shared words; ties go to the lowest id."""
    word_products = defaultdict(set)
    for pid, text in examples:
        for w in _words(text or ""):
            word_products[w].add(pid)
    want = {}
    for key in items:
        score, shared = defaultdict(float), defaultdict(int)
        for w in _words(key[1] or ""):
            for pid in word_products.get(w, ()):
                score[pid] += math.log(n_products / len(word_products[w]))
                shared[pid] += 1
        if score:
            best = max(score.values())
            pid = min(p for p, s in score.items() if abs(s - best) < 1e-9)
            want[key] = (pid, round(best, 6), shared[pid])
    return want
