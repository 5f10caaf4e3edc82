"""Chains, clusters and the export laws, checked against brute force on the test tables."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import duckdb
import pytest

from invoiceflow.operators import render
from invoiceflow.plans import jobs, reports
from invoiceflow.session import job_output_dir
from invoiceflow.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    f = os.path.join(data_root, request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} missing")
    return f


def test_correction_chains_by_walking(spark, folder):
    rows = duckdb.sql(f"select doc_id, corrects_id from '{folder}/bo_headers.parquet'").fetchall()
    ids = {d for d, _ in rows}
    parent = {d: c for d, c in rows if c not in (None, 0) and c in ids}
    nodes = set(parent) | set(parent.values())
    expected = {}
    for n in nodes:
        seen, cur, depth = set(), n, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        expected[n] = None if cur in parent else (cur, depth)
    sizes = {}
    for v in expected.values():
        if v:
            sizes[v[0]] = sizes.get(v[0], 0) + 1
    got = {r.doc_id: (r.root_id, r.depth, r.chain_size) for r in reports.correction_chain_final(spark, folder).collect()}
    want = {n: (v[0], v[1], sizes[v[0]]) if v else (None, None, None) for n, v in expected.items()}
    assert got == want


def test_party_clusters_by_union_find(spark, folder):
    rows = duckdb.sql(f"select party_id, tax_id, account, email from '{folder}/parties.parquet'").fetchall()
    parent = {p: p for p, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for p, tax, acc, mail in rows:
        keys = []
        if tax and tax.replace(" ", "").replace("-", ""):
            keys.append("t" + tax.replace(" ", "").replace("-", ""))
        if acc and acc.replace(" ", ""):
            keys.append("a" + acc.replace(" ", ""))
        if mail and mail.strip(" "):
            keys.append("e" + mail.strip(" ").lower())
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(p)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = p
    groups = {}
    for p, *_ in rows:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}
    got = {r.party_id: (r.cluster_id, r.cluster_size) for r in reports.party_duplicate_clusters(spark, folder).collect()}
    assert got == want


def test_party_clusters_long_chain(spark):
    from invoiceflow.operators.analytics import party_duplicate_clusters

    # Made-up parties: each shares an email with the next and an account with the one after,
    # so they form one chain far longer than a few rounds of spreading would cover; two more
    # parties share only a tax id written with different separators.
    n = 300
    rows = [(i, None, f"ACC {(i + 1) // 2}", f"m{i // 2}@x.pl") for i in range(1, n + 1)]
    rows += [(1001, "123-456-78-90", None, None), (1002, "1234567890", None, None), (1003, None, None, "  ")]
    parties = spark.createDataFrame(rows, "party_id int, tax_id string, account string, email string")
    got = {r.party_id: (r.cluster_id, r.cluster_size) for r in party_duplicate_clusters(parties).collect()}
    want = {i: (1, n) for i in range(1, n + 1)}
    want.update({1001: (1001, 2), 1002: (1001, 2)})
    assert got == want


def test_export_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    out = jobs.export_invoices(t, job_output_dir(spark, "test_export"), 2)
    exported = {r.doc_id: r.xml for r in out.collect()}
    rejected = {r.doc_id for r in render.export_rejects(t).collect()}
    total = duckdb.sql(f"select count(*) from (select doc_id from '{folder}/bo_headers.parquet' union all "
                       f"select doc_id from '{folder}/pos_register.parquet')").fetchall()[0][0]
    assert len(exported) + len(rejected) == total and not (set(exported) & rejected)
    buckets = {r.doc_id: r for r in reports.vat_buckets(spark, folder).collect()}
    counts = {}
    for r in reports.printed_invoice_lines(spark, folder).filter("version = 2").collect():
        counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
    ns = {"n": "http://crd.gov.pl/wzor/2023/06/29/12648/"}
    for doc_id, xml in exported.items():
        root = ET.fromstring(xml)
        assert root.tag == "{http://crd.gov.pl/wzor/2023/06/29/12648/}Faktura"
        assert [c.tag.split("}")[1] for c in root][:3] == ["Naglowek", "Podmiot1", "Podmiot2"]
        assert len(root.findall("n:Fa/n:FaWiersz", ns)) == counts.get(doc_id, 0)
        p15 = root.findtext("n:Fa/n:P_15", namespaces=ns)
        b = buckets.get(doc_id)
        assert (p15 is None and (b is None or b.p_15 is None)) or str(b.p_15) == p15
    again = {r.doc_id: r.xml for r in jobs.export_invoices(t, job_output_dir(spark, "test_export"), 2).collect()}
    assert again == exported


def test_export_of_chosen_documents_matches_full_export(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    full = {r.doc_id: r.xml for r in render.render_invoices(render.nest_invoices(t, 2)).collect()}
    rejected = {r.doc_id for r in render.export_rejects(t).collect()}
    # every third exported document, one rejected document and an id no document has
    chosen = sorted(full)[::3] + sorted(rejected)[:1] + [-1]
    ids = spark.createDataFrame([(i,) for i in chosen], "doc_id bigint")
    out = jobs.export_invoices(t, job_output_dir(spark, "test_export_ids"), 2, ids=ids)
    got = {r.doc_id: r.xml for r in out.collect()}
    assert got == {i: full[i] for i in chosen if i in full}
    assert {r.doc_id for r in render.export_rejects(t, ids).collect()} == set(chosen) & rejected
