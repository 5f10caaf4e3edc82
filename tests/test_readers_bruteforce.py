"""Readers checked against independent Python parsing of the same payloads."""

from __future__ import annotations

import base64
import binascii
import os
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import duckdb
import pytest

from invoiceflow.plans import reports

NS = {"http://crd.gov.pl/wzor/2021/11/29/11089/": 1, "http://crd.gov.pl/wzor/2023/06/29/12648/": 2}
RNS = {"http://upo.schematy.mf.gov.pl/KSeF/v1", "http://upo.schematy.mf.gov.pl/KSeF/v3"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    f = os.path.join(data_root, request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} missing")
    return f


def _payloads(folder):
    rows = duckdb.sql(f"select message_id, response from '{folder}/messages.parquet' where type = 'InvoiceBody'").fetchall()
    out = {}
    for mid, resp in rows:
        try:
            env = ET.fromstring(resp)
            body = env.find("response").text or ""
        except ET.ParseError:
            out[mid] = None
            continue
        out[mid] = re.sub(r"^<\?xml[^>]*\?>\s*", "", body)
    return out


def _expected_lines(folder):
    expected = {}
    for mid, xml in _payloads(folder).items():
        if xml is None:
            continue
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        ns = root.tag[1:].split("}")[0] if root.tag.startswith("{") else None
        v = NS.get(ns)
        if v is None:
            continue
        q = {"n": ns}
        path = "n:Fa/n:FaWiersze/n:FaWiersz" if v == 1 else "n:Fa/n:FaWiersz"
        rows, bad = set(), False
        p6 = root.find("n:Fa/n:P_6", q)
        if p6 is not None and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", p6.text or ""):
            bad = True
        for w in root.findall(path, q):
            def t(name):
                e = w.find(f"n:{name}", q)
                return None if e is None else (e.text or "")
            nr = t("NrWierszaFa")
            if nr is None or not re.fullmatch(r"-?\d+", nr):
                bad = True
            for name in ("P_8B", "P_9A", "P_9B", "P_11", "P_11A"):
                val = t(name)
                if val is not None and not re.fullmatch(r"-?\d+(\.\d+)?", val):
                    bad = True
            if bad:
                break
            rate = (t("P_12") or "")[:7] if t("P_12") is not None else None
            label = rate + "%" if rate is not None and re.fullmatch(r"-?\d+(\.\d+)?", rate) else rate
            price = t("P_9A") if t("P_9A") is not None else t("P_9B")
            value = t("P_11A") if t("P_11A") is not None else t("P_11")
            rows.add((int(nr), (t("P_7") or "")[:50].rstrip(" ") if t("P_7") is not None else None,
                      t("P_8A")[:5].strip(" ") if t("P_8A") is not None else None,
                      Decimal(t("P_8B")) if t("P_8B") else None,
                      Decimal(price) if price else None, Decimal(value) if value else None, label,
                      t("P_9A") is not None))
        if not bad:
            expected[mid] = rows
    return expected


def test_delivery_lines_match_python_reader(spark, folder):
    expected = _expected_lines(folder)
    got = {}
    for r in reports.shred_delivery_lines(spark, folder).collect():
        got.setdefault(r.message_id, set()).add(
            (r.line_no, r.item_name, r.item_unit, r.quantity, r.price, r.value, r.vat_label, r.is_net))
    expected = {k: v for k, v in expected.items() if v}
    norm = lambda d: {k: {tuple(x.normalize() if isinstance(x, Decimal) else x for x in row) for row in v}
                      for k, v in d.items()}
    assert norm(got) == norm(expected)


def test_positions_are_dense_and_ordered(spark, folder):
    rows = reports.shred_delivery_lines(spark, folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r.message_id, []).append((r.position, r.line_no))
    for v in by.values():
        v.sort()
        assert [p for p, _ in v] == list(range(1, len(v) + 1))
        assert [n for _, n in v] == sorted(n for _, n in v)


def test_match_keeps_row_count(spark, folder):
    assert reports.match_delivery_lines(spark, folder).count() == reports.shred_delivery_lines(spark, folder).count()


def _expected_receipt_rows(folder):
    rows = duckdb.sql(f"select distinct message_id, payload_base64 from '{folder}/receipts.parquet'").fetchall()
    out = []
    for mid, b64 in rows:
        text = b64.replace("\r", "").replace("\n", "")
        try:
            if len(text) % 4:
                raise binascii.Error
            xml = base64.b64decode(text, validate=True).decode("utf-8").lstrip("﻿")
            root = ET.fromstring(xml)
        except (binascii.Error, UnicodeDecodeError, ET.ParseError, ValueError):
            continue
        if not root.tag.startswith("{") or root.tag[1:].split("}")[0] not in RNS or not root.tag.endswith("}Potwierdzenie"):
            continue
        ns = {"n": root.tag[1:].split("}")[0]}
        for i, d in enumerate(root.findall("n:Dokument", ns), start=1):
            out.append((mid, i, d.findtext("n:NumerFaktury", namespaces=ns),
                        d.findtext("n:NumerKSeFDokumentu", namespaces=ns)))
    return sorted(out)


def test_receipt_rows_match_python_reader(spark, folder):
    got = sorted((r.message_id, r.document_index, r.doc_number, r.registry_number)
                 for r in reports.receipt_rows(spark, folder).collect())
    assert got == _expected_receipt_rows(folder)
