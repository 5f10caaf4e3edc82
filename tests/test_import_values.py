"""Values of the purchase import and of the reports built on it, against plain Python over the same tables."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from invoiceflow.operators import purchasing, similar
from invoiceflow.plans import reports
from tests.test_readers_bruteforce import NS, _expected_lines, _payloads


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _table(folder: str, name: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"select {columns} from '{folder}/{name}.parquet'").fetchall()


def _invoices(folder: str) -> dict[int, tuple[ET.Element, dict]]:
    """Root and namespace map of every payload that can be imported."""
    found = {}
    for mid in _expected_lines(folder):
        root = ET.fromstring(_payloads_of(folder)[mid])
        found[mid] = (root, {"n": root.tag[1:].split("}")[0]})
    return found


_PAYLOADS: dict[str, dict] = {}


def _payloads_of(folder: str) -> dict:
    if folder not in _PAYLOADS:
        _PAYLOADS[folder] = _payloads(folder)
    return _PAYLOADS[folder]


def _cents(x: Fraction, places: int = 2) -> Decimal:
    """Rounded half away from zero."""
    unit = 10 ** places
    n = (abs(x) * unit * 2 + 1) // 2
    return Decimal(int(n) * (1 if x >= 0 else -1)).scaleb(-places)


def test_latest_payload(spark, folder):
    newest = max((ts, mid) for ts, mid, kind in _table(folder, "messages", "ts, message_id, type") if kind == "InvoiceBody")
    assert reports.latest_invoice_payload(spark, folder).select("message_id").first()[0] == newest[1]


def _suppliers(folder: str) -> dict[int, dict]:
    found = {}
    for mid, (root, ns) in _invoices(folder).items():
        who, where = root.find("n:Podmiot1/n:DaneIdentyfikacyjne", ns), root.find("n:Podmiot1/n:Adres", ns)
        v1 = NS[ns["n"]] == 1
        if who is None or where is None or (v1 and where.find("n:AdresPol", ns) is None):
            continue
        lines = " ".join(where.findtext(f"n:{x}", "", ns) for x in ("AdresL1", "AdresL2"))
        code = re.search("[0-9]{2}-[0-9]{3}", lines)
        contact = "n:Podmiot1/n:" if v1 else "n:Podmiot1/n:DaneKontaktowe/n:"
        found[mid] = {"tax_id": who.findtext("n:NIP", None, ns), "full_name": who.findtext("n:PelnaNazwa" if v1 else "n:Nazwa", None, ns),
                      "postcode": where.findtext("n:AdresPol/n:KodPocztowy", None, ns) if v1 else code[0] if code else "",
                      "email": root.findtext(f"{contact}Email", None, ns), "phone": root.findtext(f"{contact}Telefon", None, ns),
                      "invoice_date": root.findtext("n:Fa/n:P_6", None, ns)}
    return found


def test_suppliers_and_their_parties(spark, folder):
    want = _suppliers(folder)
    found = {r.message_id: {k: str(v) if k == "invoice_date" and v else v for k, v in r.asDict().items()} for r in reports.shred_suppliers(spark, folder).collect()}
    assert {m: {k: r[k] for k in want[m]} for m, r in found.items()} == want
    parties = defaultdict(list)
    for party in _table(folder, "parties", "party_id, tax_id, email, phone"):
        if party[1] is not None:
            parties[party[1].rstrip(" ").lower()].append(party)
    for r in reports.enrich_suppliers(spark, folder).collect():
        s = want[r.message_id]
        known = min(parties.get((s["tax_id"] or "").rstrip(" ").lower(), [(None,) * 4]), key=lambda p: p[0])
        assert r.party_id == known[0]
        assert (r.email, r.phone) == tuple(own if own is not None else other for own, other in zip((s["email"], s["phone"]), known[2:], strict=True))


def test_lines_match_by_name_and_by_mapping(spark, folder):
    key = lambda x: x.rstrip(" ").lower() if x is not None else None
    catalog = {p: (n, u) for p, n, u, ok in _table(folder, "products", "product_id, name, unit, kind = 1 and is_stocked and not is_recipe and not is_blocked and vat_rate is not null") if ok}
    by_name = {}
    for p in sorted(catalog, reverse=True):
        by_name[key(catalog[p][0])] = p
    tax = {}
    for party, number in sorted(_table(folder, "parties", "party_id, tax_id"), reverse=True):
        tax[key(number)] = party
    mapped = {}
    for m in sorted(_table(folder, "product_mappings", "mapping_id, party_id, item_name, item_unit, product_id, factor"), reverse=True):
        if m[4] in catalog and m[3] is not None:
            mapped[m[1], key(m[2]), key(m[3])] = m
    suppliers = _suppliers(folder)
    rows = reports.match_delivery_lines(spark, folder).collect()
    assert rows
    for r in rows:
        number = suppliers.get(r.message_id, {}).get("tax_id")
        m = mapped.get((tax.get(key(number)) if number is not None else None, key(r.item_name), key(r.item_unit)))
        product = m[4] if m else by_name.get(key(r.item_name))
        assert (r.product_id, r.is_matched, r.mapping_id) == (product, product is not None, m[0] if m else 0)
        assert r.factor == ((m[5] if m[5] is not None else 1) if m else int(product is not None))


def test_margins_equal_a_walk_over_sorted_purchases(spark, folder):
    dates = {m: s["invoice_date"] for m, s in _suppliers(folder).items() if s["invoice_date"]}
    bought = defaultdict(list)
    for r in reports.match_delivery_lines(spark, folder).collect():
        if r.is_matched and r.price is not None and r.factor > 0 and r.message_id in dates:
            rate = re.fullmatch(r"(-?[0-9.]+)%", r.vat_label or "")
            net = Fraction(r.price) if r.is_net else Fraction(r.price) * 100 / (100 + Fraction(rate[1] if rate else 0))
            bought[r.product_id].append((dates[r.message_id], r.message_id, r.position, _cents(net / Fraction(r.factor), 4)))
    headers = {r.doc_id: r for r in reports.unified_headers(spark, folder).collect()}
    want = defaultdict(lambda: [Decimal(0)] * 4)
    for r in reports.document_lines(spark, folder).collect():
        h = headers[r.doc_id]
        if h.is_advance or h.issued_at is None:
            continue
        known = [p for p in bought[r.product_id] if p[0] <= str(h.issued_at.date())]
        cost = _cents(Fraction(r.quantity) * Fraction(max(known)[3])) if known else Decimal(0)
        row = (r.quantity, r.net, Decimal(0) if known else r.net, cost)
        month = (r.product_id, h.issued_at.date().replace(day=1))
        want[month] = [a + b for a, b in zip(want[month], row, strict=True)]
    found = {(r.product_id, r.month): [r.quantity, r.net, r.uncosted_net, r.cost] for r in reports.product_margin_monthly(spark, folder).collect()}
    assert found == want


def test_the_last_purchase_of_a_day_gives_the_cost(spark):
    """Made-up purchases: two on one day, one gross, one without a price."""
    lines = spark.createDataFrame([(1, 1, 7, "10.00", "2", "23%", True), (2, 1, 7, "12.30", "1", "23%", False), (2, 2, 7, None, "1", "23%", True),
                                   (3, 1, 7, "1.00", "3", "zw", True)], "message_id long, position int, product_id int, price string, factor string, vat_label string, is_net boolean")
    lines = lines.withColumns({"price": F.col("price").cast("decimal(19,2)"), "factor": F.col("factor").cast("decimal(12,4)"), "is_matched": F.lit(True)})
    dates = spark.createDataFrame([(1, "2024-01-02"), (2, "2024-01-02"), (3, "2024-01-05")], "message_id long, d string").selectExpr("message_id", "cast(d as date) invoice_date")
    days = spark.createDataFrame([(7, f"2024-01-0{d}") for d in (1, 2, 4, 5)], "product_id int, d string").selectExpr("product_id", "cast(d as date) day")
    found = purchasing.cost_on_days(days, purchasing.purchase_costs(lines, dates)).orderBy("day").collect()
    assert [r.cost for r in found] == [None, Decimal("10.0000"), Decimal("10.0000"), Decimal("0.3333")]


def test_purchase_vat_of_each_invoice_is_rounded_once(spark, folder):
    companies = defaultdict(list)
    for company, number, gone in _table(folder, "companies", "company_id, tax_id, is_deleted"):
        if not gone:
            companies[re.sub("[ -]", "", number or "")].append(company)
    seen, groups = set(), defaultdict(lambda: [set(), Decimal(0), Decimal(0)])
    for mid, (root, ns) in sorted(_invoices(folder).items()):
        name = tuple((root.findtext(x, None, ns) or "").strip(" ") for x in ("n:Podmiot1/n:DaneIdentyfikacyjne/n:NIP", "n:Fa/n:P_2"))
        if all(name) and name in seen:
            continue
        seen.add(name)
        buyer = re.sub("[ -]", "", root.findtext("n:Podmiot2/n:DaneIdentyfikacyjne/n:NIP", "", ns) or "")
        sums, once = defaultdict(Decimal), set()
        for w in root.iter(f"{{{ns['n']}}}FaWiersz"):
            values = {e.tag.split("}")[1]: e.text for e in w}
            line = tuple(values.get(x) for x in ("NrWierszaFa", "P_7", "P_8A", "P_8B", "P_9A", "P_9B", "P_11", "P_11A", "P_12"))
            if line not in once:
                once.add(line)
                rate = (values.get("P_12") or "")[:7] or None
                sums["P_11A" in values, rate] += Decimal(values.get("P_11A") or values.get("P_11") or 0)
        month = (root.findtext("n:Fa/n:P_6", None, ns) or "")[:8]
        for (gross, rate), value in sums.items():
            number = Fraction(rate) if rate and re.fullmatch("-?[0-9.]+", rate) else None
            vat = _cents(Fraction(value) * number / (100 + number * gross)) if number is not None else Decimal(0)
            g = groups[min(companies.get(buyer, [None])) if buyer else None, month + "01" if month else None, f"{rate}%" if number is not None else rate]
            g[0].add(mid)
            g[1] += value - vat * gross
            g[2] += vat
    found = {(r.company_id, str(r.month) if r.month else None, r.vat_label): (r.invoices, r.net, r.vat, r.gross) for r in reports.vat_purchase_register(spark, folder).collect()}
    assert found == {k: (len(m), net, vat, net + vat) for k, (m, net, vat) in groups.items()}


def test_stock_balance_ends_at_received_less_issued(spark, folder):
    rows = reports.stock_ledger_daily(spark, folder).collect()
    days = defaultdict(list)
    for r in rows:
        days[r.product_id].append((r.day is not None, str(r.day), r.received, r.issued, r.balance))
    for x in days.values():
        total = Decimal(0)
        for *_, received, issued, balance in sorted(x):
            total += received - issued
            assert balance == total
    sold = duckdb.sql(f"""select product_id, sum(quantity) q from '{folder}/doc_lines.parquet' l where
        (source = 'backoffice' and doc_id in (select doc_id from '{folder}/bo_headers.parquet' where is_advance is not true))
        or (source = 'pos' and doc_id in (select doc_id from '{folder}/pos_register.parquet')) group by 1""").fetchall()
    issued = {p: sum(r[3] for r in x) for p, x in days.items()}
    assert {p: q for p, q in sold if p in issued} == {p: q for p, q in issued.items() if p in dict(sold)}


def test_supplier_updates_are_gone_once_applied(spark, data_root):
    """Made-up suppliers: a blank never replaces a value, and rows without a date come first."""
    columns = "message_id long, tax_id string, full_name string, email string, phone string, postcode string, d string"
    sup = spark.createDataFrame([(1, "11-1", "New Name ", "a@x", None, "00-001", "2024-02-01"), (2, "111", " ", "b@x", "5", "", "2024-01-01"), (9, "1 11", "Old", None, None, None, None),
                                 (3, "222", "Other", None, None, None, "2024-01-01"), (4, " -", "No id", None, None, None, None)], columns).withColumn("invoice_date", F.to_date("d"))
    known = spark.createDataFrame([("P2", "111", "x", None, None, None, None), ("P1", "1-11", "NEW", "name", "c@x", "5", "00-001")],
                                  "party_id string, tax_id string, name1 string, name2 string, email string, phone string, postcode string")
    found = {tuple(r) for r in purchasing.supplier_master_updates(sup, known).collect()}
    assert found == {("111", "email", "P1", "c@x", "a@x"), ("222", "name", None, None, "Other")}
    folder = os.path.join(data_root, "sf0.01")
    from invoiceflow.sources.tables import Tables

    parties = Tables(spark, folder).parties
    suppliers = spark.createDataFrame(reports.shred_suppliers(spark, folder).collect(), reports.shred_suppliers(spark, folder).schema)
    updates = purchasing.supplier_master_updates(suppliers, parties).groupBy("tax_id").pivot("field", ["name", "email", "phone", "postcode"]).agg(F.first("new_value"))
    updates = updates.toDF("tax", *[f"new_{c}" for c in updates.columns[1:]])
    after = (parties.join(updates, F.translate("tax_id", " -", "") == F.col("tax"), "left")
             .withColumns({"name2": F.when(F.col("new_name").isNull(), F.col("name2")), "name1": F.coalesce("new_name", "name1"),
                           **{c: F.coalesce(f"new_{c}", c) for c in ("email", "phone", "postcode")}}))
    new = updates.join(parties.select(F.translate("tax_id", " -", "").alias("tax")), "tax", "left_anti")
    after = after.select("party_id", "tax_id", "name1", "name2", "email", "phone", "postcode").unionByName(
        new.select(F.concat(F.lit("new"), F.col("tax")).alias("party_id"), F.col("tax").alias("tax_id"), F.col("new_name").alias("name1"), F.lit(None).cast("string").alias("name2"),
                   *[F.col(f"new_{c}").alias(c) for c in ("email", "phone", "postcode")]))
    assert not updates.isEmpty() and purchasing.supplier_master_updates(suppliers, after).isEmpty()


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    import random

    draw = random.Random(4)
    names = [["".join(draw.choice("abż ") for _ in range(draw.randint(1, 9))) for _ in range(150)] for _ in range(2)]
    frames = [spark.createDataFrame([(x,) for x in some], f"{c} string") for some, c in zip(names, "ab", strict=True)]
    want = {(a, b, d) for a in names[0] for b in names[1] if (d := _distance(a, b)) <= 2}
    assert {tuple(r) for r in similar.similar_names(*frames).collect()} == want
