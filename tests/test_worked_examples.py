"""Worked examples of the VAT, correction and party rules on small frames built here."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from invoiceflow.operators import lines, parties, vat
from invoiceflow.sources.tables import SCHEMAS, Tables


def _line(doc_id, line_no, net, gross, rate, is_net, quantity="1", position=None, source="backoffice"):
    return dict(doc_id=doc_id, source=source, line_no=line_no, position=position or line_no, product_id=1,
                name="x", unit="szt", quantity=D(quantity), vat_id=int(rate * 10) if rate is not None else 0,
                vat_rate=D(str(rate)) if rate is not None else None, vat_symbol=str(rate), is_net=is_net,
                net_price=D(net), gross_price=D(gross), net=D(net), gross=D(gross), vat=D("0.00"),
                pkwiu="", note="")


def _bo(doc_id, doc_type="invoice", advances=(), is_net=True):
    return dict(doc_id=doc_id, till_id=1, doc_type=doc_type, doc_number=f"N{doc_id} ", issued_at=None,
                sold_at=None, due_at=None, payment_form_id=1, description=None, corrects_id=0,
                total=D("0.00"), buyer_tax_id=None, buyer_id=None, recipient_id=None, is_net=is_net,
                is_simplified=False, is_advance=False, is_margin=False, registry_number=None,
                advances=[dict(advance_id=a, description="a") for a in advances], payments=[])


def _tables(spark, bo=(), lines_=(), **extra):
    frames = {
        "bo_headers": spark.createDataFrame([tuple(r.values()) for r in bo], SCHEMAS["bo_headers"]),
        "pos_register": spark.createDataFrame([], SCHEMAS["pos_register"]),
        "doc_lines": spark.createDataFrame([tuple(r.values()) for r in lines_], SCHEMAS["doc_lines"]),
    }
    for name, rows in extra.items():
        frames[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Tables(spark, frames=frames)


def _summary(t):
    return vat.vat_summary(vat.vat_base(vat.offset_advance_lines(t)))


def test_vat_rounds_once_per_group(spark):
    # Two gross lines of 1.00 at 23 give 0.37, not 2 x 0.19.
    t = _tables(spark, [_bo(1, is_net=False)],
                [_line(1, 1, "0.81", "1.00", 23, False), _line(1, 2, "0.81", "1.00", 23, False)])
    row = _summary(t).first()
    assert (row.gross, row.vat, row.net) == (D("2.00"), D("0.37"), D("1.63"))


def test_vat_examples(spark):
    t = _tables(spark, [_bo(1), _bo(2, is_net=False), _bo(3), _bo(4)],
                [_line(1, 1, "100.00", "0", 23, True), _line(2, 1, "0", "100.00", 8, False),
                 _line(3, 1, "-0.50", "0", 5, True), _line(4, 1, "10.00", "10.00", -1, True),
                 _line(4, 2, "10.00", "10.00", None, True)])
    got = {(r.doc_id, r.vat_id): (r.net, r.vat, r.gross) for r in _summary(t).collect()}
    assert got[(1, 230)] == (D("100.00"), D("23.00"), D("123.00"))
    assert got[(2, 80)] == (D("92.59"), D("7.41"), D("100.00"))
    assert got[(3, 50)] == (D("-0.50"), D("-0.03"), D("-0.53"))
    assert got[(4, -10)] == (D("10.00"), D("0.00"), D("10.00"))
    assert got[(4, 0)] == (D("10.00"), None, None)


def test_settlement_nets_after_rounding(spark):
    # Own gross 2.00 at 23 less an advance of gross 1.00 at 23 gives vat 0.18, net 0.82.
    t = _tables(spark, [_bo(1, advances=[2], is_net=False), _bo(2, is_net=False)],
                [_line(1, 1, "0", "2.00", 23, False), _line(2, 1, "0", "1.00", 23, False)])
    rows = vat.settlement_totals(_summary(t)).filter(F.col("doc_id") == 1).collect()
    rate = [r for r in rows if r.level == "rate"][0]
    total = [r for r in rows if r.level == "total"][0]
    assert (rate.gross, rate.vat, rate.net, rate.line_count) == (D("1.00"), D("0.18"), D("0.82"), 1)
    assert (total.gross, total.vat, total.net) == (D("1.00"), D("0.18"), D("0.82"))


def test_buckets_example(spark):
    t = _tables(spark, [_bo(1)],
                [_line(1, 1, "100.00", "0", 23, True), _line(1, 2, "100.00", "0", 22, True),
                 _line(1, 3, "100.00", "0", 0, True), _line(1, 4, "100.00", "0", -1, True)])
    b = vat.vat_buckets(vat.settled_rate_rows(t)).first()
    assert (b.p_13_1, b.p_14_1, b.p_13_4, b.p_14_4, b.net_other, b.p_15) == (
        D("200.00"), D("45.00"), D("100.00"), D("0.00"), D("100.00"), D("445.00"))
    assert b.p_13_2 is None and b.p_13_3 is None


def test_pair_correction_example(spark):
    # Position 1 with +3 and -2, position 2 with +5 gives -2, 3, 0, 5 numbered 1-4.
    t = _tables(spark, [_bo(1, doc_type="correction")],
                [_line(1, 1, "3.00", "3.00", 23, True, "3", 1), _line(1, 2, "-2.00", "-2.00", 23, True, "-2", 1),
                 _line(1, 3, "5.00", "5.00", 23, True, "5", 2)])
    rows = lines.pair_correction_lines(t).orderBy("line_no").collect()
    assert [(r.line_no, r.quantity, r.role) for r in rows] == [
        (1, D("-2"), "before"), (2, D("3"), "after"), (3, D("0"), "before"), (4, D("5"), "after")]
    assert rows[2].origin_line_no is None and rows[2].net == D("0.00")


def test_contact_split(spark):
    rows = [("P1", "Ala Ewa Test"), ("P2", "Ala"), ("P3", "   "), ("P4", None)]
    df = spark.createDataFrame(rows, "party_id string, contact string")
    for c in SCHEMAS["parties"].split(", "):
        name = c.split(" ")[0]
        if name not in df.columns and not name.startswith("tax_ids") and ":" not in c:
            df = df.withColumn(name, F.lit(None).cast(c.split(" ", 1)[1]))
    got = {r.party_id: (r.first_name, r.last_name) for r in parties.clean_parties(df).collect()}
    assert got == {"P1": ("Ala", "Ewa Test"), "P2": (None, None), "P3": (None, None), "P4": (None, None)}
