"""Payment-due buckets on hand-built rows; registry gaps and pending submissions against direct computations."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from invoiceflow.operators import analytics, documents
from invoiceflow.plans import reports
from invoiceflow.sources.tables import Tables

AS_OF = dt.date(2025, 1, 1)


def test_payment_due_buckets_and_repeated_invoices(spark):
    # Made-up suppliers and invoices; message 2 repeats invoice A/1 of message 1.
    sup = spark.createDataFrame([
        (1, "111", "Alpha", dt.date(2024, 12, 31)),
        (2, "111", "Alpha", dt.date(2024, 12, 31)),
        (3, "111", "Alpha", AS_OF),
        (4, "111", "Alpha", AS_OF + dt.timedelta(days=6)),
        (5, "111", "Alpha", AS_OF + dt.timedelta(days=7)),
        (6, "222", "Beta", None),
        (7, None, "No id", dt.date(2024, 1, 1)),
        (8, None, "No id", dt.date(2024, 1, 1)),
    ], "message_id long, tax_id string, full_name string, due_date date")
    numbers = spark.createDataFrame(
        [(1, "A/1"), (2, "A/1"), (3, "A/2"), (4, None), (5, "A/5"), (6, "B/1"), (7, "X"), (8, "X")],
        "message_id long, invoice_number string")
    lines = spark.createDataFrame([
        (1, Decimal("10.00")), (1, Decimal("5.00")), (2, Decimal("15.00")), (3, Decimal("1.50")),
        (4, Decimal("2.00")), (5, Decimal("3.00")), (7, Decimal("7.00")), (8, Decimal("8.00")),
    ], "message_id long, value decimal(19,2)")
    got = {(r.tax_id, r.bucket): (r.supplier_name, r.invoices, r.value, r.earliest_due)
           for r in analytics.supplier_payment_due(sup, numbers, lines, AS_OF).collect()}
    assert got == {
        ("111", "overdue"): ("Alpha", 1, Decimal("15.00"), dt.date(2024, 12, 31)),
        ("111", "due_within_7_days"): ("Alpha", 2, Decimal("3.50"), AS_OF),
        ("111", "due_later"): ("Alpha", 1, Decimal("3.00"), AS_OF + dt.timedelta(days=7)),
        ("222", "no_due_date"): ("Beta", 1, Decimal("0.00"), None),
        (None, "overdue"): ("No id", 2, Decimal("15.00"), dt.date(2024, 1, 1)),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payment_due_counts_every_invoice_once(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = reports.supplier_payment_due(spark, path).collect()
    sup = reports.enrich_suppliers(spark, path).select("message_id", "tax_id").collect()
    t = Tables(spark, path)
    nums = {r.message_id: r.invoice_number
            for r in reports.shred.invoice_numbers(reports._accepted(t)).collect()}
    keys = set()
    for r in sup:
        n = nums.get(r.message_id)
        keys.add((r.tax_id, n) if r.tax_id is not None and n is not None else ("msg", r.message_id))
    assert sum(r.invoices for r in got) == len(keys)
    assert {r.bucket for r in got} <= set(analytics.DUE_BUCKETS)
