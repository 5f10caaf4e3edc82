"""The sales ledger against its parts and the VAT register; demand forecasts against a fit in NumPy and simpler guesses."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from invoiceflow.operators import forecast, purchasing
from invoiceflow.operators.documents import documents
from invoiceflow.operators.ledger import AMOUNTS, VAT_AMOUNTS
from invoiceflow.plans import jobs, reports
from invoiceflow.session import job_output_dir
from invoiceflow.sources.tables import Tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ledger_joins_what_is_known_of_each_document(spark, data_root, name):
    folder = os.path.join(data_root, name)
    path = job_output_dir(spark, "test_ledger")
    rows = {r.doc_id: r for r in jobs.vat_sales_ledger(Tables(spark, folder), path).collect()}
    parts = {r.doc_id: r for r in reports.vat_buckets(spark, folder).collect()}
    buyers = {r.doc_id: r for r in reports.buyer_identity(spark, folder).where("version = 2").collect()}
    heads = {r.doc_id: r for r in reports.invoice_identity(spark, folder).where("version = 2").collect()}
    marks = {r.doc_id: r for r in reports.transaction_markers(spark, folder).collect()}
    accepted = {r.doc_id: r.registry_number for r in reports.mark_accepted(spark, folder).collect()}
    own = {r.doc_id: r.registry_number for r in documents(Tables(spark, folder)).collect()}
    codes = defaultdict(set)
    for r in reports.assign_gtu(spark, folder).where("gtu is not null").collect():
        codes[r.doc_id].add(r.gtu)
    assert rows
    for i, r in rows.items():
        assert [r[c] for c in AMOUNTS] == [parts[i][c] for c in AMOUNTS]
        assert (r.buyer_tax_id, r.buyer_name) == (buyers[i].tax_id, buyers[i].name)
        assert (r.doc_number, r.issue_date, r.sale_date) == (heads[i].doc_number, heads[i].issue_date, heads[i].sale_date)
        assert r.month == r.issue_date.replace(day=1) and (r.fp, r.tp) == (marks[i].fp, marks[i].tp)
        assert r.gtu == (",".join(sorted(codes[i])) or None)
        assert r.registry_number == (own[i] if (own[i] or "").strip() else accepted.get(i))

    gross, due, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows.values():
        key = r.company_id, r.month
        gross[key] += r.p_15 or 0
        due[key] += sum(r[c] or 0 for c in VAT_AMOUNTS)
        count[key] += 1
    register = reports.vat_sales_register(spark, folder).groupBy("company_id", "month").agg(F.sum("gross").alias("gross")).collect()
    assert {(r.company_id, r.month): r.gross or 0 for r in register} == gross
    totals = {(r.company_id, r.month): (r.documents, r.vat_due) for r in spark.read.parquet(f"{path}/totals").collect()}
    assert totals == {k: (n, due[k]) for k, n in count.items()}


def _months(n: int) -> list[dt.date]:
    return [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_weights_equal_a_direct_fit(spark):
    """Made-up sales of 40 products over 20 months, some months without any."""
    dice = np.random.default_rng(7)
    sales = dice.poisson(dice.uniform(0.5, 60, 40)[:, None], (40, 20)).astype(float)
    sales[:, 0] += 1  # sold in the first month, so all start there
    rows = [(p, m, float(q)) for p, row in enumerate(sales) for m, q in zip(_months(20), row, strict=True) if q]
    monthly = spark.createDataFrame(rows, "product_id int, month date, quantity double")
    x, y, share, last = [], [], [], []
    for row in sales:
        for k in range(1, 21):
            mean = row[:k].mean()
            signs = [row[k - 1], row[max(0, k - 3):k].mean(), row[k - 12] if k >= 12 else mean, mean]
            if k < 20:
                x.append(signs), y.append(row[k]), share.append(1 / (1 + mean))
            else:
                last.append(signs)
    x, y, share = map(np.array, (x, y, share))
    want = np.linalg.solve(x.T @ (x * share[:, None]) + np.eye(4), x.T @ (y * share) + np.array([0, 0, 0, 1]))
    month = dt.date(2023, 9, 1)
    assert np.allclose(forecast.fit_weights(forecast.sales_history(monthly, month)), want)
    products = spark.createDataFrame([(p, "x", "szt", p != 3, p == 4) for p in range(41)], "product_id int, name string, unit string, is_stocked boolean, is_blocked boolean")
    found = {r.product_id: r for r in forecast.forecast_demand(monthly, products).collect()}
    assert found.keys() == set(range(41)) - {3, 4} and found[40].expected == 0 and found[40].usual_miss is None
    assert {r.month for r in found.values()} == {month}
    assert all(abs(found[p].expected - max(0, np.dot(want, last[p]))) < 0.01 for p in found if p < 40)
    nothing = forecast.forecast_demand(monthly.limit(0), products, month)
    assert {r.expected for r in nothing.collect()} == {0.0}


def test_forecast_beats_the_last_month(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    monthly = forecast.monthly_sales(purchasing.sold_lines(t)).cache()
    for month in (dt.date(2024, 10, 1), dt.date(2024, 11, 1)):
        sold = monthly.filter(F.col("month") == F.lit(month)).select("product_id", "quantity")
        found = forecast.forecast_demand(monthly, t.products, month).join(sold, "product_id", "left").fillna(0.0, ["quantity"])
        # An expected value is judged by squares; the middle of skewed sales lies below it.
        new, plain = found.agg(*[F.sqrt(F.avg(F.pow(F.col("quantity") - F.col(c), 2))) for c in ("expected", "last_month")]).first()
        assert new < 0.9 * plain
