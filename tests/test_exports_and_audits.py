"""Repeated exports, alerts, buyer sketches and number audits against direct computations; the frames built here are made up."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from invoiceflow.functions.dates import month_start
from invoiceflow.functions.text import not_blank
from invoiceflow.operators import analytics, audits, lines, render, vat
from invoiceflow.operators.documents import corrected_originals, documents
from invoiceflow.plans import jobs
from invoiceflow.session import job_output_dir, shared_dir
from invoiceflow.sources.tables import SCHEMAS, Tables
from tests.test_worked_examples import _bo, _line, _tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_line_of_no_quantity_counts_with_its_added_line(spark):
    t = _tables(spark, [_bo(1, "correction")], [_line(1, 1, "0.00", "0.00", 23, True, quantity="0"), _line(1, 2, "-5.00", "-6.15", 23, True, quantity="-1")])
    assert vat.line_control_totals(t).first().line_count == lines.pair_correction_lines(t).count() == 3


@pytest.mark.parametrize("version", [1, 2])
def test_forbidden_characters_never_reach_the_xml(spark, folder, version):
    """Every text gets characters that XML forbids or that are no text."""
    t = Tables(spark, folder)
    for name in ("parties", "bo_headers", "doc_lines", "doc_notes"):
        frame = getattr(t, name)
        texts = {f.name: F.concat(F.col(f.name), F.lit("￾\x01\x7f\x85￿")) for f in frame.schema
                 if f.dataType.typeName() == "string" and f.name not in ("doc_type", "source", "party_id", "buyer_id", "recipient_id")}
        t = t.with_table(name, frame.withColumns(texts))
    found = [r.xml for r in render.render_invoices(render.nest_invoices(t, version)).select("xml").collect()]
    assert found
    for xml in found:
        text = "".join(ET.fromstring(xml).itertext())
        assert not set("￾\x01\x7f\x85￿") & set(text)


def test_exports_of_both_versions_write_shared_tables_once(spark, folder):
    t = Tables(spark, folder)
    kept = Path(shared_dir(spark)) / "invoiceflow-out" / "stray_lines"
    before = set(kept.glob("*"))
    for version in (1, 2):
        render.nest_invoices(t, version)
    assert len(set(kept.glob("*")) - before) == 1


def test_corrected_chains_are_exported_once(spark, folder):
    t = Tables(spark, folder)
    chain = {}
    for a, b in corrected_originals(t).select("doc_id", "original_id").collect():
        old = chain.get(a, {a}) | chain.get(b, {b})
        chain.update(dict.fromkeys(old, old))
    last = t.export_log.where("form_version = 2").agg(F.max("exported_at")).first()[0]
    done = {r.doc_id for r in t.export_log.where("form_version = 2 and exported_at is not null").collect()}
    rejects = {r.doc_id for r in render.export_rejects(t).collect()}
    want = {d: min(c) for d, c in chain.items() if len(c) > 1 and c - done - rejects and d not in rejects}
    rows = jobs.reexport_corrected(t, job_output_dir(spark, "test_reexport")).cache()
    assert want and {r.doc_id: r.chain_id for r in rows.collect()} == want
    whole = jobs.export_invoices(t, job_output_dir(spark, "test_reexport"), 2)
    assert rows.join(whole.select("doc_id", F.col("xml").alias("same")), "doc_id").where("xml <=> same").count() == len(want)
    logged = rows.select(F.lit(0).cast("long").alias("log_id"), "doc_id", F.lit(2).alias("form_version"), F.lit(last + dt.timedelta(days=7)).cast("timestamp_ntz").alias("exported_at"))
    again = t.with_table("export_log", t.export_log.unionByName(logged))
    assert jobs.reexport_corrected(again, job_output_dir(spark, "test_reexport")).isEmpty()


def test_sketches_of_months_add_up(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    rows = (analytics.document_companies(t).where(not_blank(F.col("buyer_id")) & F.col("issued_at").isNotNull())
            .select("company_id", month_start(F.col("issued_at")).alias("month"), "buyer_id").distinct().collect())
    buyers = defaultdict(set)
    for r in rows:
        buyers[r.company_id, r.month].add(r.buyer_id)
    want = {(c, m): len(set().union(*[b for (k, n), b in buyers.items() if k == c and 0 <= (m.year - n.year) * 12 + m.month - n.month < 12])) for c, m in buyers}
    once, by_month = (job_output_dir(spark, "test_buyers") for _ in range(2))
    jobs.add_buyer_sketches(t, once)
    months = sorted({m for _, m in buyers})
    for some in (months[:3], months[2:], months[-1:]):  # some months twice
        jobs.add_buyer_sketches(t, by_month, some)
    for path in (once, by_month):
        found = {(r.company_id, r.month): r.buyers for r in jobs.active_buyers(spark, path).collect()}
        assert found.keys() == want.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_runs_of_numbers_over_many_blocks(spark):
    numbers = [*range(-3, 40), 17, 17, 44, 48, 49, 50, 50, 90]
    rows = spark.createDataFrame([(k, n) for k in (1, None) for n in numbers], "till_id int, link_no long")
    want = [(-3, 39, 45, 1, 0), (44, 44, 1, 0, 4), (48, 50, 4, 1, 3), (90, 90, 1, 0, 39)]
    for block in (8, 1000):
        found = sorted(map(tuple, audits.till_number_runs(rows, block).where("till_id = 1").drop("till_id").collect()))
        assert found == want
        assert audits.till_number_runs(rows, block).where("till_id is null").count() == len(want)
    assert audits.till_number_runs(spark.createDataFrame([], SCHEMAS["pos_register"])).isEmpty()
