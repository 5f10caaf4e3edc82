"""Physical plans: built-in expressions only, no nested-loop joins, filters pushed to the scans and below groupings."""

from __future__ import annotations

import os

import pytest

from invoiceflow.plans import reports

CHECKED = ["vat_summary", "settlement_totals", "vat_buckets", "printed_invoice_lines", "match_delivery_lines",
           "receipt_rows", "mark_accepted", "invoice_descriptions", "gtu_matches", "buyer_identity",
           "customer_turnover_monthly", "nest_invoices"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_and_no_nested_loops(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_catalog_filter_reaches_the_scan(spark, data_root):
    plan = _formatted(reports.stock_catalog(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(kind,1)" in plan and "IsNotNull(vat_rate)" in plan
    assert "group_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _formatted(reports.classify_invoices(spark, os.path.join(data_root, "sf0.001")))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema:")[1:]]
    assert schemas and all("total:" not in s and "doc_number" not in s and "issued" not in s for s in schemas)


def test_registry_read_filters_documents_before_grouping(spark, data_root):
    import datetime as dt

    from invoiceflow.plans import jobs
    from invoiceflow.session import job_output_dir
    from invoiceflow.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    path = job_output_dir(spark, "test_registry_plan")
    # A made-up acceptance of one document.
    acc = spark.createDataFrame([(1, "R-1", dt.datetime(2024, 1, 1))],
                                "doc_id bigint, registry_number string, accepted_at timestamp")
    jobs.upsert_registry(t, path, acc)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        jobs.read_registry(spark, path, only=acc)._jdf.queryExecution(), "simple")
    lines = plan.splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_min_by" in line)
    assert partial < semi  # the semi join sits below (is printed after) the grouping


@pytest.mark.parametrize("name", ["printed_invoice_lines", "pair_correction_lines"])
def test_lines_are_read_once(spark, data_root, name):
    assert _formatted(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001"))).count("doc_lines.parquet") == 1
