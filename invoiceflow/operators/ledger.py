"""The monthly sales ledger behind a company's VAT return: one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.functions.dates import month_start
from invoiceflow.operators.analytics import document_companies
from invoiceflow.operators.gtu import assign_gtu
from invoiceflow.operators.identity import invoice_identity
from invoiceflow.operators.parties import buyer_identity, transaction_markers
from invoiceflow.sources.tables import MONEY, Tables

AMOUNTS = ["p_13_1", "p_14_1", "p_13_2", "p_14_2", "p_13_3", "p_14_3", "p_13_4", "p_14_4", "net_other", "vat_other", "p_15"]
VAT_AMOUNTS = ["p_14_1", "p_14_2", "p_14_3", "p_14_4", "vat_other"]
LEDGER_SCHEMA = ("company_id int, month date, doc_id bigint, doc_number string, issue_date date, sale_date date, buyer_tax_id string, "
                 f"buyer_name string, registry_number string, {', '.join(f'{c} {MONEY}' for c in AMOUNTS)}, gtu string, fp int, tp int")


def vat_sales_ledger(t: Tables, buckets: DataFrame, registry: DataFrame) -> DataFrame:
    """Documents with a company and an issue time: who bought, the VAT amounts of ``buckets``, goods-group codes and markers.

    The registry number comes from ``registry`` and is NULL while pending. A
    document's goods-group codes are listed once each, in text order.
    """
    owned = (document_companies(t).filter(F.col("issued_at").isNotNull())
             .select("doc_id", "company_id", month_start(F.col("issued_at")).alias("month")))
    heads = invoice_identity(t, versions=(2,)).select("doc_id", "doc_number", "issue_date", "sale_date")
    buyers = buyer_identity(t, versions=(2,)).select("doc_id", F.col("tax_id").alias("buyer_tax_id"), F.col("name").alias("buyer_name"))
    codes = (assign_gtu(t).filter(F.col("gtu").isNotNull()).groupBy("doc_id")
             .agg(F.array_join(F.array_sort(F.collect_set("gtu")), ",").alias("gtu")))
    return (owned.join(buckets.select("doc_id", *AMOUNTS), "doc_id").join(heads, "doc_id").join(buyers, "doc_id")
            .join(registry.select("doc_id", "registry_number"), "doc_id", "left").join(codes, "doc_id", "left")
            .join(transaction_markers(t), "doc_id", "left")
            .select("company_id", "month", "doc_id", "doc_number", "issue_date", "sale_date", "buyer_tax_id", "buyer_name",
                    "registry_number", *AMOUNTS, "gtu", "fp", "tp"))


def control_totals(ledger: DataFrame) -> DataFrame:
    """Number of documents and VAT due for each company and month of a ledger."""
    due = sum((F.coalesce(c, F.lit(0)) for c in VAT_AMOUNTS[1:]), F.coalesce(VAT_AMOUNTS[0], F.lit(0)))
    return ledger.groupBy("company_id", "month").agg(F.count("*").alias("documents"), F.sum(due).cast(MONEY).alias("vat_due"))
