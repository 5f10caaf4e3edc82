"""Reports over a folder of input tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from invoiceflow.functions.xml import default_namespace
from invoiceflow.operators import (analytics, audits, forecast, gtu, identity, lines, matching, notes, parties, payments,
                                   purchasing, receipts, render, settings, shred, similar, suggest, vat)
from invoiceflow.operators import documents as docs
from invoiceflow.sources import payloads
from invoiceflow.sources.receipts import decode_receipts as _decode_receipts
from invoiceflow.sources.tables import Tables

# Day the import treats as today when a known supplier's due date is missing.
IMPORT_AS_OF = dt.date(2025, 1, 1)


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


# Documents and links

def unified_headers(spark: SparkSession, path: str) -> DataFrame:
    return docs.unified_headers(_t(spark, path))


def route_documents(spark: SparkSession, path: str) -> DataFrame:
    return docs.route_documents(_t(spark, path))


def document_lines(spark: SparkSession, path: str) -> DataFrame:
    return docs.own_lines(_t(spark, path))


def classify_invoices(spark: SparkSession, path: str) -> DataFrame:
    return docs.classify_invoices(_t(spark, path))


def link_corrected_backoffice(spark: SparkSession, path: str) -> DataFrame:
    return docs.link_corrected_backoffice(_t(spark, path))


def link_corrected_pos(spark: SparkSession, path: str) -> DataFrame:
    return docs.link_corrected_pos(_t(spark, path))


def link_advances(spark: SparkSession, path: str) -> DataFrame:
    return docs.link_advances(_t(spark, path))


def correction_details(spark: SparkSession, path: str) -> DataFrame:
    return docs.correction_details(_t(spark, path))


def advance_references(spark: SparkSession, path: str) -> DataFrame:
    return docs.advance_references(_t(spark, path))


def correction_chain_final(spark: SparkSession, path: str) -> DataFrame:
    return docs.correction_chain_final(_t(spark, path))


# VAT

def offset_advance_lines(spark: SparkSession, path: str) -> DataFrame:
    return vat.offset_advance_lines(_t(spark, path))


def vat_base(spark: SparkSession, path: str) -> DataFrame:
    return vat.vat_base(vat.offset_advance_lines(_t(spark, path)))


def vat_summary(spark: SparkSession, path: str) -> DataFrame:
    return vat.vat_summary(vat.vat_base(vat.offset_advance_lines(_t(spark, path))))


def document_totals(spark: SparkSession, path: str) -> DataFrame:
    return vat.document_totals(vat_summary(spark, path))


def settlement_totals(spark: SparkSession, path: str) -> DataFrame:
    return vat.settlement_totals(vat_summary(spark, path))


def vat_buckets(spark: SparkSession, path: str) -> DataFrame:
    return vat.vat_buckets(vat.settled_rate_rows(_t(spark, path)))


def advance_deductions(spark: SparkSession, path: str) -> DataFrame:
    return vat.advance_deductions(_t(spark, path))


def line_control_totals(spark: SparkSession, path: str) -> DataFrame:
    return vat.line_control_totals(_t(spark, path))


def header_total_mismatches(spark: SparkSession, path: str) -> DataFrame:
    return vat.header_total_mismatches(_t(spark, path))


# Parties



def clean_parties(spark: SparkSession, path: str) -> DataFrame:
    return parties.clean_parties(_t(spark, path).parties)


def resolve_sellers(spark: SparkSession, path: str) -> DataFrame:
    return parties.resolve_sellers(_t(spark, path))


def seller_block(spark: SparkSession, path: str) -> DataFrame:
    return parties.seller_block(parties.resolve_sellers(_t(spark, path)))


def seller_registries(spark: SparkSession, path: str) -> DataFrame:
    return parties.seller_registries(parties.resolve_sellers(_t(spark, path)))


def footer_lines(spark: SparkSession, path: str) -> DataFrame:
    return parties.footer_lines(_t(spark, path).companies)


def buyer_identity(spark: SparkSession, path: str) -> DataFrame:
    return parties.buyer_identity(_t(spark, path))


def buyer_address(spark: SparkSession, path: str) -> DataFrame:
    return parties.buyer_address(_t(spark, path))


def recipient_party(spark: SparkSession, path: str) -> DataFrame:
    return parties.recipient_party(_t(spark, path))


def transaction_markers(spark: SparkSession, path: str) -> DataFrame:
    return parties.transaction_markers(_t(spark, path))


# Payments

def payment_status(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_status(_t(spark, path))


def payment_method(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_method(_t(spark, path))


def payment_terms(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_terms(_t(spark, path))


def payment_account(spark: SparkSession, path: str) -> DataFrame:
    return payments.payment_account(_t(spark, path))


# Notes, GTU and lines

def invoice_descriptions(spark: SparkSession, path: str) -> DataFrame:
    return notes.invoice_descriptions(_t(spark, path))


def margin_scheme(spark: SparkSession, path: str) -> DataFrame:
    return notes.margin_scheme(_t(spark, path).doc_notes)


def gtu_matches(spark: SparkSession, path: str) -> DataFrame:
    return gtu.gtu_matches(_t(spark, path))


def assign_gtu(spark: SparkSession, path: str) -> DataFrame:
    return gtu.assign_gtu(_t(spark, path))


def pair_correction_lines(spark: SparkSession, path: str) -> DataFrame:
    return lines.pair_correction_lines(_t(spark, path))


def printed_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return lines.printed_invoice_lines(_t(spark, path))


def advance_orders(spark: SparkSession, path: str) -> DataFrame:
    return lines.advance_orders(_t(spark, path))


# Purchase invoices




def _checked(t: Tables) -> DataFrame:
    return shred.checked_payloads(t.messages)


def _accepted(t: Tables) -> DataFrame:
    return shred.accepted_payloads(_checked(t))


def unwrap_invoice_payloads(spark: SparkSession, path: str) -> DataFrame:
    return payloads.unwrap_invoice_payloads(_t(spark, path).messages)


def detect_invoice_version(spark: SparkSession, path: str) -> DataFrame:
    p = payloads.unwrap_invoice_payloads(_t(spark, path).messages)
    ns = default_namespace(F.col("xml"))
    return p.select("message_id", ns.alias("namespace"), payloads.form_version(ns).alias("version"))


def quarantine_payloads(spark: SparkSession, path: str) -> DataFrame:
    return shred.quarantine_payloads(_checked(_t(spark, path)))


def shred_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    return shred.delivery_lines(_accepted(_t(spark, path)))


def shred_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return shred.suppliers(_accepted(_t(spark, path)))


def stock_catalog(spark: SparkSession, path: str) -> DataFrame:
    return matching.stock_catalog(_t(spark, path).products)


def match_by_name(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    m = matching.match_by_name(shred.delivery_lines(_accepted(t)), matching.stock_catalog(t.products))
    return m.select("message_id", "position", "product_id", "product_name", "product_unit", "factor",
                    "is_matched", "warehouse_id", "mapping_id")


def _delivery(t: Tables) -> tuple[DataFrame, DataFrame]:
    acc = _accepted(t)
    sup = shred.suppliers(acc)
    lines = matching.match_delivery_lines(shred.delivery_lines(acc), sup, t.parties, t.product_mappings,
                                          matching.stock_catalog(t.products))
    return lines, sup


def match_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    return _delivery(_t(spark, path))[0]


def match_similar_names(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return similar.match_similar_names(_delivery(t)[0], matching.stock_catalog(t.products))


def enrich_suppliers(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return matching.enrich_suppliers(shred.suppliers(_accepted(t)), t.parties, IMPORT_AS_OF)


def latest_invoice_payload(spark: SparkSession, path: str) -> DataFrame:
    m = _t(spark, path).messages.filter(F.col("type") == payloads.INVOICE_BODY)
    newest = m.orderBy(F.col("ts").desc(), F.col("message_id").desc()).limit(1)
    return payloads.unwrap_invoice_payloads(newest)


def duplicate_purchase_invoices(spark: SparkSession, path: str) -> DataFrame:
    return shred.duplicate_purchase_invoices(_accepted(_t(spark, path)))


def supplier_spend_monthly(spark: SparkSession, path: str) -> DataFrame:
    lines, sup = _delivery(_t(spark, path))
    return analytics.supplier_spend_monthly(lines, sup)


def supplier_payment_due(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    acc = _accepted(t)
    sup = matching.enrich_suppliers(shred.suppliers(acc), t.parties, IMPORT_AS_OF)
    return analytics.supplier_payment_due(sup, shred.invoice_numbers(acc), shred.delivery_lines(acc),
                                          IMPORT_AS_OF)


def unmatched_items_top(spark: SparkSession, path: str) -> DataFrame:
    lines, sup = _delivery(_t(spark, path))
    return analytics.unmatched_items_top(lines, sup)


def price_change_alerts(spark: SparkSession, path: str) -> DataFrame:
    lines, sup = _delivery(_t(spark, path))
    return analytics.price_change_alerts(lines, sup)


def product_margin_monthly(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return purchasing.product_margin_monthly(t, *_delivery(t))


def vat_purchase_register(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return purchasing.vat_purchase_register(_accepted(t), t.companies)


def stock_ledger_daily(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return purchasing.stock_ledger_daily(t, _delivery(t)[0], _accepted(t), matching.stock_catalog(t.products))


def forecast_product_demand(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return forecast.forecast_demand(forecast.monthly_sales(purchasing.sold_lines(t)), t.products)


def supplier_master_updates(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return purchasing.supplier_master_updates(shred.suppliers(_accepted(t)), t.parties)


# Receipts

def decode_receipts(spark: SparkSession, path: str) -> DataFrame:
    return _decode_receipts(_t(spark, path).receipts)


def detect_receipt_form(spark: SparkSession, path: str) -> DataFrame:
    return receipts.detect_receipt_form(receipts.parsed_receipts(_t(spark, path)))


def receipt_rows(spark: SparkSession, path: str) -> DataFrame:
    return receipts.receipt_rows(receipts.parsed_receipts(_t(spark, path)))


def receipt_rejects(spark: SparkSession, path: str) -> DataFrame:
    return receipts.receipt_rejects(receipts.parsed_receipts(_t(spark, path)))


def _accepted_documents(t: Tables) -> DataFrame:
    return receipts.mark_accepted(t, receipts.receipt_rows(receipts.parsed_receipts(t)))


def mark_accepted(spark: SparkSession, path: str) -> DataFrame:
    return _accepted_documents(_t(spark, path))


def receipt_orphans(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return receipts.receipt_orphans(t, receipts.receipt_rows(receipts.parsed_receipts(t)))


def pending_submissions(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return analytics.pending_submissions(t, receipts.registry_state(t, _accepted_documents(t)))


def registry_gaps_by_till(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return analytics.registry_gaps_by_till(t, receipts.registry_state(t, _accepted_documents(t)))


def approx_acceptance_latency(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return analytics.approx_acceptance_latency(t, _accepted_documents(t))


# Sales analytics

def advance_settlement_check(spark: SparkSession, path: str) -> DataFrame:
    return audits.advance_settlement_check(_t(spark, path))


def till_number_runs(spark: SparkSession, path: str) -> DataFrame:
    return audits.till_number_runs(_t(spark, path).pos_register)


def customer_turnover_monthly(spark: SparkSession, path: str) -> DataFrame:
    return analytics.customer_turnover_monthly(_t(spark, path))


def vat_sales_register(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return analytics.vat_sales_register(t, vat.settled_rate_rows(t))


def approx_distinct_buyers_monthly(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_distinct_buyers_monthly(_t(spark, path))


def approx_document_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_document_value_quantiles(_t(spark, path))


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_top_products(_t(spark, path).doc_lines)


def party_duplicate_clusters(spark: SparkSession, path: str) -> DataFrame:
    return analytics.party_duplicate_clusters(_t(spark, path).parties)


# Header blocks

def invoice_identity(spark: SparkSession, path: str) -> DataFrame:
    return identity.invoice_identity(_t(spark, path))


def tax_annotations(spark: SparkSession, path: str) -> DataFrame:
    return identity.tax_annotations(_t(spark, path))


# Export

def nest_invoices(spark: SparkSession, path: str) -> DataFrame:
    return render.nest_invoices(_t(spark, path), 2)


def export_rejects(spark: SparkSession, path: str) -> DataFrame:
    return render.export_rejects(_t(spark, path))


def resolve_settings(spark: SparkSession, path: str) -> DataFrame:
    return settings.resolve_settings(_t(spark, path).settings)


# Suggestions

def suggest_gtu_code(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return suggest.suggest_gtu_code(t.products, t.gtu_rules)


def suggest_product_mapping(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    lines_, sup = _delivery(t)
    return suggest.suggest_product_mapping(lines_, sup, t.product_mappings, matching.stock_catalog(t.products))
