"""Printed invoice lines: correction pairs, both form versions and the order
section of advance invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoiceflow.operators.documents import BACKOFFICE, POS, documents, link_corrected_backoffice, own_lines
from invoiceflow.operators.gtu import product_codes
from invoiceflow.functions.forms import ALL_VERSIONS
from invoiceflow.functions.text import null_if_blank
from invoiceflow.sources.tables import Tables

MONEY = "decimal(19,2)"
EXEMPT_LABEL = "zw"

LINE_FIELDS = ["product_id", "name", "unit", "quantity", "vat_rate", "is_net", "net_price", "gross_price",
               "net", "gross", "vat", "pkwiu", "note"]


def rate_label(rate: F.Column) -> F.Column:
    """'zw' for the exempt rate, else the rate truncated to an integer, as text."""
    return F.when(rate == -1, F.lit(EXEMPT_LABEL)).otherwise(rate.cast("int").cast("string"))


def _zero(field: str) -> F.Column:
    """What an added line of a correction has instead of a quantity or an amount."""
    return F.lit(0).cast("decimal(19,5)" if field == "quantity" else MONEY)


def _paired(lines: DataFrame, corrected: F.Column, fields: list[str]) -> DataFrame:
    """``lines`` with a ``role``, where ``corrected`` lines are before/after pairs, ordered and numbered anew.

    The lines of a document, dealt out by ``doc_id`` before, are sorted once, with
    each position's before lines first. So a position whose first line is an
    after line lacks a before line, which is added in front of it.
    """
    order = ["after", "line_no", *fields]
    in_position = Window.partitionBy("doc_id", "corrected", "position").orderBy(*order)
    in_document = Window.partitionBy("doc_id", "corrected").orderBy("position", *order)
    so_far = in_document.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (lines.withColumns({"corrected": corrected, "after": ~F.coalesce(F.col("quantity") < 0, F.lit(False))})
              .withColumn("adds", F.col("corrected") & F.col("after") & (F.row_number().over(in_position) == 1))
              .withColumn("number", F.row_number().over(in_document) + F.sum(F.col("adds").cast("int")).over(so_far))
              .withColumn("added", F.explode(F.when(F.col("adds"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))))
    return placed.withColumns({
        **{f: F.when(F.col("added"), _zero(f)).otherwise(F.col(f)) for f in fields if f in ("quantity", "net", "gross", "vat")},
        "role": F.when(F.col("after") & ~F.col("added"), F.lit("after")).otherwise(F.lit("before")),
        "origin_line_no": F.when(~F.col("added"), F.col("line_no")),
        "line_no": F.when(F.col("corrected"), (F.col("number") - F.col("added").cast("int")).cast("int")).otherwise(F.col("line_no")),
    }).drop("adds", "added", "after", "corrected", "number")


def pair_correction_lines(t: Tables) -> DataFrame:
    """Back-office correction lines as before/after pairs."""
    fields = ["product_id", "name", "unit", "quantity", "net", "gross", "vat"]
    corrections = t.bo_headers.filter(F.col("doc_type") == "correction").select("doc_id")
    lines = (t.doc_lines.filter(F.col("source") == BACKOFFICE).select("doc_id", "line_no", "position", *fields)
             .join(corrections, "doc_id", "left_semi"))
    return _paired(lines.repartition("doc_id"), F.lit(True), fields).select("doc_id", "line_no", "position", "role", "origin_line_no", *fields)


def printed_invoice_lines(t: Tables, versions: tuple[int, ...] = ALL_VERSIONS, ids: DataFrame | None = None) -> DataFrame:
    """Lines as printed in each form version: back-office corrections as pairs, all others as they are.

    ``ids`` (a frame with ``doc_id``) limits them to those documents before any line is moved.
    """
    backoffice = F.col("source") == BACKOFFICE
    # Every header prints the lines once, but advances have no version 1.
    found = documents(t).select("doc_id", "source", "is_correction", "is_advance")
    headers = (t.by_document(found).groupBy("doc_id").agg(
        F.max(backoffice).alias("in_backoffice"), F.max(F.col("source") == POS).alias("in_pos"),
        F.max(backoffice & F.coalesce("is_correction", F.lit(False))).alias("is_correction"),
        F.count_if(F.col("is_advance") == F.lit(False)).cast("int").alias("n1"), F.count("*").cast("int").alias("n2")))
    chosen = t.doc_lines if ids is None else t.doc_lines.join(ids.select("doc_id"), "doc_id", "left_semi")
    coded = (chosen.select("doc_id", "source", "line_no", "position", *LINE_FIELDS)
             .join(product_codes(t), "product_id", "left"))
    lines = (t.by_document(coded).join(headers, "doc_id")
             .where((backoffice & F.col("in_backoffice")) | ((F.col("source") == POS) & F.col("in_pos"))))
    printed = _paired(lines, backoffice & F.col("is_correction"), LINE_FIELDS)
    copies = F.concat(*[F.array_repeat(F.lit(v), F.col(f"n{v}")) for v in versions])
    net = F.col("is_net") == F.lit(True)
    is_v1 = F.col("version") == 1
    return printed.withColumn("version", F.explode(copies)).select(
        "doc_id", "version", "line_no", "name", "unit", F.abs("quantity").cast("decimal(19,5)").alias("quantity"),
        F.when(net, F.col("net_price")).alias("p_9a"),
        F.when(~net, F.col("gross_price")).alias("p_9b"),
        F.when(net, F.col("net")).alias("p_11"),
        F.when(~net, F.col("gross")).alias("p_11a"),
        rate_label(F.col("vat_rate")).alias("p_12"),
        null_if_blank(F.col("pkwiu")).alias("pkwiu"),
        "gtu",
        F.when(is_v1, F.when(F.col("note") != "", F.col("note"))).alias("note"),
        F.when(is_v1 & F.col("name").isNotNull(), F.lit(7)).alias("p_12_procedura"),
        F.when(~is_v1, F.col("product_id")).alias("product_id"))


def order_documents(t: Tables) -> DataFrame:
    """(doc_id) of advance invoices and their corrections, which print an order."""
    def build() -> DataFrame:
        adv = t.bo_headers.filter(F.col("is_advance") == F.lit(True)).select("doc_id")
        adv_ids = adv.withColumnRenamed("doc_id", "original_id")
        corr_of_adv = link_corrected_backoffice(t).join(adv_ids, "original_id", "left_semi").select("doc_id")
        return adv.unionByName(corr_of_adv).distinct()

    return t.derived("order_documents", build)


def advance_orders(t: Tables) -> DataFrame:
    lines = own_lines(t).filter(F.col("source") == BACKOFFICE).join(order_documents(t), "doc_id", "left_semi")
    w = Window.partitionBy("doc_id")
    return lines.select(
        "doc_id", "line_no", "name", "unit", F.abs("quantity").cast("decimal(19,5)").alias("quantity"),
        "net_price", "net", "vat", rate_label(F.col("vat_rate")).alias("p_12"),
        F.sum("gross").over(w).cast(MONEY).alias("order_value"),
        F.count("*").over(w).alias("line_count"))
