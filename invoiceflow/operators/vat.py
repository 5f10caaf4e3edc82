"""VAT totals: signed lines, per-rate bases, rounded VAT, settlement of
advances, the form's rate buckets and the v1 control block.

Rounding happens once per (document, origin, basis, rate) group, never per
line, and netting against advances happens after rounding. Money stays
``decimal(19,2)`` throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.operators.documents import BACKOFFICE, documents, own_lines, settled_advances
from invoiceflow.sources.tables import Tables

MONEY = "decimal(19,2)"
EXEMPT_RATE = -1

SIGNED_COLUMNS = [
    "doc_id", "source", "origin_doc_id", "origin_line_no", "line_no", "position", "product_id",
    "vat_id", "vat_rate", "vat_symbol", "is_net", "quantity", "net", "gross", "vat", "note",
]


def offset_advance_lines(t: Tables) -> DataFrame:
    """Own lines, plus the negated lines of every advance a back-office invoice settles."""
    lines = own_lines(t)
    own = lines.select(
        "doc_id", "source", F.col("doc_id").alias("origin_doc_id"),
        F.col("line_no").alias("origin_line_no"), "line_no", "position", "product_id", "vat_id",
        "vat_rate", "vat_symbol", "is_net", "quantity", "net", "gross", "vat", "note")
    invoices = t.bo_headers.filter(F.col("doc_type") == "invoice").select("doc_id")
    links = settled_advances(t.bo_headers).join(invoices, "doc_id", "left_semi").select(
        "doc_id", "advance_id")
    adv_lines = lines.filter(F.col("source") == BACKOFFICE).select(
        F.col("doc_id").alias("advance_id"), F.col("line_no").alias("origin_line_no"), "position",
        "product_id", "vat_id", "vat_rate", "vat_symbol", "is_net", "quantity", "net", "gross", "vat",
        "note")
    offsets = links.join(adv_lines, "advance_id").select(
        "doc_id", F.lit(BACKOFFICE).alias("source"), F.col("advance_id").alias("origin_doc_id"),
        "origin_line_no", F.lit(-1).alias("line_no"), "position", "product_id", "vat_id",
        "vat_rate", "vat_symbol", "is_net", (-F.col("quantity")).cast("decimal(19,5)").alias("quantity"),
        (-F.col("net")).cast(MONEY).alias("net"), (-F.col("gross")).cast(MONEY).alias("gross"),
        (-F.col("vat")).cast(MONEY).alias("vat"), F.left(F.col("note"), F.lit(50)).alias("note"))
    return own.unionByName(offsets)


def vat_base(signed: DataFrame) -> DataFrame:
    """Sum per (document, origin, basis, rate id) before VAT is computed."""
    base = F.when(F.col("is_net"), F.col("net")).otherwise(F.col("gross"))
    return (signed.groupBy("doc_id", "source", "origin_doc_id", "is_net", "vat_id")
            .agg(F.count("*").alias("line_count"),
                 F.sum(base).cast(MONEY).alias("base"),
                 F.max("vat_rate").alias("vat_rate"),
                 F.max("vat_symbol").alias("vat_symbol"))
            .select("doc_id", "source", "origin_doc_id", "is_net", "vat_id", "line_count", "base",
                    "vat_rate", "vat_symbol"))


def group_vat(base: F.Column, rate: F.Column, is_net: F.Column) -> F.Column:
    """VAT of one group, rounded half away from zero to cents; exempt gives 0.00."""
    on_net = F.round(base * rate / F.lit(100), 2)
    on_gross = F.round(base * rate / (F.lit(100) + rate), 2)
    return (F.when(rate.isNull(), F.lit(None))
            .when(rate == EXEMPT_RATE, F.lit(0))
            .when(is_net, on_net)
            .otherwise(on_gross)).cast(MONEY)


def vat_summary(base: DataFrame) -> DataFrame:
    vat = group_vat(F.col("base"), F.col("vat_rate"), F.col("is_net"))
    return (base.withColumn("vat", vat).select(
        "doc_id", "source", "origin_doc_id", "is_net", "vat_id", "vat_rate", "vat_symbol", "line_count",
        F.when(F.col("is_net"), F.col("base")).otherwise((F.col("base") - F.col("vat")).cast(MONEY))
        .alias("net"),
        "vat",
        F.when(F.col("is_net"), (F.col("base") + F.col("vat")).cast(MONEY)).otherwise(F.col("base"))
        .alias("gross")))


def document_totals(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("doc_id", "source", "origin_doc_id", "is_net")
            .agg(F.sum("line_count").alias("line_count"),
                 F.sum("net").cast(MONEY).alias("net"),
                 F.sum("vat").cast(MONEY).alias("vat"),
                 F.sum("gross").cast(MONEY).alias("gross"))
            .select("doc_id", "source", "origin_doc_id", "is_net", "line_count", "net", "vat", "gross"))


def settlement_totals(summary: DataFrame) -> DataFrame:
    """Rate rows netted over origins plus one total row per document, in one aggregation."""
    own_count = F.when(F.col("origin_doc_id") == F.col("doc_id"), F.col("line_count")).otherwise(F.lit(0))
    agg = (summary.groupingSets(
        [["doc_id", "source", "is_net", "vat_symbol", "vat_rate"], ["doc_id", "source"]],
        "doc_id", "source", "is_net", "vat_symbol", "vat_rate")
        .agg(F.grouping_id().alias("gid"),
             F.sum(own_count).alias("line_count"),
             F.sum("net").cast(MONEY).alias("net"),
             F.sum("vat").cast(MONEY).alias("vat"),
             F.sum("gross").cast(MONEY).alias("gross")))
    return agg.select(
        "doc_id", "source",
        F.when(F.col("gid") == 0, F.lit("rate")).otherwise(F.lit("total")).alias("level"),
        "is_net", "vat_symbol", "vat_rate", "line_count", "net", "vat", "gross")


def settled_rate_rows(t: Tables) -> DataFrame:
    """The rate rows of :func:`settlement_totals`; a document's lines meet once and are summed up there step by step."""
    summary = vat_summary(vat_base(t.by_document(offset_advance_lines(t))))
    own_count = F.when(F.col("origin_doc_id") == F.col("doc_id"), F.col("line_count")).otherwise(F.lit(0))
    return (summary.groupBy("doc_id", "source", "is_net", "vat_symbol", "vat_rate")
            .agg(F.sum(own_count).alias("line_count"), F.sum("net").cast(MONEY).alias("net"),
                 F.sum("vat").cast(MONEY).alias("vat"), F.sum("gross").cast(MONEY).alias("gross"))
            .select("doc_id", "source", F.lit("rate").alias("level"), "is_net", "vat_symbol", "vat_rate",
                    "line_count", "net", "vat", "gross"))


def vat_buckets(rate_rows: DataFrame) -> DataFrame:
    """Pivot settled rate rows into the form's buckets in one aggregate."""
    r = F.col("vat_rate")
    buckets = {
        "1": r.isin(23, 22),
        "2": r.isin(8, 7),
        "3": r == 5,
        "4": r == EXEMPT_RATE,
    }
    other = r.isNull() | ~(r.isin(23, 22, 8, 7, 5, EXEMPT_RATE))
    aggs = []
    for k, cond in buckets.items():
        aggs.append(F.sum(F.when(cond, F.col("net"))).cast(MONEY).alias(f"p_13_{k}"))
        aggs.append(F.sum(F.when(cond, F.col("vat"))).cast(MONEY).alias(f"p_14_{k}"))
    aggs.append(F.sum(F.when(other, F.col("net"))).cast(MONEY).alias("net_other"))
    aggs.append(F.sum(F.when(other, F.col("vat"))).cast(MONEY).alias("vat_other"))
    aggs.append(F.sum("gross").cast(MONEY).alias("p_15"))
    # A bucket with rows but NULL amounts still reports its sum (NULL); p_14_4 is 0.00 with rows.
    has4 = F.max(F.when(buckets["4"], F.lit(1))).alias("has4")
    out = rate_rows.groupBy("doc_id", "source").agg(*aggs, has4)
    return out.select(
        "doc_id", "source", "p_13_1", "p_14_1", "p_13_2", "p_14_2", "p_13_3", "p_14_3", "p_13_4",
        F.when(F.col("has4") == 1, F.coalesce("p_14_4", F.lit(0).cast(MONEY))).alias("p_14_4"),
        "net_other", "vat_other", "p_15")


def advance_deductions(t: Tables) -> DataFrame:
    from invoiceflow.operators.documents import link_advances
    from pyspark.sql import Window

    la = link_advances(t)
    reason = F.concat(F.lit("Numer faktury zaliczkowej "), F.col("advance_number"),
                      F.lit(", Data wystawienia: "), F.date_format("advance_sold_at", "yyyy-MM-dd"))
    w = Window.partitionBy("doc_id")
    return la.select(
        "doc_id", "advance_id", F.col("advance_total").alias("amount"), reason.alias("reason"),
        F.sum("advance_total").over(w).cast(MONEY).alias("deductions_total"))


def line_control_totals(t: Tables) -> DataFrame:
    """v1 control block: printed line count and own value before advances."""
    docs = documents(t).filter(~F.coalesce(F.col("is_advance"), F.lit(False))).select(
        "doc_id", "source", "is_net", "is_correction")
    lines = own_lines(t)
    per_doc = lines.groupBy("doc_id", "source").agg(
        F.count("*").alias("n"),
        F.sum("net").alias("sum_net"), F.sum("gross").alias("sum_gross"))
    # Positions of back-office corrections that get an added zero before-line.
    per_pos = (lines.filter(F.col("source") == BACKOFFICE)
               .groupBy("doc_id", "position")
               .agg(F.max(F.col("quantity") < 0).alias("has_before")))
    added = per_pos.filter(~F.coalesce("has_before", F.lit(False))).groupBy("doc_id").agg(F.count("*").alias("added"))
    d = docs.join(per_doc, ["doc_id", "source"]).join(added, "doc_id", "left")
    count = F.col("n") + F.when((F.col("source") == BACKOFFICE) & F.col("is_correction"),
                                F.coalesce("added", F.lit(0))).otherwise(F.lit(0))
    value = F.when(F.col("is_net") == F.lit(True), F.col("sum_net")).otherwise(F.col("sum_gross"))
    return d.select("doc_id", "source", count.cast("bigint").alias("line_count"),
                    value.cast(MONEY).alias("lines_value"))


def header_total_mismatches(t: Tables) -> DataFrame:
    sums = own_lines(t).groupBy("doc_id", "source").agg(F.sum("gross").cast(MONEY).alias("lines_gross"))
    docs = documents(t).select("doc_id", "source", "total")
    return (docs.join(sums, ["doc_id", "source"])
            .withColumn("difference", (F.col("total") - F.col("lines_gross")).cast(MONEY))
            .filter(F.col("difference") != 0)
            .select("doc_id", "source", "total", "lines_gross", "difference"))
