"""Reports for finance and purchasing: turnover, VAT register, supplier
spend, duplicates, price moves, approximate distributions and party clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoiceflow.functions.dates import month_start
from invoiceflow.functions.text import not_blank, strip_id
from invoiceflow.operators.clusters import shared_key_clusters
from invoiceflow.operators.documents import documents
from invoiceflow.operators.parties import till_companies
from invoiceflow.operators.sequence import previous_value
from invoiceflow.sources.tables import Tables

MONEY = "decimal(19,2)"


def document_companies(t: Tables) -> DataFrame:
    """Documents with the company of their till (documents without one are left out)."""
    return documents(t).join(till_companies(t.companies), "till_id")


def customer_turnover_monthly(t: Tables) -> DataFrame:
    d = documents(t).filter(not_blank(F.col("buyer_id")))
    return (d.groupBy("buyer_id", month_start(F.col("issued_at")).alias("month"))
            .agg(F.count("*").alias("documents"),
                 F.count(F.when(F.col("is_correction"), F.lit(1))).alias("corrections"),
                 F.sum("total").cast(MONEY).alias("total")))


def vat_sales_register(t: Tables, rate_rows: DataFrame) -> DataFrame:
    d = (document_companies(t).filter(F.col("issued_at").isNotNull())
         .select("doc_id", "company_id", month_start(F.col("issued_at")).alias("month")))
    return (rate_rows.join(d, "doc_id")
            .groupBy("company_id", "month", "vat_symbol")
            .agg(F.countDistinct("doc_id").alias("document_count"),
                 F.sum("net").cast(MONEY).alias("net"),
                 F.sum("vat").cast(MONEY).alias("vat"),
                 F.sum("gross").cast(MONEY).alias("gross")))


def approx_distinct_buyers_monthly(t: Tables, rsd: float = 0.01) -> DataFrame:
    d = document_companies(t).filter(not_blank(F.col("buyer_id")) & F.col("issued_at").isNotNull())
    return (d.groupBy("company_id", month_start(F.col("issued_at")).alias("month"))
            .agg(F.count("*").alias("documents"),
                 F.approx_count_distinct("buyer_id", rsd).alias("buyers")))


def approx_document_value_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    d = document_companies(t)
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("company_id").agg(F.count("*").alias("documents"), q.alias("q"))
            .select("company_id", "documents",
                    F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90"),
                    F.col("q")[2].cast(MONEY).alias("p99")))


def approx_top_products(doc_lines: DataFrame, share: float = 0.0095) -> DataFrame:
    """Products on more than ``share`` of all lines, with their line counts.

    Counting is a partial (map-side) aggregation keyed by product, so the
    shuffle carries one row per product and partition whatever the skew.
    """
    counts = doc_lines.groupBy("product_id").agg(F.count("*").alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("lines_estimate") > F.col("n") * F.lit(share))
            .select("product_id", "lines_estimate"))


def approx_acceptance_latency(t: Tables, accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    d = document_companies(t).select("doc_id", "company_id", "issued_at")
    issued_utc = F.concat(F.date_format("issued_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")).cast("timestamp")
    hours = (F.unix_micros("accepted_at") - F.unix_micros(issued_utc)) / F.lit(3_600_000_000.0)
    j = (accepted.join(d, "doc_id")
         .filter(F.col("accepted_at").isNotNull() & F.col("issued_at").isNotNull())
         .select("company_id", hours.alias("hours")))
    q = F.percentile_approx("hours", [0.5, 0.95], accuracy)
    return (j.groupBy("company_id").agg(F.count("*").alias("accepted"), q.alias("q"))
            .select("company_id", "accepted", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p95_hours")))


def _pending_ids(registry: DataFrame) -> DataFrame:
    """Distinct ids of documents still pending in ``registry``.

    Joined as an inner join rather than a semi join: Catalyst would push a
    semi join below the union of the two document sources and plan the whole
    registry, receipt decoding included, once per source.
    """
    return registry.filter(F.col("status") == "pending").select("doc_id").distinct()


def pending_submissions(t: Tables, registry: DataFrame) -> DataFrame:
    d = document_companies(t).select("doc_id", "company_id", "issued_at").join(_pending_ids(registry), "doc_id")
    return (d.groupBy("company_id", month_start(F.col("issued_at")).alias("month"))
            .agg(F.count("*").alias("pending"), F.min("issued_at").alias("oldest_issued_at")))


def supplier_spend_monthly(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    s = suppliers.select("message_id", "tax_id", "invoice_date")
    j = lines.join(s, "message_id")
    return (j.groupBy("tax_id", month_start(F.col("invoice_date")).alias("month"))
            .agg(F.countDistinct("message_id").alias("invoices"),
                 F.count("*").alias("lines"),
                 F.sum("value").cast(MONEY).alias("total_value"),
                 F.coalesce(F.sum(F.when(F.col("is_matched"), F.col("value"))), F.lit(0))
                 .cast(MONEY).alias("matched_value")))


def unmatched_items_top(lines: DataFrame, suppliers: DataFrame, top: int = 20) -> DataFrame:
    s = suppliers.select("message_id", "tax_id")
    agg = (lines.filter(F.col("is_matched") == F.lit(False)).join(s, "message_id")
           .groupBy("tax_id", F.lower("item_name").alias("item_name"), F.lower("item_unit").alias("item_unit"))
           .agg(F.count("*").alias("lines"), F.sum("value").cast(MONEY).alias("total_value")))
    order = [F.col("lines").desc(), F.col("total_value").desc_nulls_last(), F.col("tax_id").asc(),
             F.col("item_name").asc(), F.col("item_unit").asc()]
    # The top-k is taken per partition and merged, so only ``top`` rows reach the final ranking.
    best = agg.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "tax_id", "item_name", "item_unit", "lines", "total_value")


def price_change_alerts(lines: DataFrame, suppliers: DataFrame, threshold: float = 0.20) -> DataFrame:
    s = suppliers.select("message_id", "tax_id", "invoice_date")
    j = (lines.filter((F.col("is_matched") == F.lit(True)) & F.col("price").isNotNull())
         .join(s, "message_id"))
    # Split by range so that one supplier-product pair with many deliveries is spread over many tasks.
    order = [F.col("invoice_date").asc_nulls_first(), F.col("message_id").asc(), F.col("position").asc()]
    j = previous_value(j, ["tax_id", "product_id"], order, "price", "previous_price")
    ratio = F.col("price") / F.col("previous_price") - F.lit(1)
    return (j.filter((F.col("previous_price") > 0) & (F.abs(ratio) > F.lit(threshold)))
            .select("tax_id", "product_id", "message_id", "position", "previous_price", "price",
                    ratio.cast("double").alias("change")))


def party_duplicate_clusters(parties: DataFrame) -> DataFrame:
    """Parties linked by a shared tax id, account or email, directly or over other parties."""
    tax = strip_id(F.col("tax_id"))
    account = F.regexp_replace(F.col("account"), " ", "")
    email = F.lower(F.trim(F.col("email")))
    edges = (parties.select(F.col("party_id").alias("id"), F.explode(F.array(
        F.when(not_blank(tax), F.concat(F.lit("t:"), tax)),
        F.when(not_blank(account), F.concat(F.lit("a:"), account)),
        F.when(not_blank(email), F.concat(F.lit("e:"), email)))).alias("key"))
        .filter(F.col("key").isNotNull()))
    labels = shared_key_clusters(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label").filter(F.col("cluster_size") >= 2)
            .select(F.col("id").alias("party_id"), F.col("label").alias("cluster_id"), "cluster_size"))


# Due buckets of purchase invoices, in report order.
DUE_BUCKETS = ("overdue", "due_within_7_days", "due_later", "no_due_date")


def supplier_payment_due(suppliers: DataFrame, numbers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Purchase invoices per supplier and due bucket as of ``as_of``.

    ``suppliers`` has one row per message with tax_id, full_name and
    due_date; ``numbers`` gives each message's invoice_number; ``lines``
    carries each message's line values. An invoice received in several
    messages (same supplier tax id and number) counts once, from its lowest
    message id. Buckets: due before ``as_of`` is overdue, within the seven
    days from ``as_of`` is due soon, later is due later, no date is its own.
    """
    s = suppliers.select("message_id", "tax_id", "full_name", "due_date").join(numbers, "message_id", "left")
    numbered = F.col("tax_id").isNotNull() & F.col("invoice_number").isNotNull()
    # The first message of each numbered invoice; a pre-aggregation, so a supplier
    # with a large share of the invoices is combined map-side before the shuffle.
    first = (s.filter(numbered).groupBy("tax_id", "invoice_number")
             .agg(F.min("message_id").alias("message_id")).select("message_id"))
    kept = s.filter(~numbered).select("message_id").unionByName(first)
    values = lines.groupBy("message_id").agg(F.sum("value").alias("value"))
    inv = (s.join(kept, "message_id", "left_semi").join(values, "message_id", "left"))
    day = F.lit(as_of).cast("date")
    bucket = (F.when(F.col("due_date").isNull(), F.lit(DUE_BUCKETS[3]))
              .when(F.col("due_date") < day, F.lit(DUE_BUCKETS[0]))
              .when(F.col("due_date") < F.date_add(day, 7), F.lit(DUE_BUCKETS[1]))
              .otherwise(F.lit(DUE_BUCKETS[2])))
    return (inv.groupBy("tax_id", bucket.alias("bucket"))
            .agg(F.min("full_name").alias("supplier_name"),
                 F.count("*").alias("invoices"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("value"),
                 F.min("due_date").alias("earliest_due")))


def registry_gaps_by_till(t: Tables, registry: DataFrame) -> DataFrame:
    """Documents still without a registry number per till and issue day, oldest day first
    and documents without an issue time last.

    Shows at which tills and on which days submissions lag, with the value
    that is still unreported. The grouping is combined map-side, so a till
    that issues most documents does not make one long task.
    """
    d = documents(t).select("doc_id", "till_id", "issued_at", "total").join(_pending_ids(registry), "doc_id")
    return (d.groupBy("till_id", F.to_date("issued_at").alias("issue_day"))
            .agg(F.count("*").alias("pending"),
                 F.sum("total").cast(MONEY).alias("pending_value"),
                 F.min("issued_at").alias("oldest_issued_at"))
            .orderBy(F.col("issue_day").asc_nulls_last(), "till_id"))
