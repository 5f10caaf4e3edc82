"""Whole jobs that read the input tables, write their outputs under a folder
and return what they wrote, read back.

Outputs are Parquet datasets written with ``overwrite``, so a rerun replaces
them instead of appending. Frames read by several outputs are persisted for
the run and released at the end.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from invoiceflow.functions.dates import month_start
from invoiceflow.functions.text import not_blank
from invoiceflow.operators import analytics
from invoiceflow.operators import documents as docs
from invoiceflow.operators import lines as printed
from invoiceflow.operators import ledger, matching, receipts, render, settings, shred, vat
from invoiceflow.operators.clusters import shared_key_clusters
from invoiceflow.sources.payloads import parse_invoices
from invoiceflow.sources.receipts import decode_receipts, parse_receipts
from invoiceflow.sources.tables import Tables

INVOICE_OUTPUT_SCHEMA = "doc_id bigint, source string, kind string, xml string, issue_month date"


def export_invoices(t: Tables, out_dir: str, version: int = 2, ids: DataFrame | None = None,
                    cash_accounting: bool = False, standing_footer: str | None = None) -> DataFrame:
    """Every document (or every document in ``ids``) to one invoice XML of the
    given form version, plus rejects.

    Writes ``invoices`` partitioned by issue month and ``rejects`` beside it,
    then reads the invoices back and checks that exported plus rejected
    documents account for every selected document exactly once.
    """
    if version not in (1, 2):
        raise ValueError(f"unknown form version {version}")
    spark = t.spark
    rendered = render.render_invoices(render.nest_invoices(
        t, version, ids=ids, cash_accounting=cash_accounting, standing_footer=standing_footer))
    rejects = render.export_rejects(t, ids)  # after the tables that it shares are written
    (rendered.write.mode("overwrite").option("compression", "zstd").partitionBy("issue_month")
     .parquet(f"{out_dir}/invoices"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    back = spark.read.schema(INVOICE_OUTPUT_SCHEMA).parquet(f"{out_dir}/invoices")
    back_rejects = spark.read.parquet(f"{out_dir}/rejects")
    written = back.count()
    rejected = back_rejects.count()
    keys = docs.document_keys(t)
    if ids is not None:
        keys = keys.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    expected = keys.count()
    if written + rejected != expected:
        raise RuntimeError(f"export wrote {written} documents and {rejected} rejects for {expected} documents")
    return back.select("doc_id", "source", "issue_month", "kind", "xml")


def export_from_settings(t: Tables, out_dir: str) -> DataFrame:
    """Both form versions of every document that the location code routes to its
    own source, with cash accounting and the standing footer of the settings table.

    Beside each XML stand its cash-accounting code and its numbers of footers and payment terms.
    """
    chosen = settings.resolve_settings(t.settings).first()
    ids = docs.route_documents(t, chosen.location_code).where("found").select("doc_id")

    def count(tag: str) -> Column:
        return F.size(F.split("xml", f"<{tag}>")) - 1

    parts = []
    for version, term in ((1, "TerminyPlatnosci"), (2, "TerminPlatnosci")):
        written = export_invoices(t, f"{out_dir}/v{version}", version, ids, chosen.cash_accounting == 1, chosen.standing_footer)
        parts.append(written.select(
            "doc_id", "source", F.lit(version).alias("version"), F.regexp_extract("xml", "<P_16>([12])</P_16>", 1).cast("int").alias("p_16"),
            count("StopkaFaktury").alias("footers"), count(term).alias("terms"), "xml"))
    return parts[0].unionByName(parts[1])


def reexport_corrected(t: Tables, out_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """The v2 XML of every document in a correction chain that gained a document after the export at ``since`` (default: the last logged one).

    Chains link corrections and originals of both sources in either direction.
    A document is new when the log has no export of it up to then. Only the
    documents returned are built; once they are logged, the next run has none.
    """
    links = docs.corrected_originals(t).select("doc_id", "original_id")
    chains = shared_key_clusters(links.select(F.explode(F.array("doc_id", "original_id")).alias("id"), F.col("original_id").alias("key")))
    log = t.export_log.filter("form_version = 2")
    last = since or log.agg(F.max("exported_at")).first()[0]
    known = log.filter(F.col("exported_at") <= F.lit(last).cast("timestamp_ntz")).groupBy("doc_id").agg(F.max("exported_at").alias("last_exported_at"))
    members = chains.withColumnRenamed("id", "doc_id")
    members = (members.join(render.export_rejects(t, members).select("doc_id"), "doc_id", "left_anti")
               .join(known, "doc_id", "left"))
    several = chains.groupBy("label").count().filter("count > 1").select("label")
    changed = members.filter(F.col("last_exported_at").isNull()).select("label").distinct().join(several, "label", "left_semi")
    ids = members.join(changed, "label", "left_semi").checkpoint()
    return (export_invoices(t, out_dir, 2, ids).join(ids, "doc_id")
            .select("doc_id", "source", F.col("label").alias("chain_id"), "kind", "last_exported_at", "xml"))


def vat_sales_ledger(t: Tables, out_dir: str) -> DataFrame:
    """Write each company's monthly sales ledger and its control totals; return the ledger.

    ``ledger`` is partitioned by company and month, and a large month is
    written by several tasks. ``totals`` is counted from the ledger as written.
    """
    accepted = receipts.mark_accepted(t, receipts.receipt_rows(receipts.parsed_receipts(t)))
    rows = ledger.vat_sales_ledger(t, vat.vat_buckets(vat.settled_rate_rows(t)), receipts.registry_state(t, accepted))
    (rows.hint("rebalance", F.col("company_id"), F.col("month")).write.mode("overwrite")
     .partitionBy("company_id", "month").parquet(f"{out_dir}/ledger"))
    back = t.spark.read.schema(ledger.LEDGER_SCHEMA).parquet(f"{out_dir}/ledger")
    back = back.select(*[f.split()[0] for f in ledger.LEDGER_SCHEMA.split(", ")])
    ledger.control_totals(back).write.mode("overwrite").parquet(f"{out_dir}/totals")
    return back


def add_buyer_sketches(t: Tables, path: str, months: list[dt.date] | None = None, detail: int = 14) -> None:
    """Keep a sketch of the buyers of each company in each of ``months`` (default: all), to count them together later.

    Only documents of these months are read. A month written again replaces
    itself. A sketch takes 2 ** ``detail`` bytes at most, however many buyers it holds.
    """
    month = month_start(F.col("issued_at"))
    d = analytics.document_companies(t).filter(not_blank(F.col("buyer_id")) & F.col("issued_at").isNotNull())
    if months is not None:
        spans = [(F.col("issued_at") >= F.lit(m).cast("timestamp_ntz")) & (F.col("issued_at") < F.add_months(F.lit(m), 1).cast("timestamp_ntz")) for m in months]
        d = d.filter(functools.reduce(lambda a, b: a | b, spans, F.lit(False)))
    (d.groupBy("company_id", month.alias("month")).agg(F.hll_sketch_agg("buyer_id", detail).alias("buyers"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def active_buyers(spark, path: str, months: int = 12) -> DataFrame:
    """Estimated distinct buyers of each company over the ``months`` up to each month, from the sketches kept at ``path``."""
    kept = spark.read.schema("company_id int, buyers binary, month date").parquet(path)
    later = kept.select("company_id", "buyers", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("month"))
    return (later.join(kept.select("company_id", "month"), ["company_id", "month"], "left_semi")
            .groupBy("company_id", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))


def roundtrip_check(t: Tables, exported: DataFrame) -> DataFrame:
    """Read exported v2 XML back with the import readers and compare lines and values."""
    payloads = exported.select(F.col("doc_id").alias("message_id"), "xml")
    back = shred.delivery_lines(parse_invoices(payloads).withColumn("version", F.lit(2)))
    got = back.groupBy(F.col("message_id").alias("doc_id")).agg(
        F.count("*").alias("lines_in"), F.sum("value").cast("decimal(19,2)").alias("value_in"))
    out = (printed.printed_invoice_lines(t, versions=(2,))
           .groupBy("doc_id").agg(F.count("*").alias("lines_out"),
                                  F.sum(F.coalesce("p_11", "p_11a")).cast("decimal(19,2)").alias("value_out")))
    j = exported.select("doc_id").join(out, "doc_id", "left").join(got, "doc_id", "left")
    lines_out = F.coalesce("lines_out", F.lit(0))
    lines_in = F.coalesce("lines_in", F.lit(0))
    return j.select("doc_id", lines_out.alias("lines_out"), lines_in.alias("lines_in"), "value_out", "value_in",
                    ((lines_out == lines_in) & F.col("value_out").eqNullSafe(F.col("value_in"))).alias("same"))


def import_invoices(t: Tables, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Parse the service log once, write delivery lines, suppliers, catalog and rejects; return a per-payload summary."""
    spark = t.spark
    checked = shred.checked_payloads(t.messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = shred.accepted_payloads(checked)
        catalog = matching.stock_catalog(t.products)
        sup = shred.suppliers(accepted)
        delivery = matching.match_delivery_lines(shred.delivery_lines(accepted), sup, t.parties,
                                                 t.product_mappings, catalog)
        delivery.write.mode("overwrite").parquet(f"{out_dir}/delivery_lines")
        matching.enrich_suppliers(sup, t.parties, as_of).write.mode("overwrite").parquet(f"{out_dir}/suppliers")
        catalog.write.mode("overwrite").parquet(f"{out_dir}/catalog")
        shred.quarantine_payloads(checked).write.mode("overwrite").parquet(f"{out_dir}/rejects")
        status = checked.select("message_id", "version", F.coalesce("reason", F.lit("imported")).alias("status"))
        status.write.mode("overwrite").parquet(f"{out_dir}/status")
    finally:
        checked.unpersist()
    lines_back = spark.read.parquet(f"{out_dir}/delivery_lines")
    counts = lines_back.groupBy("message_id").agg(
        F.count("*").alias("line_count"), F.count(F.when(F.col("is_matched"), 1)).alias("matched_count"))
    sup_back = spark.read.parquet(f"{out_dir}/suppliers").select("message_id", F.col("tax_id").alias("supplier_tax_id"))
    return (spark.read.parquet(f"{out_dir}/status").join(counts, "message_id", "left").join(sup_back, "message_id", "left")
            .select("message_id", "version", "status",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("matched_count", F.lit(0)).cast("bigint").alias("matched_count"),
                    "supplier_tax_id"))


def process_receipts(t: Tables, out_dir: str) -> DataFrame:
    """Decode and parse receipts once; write receipt rows and rejects; return a per-receipt summary."""
    spark = t.spark
    parsed = parse_receipts(decode_receipts(t.receipts)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        receipts.receipt_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/receipt_rows")
        receipts.receipt_rejects(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects")
        receipts.process_receipts_summary(parsed).write.mode("overwrite").parquet(f"{out_dir}/summary")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


# Registry: an upsert table keyed by doc_id. Each writer adds change sets of its
# own. The current row of a document is the best of all its rows: its own number,
# else the earliest acceptance, else pending; the order of writing plays no part.
REGISTRY_SCHEMA = ("doc_id bigint, status string, registry_number string, accepted_at timestamp, "
                   "writer string, change_set bigint")
BATCH_WRITER = "batch"


def _standing() -> F.Column:
    """Smaller for the better row (acceptances without a time last, then the lower number)."""
    kind = F.when(F.col("status") == "existing", 0).when(F.col("status") == "accepted", 1).otherwise(2)
    return F.struct(kind.alias("kind"), F.col("accepted_at").isNull().alias("late"), "accepted_at", "registry_number")


def _registry_rows(spark, path: str) -> DataFrame | None:
    """Every row of every change set; None when nothing was written yet."""
    try:
        raw = spark.read.schema(REGISTRY_SCHEMA).parquet(path)
        raw.limit(1).count()
        return raw
    except AnalysisException:
        return None


def _current(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("doc_id").agg(F.min_by(F.struct("status", "registry_number", "accepted_at"), _standing()).alias("r"))
    return best.select("doc_id", "r.*")


def read_registry(spark, path: str, only: DataFrame | None = None) -> DataFrame | None:
    """Current registry, for the documents in ``only`` (a frame with ``doc_id``) if given.

    The change sets are filtered before they are grouped, so a lookup of a few
    documents does not regroup the whole history.
    """
    raw = _registry_rows(spark, path)
    if raw is not None and only is not None:
        raw = raw.join(only.select("doc_id").distinct(), "doc_id", "left_semi")
    return raw if raw is None else _current(raw)


def upsert_registry(t: Tables, path: str, accepted: DataFrame, writer: str = BATCH_WRITER,
                    change_set: int | None = None) -> DataFrame:
    """Merge documents and acceptances into the registry at ``path``; returns the rows written.

    Written are documents new to the registry, documents that have gained a
    number of their own, and acceptances better than the current row. Merging
    the same again writes nothing. A change set written again by its writer
    replaces itself.
    """
    state = receipts.registry_state(t, accepted)
    raw = _registry_rows(t.spark, path)
    number = change_set or 0
    if raw is None:
        rows = state
    else:
        if change_set is None:
            number = (raw.where(F.col("writer") == writer).agg(F.max("change_set")).first()[0] or 0) + 1
        others = raw.where((F.col("writer") != writer) | (F.col("change_set") != number))
        known = others.select("doc_id").distinct()
        numbered = others.where("status = 'existing'").select("doc_id").distinct()
        taken = state.where("status = 'accepted'")
        before = _current(others.join(taken.select("doc_id"), "doc_id", "left_semi")).select("doc_id", _standing().alias("before"))
        rows = (state.where("status = 'pending'").join(known, "doc_id", "left_anti")
                .unionByName(state.where("status = 'existing'").join(numbered, "doc_id", "left_anti"))
                .unionByName(taken.withColumn("now", _standing()).join(before, "doc_id", "left")
                             .where("before is null or now < before").drop("now", "before")))
    (rows.withColumns({"writer": F.lit(writer), "change_set": F.lit(number).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("writer", "change_set").parquet(path))
    return rows


def compact_registry(spark, path: str, out_path: str) -> DataFrame:
    """Write the current registry at ``path`` as a single change set at ``out_path``.

    Reading the compacted table groups one row per document instead of the
    whole history, and later upserts continue from it. ``path`` is left as it
    is. Returns the compacted table.
    """
    current = read_registry(spark, path)
    if current is None:
        raise ValueError(f"no registry at {path}")
    (current.withColumns({"writer": F.lit("compacted"), "change_set": F.lit(0).cast("bigint")})
     .write.mode("overwrite").partitionBy("writer", "change_set").parquet(out_path))
    return read_registry(spark, out_path)


def registry_merge(t: Tables, path: str) -> DataFrame:
    """Upsert the acceptances of all receipts into the registry and return the current table."""
    rows = receipts.receipt_rows(parse_receipts(decode_receipts(t.receipts)))
    upsert_registry(t, path, receipts.mark_accepted(t, rows))
    return read_registry(t.spark, path)
