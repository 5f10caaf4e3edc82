"""Streaming twins of the batch jobs: import, receipts, registry upsert and
hourly intake counts. Each ``run_*`` processes everything available and
stops (``availableNow``); run it again on the same checkpoint to resume."""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.functions.text import is_blank
from invoiceflow.operators import matching, receipts, shred
from invoiceflow.operators.documents import documents
from invoiceflow.plans import jobs
from invoiceflow.sources.receipts import decode_receipts, parse_receipts
from invoiceflow.sources.tables import SCHEMAS, Tables
from invoiceflow.streaming.sinks import file_stream, read_sink, write_batch

DELIVERY_SCHEMA = (
    "message_id bigint, position int, line_no int, item_name string, item_unit string, "
    "quantity decimal(19,5), price decimal(19,2), value decimal(19,2), vat_label string, is_net boolean, "
    "product_id int, product_name string, product_unit string, factor decimal(12,4), is_matched boolean, "
    "warehouse_id int, mapping_id int")
PAYLOAD_REJECT_SCHEMA = "message_id bigint, reason string"
RECEIPT_ROW_SCHEMA = (
    "message_id bigint, document_index int, session string, seller_tax_id string, doc_number string, "
    "registry_number string, accepted_at timestamp")
EXPORTED_SCHEMA = "doc_id bigint, exported_at timestamp_ntz"
ACCEPTED_SCHEMA = "doc_id bigint, registry_number string, accepted_at timestamp, session string, message_id bigint"
INTAKE_SCHEMA = "window_start timestamp, type string, messages bigint"
# Rows may be logged this late and still count in their hour.
INTAKE_LATENESS = "72 hours"


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_import_stream(t: Tables, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      as_of: dt.date | None = None) -> None:
    """Import each appended invoice message once: delivery lines and rejects."""
    catalog = matching.stock_catalog(t.products)

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = shred.checked_payloads(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = shred.accepted_payloads(checked)
            sup = shred.suppliers(accepted)
            lines = matching.match_delivery_lines(shred.delivery_lines(accepted), sup, t.parties,
                                                  t.product_mappings, catalog)
            write_batch(lines, f"{sink_dir}/delivery_lines", batch_id)
            write_batch(shred.quarantine_payloads(checked), f"{sink_dir}/rejects", batch_id)
        finally:
            checked.unpersist()

    q = (file_stream(t.spark, source_dir, SCHEMAS["messages"]).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _wait(q)


def import_stream_result(spark: SparkSession, sink_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_sink(spark, f"{sink_dir}/delivery_lines", DELIVERY_SCHEMA),
            read_sink(spark, f"{sink_dir}/rejects", PAYLOAD_REJECT_SCHEMA))


def run_receipt_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Parse each receipt once, however often it is delivered; no watermark, so nothing late is dropped."""
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_receipts(decode_receipts(df)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(receipts.receipt_rows(parsed), f"{sink_dir}/receipt_rows", batch_id)
            write_batch(receipts.receipt_rejects(parsed), f"{sink_dir}/rejects", batch_id)
        finally:
            parsed.unpersist()

    stream = file_stream(spark, source_dir, SCHEMAS["receipts"]).dropDuplicates(["message_id"])
    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    _wait(q)


def receipt_stream_result(spark: SparkSession, sink_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_sink(spark, f"{sink_dir}/receipt_rows", RECEIPT_ROW_SCHEMA),
            read_sink(spark, f"{sink_dir}/rejects", PAYLOAD_REJECT_SCHEMA))


def run_registry_stream(t: Tables, source_dir: str, registry_dir: str, checkpoint_dir: str) -> None:
    """Upsert acceptances into the registry as receipts arrive (each checkpoint is a writer of its own, with a change set per batch)."""
    if jobs.read_registry(t.spark, registry_dir) is None:
        empty = t.spark.createDataFrame([], "doc_id bigint, registry_number string, accepted_at timestamp")
        jobs.upsert_registry(t, registry_dir, empty)

    writer = f"stream-{hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]}"

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = receipts.receipt_rows(parse_receipts(decode_receipts(df)))
        jobs.upsert_registry(t, registry_dir, receipts.mark_accepted(t, rows), writer=writer, change_set=batch_id)

    q = (file_stream(t.spark, source_dir, SCHEMAS["receipts"]).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _wait(q)


def run_intake_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Messages per hour and type; windows stay open for late rows up to the allowed lateness.

    Updated counts of each batch go to the sink; the newest count per window
    is the current one and a window's count is final once the watermark
    passes it.
    """
    counts = (file_stream(spark, source_dir, SCHEMAS["messages"])
              .withWatermark("ts", INTAKE_LATENESS)
              .groupBy(F.window("ts", "1 hour").alias("w"), "type")
              .agg(F.count("*").alias("messages"))
              .select(F.col("w.start").alias("window_start"), "type", "messages"))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, sink_dir, batch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _wait(q)


def intake_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    raw = spark.read.schema(f"{INTAKE_SCHEMA}, batch_id bigint").parquet(sink_dir)
    return (raw.groupBy("window_start", "type")
            .agg(F.max_by("messages", "batch_id").alias("messages")))


def run_answer_streams(t: Tables, exports_dir: str, receipts_dir: str, sink_dir: str, checkpoint_dir: str) -> None:
    """Keep what is known of each document's export and acceptance, as the export log and the receipts grow.

    Both streams only add facts that can be merged in any order, so it does
    not matter how late a receipt comes, how often, or in which batch.
    """
    def exported(df: DataFrame, batch_id: int) -> None:
        first = df.filter(F.col("exported_at").isNotNull()).groupBy("doc_id").agg(F.min("exported_at").alias("exported_at"))
        write_batch(first, f"{sink_dir}/exported", batch_id)

    def accepted(df: DataFrame, batch_id: int) -> None:
        write_batch(receipts.mark_accepted(t, receipts.receipt_rows(parse_receipts(decode_receipts(df)))), f"{sink_dir}/accepted", batch_id)

    for name, folder, table, batch in (("exported", exports_dir, "export_log", exported), ("accepted", receipts_dir, "receipts", accepted)):
        _wait(file_stream(t.spark, folder, SCHEMAS[table]).writeStream.foreachBatch(batch)
              .option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start())


def unanswered_exports(t: Tables, sink_dir: str, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Exported documents without a registry number or an acceptance within ``days``, once these are over at ``as_of`` (UTC).

    Read it again after each run of the streams: an alert is gone when a receipt delivered late has answered it.
    """
    exported = read_sink(t.spark, f"{sink_dir}/exported", EXPORTED_SCHEMA).groupBy("doc_id").agg(F.min("exported_at").alias("exported_at"))
    due = exported.filter(F.col("exported_at") + F.make_dt_interval(F.lit(days)) <= F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    accepted = receipts.best_acceptance(read_sink(t.spark, f"{sink_dir}/accepted", ACCEPTED_SCHEMA)).select("doc_id", "accepted_at")
    open_ = documents(t).filter(is_blank(F.col("registry_number"))).select("doc_id", "source")
    hours = (F.unix_micros("accepted_at") - F.unix_micros(F.concat(F.col("exported_at").cast("string"), F.lit("Z")).cast("timestamp"))) / 3_600_000_000
    return (open_.join(due, "doc_id").join(accepted, "doc_id", "left")
            .filter(F.col("accepted_at").isNull() | (hours > 24 * days)).select("doc_id", "source", "exported_at", "accepted_at"))
