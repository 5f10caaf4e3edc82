"""Checks of the sales documents: advances settled never or twice, and gaps in the numbering of tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoiceflow.functions.text import null_if_blank
from invoiceflow.operators.documents import correction_chain_final
from invoiceflow.operators.sequence import previous_value
from invoiceflow.sources.tables import Tables

MONEY = "decimal(19,2)"
#: Numbers in a block of the till audit; a task looks at one till's numbers of one block.
BLOCK = 1 << 16


def advance_settlement_check(t: Tables) -> DataFrame:
    """Advance invoices that no invoice settles, or more than one, with the amount received after corrections."""
    invoices = t.bo_headers.filter(F.col("doc_type") == "invoice")
    advances = invoices.filter(F.col("is_advance")).select("doc_id", null_if_blank(F.col("buyer_id")).alias("buyer_id"), "issued_at", "total")
    named = (invoices.select(F.col("doc_id").alias("by"), F.explode("advances").alias("a")).select("by", F.col("a.advance_id").alias("doc_id"))
             .filter(F.col("by") != F.col("doc_id")))
    settled = named.distinct().groupBy("doc_id").agg(F.count("*").alias("settled_by"))
    found = (advances.join(settled, "doc_id", "left").withColumn("settled_by", F.coalesce("settled_by", F.lit(0).cast("long")))
             .filter(F.col("settled_by") != 1))
    later = (correction_chain_final(t).filter(F.col("doc_id") != F.col("root_id")).select("doc_id", "root_id")
             .join(t.bo_headers.select("doc_id", "total"), "doc_id").groupBy(F.col("root_id").alias("doc_id")).agg(F.sum("total").alias("changes")))
    return found.join(later, "doc_id", "left").select(
        "doc_id", "buyer_id", "issued_at", "settled_by", F.when(F.col("settled_by") == 0, "open").otherwise("settled_twice").alias("status"),
        (F.col("total") + F.coalesce("changes", F.lit(0))).cast(MONEY).alias("balance"))


def till_number_runs(pos_register: DataFrame, block: int = BLOCK) -> DataFrame:
    """Runs of consecutive document numbers on each till, with the numbers missing before each run and those used twice.

    Runs are found within blocks of numbers, and only runs that reach the edge
    of a block are joined to others, so a till with most of the documents is
    spread over many tasks.
    """
    numbers = (pos_register.groupBy("till_id", F.col("link_no").alias("no")).agg(F.count("*").alias("documents"))
               .withColumn("block", F.floor(F.col("no") / block)))
    place = F.row_number().over(Window.partitionBy("till_id", "block").orderBy("no"))
    sums = [F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no"),
            F.sum("documents").alias("documents"), F.sum("repeated").alias("repeated")]
    runs = (numbers.select("till_id", "block", F.col("no").alias("first_no"), F.col("no").alias("last_no"), "documents",
                           (F.col("documents") > 1).cast("long").alias("repeated"), (F.col("no") - place).alias("run"))
            .groupBy("till_id", "block", "run").agg(*sums))
    at_edge = (F.pmod("first_no", F.lit(block)) == 0) | (F.pmod(F.col("last_no") + 1, F.lit(block)) == 0)
    in_order = Window.partitionBy("till_id").orderBy("first_no")  # two rows for each block at most
    new = F.coalesce(F.col("first_no") > F.lag("last_no").over(in_order) + 1, F.lit(True)).cast("long")
    joined = (runs.filter(at_edge).withColumn("new", new).withColumn("run", F.sum("new").over(in_order))
              .groupBy("till_id", "run").agg(*sums).drop("run"))
    whole = runs.filter(~at_edge).select(*joined.columns).unionByName(joined)
    before = previous_value(whole, ["till_id"], [F.col("first_no")], "last_no", "previous")
    return before.select("till_id", "first_no", "last_no", "documents", "repeated",
                         F.coalesce(F.col("first_no") - F.col("previous") - 1, F.lit(0)).cast("long").alias("missing_before"))
