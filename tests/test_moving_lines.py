"""Lines stay where they are until they move to their document, and no task grows with the tables."""

from __future__ import annotations

from invoiceflow.operators.documents import own_lines, stray_lines
from invoiceflow.sources import tables
from invoiceflow.sources.tables import Tables


def _tables(spark) -> Tables:
    # Made-up keys: document 1 is known to the back office only, 2 to the tills only, 3 to neither.
    lines = [(1, "backoffice"), (1, "backoffice"), (1, "pos"), (2, "pos"), (3, "pos"), (None, "pos"), (2, None)]
    return Tables(spark, frames={
        "doc_lines": spark.createDataFrame(lines, "doc_id bigint, source string"),
        "bo_headers": spark.createDataFrame([(1,)], "doc_id bigint"),
        "pos_register": spark.createDataFrame([(2,), (2,)], "doc_id bigint")})


def test_own_lines_are_chosen_in_place(spark):
    t = _tables(spark)
    want = [(1, "backoffice"), (1, "backoffice"), (2, "pos")]
    assert sorted(map(tuple, own_lines(t).collect())) == want
    t.write_once("stray_lines", lambda: stray_lines(t), small=True)
    chosen = own_lines(t)
    assert sorted(map(tuple, chosen.collect())) == want
    assert "hashpartitioning" not in chosen._jdf.queryExecution().toString()


def test_many_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(tables, "LINES_AT_ONCE", 1)
    t = _tables(spark).with_table("doc_lines", spark.range(2 * usual).withColumnRenamed("id", "doc_id"))
    dealt = t.by_document(t.doc_lines)
    assert dealt.rdd.getNumPartitions() == 2 * usual + 1
    assert dealt.count() == 2 * usual


def test_many_lines_are_not_put_together_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_AT_ONCE", 1)
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(2 * cores).withColumnRenamed("id", "doc_id")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    try:
        assert tables.Tables(spark, frames={"doc_lines": lines}).by_document(lines).rdd.getNumPartitions() == 4 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
