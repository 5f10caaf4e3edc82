"""The skew-split previous-row operator equals a direct walk over sorted rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from invoiceflow.operators.sequence import previous_value


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot key with most rows, a few small keys, a NULL key and NULL values and dates.
    for i in range(4000):
        rows.append(("hot", 1, None if i % 97 == 0 else 20 + i % 30, i, i % 3, None if i % 50 == 0 else i * 1.5))
    for k in range(20):
        for i in range(rng.randint(1, 6)):
            rows.append((f"k{k}", k % 3, rng.randint(1, 40), 10_000 + k * 10 + i, 0, float(rng.randint(1, 99))))
    for i in range(5):
        rows.append((None, 2, i, 20_000 + i, 0, float(i)))
    rng.shuffle(rows)
    return rows


def _walk(rows):
    def sort_key(r):
        return (r[2] is not None, r[2] or 0, r[3], r[4])

    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for group in groups.values():
        prev = None
        for n, r in enumerate(sorted(group, key=sort_key)):
            out[(r[3], r[4])] = prev if n else None
            prev = r[5]
    return out


def test_previous_value_matches_walk(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "tax_id string, product_id int, day int, message_id long, position int, "
                                     "price double")
    order = [F.col("day").asc_nulls_first(), F.col("message_id").asc(), F.col("position").asc()]
    # Small input would be merged into one slice; keep the slices apart so the hot key spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sliced = df.repartitionByRange("tax_id", "product_id", *order).withColumn("s", F.spark_partition_id())
        assert sliced.filter(F.col("tax_id") == "hot").select("s").distinct().count() > 1
        got = {(r["message_id"], r["position"]): r["prev"]
               for r in previous_value(df, ["tax_id", "product_id"], order, "price", "prev").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    coalesced = previous_value(df, ["tax_id", "product_id"], order, "price", "prev").collect()
    assert {(r["message_id"], r["position"]): r["prev"] for r in coalesced} == got
    assert len(got) == len(rows)
    assert got == _walk(rows)
