"""Ordered neighbours within a key that may be heavily skewed.

A plain ``lag`` over ``Window.partitionBy(keys)`` puts every row of a key into
one task; when one key holds a large share of all rows that task holds that
share. Here the rows are first split into contiguous slices of the global
order (range partitioning on keys plus order columns, which cuts a hot key
into many slices), the neighbour is taken inside each slice, and the first row
of every slice takes the last value of the key's previous slice. The second
step works on one row per slice and key, so no task holds more than one slice.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: ``value`` of the previous row in ``order`` within ``keys``.

    ``order`` must be a total order within each key (ties would make the
    previous row depend on placement). NULL keys form their own group, as in
    a window partition.
    """
    from invoiceflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    # Both uses below must see the same slices, so the numbered rows are written once.
    sliced = (df.repartitionByRange(*[F.col(k) for k in keys], *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    inner = Window.partitionBy("_slice", *keys).orderBy(*order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = sliced.select(
        "*",
        F.lag(F.col(value)).over(inner).alias("_prev_in_slice"),
        F.lag(F.lit(True)).over(inner).isNull().alias("_first"),
        F.last(F.col(value)).over(whole).alias("_slice_last"))
    carry = (marked.filter(F.col("_first"))
             .select("_slice", *keys, "_slice_last")
             .select("_slice", *[F.col(k).alias(f"_k_{k}") for k in keys],
                     F.lag("_slice_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_carry")))
    same_key = functools.reduce(lambda a, b: a & b, [marked[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys])
    joined = marked.join(carry, (marked["_slice"] == carry["_slice"]) & same_key & marked["_first"], "left")
    out = F.when(marked["_first"], carry["_carry"]).otherwise(marked["_prev_in_slice"])
    return joined.select(*[marked[c] for c in df.columns], out.alias(name))
