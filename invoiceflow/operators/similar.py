"""Pairs of names that differ by a few typing mistakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoiceflow.functions.text import not_blank

#: As much of an item name as the import keeps.
KEPT = 50


def compared_name(name: Column) -> Column:
    """The form in which names are compared; NULL when nothing is left."""
    short = F.lower(F.rtrim(F.left(name, F.lit(KEPT))))
    return F.when(not_blank(short), short)


def similar_names(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """All pairs (a, b, distance) of names in ``left`` (a) and ``right`` (b) that ``most`` single-character edits turn into each other.

    Names in ``right`` are cut into ``most`` + 1 pieces. Edits can't touch all
    of them, so one piece stands unchanged in the other name, moved by ``most``
    places at the most. Only names that share such a piece are compared.
    """
    parts = most + 1
    size = F.length("b")
    start = lambda i, n: F.floor(i * n / parts).cast("int")
    piece = F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.struct(
        size.alias("size"), i.alias("part"), F.substring(F.col("b"), start(i, size) + 1, start(i + 1, size) - start(i, size)).alias("text")))
    near = F.sequence(F.lit(-most), F.lit(most))
    asked = F.flatten(F.flatten(F.transform(near, lambda d: F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.transform(near, lambda by: F.struct(
        (F.length("a") + d).alias("size"), i.alias("part"),
        F.substring(F.col("a"), F.greatest(start(i, F.length("a") + d) + by, F.lit(0)) + 1,
                    start(i + 1, F.length("a") + d) - start(i, F.length("a") + d)).alias("text")))))))
    pieces = right.select("b").distinct().select("b", F.explode(piece).alias("p"))
    pairs = (left.select("a").distinct().select("a", F.explode(F.array_distinct(asked)).alias("p")).filter("p.size >= 0").join(pieces, "p")
             .select("a", "b", F.levenshtein("a", "b", most).alias("distance")))
    return pairs.filter(F.col("distance") >= 0).distinct()  # -1 stands for more


def match_similar_names(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products whose names are near those of unmatched delivery lines."""
    items = (lines.filter(~F.col("is_matched")).groupBy(compared_name(F.col("item_name")).alias("a")).agg(F.count("*").alias("lines"))
             .filter(F.col("a").isNotNull()))
    products = catalog.select(compared_name(F.col("name")).alias("b"), "product_id", F.col("name").alias("product_name")).filter(F.col("b").isNotNull())
    return (similar_names(items, products).join(items, "a").join(products, "b")
            .select(F.col("a").alias("item_name"), "product_id", "product_name", "distance", "lines"))
