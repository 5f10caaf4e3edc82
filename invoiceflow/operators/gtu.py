"""Goods-group (GTU) codes of document lines.

Rules name a product or a product group. Matching is resolved once per
product, on the two small dictionaries, and only then joined to the lines,
so the line table is read once and never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.operators.documents import own_lines
from invoiceflow.functions.text import not_blank
from invoiceflow.sources.tables import Tables


def product_rules(products: DataFrame, gtu_rules: DataFrame) -> DataFrame:
    """(product_id, rule_id, level, code); a rule matching both ways is kept as product level."""
    by_product = (gtu_rules.filter(F.col("product_id").isNotNull())
                  .select("product_id", "rule_id", F.lit("product").alias("level"), "code", F.lit(0).alias("rank")))
    by_group = (products.select("product_id", "group_id")
                .join(gtu_rules.filter(F.col("group_id").isNotNull()).select("group_id", "rule_id", "code"), "group_id")
                .select("product_id", "rule_id", F.lit("group").alias("level"), "code", F.lit(1).alias("rank")))
    both = by_product.unionByName(by_group)
    return (both.groupBy("product_id", "rule_id")
            .agg(F.min(F.struct("rank", "level", "code")).alias("m"))
            .select("product_id", "rule_id", "m.level", "m.code"))


def product_gtu(products: DataFrame, gtu_rules: DataFrame) -> DataFrame:
    """(product_id, gtu): lowest non-blank product-level code, else lowest group-level code."""
    r = product_rules(products, gtu_rules).filter(not_blank(F.col("code")))
    return (r.groupBy("product_id")
            .agg(F.min(F.when(F.col("level") == "product", F.col("code"))).alias("p"),
                 F.min(F.when(F.col("level") == "group", F.col("code"))).alias("g"))
            .select("product_id", F.coalesce("p", "g").alias("gtu")))


def product_codes(t: Tables) -> DataFrame:
    """The code of each product that has one."""
    return t.derived("product_codes", lambda: product_gtu(t.products, t.gtu_rules))


def gtu_matches(t: Tables) -> DataFrame:
    lines = own_lines(t).select("doc_id", "line_no", "product_id")
    rules = product_rules(t.products, t.gtu_rules)
    return lines.join(rules, "product_id", "left").select(
        "doc_id", "line_no", "product_id", "rule_id", "level", "code")


def assign_gtu(t: Tables) -> DataFrame:
    lines = own_lines(t).select("doc_id", "line_no", "product_id")
    return (lines.join(product_gtu(t.products, t.gtu_rules), "product_id", "left")
            .select("doc_id", "line_no", "gtu"))
