"""Suggestions learnt from the catalog: goods-group codes for products that
have no rule, and catalog products for purchase items that nothing matches.

Both score candidates by the words they share with labelled examples, as
joins and aggregations on (word, label) counts. The counts are bounded by the
dictionaries (products, codes, mappings), so a common word fans out to at most
the labels it was seen with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoiceflow.operators.gtu import product_gtu


def words(text: Column) -> Column:
    """Distinct lower-case words of letters or digits."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda w: w != ""))


def suggest_gtu_code(products: DataFrame, gtu_rules: DataFrame) -> DataFrame:
    """For each product without a code: the code whose labelled products share most of its words.

    score = sum over shared words of P(code | word) among labelled products;
    the product's group counts as one more word.
    """
    codes = product_gtu(products, gtu_rules).filter(F.col("gtu").isNotNull())
    feats = products.select("product_id", "name", F.concat(
        words(F.col("name")), F.array(F.concat(F.lit("group:"), F.col("group_id").cast("string")))).alias("w"))
    labelled = (feats.join(codes, "product_id")
                .select("gtu", F.explode("w").alias("word")))
    word_code = labelled.groupBy("word", "gtu").agg(F.count("*").alias("n"))
    word_all = labelled.groupBy("word").agg(F.count("*").alias("total"))
    p = word_code.join(word_all, "word").select("word", "gtu", (F.col("n") / F.col("total")).alias("p"))
    todo = feats.join(codes, "product_id", "left_anti")
    scored = (todo.select("product_id", "name", F.explode("w").alias("word"))
              .join(p, "word")
              .groupBy("product_id", "name", "gtu")
              .agg(F.sum("p").alias("score"), F.count("*").alias("shared_words")))
    best = scored.groupBy("product_id", "name").agg(
        F.max(F.struct("score", F.col("shared_words"), F.lit(0) - F.length("gtu"), F.col("gtu"))).alias("b"))
    return best.select("product_id", "name", F.col("b.gtu").alias("suggested_gtu"),
                       F.round(F.col("b.score"), 6).alias("score"), F.col("b.shared_words").alias("shared_words"))


def suggest_product_mapping(delivery: DataFrame, suppliers: DataFrame, product_mappings: DataFrame,
                            catalog: DataFrame) -> DataFrame:
    """For each unmatched (supplier, item, unit): the catalog product sharing the rarest words.

    Examples are the catalog names and the item names of existing mappings;
    each shared word adds log(products / products with the word); the highest
    score wins, then the lowest product id.

    An item's scores depend only on its set of words, and a product's only on
    its own. Each distinct item set is scored once against each distinct
    product set that shares a word with it (lowest product id per set).
    """
    examples = (catalog.select("product_id", F.col("name").alias("text"))
                .unionByName(product_mappings.join(catalog.select("product_id"), "product_id")
                             .select("product_id", F.col("item_name").alias("text"))))
    word_product = (examples.select("product_id", F.explode(words(F.col("text"))).alias("word"))
                    .distinct())
    n_products = catalog.agg(F.count("*").alias("n_products"))
    vocab = (word_product.groupBy("word").agg(F.count("*").alias("df"))
             .crossJoin(F.broadcast(n_products))
             .select("word", F.log(F.col("n_products") / F.col("df")).alias("idf")))
    items = (delivery.filter(F.col("is_matched") == F.lit(False))
             .join(suppliers.select("message_id", "tax_id"), "message_id")
             .groupBy("tax_id", F.lower("item_name").alias("item_name"), F.lower("item_unit").alias("item_unit"))
             .agg(F.count("*").alias("lines")))
    # One join key per item; a struct key also joins items whose tax id or unit is NULL.
    item = F.struct("tax_id", "item_name", "item_unit", "lines").alias("item")
    item_words = items.select(item, F.explode(words(F.col("item_name"))).alias("word")).join(vocab, "word")
    # Scores are rounded so that equal sums added in another order still tie.
    score = F.round(F.sum("idf"), 9).alias("score")

    item_sets = item_words.groupBy("item").agg(F.array_sort(F.collect_set("word")).alias("item_set"))
    product_sets = (word_product.groupBy("product_id").agg(F.array_sort(F.collect_set("word")).alias("product_set"))
                    .groupBy("product_set").agg(F.min("product_id").alias("product_id")))
    scored = (item_sets.select("item_set").distinct().select("item_set", F.explode("item_set").alias("word"))
              .join(product_sets.select("product_id", F.explode("product_set").alias("word")), "word").join(vocab, "word")
              .groupBy("item_set", "product_id").agg(score, F.count("*").alias("shared_words")))
    best_of_set = scored.groupBy("item_set").agg(
        F.max(F.struct("score", F.lit(0) - F.col("product_id"), "product_id", "shared_words")).alias("b"))
    best = item_sets.join(best_of_set, "item_set")
    names = catalog.select("product_id", F.col("name").alias("product_name"))
    return (best.select("item.*", F.col("b.product_id").alias("product_id"),
                        F.round(F.col("b.score"), 6).alias("score"), F.col("b.shared_words").alias("shared_words"))
            .join(names, "product_id")
            .select("tax_id", "item_name", "item_unit", "lines", "product_id", "product_name", "score",
                    "shared_words"))
