"""Documents made ready for training: known language, no copies, no benchmark passages, encoded.

Each stage takes (spark, documents, folder of tables) and returns what goes
on. Documents with missing values go through every stage; a document without
text has no language and leaves at the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoiceflow.llm.components import written
from invoiceflow.llm.contamination import find_contamination
from invoiceflow.llm.exact import exact_copies
from invoiceflow.llm.language import UNKNOWN, predict_language, train_language_model
from invoiceflow.llm.near import near_copies
from invoiceflow.llm.pieces import decode_pieces, encode_pieces, model_bytes


def apart(docs: DataFrame) -> DataFrame:
    """The documents with names of their own for all columns, so that none clashes with a column that a stage adds."""
    return docs.withColumnsRenamed({c: f"kept_{c}" for c in docs.columns})


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents under their own names again."""
    return found.select(*[F.col(f"kept_{c}").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: those with any word."""
    rows = apart(docs)
    found = predict_language(rows, train_language_model(docs), text_col="kept_text", keep=tuple(rows.columns))
    return restored(found.where(F.col("lang_pred") != UNKNOWN), docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the largest id."""
    rows = apart(docs)
    return restored(exact_copies(rows, id_col="kept_doc_id", text_col="kept_text", keep=tuple(c for c in rows.columns if c != "kept_doc_id")).where("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = written(apart(docs).withColumn("row", F.monotonically_increasing_id()), "pipeline_rows")
    first = near_copies(rows, id_col="row", text_col="kept_text").where("row = component_id").select("row")
    return restored(rows.join(first, "row", "left_semi"), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = apart(docs)
    return restored(find_contamination(rows, benchmark, keep=tuple(rows.columns), text_col="kept_text").where(F.size("spans") == 0), docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id and piece ids, with the text that they decode to."""
    model = model_bytes()
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
