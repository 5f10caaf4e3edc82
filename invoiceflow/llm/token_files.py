"""Token ids of documents in Parquet files made for selective reading.

Each file holds a contiguous range of document ids in ascending order: the
document's id, its number of ids, where it starts within the file, and its
ids as a list column. Ids are dictionary-encoded while their dictionary is
small and delta-encoded beyond that; row groups and pages have set sizes, and
the page indexes that Parquet keeps let a reader of some documents skip the
other pages. Readers of the metadata never touch the ids.

Null and empty texts hold the end id alone. Rows with one id stay apart and
lie next to each other, ordered by their text's hash; a null id sorts first.
An empty table gives files without rows. Only the id and text columns are
read, so further columns never clash.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from invoiceflow.llm.batches import WordIds, small_batches
from invoiceflow.session import job_output_dir

#: Bytes of a row group and of a page; version 2 pages allow delta encoding.
LAYOUT = {"parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10, "parquet.dictionary.page.size": 512 << 10,
          "parquet.enable.dictionary": "true", "parquet.writer.version": "v2", "compression": "zstd"}
#: Only white space that the tokenizer itself splits at; other kinds stay within a word and are split there.
BETWEEN = "[ \t\n\r]+"


@lru_cache(maxsize=2)
def _loaded(tokenizer: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker on each core already
    from tokenizers import Tokenizer

    fast = Tokenizer.from_str(tokenizer)
    return WordIds(lambda words: [np.array(x.ids, np.int32)
                                  for x in fast.encode_batch_fast(words, add_special_tokens=False)])


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; an empty one may stand at either end and has no ids."""
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, "[\v\f]")).as_py():
        return pc.split_pattern_regex(texts, BETWEEN)
    return pc.ascii_split_whitespace(texts)  # the same, but faster


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, then ``end_id``, to ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is the JSON of a word-level byte-pair tokenizer: one whose
    tokens never reach across white space.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = _loaded(tokenizer), 0
        for batch in small_batches(batches, "text", 1 << 20):
            ids = known.gathered(_words(batch.column(1)), end_id)
            n = np.diff(ids.offsets.to_numpy())
            starts = start + np.cumsum(n) - n
            start += int(n.sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.int64()),
                                              pa.array(n, pa.int64()), ids],
                                             names=["id", "start_in_file", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    order = ["id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, f"id {kind}, start_in_file long, n_tokens long, ids array<int>")
     .withColumnRenamed("id", id_col).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids of all documents before each.

    Files are numbered in the order of their documents, so the ids before a
    file are summed over one row of metadata per file.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    rows = spark.read.parquet(path).withColumn("part", part)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([r["n"] for r in sizes])]).tolist()
    first = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)],
                                  "part int, before long")
    return (rows.join(F.broadcast(first), "part")  # one row per file
            .withColumn("start", F.col("before") + F.col("start_in_file")).drop("part", "before"))


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, dtype="<u4").tobytes()))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file, by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files of all documents, how many, and their checksum."""
    path = job_output_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_json(), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
