"""Batch-partitioned Parquet sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id``, replacing an earlier attempt of it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a sink holds (without the batch column); empty when nothing was written yet."""
    full = f"{schema}, batch_id bigint"
    try:
        df = spark.read.schema(full).parquet(path)
        df.limit(1).count()
    except AnalysisException:
        df = spark.createDataFrame([], full)
    return df.drop("batch_id")


def file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1000) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
