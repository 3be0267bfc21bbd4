"""Landing-zone listings: what files have arrived, how big they are, when they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landed_files(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """List files under ``uri`` with path, size and modification time.

    Uses the binaryFile source but selects only its metadata columns, so Spark
    prunes the ``content`` column and never reads file bodies.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri).select(
        F.col("path"),
        F.col("length").cast("bigint").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def comment_file_listing(batches: DataFrame) -> DataFrame:
    """One row per landed comment file delivery with its size in UTF-8 bytes."""
    return batches.select(
        "batch_id",
        "file_name",
        "arrived_at",
        F.octet_length(F.col("payload")).cast("bigint").alias("bytes"),
    )
