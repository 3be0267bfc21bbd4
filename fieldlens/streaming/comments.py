"""Continuous ingestion of landed comment files, exactly once per file name.

Source: a landing folder of Parquet files whose rows are comment-file deliveries
(batch_id, file_name, arrived_at, payload). Files are picked up in arrival order.

* Every loaded file name stays in the checkpointed state store, so a redelivery is
  skipped however late it comes, across stops and restarts. The state is one small row per
  distinct file name. Of deliveries that arrive together, the lowest batch id counts.
* Payloads are parsed into VARIANT; a payload that is not a JSON array becomes a
  quarantine row (``reason`` set, no comment) in the same output.
* The Parquet file sink commits each micro-batch through its metadata log, and the
  checkpoint records source offsets, so a restart resumes without losing or
  repeating a file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from fieldlens.sources import comments as cm

BATCH_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("file_name", StringType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("payload", StringType()),
])


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The streamed deliveries without those whose file name was met before."""

    def first(_, batches, state):
        if not state.exists:
            state.update((True,))
            rows = pd.concat([batch.nsmallest(1, "batch_id") for batch in batches])
            yield rows.nsmallest(1, "batch_id")

    return deliveries.groupBy("file_name").applyInPandasWithState(
        first, BATCH_SCHEMA, "met boolean", "append", GroupStateTimeout.NoTimeout
    )


def landed_comment_stream(
    spark: SparkSession, landing_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming rows of one landed element (or one quarantined file) each."""
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    deliveries = reader.parquet(landing_dir)
    parsed = cm.parse_payloads(first_deliveries(deliveries))
    reason = F.when(F.col("elements").isNull(), cm.quarantine_reason())
    rows = parsed.withColumn("reason", reason).select(
        "file_name", "batch_id", "arrived_at", F.posexplode_outer("elements").alias("element_index", "v"), "reason"
    )
    return rows.where("element_index IS NOT NULL OR reason IS NOT NULL")  # an empty array has neither


def start_comment_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what has landed and stops."""
    writer = (
        landed_comment_stream(spark, landing_dir, file_glob, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_comments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Typed comments from the ingest output (committed files only)."""
    raw = spark.read.parquet(output_dir).where(F.col("reason").isNull())
    return cm.typed_comments(raw)


def ingest_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Quarantined deliveries recorded by the ingest."""
    return spark.read.parquet(output_dir).where(F.col("reason").isNotNull()).select(
        "batch_id", "file_name", "arrived_at", "reason"
    )
