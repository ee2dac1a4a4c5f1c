"""Keep the per-folder manifest choice current while inventory rows stream in.

The choice per folder is three independent maxima (id, projectId,
modifiedOn), so it is a plain streaming aggregation: Spark keeps one state
row per folder in its checkpointed state store, and a late row simply updates
that state.  No watermark is set, so no row is ever dropped for lateness.

Each micro-batch emits the folders it changed (update mode).  ``foreachBatch``
writes them to ``<output>/batch_id=<n>``, replacing that folder, so a batch
replayed after a restart overwrites its own output instead of adding to it.
Because every emitted value only grows, the current choice is the maximum
over all emitted rows per folder (:func:`current_folder_picks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atlasfold.config import DEFAULT_CONFIG, ConsolidationConfig
from atlasfold.operators import discovery
from atlasfold.sources.tables import FILE_VIEW_SCHEMA


def folder_picks_stream(inventory: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming per-folder choice over a stream of inventory rows."""
    candidates = discovery.manifest_candidates(discovery.active_files(inventory, config), config)
    return (
        candidates.where(F.col("parentId").isNotNull())
        .groupBy("parentId")
        .agg(
            F.max("id").alias("manifest_id"),
            F.max("projectId").alias("projectId"),
            F.max("modifiedOn").alias("modifiedOn"),
        )
    )


def read_inventory_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Inventory rows from Parquet files arriving in ``source`` (oldest first)."""
    return (
        spark.readStream.schema(FILE_VIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def start_manifest_discovery(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    files_per_batch: int = 1,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once all files are read."""
    picks = folder_picks_stream(read_inventory_stream(spark, source, files_per_batch), config)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = (
        picks.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_folder_picks(spark: SparkSession, output: str) -> DataFrame:
    """The current choice per folder from everything the stream has emitted."""
    emitted = spark.read.schema(
        "parentId string, manifest_id string, projectId string, modifiedOn timestamp, batch_id long"
    ).parquet(output)
    return emitted.groupBy("parentId").agg(
        F.max("manifest_id").alias("manifest_id"),
        F.max("projectId").alias("projectId"),
        F.max("modifiedOn").alias("modifiedOn"),
    )
