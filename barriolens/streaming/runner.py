"""File stream runner with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barriolens.runtime import scratch_scope
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.warehouse import Output, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. By default, the stream processes all available files in one batch and stops."""

    # Maximum number of files per micro-batch.
    files_per_batch: int | None = None
    # If set, keep running and poll for new files at this interval.
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # By default, the file source skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob, which can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def run_stream(
    stream_name: str,
    stream_df: DataFrame,
    tables: Warehouse,
    build_outputs: Callable[[DataFrame], Sequence[Output]],
    pace: TriggerConfig,
) -> None:
    """Run the stream, publishing the result of ``build_outputs`` for each micro-batch.

    The batch ID is committed atomically with the outputs, which makes writes idempotent: when Spark replays a batch
    missing from its commit log, the stored ID shows whether the earlier attempt was already published.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > tables.progress.get(stream_name, -1):
            with scratch_scope(batch_df.sparkSession):
                tables.publish(
                    *build_outputs(batch_df), progress={stream_name: batch_id}
                )
        else:
            # Already published, but the batch must still be evaluated for the state store to advance.
            batch_df.write.save(format="noop", mode="append")

    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{tables.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
