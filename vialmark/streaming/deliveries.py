"""Helpers for file streams, foreachBatch sinks and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vialmark.scratch import scratch_scope
from vialmark.sources.tables import Table


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, reading each file once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's rows and batch ID.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "5 minutes".
    """

    def write_with_cleanup(rows: DataFrame, delivery: int) -> None:
        with scratch_scope():
            write_batch(rows, delivery)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_with_cleanup).trigger(**trigger).start()


def append_once(table: Table, rows: DataFrame, delivery: int) -> list[str]:
    """Append a micro-batch unless it is already committed, and return any new directories."""
    return (
        []
        if table.includes_delivery(delivery)
        else table.append(rows, delivery=delivery)
    )


def rewrite_once(
    table: Table, change: Callable[[DataFrame], DataFrame], delivery: int
) -> None:
    """Rewrite a table with ``change`` unless the micro-batch is already committed."""
    if not table.includes_delivery(delivery):
        table.rewrite(change, delivery=delivery)
