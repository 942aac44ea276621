"""Streaming ingestion and validation of feed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from vialmark import schemas
from vialmark.parallel import run_in_parallel
from vialmark.plans.feed import has_valid_period, rejected_rows, rejection_reason
from vialmark.plans.staging import stage
from vialmark.sources.tables import TableSpec
from vialmark.sources.warehouse import REJECTED_FEED, STAGED_FEED, Warehouse
from vialmark.streaming.deliveries import append_once, start_foreach_batch, rewrite_once

INTAKE_COUNTS = TableSpec("intake_counts", schemas.INTAKE_COUNTS)


def take_in_feed(
    feed: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Stage streamed rows with a valid period, quarantine the rest, and count both by arrival day."""
    write_batch = partial(take_in_delivery, warehouse=warehouse)
    return start_foreach_batch(
        feed, write_batch, warehouse.checkpoint_of("intake"), every
    )


def take_in_delivery(rows: DataFrame, delivery: int, warehouse: Warehouse) -> None:
    """Idempotently write a micro-batch to the staged feed, rejected feed and counts tables."""
    outcome = coalesce(rejection_reason(), lit("accepted")).alias("outcome")
    outcomes = rows.select("updateddate", outcome, lit(1).alias("row_count"))

    def merge_counts(existing_counts: DataFrame) -> DataFrame:
        grouped = existing_counts.unionByName(outcomes).groupBy(
            "updateddate", "outcome"
        )
        return grouped.agg(F.sum("row_count").alias("row_count"))

    run_in_parallel(
        warehouse.spark,
        partial(
            append_once,
            warehouse.table(STAGED_FEED),
            stage(rows.filter(has_valid_period())),
            delivery,
        ),
        partial(
            append_once, warehouse.table(REJECTED_FEED), rejected_rows(rows), delivery
        ),
        partial(rewrite_once, warehouse.table(INTAKE_COUNTS), merge_counts, delivery),
    )
