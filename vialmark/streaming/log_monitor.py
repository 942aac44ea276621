"""Streaming monitor for the refresh log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vialmark import schemas
from vialmark.monitoring.log_reports import daily_activity
from vialmark.operators.keys import max_row_per_key
from vialmark.operators.spread import broadcast_or_replicate_join
from vialmark.scratch import materialize
from vialmark.sources.tables import TableSpec
from vialmark.sources.warehouse import Warehouse
from vialmark.streaming.deliveries import append_once, start_foreach_batch, rewrite_once

LOG_ACTIVITY = TableSpec("log_activity", schemas.LOG_ACTIVITY)

# Every received version of each log entry, excluding the message.
SEEN_ENTRIES = TableSpec(
    "seen_log_entries", schemas.SEEN_ENTRIES, order_by=("run_day",)
)


def monitor_log(
    log: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain entry, completion and fault counts and the longest run duration per day and type.

    An entry is re-emitted whenever its run saves or the log is compacted. Entries are deduplicated
    by ID, keeping the latest ``completed_at``, so each day in a micro-batch is re-aggregated.
    """
    seen_table = warehouse.table(SEEN_ENTRIES)
    activity_table = warehouse.table(LOG_ACTIVITY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(seen_table, batch_df, batch_id)
        affected_days = materialize(batch_df.select("run_day").distinct())
        entry_versions = broadcast_or_replicate_join(
            seen_table.read(), affected_days, ["run_day"], "left_semi"
        )
        updates_df = daily_activity(
            max_row_per_key(entry_versions, ["id"], by=["completed_at"])
        )

        def merge_activity(existing_df: DataFrame) -> DataFrame:
            return broadcast_or_replicate_join(
                existing_df, affected_days, ["run_day"], "left_anti"
            ).unionByName(updates_df)

        rewrite_once(activity_table, merge_activity, batch_id)

    entries = log.withColumn("run_day", col("started_at").cast("date"))
    checkpoint = warehouse.checkpoint_of("log_entries")
    return start_foreach_batch(
        entries.select(schemas.SEEN_ENTRIES.names), write_batch, checkpoint, every
    )
