"""Record job runs in the refresh log."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vialmark import schemas
from vialmark.functions.dates import timestamp_ntz_literal
from vialmark.monitoring.entries import (
    COMPLETED,
    FAILED,
    MANUAL,
    STARTED,
    format_run_tag,
)
from vialmark.scratch import create_literal_df
from vialmark.sources.tables import Version
from vialmark.sources.warehouse import LOG, Warehouse


class RunLog:
    """Log entries for a single run. Saving never modifies the entries of other runs.

    Saves use optimistic concurrency. On its first save, an entry is assigned an id greater than
    any in the log version being replaced. If another run commits first, the save is retried
    with new ids.
    """

    def __init__(
        self, warehouse: Warehouse, run_time: datetime, refresh_type: str = MANUAL
    ):
        self._table = warehouse.table(LOG)
        self._run_time = run_time
        self._refresh_type = refresh_type
        self._clock_at_start = time.monotonic()
        self._entries: list[dict[str, object]] = []
        self._saved_ids: list[int] = []
        self._saved_folders: list[str] = []
        self._saved_version: int | None = None
        self._greatest_id = 0

    @property
    def first_id(self) -> int:
        """The id of the first entry, which is also the run id. Only available after saving."""
        return self._saved_ids[0]

    def elapsed_seconds(self) -> float:
        return time.monotonic() - self._clock_at_start

    def now(self) -> datetime:
        """Return the run's start time plus the elapsed time, truncated to whole seconds."""
        return self._run_time + timedelta(seconds=int(self.elapsed_seconds()))

    def add(self, status: str, message: str, *, ended: bool = False) -> None:
        """Add an entry with the run's start time. If ``ended``, set ``completed_at`` to now."""
        self._entries.append(
            {
                "refresh_type": self._refresh_type,
                "status": status,
                "message": (
                    format_run_tag(self.first_id) + message
                    if self._saved_ids
                    else message
                ),
                "started_at": self._run_time,
                "completed_at": self.now() if ended else None,
            }
        )

    def amend(self, **updates: object) -> None:
        """Update columns of the run's first entry."""
        self._entries[0].update(updates)

    def close(self, **updates: object) -> None:
        """Apply ``updates`` to the run's first entry, set its ``completed_at`` to now, and save."""
        self.amend(**updates, completed_at=self.now())
        self.save()

    @contextmanager
    def logging_failure_of(self, work: str) -> Iterator[None]:
        """If the block raises, add a failure entry, close the run and re-raise."""
        try:
            yield
        except Exception as error:
            self.add(FAILED, f"{work} stopped: {error}", ended=True)
            self.close()
            raise

    def save(self) -> None:
        # Retry on conflict. A conflict means another save succeeded, so some run always progresses.
        while True:
            with suppress(FileExistsError):
                return self._save_after(self._version_to_replace())

    def _version_to_replace(self) -> Version:
        version = self._table.version()
        if not set(self._saved_folders) <= set(version.folders):
            # The log was rewritten, so this run's entries now share files with those of other runs.
            self._table.rewrite(
                lambda log_df: log_df.filter(~col("id").isin(self._saved_ids))
            )
            self._saved_folders, version = [], self._table.version()
        return version

    def _save_after(self, version: Version) -> None:
        max_id = self._greatest_id
        if version.number != self._saved_version:
            max_id = max(max_id, self._table.read().agg(F.max("id")).first()[0] or 0)
        n_new = len(self._entries) - len(self._saved_ids)
        ids = [*self._saved_ids, *range(max_id + 1, max_id + 1 + n_new)]
        records = [
            {**entry, "id": entry_id} for entry, entry_id in zip(self._entries, ids)
        ]
        entries_df = create_literal_df(
            self._table.spark, records, schemas.LOG_WITH_ROW_COUNTS
        ).coalesce(1)
        folders = self._table.append(
            entries_df, supersedes=self._saved_folders, after=version
        )
        self._saved_ids, self._saved_folders = ids, folders
        self._saved_version, self._greatest_id = version.number + 1, max_id + n_new


@contextmanager
def logged_run(
    warehouse: Warehouse, run_time: datetime, refresh_type: str, work: str
) -> Iterator[RunLog]:
    """Track the block in one log entry, saved as started and then marked completed or failed."""
    run_log = RunLog(warehouse, run_time, refresh_type)
    run_log.add(STARTED, f"{work} begun")
    run_log.save()
    try:
        yield run_log
    except Exception as error:
        run_log.close(status=FAILED, message=f"{work} stopped: {error}")
        raise
    run_log.close(status=COMPLETED)


def close_run(
    warehouse: Warehouse,
    run_id: int,
    status: str,
    message: str,
    completed_at: datetime,
    row_counts: Mapping[str, int] | None = None,
) -> None:
    """Update the log entry of an earlier run, such as one that was killed, with its outcome.

    ``row_counts`` is keyed by log column name. Columns no longer in the log's schema are ignored.
    """
    updates = {
        "status": lit(status),
        "message": lit(message),
        "completed_at": timestamp_ntz_literal(completed_at),
        **{name: lit(count) for name, count in (row_counts or {}).items()},
    }

    def update_entry(log_df: DataFrame) -> DataFrame:
        is_target_run = col("id") == run_id
        if log_df.filter(is_target_run).isEmpty():
            raise LookupError(f"The refresh log has no entry {run_id}")
        return log_df.withColumns(
            {
                name: when(is_target_run, value).otherwise(col(name))
                for name, value in updates.items()
                if name in log_df.columns
            }
        )

    warehouse.table(LOG).rewrite(update_entry)
