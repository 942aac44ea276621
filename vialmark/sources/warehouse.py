"""The tables maintained by the jobs, stored under a single warehouse directory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialmark import schemas
from vialmark.folders import Folder
from vialmark.schemas import CODE_KEY, MONTH_KEY, PERIOD_KEY, PRICE_TYPES, QUARTER_KEY
from vialmark.sources.tables import Table, TableSpec, Version

SNAPSHOT = TableSpec("snapshot", schemas.SNAPSHOT, keys=MONTH_KEY, order_by=MONTH_KEY)
HISTORY = TableSpec(
    "history", schemas.HISTORY, keys=QUARTER_KEY, order_by=QUARTER_KEY, by_quarter=True
)
CURRENT_MONTH = TableSpec("current_month", schemas.CURRENT_MONTH, keys=MONTH_KEY)
LOG = TableSpec("refresh_log", schemas.LOG_WITH_ROW_COUNTS, keys=("id",))
MIGRATED_LOG = TableSpec(LOG.name, schemas.LOG, keys=LOG.keys)

CONSOLIDATED = TableSpec(
    "consolidated", schemas.CONSOLIDATED, keys=CODE_KEY, order_by=CODE_KEY
)
SERIES = {
    name: TableSpec(
        f"{name}_series", schemas.SERIES, order_by=PERIOD_KEY, in_ranges=True
    )
    for name in PRICE_TYPES
}
UNIFIED = TableSpec("unified", schemas.UNIFIED, order_by=PERIOD_KEY, in_ranges=True)
REPORT_TABLES = (CONSOLIDATED, *SERIES.values(), UNIFIED)
UNIFIED_DEFECTS = TableSpec("unified_defects", schemas.UNIFIED_DEFECTS)
DRUG_CLASSES = TableSpec("drug_classes", schemas.DRUG_CLASSES, keys=CODE_KEY)

LOADED_FEED = TableSpec("loaded_feed", schemas.LOADED_FEED, by_quarter=True)
REJECTED_LINES = TableSpec("rejected_lines", schemas.REJECTED_LINES)
STAGED_FEED = TableSpec("staged_feed", schemas.STAGED, by_quarter=True)
REJECTED_FEED = TableSpec("rejected_feed", schemas.REJECTED_FEED)

# Number of recent backups that can be restored. Their directories are not listed as unused.
BACKUP_RETENTION_COUNT = 7


class Warehouse:
    """A directory of versioned tables.

    ``seed_paths`` maps table names to paths of read-only Parquet data to initialize them from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed_paths: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.initial = dict(seed_paths or {})

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{spec.name}",
            spec,
            self.initial.get(spec.name, ()),
        )

    def has(self, specs: Iterable[TableSpec]) -> bool:
        return all(self.table(spec).exists() for spec in specs)

    def read(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Read each table's current version, keyed by name. Later writes don't affect the result."""
        return {spec.name: self.table(spec).read() for spec in specs}

    def back_up(self, specs: Iterable[TableSpec]) -> int:
        """Record the tables' current versions as a new backup and return its ID.

        Data files are immutable, so no rows are copied and the cost is independent of table size.
        """
        backup_id = self.last_backup() + 1
        versions = {spec.name: asdict(self.table(spec).version()) for spec in specs}
        self._backups.publish_text(f"{backup_id:010d}.json", json.dumps(versions))
        return backup_id

    def last_backup(self) -> int:
        """Return the latest backup ID, or 0 if there are no backups."""
        return max(
            (int(name.split(".")[0]) for name in self._backups.names("*.json")),
            default=0,
        )

    def restore(self, backup: int) -> None:
        """Restore a backup's tables to their recorded versions. Safe to retry if interrupted."""
        retained = self._kept_backups()
        if backup not in retained:
            raise LookupError(
                f"There is no backup {backup}; those that are kept are {list(retained)}"
            )
        for name, version in retained[backup].items():
            self._table_named(name).restore(version)

    def unused_locations(self) -> list[str]:
        """List directories not referenced by any current table version or retained backup."""
        backups = self._kept_backups().values()
        unused_paths = []
        for name in Folder(self.spark, self.path).names("*"):
            backup_versions = [
                versions[name] for versions in backups if name in versions
            ]
            unused_paths += self._table_named(name).unused_locations(backup_versions)
        return unused_paths

    def checkpoint_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables it must stay in sync with."""
        return f"{self.path}/streams/{stream_name}"

    @property
    def _backups(self) -> Folder:
        return Folder(self.spark, f"{self.path}/backups")

    def _kept_backups(self) -> dict[int, dict[str, Version]]:
        def read_backup(backup_id: int) -> dict[str, Version]:
            manifest = json.loads(self._backups.read_text(f"{backup_id:010d}.json"))
            return {name: Version(**version) for name, version in manifest.items()}

        return {
            n: read_backup(n)
            for n in range(1, self.last_backup() + 1)[-BACKUP_RETENTION_COUNT:]
        }

    def _table_named(self, name: str) -> Table:
        """Return a table with an empty schema for metadata operations; versions store their own."""
        return self.table(TableSpec(name, StructType()))
