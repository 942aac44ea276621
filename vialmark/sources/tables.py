"""Versioned Parquet tables that can be safely rewritten while they are being read.

Spark can't overwrite a directory that the same job reads, and a failed overwrite loses data.
Each write therefore goes to a new directory, where its keys are validated. It is then committed
by publishing a small version file that lists the table's current directories::

    history/data/write=<id>/quarter_start=2024-10-01/part-*.parquet
    history/versions/0000000002.json

A failed or interrupted write commits nothing. Files are never deleted. Each table supports a
single writer; if two writes run concurrently, the second to commit fails.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from vialmark.folders import Folder
from vialmark.functions.dates import period_of, quarter_start
from vialmark.operators.keys import validate_primary_key
from vialmark.operators.spread import range_partition_and_sort
from vialmark.operators.summaries import union_all
from vialmark.scratch import create_literal_df

QUARTER_START = "quarter_start"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and file layout."""

    name: str
    schema: StructType
    # Primary key columns, validated as non-null and unique whenever rows are replaced.
    keys: tuple[str, ...] = ()
    # Each file is sorted by these columns, so a lookup skips most of its Parquet pages.
    order_by: tuple[str, ...] = ()
    # Also range-partition the files by the sort columns, at the cost of an extra shuffle.
    in_ranges: bool = False
    # Partition by quarter (`quarter_label`, else `month_year`) for selective reads and rewrites.
    by_quarter: bool = False


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. Version 0 is the state before the first write."""

    number: int
    schema: dict
    # Directories written by this table, relative to its data directory.
    folders: Sequence[str] = ()
    # Paths of seed Parquet data that predates the first write and is still part of the table.
    adopted: Sequence[str] = ()
    # ID of the last streaming micro-batch included in this version.
    delivery: int = -1


class Table:
    """A versioned Parquet table. Until the first write, it contains the data at ``seed_paths``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed_paths: Sequence[str] = (),
    ):
        self.spark = spark
        self.spec = spec
        self._data = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._initial = [Folder(spark, location).uri for location in seed_paths]

    def version(self) -> Version:
        """Return the table's current version."""
        if number := self._latest_number():
            return Version(
                **json.loads(self._versions.read_text(_version_file_name(number)))
            )
        return Version(0, self.spec.schema.jsonValue(), adopted=self._initial)

    def exists(self) -> bool:
        return bool(self._initial) or self.version().number > 0

    def ensure(self) -> None:
        """Create the table if it is missing, with its declared schema and any seed data."""
        current = self.version()
        if current.number == 0:
            self._publish(current, self.spec.schema, [], current.adopted)

    def read(self, quarters: Collection[date] | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the given quarter start dates."""
        return self._rows(self.version(), quarters)

    def read_appended(self, folders: Sequence[str]) -> DataFrame:
        """Read only the directories returned by `append`."""
        current = self.version()
        return self._rows(Version(current.number, current.schema, folders))

    def read_before(self, quarter: date) -> DataFrame:
        """Read all quarters before the given quarter start date."""
        return self.read_with_quarter_start().filter(col(QUARTER_START) < lit(quarter))

    def read_with_quarter_start(self) -> DataFrame:
        """Read a quarter-partitioned table with its partition column, for partition pruning."""
        return self._scan(self.version())

    def locations(self) -> list[str]:
        """Return the current version's data paths, for readers that bypass this class."""
        current = self.version()
        data_uri = Folder(self.spark, self._data).uri
        return [
            *current.adopted,
            *[f"{data_uri}/{folder}" for folder in current.folders],
        ]

    def all_writes(self) -> str:
        """Return a glob matching all writes, including superseded ones, for streaming reads."""
        return f"{self._data}/write=*"

    def unused_locations(self, backup_versions: Sequence[Version] = ()) -> list[str]:
        """List superseded or failed writes, which may be deleted while no job uses the table."""
        data_dir = Folder(self.spark, self._data)
        retained_versions = [self.version(), *backup_versions]
        in_use = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in version.folders
        }
        return [
            f"{data_dir.uri}/{name}"
            for name in data_dir.names("write=*")
            if name not in in_use
        ]

    def includes_delivery(self, delivery: int) -> bool:
        """Return whether the micro-batch with this ID has already been committed to the table."""
        return delivery <= self.version().delivery

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows and the schema without reading the existing data."""
        self.draft(df)()

    def draft(self, df: DataFrame) -> Callable[[], None]:
        """Stage an overwrite and return a function that commits it, making it visible to readers."""
        current = self.version()
        folders = self._write(df, self.spec.schema, check_keys=True)
        return partial(self._publish, current, self.spec.schema, folders)

    def restore(self, target_version: Version) -> None:
        """Roll back to an earlier version. This is a metadata-only operation."""
        if (current := self.version()).number != target_version.number:
            schema = StructType.fromJson(target_version.schema)
            self._publish(
                current, schema, target_version.folders, target_version.adopted
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *,
        quarters: Collection[date] | None = None,
        delivery: int | None = None,
    ) -> None:
        """Replace the existing rows with the result of applying ``transform`` to them.

        Pass all affected ``quarters`` to rewrite only those partitions and leave the rest in place.
        """
        current = self.version()
        retained_folders = []
        if quarters is None or current.adopted:
            existing_df = self._rows(current)
        else:
            existing_df = self._rows(current, quarters)
            affected_quarters = {quarter.isoformat() for quarter in quarters}
            retained_folders = [
                folder
                for folder in current.folders
                if _parse_quarter_partition(folder) not in affected_quarters
            ]
        new_folders = self._write(
            transform(existing_df), existing_df.schema, check_keys=True
        )
        if overlap := set(map(_parse_quarter_partition, retained_folders)) & set(
            map(_parse_quarter_partition, new_folders)
        ):
            raise ValueError(
                f"The change to {self.spec.name} also touches {sorted(overlap)}"
            )
        self._publish(
            current,
            existing_df.schema,
            retained_folders + new_folders,
            delivery=delivery,
        )

    def append(
        self,
        df: DataFrame,
        *,
        supersedes: Sequence[str] = (),
        delivery: int | None = None,
        after: Version | None = None,
    ) -> list[str]:
        """Append rows without reading existing data. The caller is responsible for key validity.

        Returns the new directories, which a later append can replace via ``supersedes``.
        If ``after`` is given, the commit fails unless that version is still the latest.
        """
        current = after or self.version()
        schema = StructType.fromJson(current.schema)
        retained_folders = [
            folder for folder in current.folders if folder not in supersedes
        ]
        new_folders = self._write(df, schema)
        self._publish(
            current, schema, retained_folders + new_folders, current.adopted, delivery
        )
        return new_folders

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, as version numbers have no gaps."""
        upper_bound = 1
        while self._versions.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._versions.has(_version_file_name(number)),
        )

    def _rows(
        self, version: Version, quarters: Collection[date] | None = None
    ) -> DataFrame:
        df = self._scan(version)
        if quarters is not None:
            df = df.filter(col(QUARTER_START).isin(list(quarters)))
        return df.drop(QUARTER_START) if self.spec.by_quarter else df

    def _scan(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        dfs = []
        if version.adopted:
            seed_df = self.spark.read.schema(schema).parquet(*version.adopted)
            dfs.append(self._with_folder_column(seed_df))
        if version.folders:
            dfs.append(self._scan_folders(version.folders, schema))
        return union_all(
            dfs or [self._with_folder_column(create_literal_df(self.spark, [], schema))]
        )

    def _scan_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        read_schema = StructType(list(schema)).add("write", "string")
        if self.spec.by_quarter:
            read_schema.add(QUARTER_START, "date")
        reader = self.spark.read.schema(read_schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{folder}" for folder in folders]).drop(
            "write"
        )

    def _with_folder_column(self, df: DataFrame) -> DataFrame:
        if not self.spec.by_quarter:
            return df
        if "quarter_label" not in df.columns:
            month = period_of(col("month_year"))
            return df.withColumn(QUARTER_START, trunc(month, "quarter"))
        return df.withColumn(QUARTER_START, quarter_start(col("quarter_label")))

    def _write(
        self, df: DataFrame, schema: StructType, check_keys: bool = False
    ) -> list[str]:
        """Write to a new, uncommitted directory and return the relative paths holding the data."""
        df = self._with_folder_column(df.select(schema.names).to(schema))
        partition_cols = [QUARTER_START] if self.spec.by_quarter else []
        if partition_cols:
            # Rebalance so that small quarters produce one file each and large ones are split.
            df = df.hint("rebalance", *partition_cols)
        if self.spec.in_ranges:
            df = range_partition_and_sort(df, [*partition_cols, *self.spec.order_by])
        elif self.spec.order_by:
            df = df.sortWithinPartitions(*partition_cols, *self.spec.order_by)

        # The "w" prefix stops partition type inference from parsing an ID like 1e99... as a number.
        folder = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_cols).parquet(f"{self._data}/{folder}")
        if check_keys and self.spec.keys:
            validate_primary_key(
                self._scan_folders([folder], schema), self.spec.keys, self.spec.name
            )
        if not partition_cols:
            return [folder]
        quarters = Folder(self.spark, f"{self._data}/{folder}").names(
            f"{QUARTER_START}=*"
        )
        return [f"{folder}/{quarter}" for quarter in quarters]

    def _publish(
        self,
        previous: Version,
        schema: StructType,
        folders: Sequence[str],
        seed_paths: Sequence[str] = (),
        delivery: int | None = None,
    ) -> None:
        delivery = previous.delivery if delivery is None else delivery
        version = Version(
            previous.number + 1, schema.jsonValue(), folders, seed_paths, delivery
        )
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_quarter_partition(folder: str) -> str:
    return folder.rpartition("=")[2]
