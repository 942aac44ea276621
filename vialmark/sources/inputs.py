"""Readers for the input tables, which always apply the declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialmark import schemas
from vialmark.folders import Folder
from vialmark.operators.merge import conform_to_schema
from vialmark.scratch import materialize, create_scratch_folder
from vialmark.sources import csv_files
from vialmark.sources.tables import TableSpec
from vialmark.sources.warehouse import (
    DRUG_CLASSES,
    HISTORY,
    LOADED_FEED,
    LOG,
    SNAPSHOT,
    Warehouse,
)

logger = logging.getLogger(__name__)

FEED_FORMATS = ("parquet", "csv", "table")

# File name of each maintained table within a data folder.
_STORED_FILES = {
    SNAPSHOT: "stored_snapshot.parquet",
    HISTORY: "stored_history.parquet",
    DRUG_CLASSES: "drug_classes.parquet",
    LOG: "refresh_log.parquet",
}


def read_feed(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the raw price feed from Parquet files, CSV files with a header, or a catalog table.

    Malformed CSV lines are dropped, with a warning that gives their count and the first few.
    """
    if source_format == "parquet":
        return spark.read.schema(schemas.FEED).parquet(source)
    if source_format == "csv":
        return _read_csv_feed(spark, source)
    if source_format == "table":
        return conform_to_schema(spark.table(source), schemas.FEED)
    raise ValueError(
        f"Unknown feed format {source_format!r}; expected one of {FEED_FORMATS}"
    )


def union_loaded_feed(
    feed: DataFrame, warehouse: Warehouse, quarters: Collection[date] | None = None
) -> DataFrame:
    """Union the feed with loaded price file rows, optionally limiting those to ``quarters``."""
    loaded_table = warehouse.table(LOADED_FEED)
    return (
        feed.unionByName(loaded_table.read(quarters).select(feed.columns))
        if loaded_table.exists()
        else feed
    )


def _read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    lines = csv_files.read_file_lines(spark, path)
    malformed_lines = materialize(
        csv_files.find_malformed_feed_lines(lines).drop("line_text")
    )
    if count := malformed_lines.count():
        examples = [line[1:] for line in malformed_lines.orderBy("line_id").head(10)]
        logger.warning(
            "Left out %d malformed feed lines, beginning with %s", count, examples
        )
    return csv_files.parse_feed_records(lines).select(schemas.FEED.names)


class DataFolder:
    """A read-only directory that stores each input table as ``<table>.parquet``.

    If it is also a warehouse, tables written by the jobs take precedence over the input files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.warehouse = Warehouse(spark, path)

    def feed(self) -> DataFrame:
        feed = read_feed(self.spark, f"{self.path}/drug_price_feed.parquet")
        return union_loaded_feed(feed, self.warehouse)

    def supplement(self) -> DataFrame:
        """Read the supplemental feed from a second sender, which `feed` does not include."""
        return read_feed(self.spark, f"{self.path}/supplement_feed.parquet")

    def feed_file_lines(self) -> DataFrame:
        return self._lines("feed_file_lines.parquet")

    def drug_class_lines(self) -> DataFrame:
        return self._lines("drug_class_lines.parquet")

    def snapshot(self) -> DataFrame:
        return self._stored(SNAPSHOT)

    def history(self) -> DataFrame:
        return self._stored(HISTORY)

    def drug_classes(self) -> DataFrame:
        return self._stored(DRUG_CLASSES)

    def log(self) -> DataFrame:
        return self._stored(LOG)

    def trial_warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with this directory's stored tables."""
        seed_paths = {spec.name: self._locations(spec) for spec in _STORED_FILES}
        return Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse"), seed_paths
        )

    def _lines(self, file_name: str) -> DataFrame:
        return self.spark.read.schema(schemas.FILE_LINES).parquet(
            f"{self.path}/{file_name}"
        )

    def _stored(self, spec: TableSpec) -> DataFrame:
        table = self.warehouse.table(spec)
        if table.exists():
            return table.read()
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.path}/{_STORED_FILES[spec]}"
        )

    def _locations(self, spec: TableSpec) -> list[str]:
        table = self.warehouse.table(spec)
        file_path = f"{self.path}/{_STORED_FILES[spec]}"
        if table.exists():
            return table.locations()
        return [file_path] if Folder(self.spark, file_path).exists() else []
