"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession

from vialmark.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# Session settings with this prefix are JDBC options: url, user, password and so on.
JDBC_CONFIG_PREFIX = "spark.vialmark.jdbc."

_DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database, with its connection settings and concurrent connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session, or None if no URL is set."""
        options = {
            name.removeprefix(JDBC_CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONFIG_PREFIX)
        }
        if "url" not in options:
            return None
        connections = int(options.pop("connections", cls.connections))
        return cls(options.pop("url"), options, connections)

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local runs without a database server."""
        logger.warning(
            "No database is configured in %surl. An embedded one stands in; only this process "
            "can see it, so neither separate executors nor report clients can.",
            JDBC_CONFIG_PREFIX,
        )
        db_dir = urlparse(create_scratch_folder(spark, "database")).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(f"jdbc:derby:{db_dir}/prices;create=true")

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read each row of a table once, optionally partitioned by a date or numeric column.

        Partition ranges have equal width, so prefer an indexed, uniform column such as a row ID.
        """
        reader = spark.read.format("jdbc").options(**self._jdbc_options())
        lower_bound, upper_bound = (
            self._bounds(spark, table, split_by) if split_by else (None, None)
        )
        if lower_bound is None:
            return reader.load(dbtable=table)
        return reader.load(
            dbtable=table,
            partitionColumn=split_by,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or overwrite a table. ``df`` should be materialized or cheap to recompute.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        The row count is therefore validated after each write, which is retried on a mismatch.
        """
        expected = df.count()
        writer = df.write.format("jdbc").options(**self._jdbc_options())
        for _ in range(_WRITE_ATTEMPTS):
            writer.save(mode="overwrite", dbtable=table, numPartitions=self.connections)
            (written,) = self._one_row(
                df.sparkSession, f"SELECT COUNT(*) AS total FROM {table}"
            )
            if written == expected:
                return
        raise RuntimeError(
            f"{table} holds {written} rows after {expected} were written"
        )

    def _jdbc_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url}

    def _bounds(self, spark: SparkSession, table: str, column: str) -> Row:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted = dialect.quoteIdentifier(column)
        return self._one_row(
            spark,
            f"SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {table}",
        )

    def _one_row(self, spark: SparkSession, query: str) -> Row:
        return (
            spark.read.format("jdbc")
            .load(query=query, **self._jdbc_options())
            .collect()[0]
        )
