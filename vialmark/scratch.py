"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results are written to storage rather than cached in memory, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialmark.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its URI.

    It is removed when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = TemporaryFolder(spark, _get_shared_folder(spark), f"vialmark-{purpose}")
    _scoped_temp_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch folders created within the context and remove them on exit."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating lineage."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding Python workers. Missing fields become null."""
    arrow_table = pyarrow.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )
