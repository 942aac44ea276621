"""Tests for versioned tables and scratch directories."""

import tempfile
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import LongType, StructType

from tests.comparing import assert_dataframes_equal, collect_sorted_rows
from vialmark.jobs.maintenance import compact
from vialmark.jobs.report_tables import replace_series
from vialmark.operators.keys import KeyViolation
from vialmark.parallel import run_in_parallel
from vialmark.scratch import CHECKPOINT_DIR, materialize, scratch_scope
from vialmark.sources.tables import TableSpec
from vialmark.sources.warehouse import HISTORY, SERIES

NUMBERS_SPEC = TableSpec("numbers", StructType().add("id", LongType()), keys=("id",))


@pytest.fixture
def numbers(spark, warehouse):
    table = warehouse.table(NUMBERS_SPEC)
    table.replace(spark.range(2))
    return table


def read_file_rows(uri, *columns):
    rows = (
        pyarrow.parquet.ParquetFile(urlparse(uri).path).read(list(columns)).to_pylist()
    )
    return [tuple(row.values()) for row in rows]


def test_ensure_creates_empty_table_with_schema(warehouse):
    history = warehouse.table(HISTORY)
    history.ensure()
    assert Path(warehouse.path, "history").is_dir()
    assert history.read().schema == HISTORY.schema
    assert history.read().isEmpty()


def test_rewrite_does_not_affect_existing_readers(numbers):
    previous_version_df = numbers.read()
    numbers.rewrite(lambda df: df.withColumn("id", col("id") + 10))
    assert collect_sorted_rows(numbers.read()) == [(10,), (11,)]
    assert collect_sorted_rows(previous_version_df) == [(0,), (1,)]


def test_failed_write_preserves_existing_rows(spark, numbers):
    failing_expr = when(col("id") < 5, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        numbers.replace(spark.range(8).select(failing_expr.alias("id")))
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,)]


@pytest.mark.parametrize("key", [7, None], ids=["repeated", "null"])
def test_rewrite_rejects_duplicate_or_null_keys(numbers, key):
    with pytest.raises(KeyViolation):
        numbers.rewrite(lambda df: df.withColumn("id", lit(key).cast("long")))
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,)]


def test_rewrite_fails_if_concurrent_write_commits_first(spark, numbers):
    def commit_concurrent_write(df):
        numbers.replace(spark.range(5, 6))
        return df

    with pytest.raises(FileExistsError):
        numbers.rewrite(commit_concurrent_write)
    assert collect_sorted_rows(numbers.read()) == [(5,)]


def test_append_can_supersede_previous_append(spark, numbers):
    first_append = numbers.append(spark.range(5, 6))
    numbers.append(spark.range(5, 7), supersedes=first_append)
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,), (5,), (6,)]


def test_compaction_preserves_rows_and_stream_progress(spark, numbers):
    numbers.append(spark.range(5, 6), delivery=3)
    compact(numbers)
    assert len(numbers.locations()) == 1
    assert collect_sorted_rows(numbers.read()) == [(0,), (1,), (5,)]
    assert numbers.includes_delivery(3) and not numbers.includes_delivery(4)


def test_superseded_locations_are_listed_as_unused_but_not_deleted(
    spark, numbers, warehouse
):
    superseded_locations = numbers.locations()
    numbers.replace(spark.range(3))
    assert warehouse.unused_locations() == superseded_locations
    assert spark.read.parquet(*superseded_locations).count() == 2


class TestHistoryLayout:
    @pytest.fixture
    def history(self, awkward, warehouse):
        table = warehouse.table(HISTORY)
        table.replace(awkward.history())
        return table

    def test_files_are_partitioned_by_quarter_and_sorted_by_code(self, history):
        for uri in history.read().inputFiles():
            codes, labels = zip(*read_file_rows(uri, "hcpcs_code", "quarter_label"))
            assert list(codes) == sorted(codes)
            assert len(set(labels)) == 1 or "DEFAULT_PARTITION" in uri

    def test_reading_one_quarter_prunes_other_partitions(self, history, awkward):
        for uri in history.read().inputFiles():
            if "=2024-07-01" not in uri:
                Path(urlparse(uri).path).write_bytes(b"made unreadable for the test")
        expected = awkward.history().filter(col("quarter_label") == "Q32024")
        assert_dataframes_equal(history.read([date(2024, 7, 1)]), expected)

    def test_rewriting_one_quarter_preserves_other_partitions(self, history, awkward):
        files_before = set(history.read().inputFiles())
        history.rewrite(lambda df: df, quarters=[date(2024, 7, 1)])
        changed_files = files_before ^ set(history.read().inputFiles())
        assert changed_files and all("=2024-07-01" in uri for uri in changed_files)
        assert_dataframes_equal(history.read(), awkward.history())

    def test_rewrite_rejects_rows_outside_target_quarters(self, history, awkward):
        with pytest.raises(ValueError, match="also touches"):
            history.rewrite(lambda _: awkward.history(), quarters=[date(2024, 7, 1)])
        assert_dataframes_equal(history.read(), awkward.history())


def test_series_is_sorted_by_code_and_date_across_files(sample, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    replace_series(sample.feed(), warehouse)
    files = sorted(warehouse.table(SERIES["wac"]).read().inputFiles())
    points = [
        point
        for uri in files
        for point in read_file_rows(uri, "hcpcs_code", "period_date")
    ]
    assert len(files) > 1
    assert points == sorted(points)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, tempfile.gettempdir())
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_dirs(spark):
    unscoped_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        (scoped_files,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert [
        uri
        for uri in unscoped_files + scoped_files
        if Path(urlparse(uri).path).exists()
    ] == unscoped_files
