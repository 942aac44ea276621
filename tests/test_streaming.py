"""Test that streaming results match a full batch run regardless of arrival order or failures."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_dataframes_equal, collect_as_strings
from tests.made_up_tables import make_feed_row
from tests.worked_example import FIRST_RUN
from vialmark import schemas
from vialmark.folders import Folder
from vialmark.jobs.maintenance import compact
from vialmark.jobs.refresh import refresh_all
from vialmark.jobs.report_tables import replace_consolidated
from vialmark.jobs.run_log import RunLog
from vialmark.monitoring.log_reports import daily_activity
from vialmark.plans.consolidated import consolidated_drugs
from vialmark.plans.feed import has_valid_period, rejected_rows
from vialmark.plans.history import quarterly_history
from vialmark.plans.staging import stage
from vialmark.settings import BROADCAST_THRESHOLD_BYTES_KEY
from vialmark.sources import warehouse as tables
from vialmark.streaming import intake, log_monitor, price_tables
from vialmark.streaming.deliveries import read_parquet_stream


@pytest.fixture
def deliver(tmp_path: Path, monkeypatch):
    """Stream rows in two batches, failing the second just before it commits table ``fail_at``.

    The stream is then restarted to replay the partially applied batch.
    """
    landing_path = str(tmp_path / "landing")
    original_publish_text = Folder.publish_text

    def run(df, warehouse, start_query, fail_at):
        def process_available():
            stream = read_parquet_stream(df.sparkSession, landing_path, df.schema)
            start_query(stream, warehouse).awaitTermination()

        def publish_or_fail(folder, name, text):
            if f"/{fail_at.name}/" in folder.uri:
                raise OSError("storage is unavailable")
            original_publish_text(folder, name, text)

        first_batch, second_batch = df.randomSplit([1.0, 1.0], seed=4)
        first_batch.write.parquet(landing_path)
        process_available()
        second_batch.write.mode("append").parquet(landing_path)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            process_available()
        process_available()

    return run


def test_streamed_price_tables_match_nightly_refresh(awkward, deliver):
    stream_warehouse = awkward.trial_warehouse()
    batch_warehouse = awkward.trial_warehouse()
    start_query = partial(
        price_tables.keep_price_tables_current, clock=lambda: FIRST_RUN
    )
    deliver(awkward.feed(), stream_warehouse, start_query, fail_at=tables.SNAPSHOT)
    refresh_all(awkward.feed(), batch_warehouse, FIRST_RUN)
    for spec in (tables.HISTORY, tables.SNAPSHOT):
        assert_dataframes_equal(
            stream_warehouse.table(spec).read(), batch_warehouse.table(spec).read()
        )


def test_late_correction_to_old_quarter_updates_current_snapshot(feed_of, warehouse):
    batches = [
        [
            make_feed_row("J1", "May.2020", asp_override="8"),
            make_feed_row("J1", "July.2024", asp_override="5"),
        ],
        [make_feed_row("J1", "April.2020", asp_override="4")],
    ]
    for batch_id, rows in enumerate(batches):
        price_tables.process_micro_batch(feed_of(rows), batch_id, warehouse, FIRST_RUN)
    snapshot = warehouse.table(tables.SNAPSHOT).read()
    assert collect_as_strings(snapshot, "month_year", "asp_quarterly_change_pct") == [
        ("July.2024", "25.0000")
    ]


def test_stream_bootstraps_from_batch_built_tables_with_base_feed(awkward, tmp_path):
    base_feed, incremental_feed = awkward.feed().randomSplit([3.0, 1.0], seed=1)
    incremental_feed.write.parquet(landing_path := str(tmp_path / "landing"))
    stream_warehouse = awkward.trial_warehouse()
    batch_warehouse = awkward.trial_warehouse()
    for warehouse, feed in [
        (stream_warehouse, base_feed),
        (batch_warehouse, awkward.feed()),
    ]:
        refresh_all(feed, warehouse, FIRST_RUN)
        replace_consolidated(feed, warehouse, FIRST_RUN)
    for start_query in (
        price_tables.keep_price_tables_current,
        price_tables.keep_consolidated_current,
    ):
        stream = read_parquet_stream(awkward.spark, landing_path, schemas.FEED)
        with pytest.raises(ValueError, match="built in batch"):
            start_query(stream, stream_warehouse)
        start_query(
            stream, stream_warehouse, base_feed=base_feed, clock=lambda: FIRST_RUN
        ).awaitTermination()
    for spec in (tables.HISTORY, tables.SNAPSHOT, tables.CONSOLIDATED):
        assert_dataframes_equal(
            stream_warehouse.table(spec).read(), batch_warehouse.table(spec).read()
        )


def test_no_op_late_row_does_not_rewrite_history(feed_of, warehouse):
    history = warehouse.table(tables.HISTORY)
    late_row = make_feed_row("J1", "June.2020", asp_override="9")
    price_tables.process_micro_batch(
        feed_of([make_feed_row("J1", "May.2020")]), 0, warehouse, FIRST_RUN
    )
    initial_locations = history.locations()
    price_tables.process_micro_batch(feed_of([late_row]), 1, warehouse, FIRST_RUN)
    assert history.locations() == initial_locations
    price_tables.process_micro_batch(
        feed_of([late_row, make_feed_row("J1", "May.2021")]), 2, warehouse, FIRST_RUN
    )
    assert set(initial_locations) < set(history.locations())


def test_micro_batch_avoids_shuffle_joins_when_codes_exceed_broadcast_threshold(
    feed_of, warehouse, configure, monkeypatch, capsys
):
    configure(
        {BROADCAST_THRESHOLD_BYTES_KEY: 400, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    months = ("April.2020", "May.2020", "June.2020")
    rows = [
        make_feed_row(f"J{number}", month) for number in range(50) for month in months
    ]
    rows += [make_feed_row("late", month) for month in months[1:]]
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    price_tables.process_micro_batch(
        feed_of(rows), 0, warehouse, FIRST_RUN, with_snapshot=False
    )
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and [join for join in joins if "BroadcastHashJoin" not in join] == []
    assert warehouse.table(price_tables.FIRST_MONTHS).read().count() == 51


def test_rows_are_counted_once_when_first_month_is_appended_to_or_superseded(
    feed_of, warehouse, every_plan
):
    def make_package_rows(code, month, *prices):
        return [
            make_feed_row(
                code, month, billunitspkg="1", current_wac_package_price=str(price)
            )
            for price in prices
        ]

    first_batch = [
        *make_package_rows("grows", "April.2020", 1, 2, 3),
        *make_package_rows("grows late", "May.2020", 1, 2),
        *make_package_rows("overtaken", "June.2020", 1, 2, 3, 4),
        *make_package_rows("stays", "May.2020", 1),
    ]
    second_batch = [
        *make_package_rows("grows", "APR.2020", 9, 9),
        *make_package_rows("grows late", "May.2020", 9),
        *make_package_rows("overtaken", "May.2020", 7),
        *make_package_rows("overtaken", "June.2020", 9),
        *make_package_rows("stays", "June.2020", 9),
    ]
    expected = quarterly_history(feed_of(first_batch + second_batch))
    price_tables.process_micro_batch(
        feed_of(first_batch), 0, warehouse, FIRST_RUN, with_snapshot=False
    )
    for _ in range(2):
        price_tables.process_micro_batch(
            feed_of(second_batch), 1, warehouse, FIRST_RUN, with_snapshot=False
        )
        assert_dataframes_equal(
            warehouse.table(tables.HISTORY).read().select(expected.columns), expected
        )


def test_streamed_consolidated_table_matches_full_rebuild(awkward, warehouse, deliver):
    deliver(
        awkward.feed(),
        warehouse,
        price_tables.keep_consolidated_current,
        tables.CONSOLIDATED,
    )
    streamed = (
        warehouse.table(tables.CONSOLIDATED).read().drop("data_refresh_timestamp")
    )
    assert_dataframes_equal(streamed, consolidated_drugs(awkward.feed()))


def test_ingestion_processes_each_row_exactly_once(awkward, warehouse, deliver):
    feed = awkward.feed()
    deliver(feed, warehouse, intake.take_in_feed, fail_at=tables.REJECTED_FEED)
    assert_dataframes_equal(
        warehouse.table(tables.STAGED_FEED).read(),
        stage(feed.filter(has_valid_period())),
    )
    assert_dataframes_equal(
        warehouse.table(tables.REJECTED_FEED).read(), rejected_rows(feed)
    )
    counts = warehouse.table(intake.INTAKE_COUNTS).read()
    assert counts.agg(F.sum("row_count")).first()[0] == feed.count()


def test_log_monitor_counts_each_entry_once(awkward, warehouse, deliver):
    deliver(
        awkward.log(),
        warehouse,
        log_monitor.monitor_log,
        fail_at=log_monitor.LOG_ACTIVITY,
    )
    activity = warehouse.table(log_monitor.LOG_ACTIVITY).read()
    assert_dataframes_equal(activity, daily_activity(awkward.log()))


def test_log_monitor_tracks_run_log_across_updates_and_compaction(spark, warehouse):
    log = warehouse.table(tables.LOG)
    run = RunLog(warehouse, FIRST_RUN)
    run.add("STARTED", "begun")
    for step in (run.save, lambda: run.close(status="COMPLETED"), lambda: compact(log)):
        step()
        stream = read_parquet_stream(spark, log.all_writes(), schemas.LOG)
        log_monitor.monitor_log(stream, warehouse).awaitTermination()
        activity = warehouse.table(log_monitor.LOG_ACTIVITY).read()
        assert_dataframes_equal(activity, daily_activity(log.read()))
