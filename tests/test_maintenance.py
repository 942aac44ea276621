"""Tests for snapshot cleanup and run log schema migration."""

from tests.comparing import assert_dataframes_equal
from tests.worked_example import FIRST_RUN
from vialmark import schemas
from vialmark.jobs.maintenance import clean_up_snapshot, migrate_log
from vialmark.jobs.run_log import RunLog, close_run
from vialmark.sources.warehouse import LOG, SNAPSHOT, Warehouse


def test_snapshot_cleanup_is_idempotent(sample):
    warehouse = sample.trial_warehouse()
    first_report = clean_up_snapshot(warehouse)
    second_report = clean_up_snapshot(warehouse)
    assert first_report.rows_before == sample.snapshot().count()
    assert first_report.rows_deleted > 0
    assert (second_report.quarters_before, second_report.rows_deleted) == (1, 0)
    assert warehouse.table(SNAPSHOT).read().count() == first_report.rows_kept


def test_migrate_log_completes_partial_migration_and_is_idempotent(
    spark, sample, tmp_path
):
    partially_migrated_path = str(tmp_path / "log")
    sample.log().drop("rows_asp", "rows_awp").write.parquet(partially_migrated_path)
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), {LOG.name: [partially_migrated_path]}
    )

    first_report = migrate_log(warehouse)
    locations = warehouse.table(LOG).locations()
    second_report = migrate_log(warehouse)

    assert (
        "rows_wac" in first_report.schema_before
        and "rows_asp" not in first_report.schema_before
    )
    assert (
        second_report.schema_before
        == second_report.schema_after
        == first_report.schema_after
    )
    assert warehouse.table(LOG).locations() == locations
    assert_dataframes_equal(
        warehouse.table(LOG).read(), sample.log().select(schemas.LOG.names)
    )


def test_runs_are_logged_after_migration(sample):
    warehouse = sample.trial_warehouse()
    migrate_log(warehouse)
    run_log = RunLog(warehouse, FIRST_RUN)
    run_log.add("STARTED", "Rebuild begun")
    run_log.save()
    close_run(
        warehouse, run_log.first_id, "FAILED", "Killed", FIRST_RUN, {"rows_asp": 1}
    )

    log_df = warehouse.table(LOG).read()
    assert log_df.columns == schemas.LOG.names
    assert log_df.filter(log_df.id == run_log.first_id).first().status == "FAILED"
    assert_dataframes_equal(
        log_df.filter(log_df.id < run_log.first_id),
        sample.log().select(schemas.LOG.names),
    )
