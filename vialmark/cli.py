"""Command-line interface for scheduled and manual runs.

Every command prints its report as one line of JSON. The exit status is 0 if the job succeeded and
1 if it failed or, for ``verify`` and ``audit-reports``, if a quality check failed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vialmark import schemas
from vialmark.functions.dates import quarter_month_bounds
from vialmark.jobs import (
    cycle,
    ingest,
    maintenance,
    publish,
    refresh,
    report_tables,
    run_log,
)
from vialmark.monitoring import entries, log_reports
from vialmark.plans.retention import retention_preview
from vialmark.quality.reconciliation import (
    ChecksFailed,
    count_missing_codes,
    compute_refresh_checks,
)
from vialmark.reports import serving
from vialmark.settings import build_session
from vialmark.sources.csv_files import read_file_lines
from vialmark.sources.database import JDBC_CONFIG_PREFIX, Database
from vialmark.sources.inputs import FEED_FORMATS, read_feed, union_loaded_feed
from vialmark.sources.warehouse import (
    CONSOLIDATED,
    DRUG_CLASSES,
    HISTORY,
    LOADED_FEED,
    LOG,
    REJECTED_FEED,
    REJECTED_LINES,
    SNAPSHOT,
    STAGED_FEED,
    Warehouse,
)
from vialmark.streaming import intake, log_monitor, price_tables
from vialmark.streaming.deliveries import read_parquet_stream

logger = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "plans",
    "jobs",
    "reports",
    "quality",
    "monitoring",
    "analysis",
    "models",
)

_ADOPTABLE_TABLES = {
    spec.name for spec in (SNAPSHOT, HISTORY, CONSOLIDATED, DRUG_CLASSES, LOG)
}
_STREAM_STATE_TABLES = (price_tables.FIRST_MONTHS, log_monitor.SEEN_ENTRIES)
_APPEND_TABLES = {
    spec.name: spec
    for spec in (
        LOG,
        LOADED_FEED,
        REJECTED_LINES,
        STAGED_FEED,
        REJECTED_FEED,
        *_STREAM_STATE_TABLES,
    )
}

_STREAMS = {
    "price-tables": (price_tables.keep_price_tables_current, schemas.FEED),
    "consolidated": (price_tables.keep_consolidated_current, schemas.FEED),
    "intake": (intake.take_in_feed, schemas.FEED),
    "log": (log_monitor.monitor_log, schemas.LOG),
}

_OPTIONS = {
    "--feed": {"required": True, "help": "path or name of the raw price feed"},
    "--feed-format": {"choices": FEED_FORMATS, "default": "parquet"},
    "--warehouse": {"required": True, "help": "folder of the maintained tables"},
    "--adopt": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "PATH"),
        "help": "existing Parquet rows for a table to start from",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp; default: now",
    },
    "--all-months": {
        "action": "store_true",
        "help": "load all months of the latest quarter",
    },
    "--month": {
        "type": date.fromisoformat,
        "required": True,
        "help": "any day of the month",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of changes",
    },
    "--manual": {"action": "store_true", "help": "log the run as started by hand"},
    "--files": {"required": True, "help": "path of the CSV files"},
    "--dry-run": {"action": "store_true", "help": "report, and write nothing"},
    "--run-id": {"type": int, "required": True, "help": "id of the run's log entry"},
    "--status": {"choices": (entries.COMPLETED, entries.FAILED), "required": True},
    "--message": {"default": "Closed by hand"},
    "--catalog-schema": {
        "help": "publish views in this schema instead of copying to a database"
    },
    "--feed-table": {"required": True},
    "--history-table": {"required": True},
    "--split-by": {
        "default": "updateddate",
        "help": "date or number column to read in ranges of",
    },
    "--landing": {
        "help": "folder in which Parquet files arrive; for the log, by default its own"
    },
    "--base-feed": {
        "dest": "feed",
        "help": "the feed that the tables were built from in batch",
    },
    "--backup": {"type": int, "help": "number of the backup; default: the last"},
    "--run": {
        "type": int,
        "help": "id of the refresh's first log entry; default: the last run",
    },
    "--code": {"help": "the drug to look up"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes'; default: catch up once"
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new folder for the whole result; default: show its first rows"
    },
    "report": {"choices": serving.REPORTS},
    "table": {"choices": tuple(_APPEND_TABLES)},
    "stream": {"choices": tuple(_STREAMS)},
    "name": {"help": "name of the query; the command 'queries' lists them"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--adopt")
_FEED_JOB_OPTIONS = ("--feed", "--feed-format", *_WAREHOUSE_OPTIONS, "--run-time")

_COMMANDS: dict[str, tuple[Callable[[Run], object], Sequence[str]]] = {}


class Run:
    """Execution context for a command: its parsed options and the inputs they refer to."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.time = getattr(options, "run_time", None) or datetime.now().replace(
            microsecond=0
        )

    @property
    def warehouse(self) -> Warehouse:
        initial_paths = {table: [path] for table, path in self.options.adopt}
        if unknown := initial_paths.keys() - _ADOPTABLE_TABLES:
            raise ValueError(
                f"Can't adopt {sorted(unknown)}; choose from {sorted(_ADOPTABLE_TABLES)}"
            )
        return Warehouse(self.spark, self.options.warehouse, initial_paths)

    @property
    def feed(self) -> DataFrame:
        """The configured feed, unioned with the price files loaded by ``ingest``."""
        feed = read_feed(self.spark, self.options.feed, self.options.feed_format)
        month = getattr(self.options, "month", None)
        return union_loaded_feed(
            feed, self.warehouse, month and quarter_month_bounds(month)[:1]
        )

    def logged_feed(self, refresh_type: str = entries.MANUAL) -> DataFrame:
        """Return the feed, recording any failure to open it in the run log."""
        log = run_log.RunLog(self.warehouse, self.time, refresh_type)
        with log.logging_failure_of("Opening the feed"):
            return self.feed

    def show(self, df: DataFrame) -> None:
        """Write the full result as Parquet if ``--output`` is set, or else print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show()

    @property
    def database(self) -> Database:
        database = Database.from_settings(self.spark)
        if database is None:
            raise ValueError(
                f"Set {JDBC_CONFIG_PREFIX}url to the database's JDBC address"
            )
        return database


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vialmark").setLevel(logging.INFO)
    job, _ = _COMMANDS[options.command]
    try:
        report = job(
            Run(spark or build_session(f"vialmark {options.command}"), options)
        )
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    if report is not None:
        print(
            json.dumps(asdict(report) if is_dataclass(report) else report, default=str)
        )
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"vialmark.{package}.queries")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = query
    return queries


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vialmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable:
    def register(job: Callable[[Run], object]) -> Callable[[Run], object]:
        _COMMANDS[name] = (job, options)
        return job

    return register


@_register_command("cycle", *_FEED_JOB_OPTIONS)
def _cycle(run: Run) -> cycle.CycleReport:
    """Back up, refresh, rebuild and validate all price and report tables; roll back on failure."""
    return cycle.daily_cycle(run.logged_feed(entries.CYCLE), run.warehouse, run.time)


@_register_command("restore", *_WAREHOUSE_OPTIONS, "--run-time", "--backup")
def _restore(run: Run) -> dict[str, int]:
    """Restore the price and report tables from the backup taken before a cycle."""
    return {"backup": cycle.restore(run.warehouse, run.time, run.options.backup)}


@_register_command("progress", *_WAREHOUSE_OPTIONS, "--run")
def _progress(run: Run) -> dict:
    """Report the progress of a refresh from the run log."""
    log_df = run.warehouse.table(LOG).read()
    return log_reports.run_progress(log_df, run.options.run).first().asDict()


@_register_command("refresh", *_FEED_JOB_OPTIONS, "--all-months")
def _refresh(run: Run) -> refresh.RefreshReport:
    """Refresh snapshot and history from the full feed."""
    feed = run.logged_feed()
    return refresh.refresh_all(
        feed, run.warehouse, run.time, all_months=run.options.all_months
    )


@_register_command("refresh-month", *_FEED_JOB_OPTIONS, "--month")
def _refresh_month(run: Run) -> refresh.QuarterLoad:
    """Refresh one month of the snapshot and its quarter of history."""
    return refresh.refresh_month(
        run.logged_feed(), run.warehouse, run.options.month, run.time
    )


@_register_command("rebuild-snapshot", *_FEED_JOB_OPTIONS)
def _rebuild_snapshot(run: Run) -> refresh.RebuildReport:
    """Discard the snapshot and rebuild it with all months of the latest quarter."""
    return refresh.rebuild_snapshot(run.logged_feed(), run.warehouse, run.time)


@_register_command("refresh-current-month", *_FEED_JOB_OPTIONS)
def _refresh_current_month(run: Run) -> None:
    """Refresh the current-month table with package prices."""
    refresh.refresh_current_month(run.feed, run.warehouse, run.time.date(), run.time)


@_register_command("verify", *_FEED_JOB_OPTIONS)
def _verify(run: Run) -> dict[str, int]:
    """Reconcile snapshot, history and any consolidated table with each other and the feed."""
    feed, warehouse = run.feed, run.warehouse
    checks = compute_refresh_checks(
        feed, *warehouse.read([SNAPSHOT, HISTORY]).values()
    ).collect()
    if warehouse.has([CONSOLIDATED]):
        missing_counts = (
            count_missing_codes(feed, warehouse.read([CONSOLIDATED])).first().asDict()
        )
        checks += [(name, count, count == 0) for name, count in missing_counts.items()]
    if failed_checks := {
        name: observed for name, observed, passed in checks if not passed
    }:
        raise ChecksFailed(failed_checks)
    return {name: observed for name, observed, _ in checks}


@_register_command("rebuild-reports", *_FEED_JOB_OPTIONS, "--manual")
def _rebuild_reports(run: Run) -> dict[str, int]:
    """Rebuild the consolidated table, the price series and the unified history."""
    refresh_type = entries.MANUAL_REBUILD if run.options.manual else entries.SCHEDULED
    return report_tables.rebuild_report_tables(
        run.logged_feed(refresh_type), run.warehouse, run.time, refresh_type
    )


@_register_command("audit-reports", *_FEED_JOB_OPTIONS)
def _audit_reports(run: Run) -> report_tables.AuditReport:
    """Compare the report tables with the feed and write mismatched codes to audit_findings."""
    report = report_tables.audit(run.feed, run.warehouse)
    if report.findings:
        raise ChecksFailed(report)
    return report


@_register_command(
    "report", "report", *_WAREHOUSE_OPTIONS, "--run-time", "--code", "--output"
)
def _report(run: Run) -> None:
    """Query the stored report tables for chart data or a drug lookup."""
    run.show(
        serving.serve(
            run.warehouse, run.options.report, run.time.date(), run.options.code
        )
    )


@_register_command("refresh-changed-codes", *_FEED_JOB_OPTIONS, "--since")
def _refresh_changed_codes(run: Run) -> None:
    """Incrementally refresh the consolidated table for codes changed since a given date."""
    report_tables.refresh_changed_codes(
        run.feed, run.warehouse, run.options.since, run.time
    )


@_register_command("extract-dashboard", *_FEED_JOB_OPTIONS)
def _extract_dashboard(run: Run) -> None:
    """Write the data extracts for the six dashboard charts."""
    report_tables.write_dashboard_extracts(run.feed, run.warehouse, run.time.date())


@_register_command("publish", *_WAREHOUSE_OPTIONS, "--catalog-schema")
def _publish(run: Run) -> None:
    """Publish the tables and the log to the configured database, or as catalog views."""
    if run.options.catalog_schema:
        publish.publish_to_catalog(run.warehouse, run.options.catalog_schema)
    else:
        publish.publish_to_database(run.warehouse, run.database)


@_register_command(
    "refresh-in-database", "--feed-table", "--history-table", "--split-by"
)
def _refresh_in_database(run: Run) -> None:
    """Build quarterly history from a feed in the configured database, and write it back."""
    options = run.options
    publish.refresh_history_in_database(
        run.spark,
        run.database,
        options.feed_table,
        options.history_table,
        options.split_by,
    )


@_register_command("ingest", *_WAREHOUSE_OPTIONS, "--files")
def _ingest(run: Run) -> ingest.IngestReport:
    """Load new CSV price files, and quarantine their malformed lines."""
    return ingest.ingest_feed_files(
        read_file_lines(run.spark, run.options.files), run.warehouse
    )


@_register_command("load-classes", *_WAREHOUSE_OPTIONS, "--files")
def _load_classes(run: Run) -> ingest.ClassLoadReport:
    """Overwrite the drug class lookup table from its CSV export."""
    return ingest.load_drug_classes(
        read_file_lines(run.spark, run.options.files), run.warehouse
    )


@_register_command("clean-up", *_WAREHOUSE_OPTIONS, "--dry-run")
def _clean_up(run: Run) -> maintenance.CleanupReport | dict:
    """Delete all but the latest quarter from the snapshot."""
    if run.options.dry_run:
        return retention_preview(run.warehouse.table(SNAPSHOT).read()).first().asDict()
    return maintenance.clean_up_snapshot(run.warehouse)


@_register_command("compact", "table", *_WAREHOUSE_OPTIONS)
def _compact(run: Run) -> None:
    """Compact the small files produced by appends to a table."""
    maintenance.compact(run.warehouse.table(_APPEND_TABLES[run.options.table]))


@_register_command("list-unused", *_WAREHOUSE_OPTIONS)
def _list_unused(run: Run) -> list[str]:
    """List the folders of superseded writes, which may be deleted while no job is running."""
    return run.warehouse.unused_locations()


@_register_command("migrate-log", *_WAREHOUSE_OPTIONS)
def _migrate_log(run: Run) -> maintenance.MigrationReport:
    """Drop the refresh log's obsolete row count columns."""
    return maintenance.migrate_log(run.warehouse)


@_register_command(
    "close-run", *_WAREHOUSE_OPTIONS, "--run-time", "--run-id", "--status", "--message"
)
def _close_run(run: Run) -> None:
    """Record the outcome of a run whose log entry is still open."""
    options = run.options
    run_log.close_run(
        run.warehouse, options.run_id, options.status, options.message, run.time
    )


@_register_command(
    "watch",
    "stream",
    *_WAREHOUSE_OPTIONS,
    "--landing",
    "--every",
    "--base-feed",
    "--feed-format",
)
def _watch(run: Run) -> None:
    """Run a streaming query that updates tables from files in a landing folder."""
    start_stream, schema = _STREAMS[run.options.stream]
    landing_path = run.options.landing
    if landing_path is None:
        if run.options.stream != "log":
            raise ValueError("Name the folder in which files arrive with --landing")
        landing_path = run.warehouse.table(LOG).all_writes()
    kwargs = {"base_feed": run.feed} if run.options.feed else {}
    stream_df = read_parquet_stream(run.spark, landing_path, schema)
    start_stream(
        stream_df, run.warehouse, every=run.options.every, **kwargs
    ).awaitTermination()


@_register_command("query", "name", "--data", "--output")
def _query(run: Run) -> None:
    """Run a named query on a folder of input tables."""
    query = discover_queries().get(run.options.name)
    if query is None:
        raise LookupError(
            f"No query is named {run.options.name}; the command 'queries' lists them"
        )
    run.show(query(run.spark, run.options.data))


@_register_command("queries")
def _queries(_run: Run) -> dict[str, str]:
    """List the named queries."""
    return {name: query.__doc__ for name, query in discover_queries().items()}
