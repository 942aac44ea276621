"""Test building, validating and publishing the report tables, and the reports that query them."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from tests.comparing import (
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_as_strings,
)
from tests.made_up_tables import make_feed_row
from tests.worked_example import FIRST_RUN
from vialmark.jobs.report_tables import validate_unified_history, rebuild_report_tables
from vialmark.plans import series
from vialmark.plans.history import quarterly_history
from vialmark.reports.dashboard import get_trailing_year_range
from vialmark.reports.lookups import ReportFilter, filter_prices
from vialmark.schemas import PRICE_TYPES
from vialmark.sources.database import JDBC_CONFIG_PREFIX, Database
from vialmark.sources.warehouse import CONSOLIDATED, LOG, UNIFIED, UNIFIED_DEFECTS


def make_priced_row(code, month, asp, wac, awp):
    return make_feed_row(
        code, month, asp=asp, current_wac_unit_price=wac, current_awp_unit_price=awp
    )


THREE_DRUGS = [
    make_priced_row("J1", "January.2024", "1250.50", "1500", "1800"),
    make_priced_row("J2", "July.2023", "500.25", "625", None),
    make_priced_row("J3", "April.2023", None, "750", None),
]


@pytest.fixture(scope="module")
def database(spark):
    return Database.in_process(spark)


def test_rebuild_writes_tables_and_logs_completion(feed_of, warehouse):
    counts = rebuild_report_tables(feed_of(THREE_DRUGS), warehouse, FIRST_RUN)

    unified = warehouse.table(UNIFIED).read()
    assert collect_as_strings(
        unified, "hcpcs_code", "asp_wac_ratio", "asp_awp_ratio", "has_asp"
    ) == [
        ("J1", "0.8337", "0.6947", "1"),
        ("J2", "0.8004", None, "1"),
        ("J3", None, None, "0"),
    ]
    assert counts == {
        "rows_consolidated": 3,
        "rows_asp": 2,
        "rows_wac": 3,
        "rows_awp": 1,
    }
    log = warehouse.table(LOG).read()
    assert collect_sorted_rows(log.select("status", *counts)) == [
        ("COMPLETED", *counts.values())
    ]


def test_failed_rebuild_is_logged(feed_of, warehouse):
    with pytest.raises(Exception, match="month_year"):
        rebuild_report_tables(
            feed_of(THREE_DRUGS).drop("month_year"), warehouse, FIRST_RUN
        )
    (entry,) = warehouse.table(LOG).read().collect()
    assert entry.status == "FAILED"
    assert entry.completed_at >= entry.started_at


def test_table_is_rewritten_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_save, attempts = DataFrameWriter.save, []

    def save_twice_on_first_attempt(writer, **options):
        original_save(writer, **options)
        if not attempts:
            original_save(writer, **{**options, "mode": "append"})
        attempts.append(options)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_attempt)
    database.replace("numbers", spark.range(3))
    assert collect_sorted_rows(database.read(spark, "numbers", split_by="id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_connection_loads_from_settings_and_repr_hides_password(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:example:prices",
        "password": "not-a-secret",
        "connections": "3",
    }
    configure({JDBC_CONFIG_PREFIX + name: value for name, value in settings.items()})
    database = Database.from_settings(spark)
    assert database == Database("jdbc:example:prices", {"password": "not-a-secret"}, 3)
    assert "not-a-secret" not in repr(database)


def test_aligned_series_match_unified_history_built_from_feed(awkward):
    prices = series.listed_prices(awkward.feed())
    series_by_type = {
        name: series.select_price_series(prices, name) for name in PRICE_TYPES
    }
    assert_dataframes_equal(
        series.align_series(series_by_type), series.unified_history(prices)
    )


def test_unified_history_validation_reports_injected_defects(feed_of, warehouse):
    prices = series.listed_prices(feed_of(THREE_DRUGS))
    invalid_history = series.unified_history(prices).withColumns(
        {
            "has_wac": lit(0).cast("tinyint"),
            "asp_wac_ratio": when(col("hcpcs_code") != "J2", col("asp_wac_ratio")),
        }
    )
    counts = validate_unified_history(
        series.price_points(prices), invalid_history, warehouse
    )
    assert collect_sorted_rows(counts) == [(2, 3, 1, 3, 1, 1)]
    defects = warehouse.table(UNIFIED_DEFECTS).read()
    assert collect_as_strings(defects, "hcpcs_code", "defect") == [
        ("J2", "missing_ratio"),
        ("J3", "no_price"),
    ]


@pytest.mark.parametrize(
    ("chosen", "codes"),
    [
        (ReportFilter(), ["J1", "J2", "J3", "L" * 100]),
        (ReportFilter(codes=["J2", "j1", "L" * 100]), ["J2", "L" * 100]),
        (ReportFilter(codes=[]), []),
        (ReportFilter(first_period=date(2023, 7, 1)), ["J1", "J2"]),
        (ReportFilter(last_period=date(2023, 4, 1), codes=["J1", "J3"]), ["J3"]),
        (ReportFilter(manufacturers=["Acme"]), []),
    ],
)
def test_each_filter_is_optional(feed_of, chosen, codes):
    feed = feed_of([*THREE_DRUGS, make_feed_row("L" * 101, "May.2020")])
    assert [row[0] for row in collect_sorted_rows(filter_prices(feed, chosen))] == codes


def test_trailing_year_covers_last_twelve_month_starts_before_report_date():
    assert get_trailing_year_range(date(2025, 1, 1)) == (
        date(2024, 1, 1),
        date(2024, 12, 1),
    )
    assert get_trailing_year_range(date(2024, 2, 29)) == (
        date(2023, 3, 1),
        date(2024, 2, 1),
    )
