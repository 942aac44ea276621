"""Test that every query with an exact result matches its DuckDB reference SQL."""

import importlib

import pytest

from tests.comparing import assert_matches_sql
from vialmark.cli import discover_queries

QUERIES = discover_queries()

# Sketch-based and model-based queries are tested separately.
APPROXIMATE_QUERIES = {
    "approx_monthly_medians",
    "approx_ratio_quantiles",
    "approx_source_coverage",
    "estimate_missing_wac",
    "forecast_quarter_asp",
    "merge_manufacturer_names",
    "merged_manufacturer_asp",
    "predict_drug_class",
    "price_trend_clusters",
}
EXACT_QUERIES = sorted(QUERIES.keys() - APPROXIMATE_QUERIES)

CORE_TABLES = [
    "consolidated_drugs",
    "ingest_feed_files",
    "monthly_snapshot",
    "nightly_refresh",
    "quarterly_history",
    "stage_feed",
    "unified_history",
]

SKEW_AWARE_QUERIES = [
    "code_families",
    "code_succession",
    "drug_star_view",
    "late_correction_impact",
    "month_distribution",
    "monthly_snapshot",
    "package_price_outliers",
    "package_price_ranks",
    "quarterly_history",
    "recency_ranks",
    "refresh_changed_codes",
]

# These queries return a fixed set of rows, or depend on a latest month or first ID that
# may not exist.
EMPTY_INPUT_QUERIES = [
    "close_run",
    "code_families",
    "code_succession",
    "compare_code",
    "duplicate_keys",
    "feed_extent",
    "grain_comparison",
    "label_separator_counts",
    "merge_counts",
    "new_and_dropped_codes",
    "orphan_codes",
    "rebuild_report_tables",
    "rebuild_snapshot",
    "refresh_audit_trail",
    "retain_latest_quarter",
    "retention_preview",
    "snapshot_summary",
    "table_freshness",
    "unified_history_checks",
    "verify_refresh",
]


def assert_query_matches_sql(name, data):
    query = QUERIES[name]
    sql_module = importlib.import_module(
        query.__module__.replace(".queries", ".expected_sql")
    )
    assert_matches_sql(
        query(data.spark, data.path), getattr(sql_module, name.upper()), data.path
    )


@pytest.mark.parametrize("name", CORE_TABLES)
def test_matches_sql_on_sample_tables(name, sample):
    assert_query_matches_sql(name, sample)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables(name, awkward):
    assert_query_matches_sql(name, awkward)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
@pytest.mark.usefixtures("plans_for_scale")
def test_matches_sql_with_skew_aware_plans(name, awkward):
    assert_query_matches_sql(name, awkward)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(name, empty):
    assert_query_matches_sql(name, empty)
