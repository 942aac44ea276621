"""Check physical plans for scalability regressions, such as extra scans and shuffles."""

import re
from datetime import date

import pytest

from tests.comparing import assert_dataframes_equal
from tests.worked_example import FIRST_RUN
from vialmark.analysis.changes import late_correction_impact
from vialmark.jobs.refresh import refresh_all, refresh_month
from vialmark.plans import consolidated, history, packages, series, snapshot, staging
from vialmark.plans.census import FeedStats, prune_to_latest_months
from vialmark.plans.feed import filter_by_codes, for_month
from vialmark.reports.lookups import ReportFilter, filter_prices
from vialmark.settings import BROADCAST_THRESHOLD_BYTES_KEY, SKEW_THRESHOLD_ROWS_KEY


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 5000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (staging.stage, 0),
        (history.quarterly_history, 1),
        (history.manufacturer_quarter_asp, 1),
        (packages.monthly_medians, 1),
        (packages.package_price_ranks, 1),
        (packages.package_price_outliers, 1),
        (consolidated.consolidated_drugs, 1),
        (consolidated.recency_ranks, 1),
        (late_correction_impact, 1),
    ],
)
def test_final_plan_scans_feed_once_and_shuffles_it_at_most_once(
    sample, plan_of, build, shuffles
):
    plan = plan_of(build(sample.feed()))
    feed_plan = re.sub(r"(?s)\+- BroadcastExchange.*", "", plan)
    assert (plan.count("drug_price_feed"), feed_plan.count("Exchange")) == (1, shuffles)
    assert "Python" not in plan


JOBS = {
    "refresh_all": lambda feed, warehouse: refresh_all(feed, warehouse, FIRST_RUN),
    "refresh_month": lambda feed, warehouse: refresh_month(
        feed, warehouse, date(2024, 10, 1), FIRST_RUN
    ),
    "monthly_snapshot": lambda feed, _: snapshot.monthly_snapshot(feed).collect(),
    "quarterly_history": lambda feed, _: history.quarterly_history(feed).collect(),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("has_hot_groups", [False, True])
def test_job_computes_feed_stats_once(
    spark, sample, warehouse, configure, job, has_hot_groups
):
    configure({SKEW_THRESHOLD_ROWS_KEY: 3 if has_hot_groups else 50_000})
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    feed = sample.feed().coalesce(1)
    JOBS[job](feed.mapInArrow(count_scans, feed.schema), warehouse)
    n_tables = 1 if job == "quarterly_history" else 2
    assert 0 < scan_count.value <= 1 + n_tables * (2 if has_hot_groups else 1)


def test_irrelevant_months_are_pruned_before_shuffle(sample, configure):
    dated = staging.dated_rows(sample.feed())
    expected = consolidated.get_latest_two_rows(sample.feed())
    assert (
        FeedStats(sample.feed()).narrow_to_first_months(dated).count()
        < 0.4 * dated.count()
    )
    assert prune_to_latest_months(sample.feed(), 2).count() < dated.count() / 20
    for threshold in (0, 400):
        configure({BROADCAST_THRESHOLD_BYTES_KEY: threshold})
        assert_dataframes_equal(
            consolidated.get_latest_two_rows(sample.feed()), expected
        )


def test_single_quarter_snapshot_partially_aggregates_history_before_shuffle(
    sample, plan_of
):
    months = snapshot.summarize_months(for_month(sample.feed(), date(2024, 10, 1)))
    before_shuffle = plan_of(snapshot.snapshot_rows(months, sample.history())).split(
        "Exchange"
    )[-1]
    assert "partial_max_by" in before_shuffle and "stored_history" in before_shuffle


def test_previous_asp_is_computed_without_join(sample, plan_of):
    assert "Join" not in plan_of(
        snapshot.monthly_snapshot(sample.feed(), sample.history())
    )


def test_latest_rows_are_selected_before_shuffle(sample, plan_of):
    before_shuffle = plan_of(consolidated.consolidated_drugs(sample.feed())).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in before_shuffle


def test_unused_columns_are_pruned(sample, plan_of):
    plan = plan_of(
        series.select_price_series(series.listed_prices(sample.feed()), "wac")
    )
    scanned_columns = re.findall(r"(\w+):string", plan.split("ReadSchema")[1])
    assert scanned_columns == ["hcpcs_code", "current_wac_unit_price", "month_year"]


@pytest.mark.parametrize(
    ("narrow", "pushed"),
    [
        (lambda feed: filter_by_codes(feed, ["J1"]), "EqualTo(hcpcs_code,J1)"),
        (
            lambda feed: for_month(feed, date(2024, 5, 1)),
            "StringEndsWith(month_year,2024)",
        ),
        (
            lambda feed: filter_prices(feed, ReportFilter(manufacturers=["A"])),
            "EqualTo(labeler_name,A)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(sample, plan_of, narrow, pushed):
    assert pushed in plan_of(narrow(sample.feed())).split("PushedFilters")[1]
