"""Tests that sketch-based approximate aggregates stay within their documented error bounds."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparing import collect_sorted_rows, run_sql
from tests.made_up_tables import make_feed_row
from vialmark.analysis import estimates, queries
from vialmark.functions.expected_sql import ratio
from vialmark.plans.expected_sql import DATED_ROWS, DATED_STAGED_ROWS


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, test_data, awkward):
    return str(test_data / "sf0.01") if request.param == "generated" else awkward.path


def assert_is_quantile(estimate, values, probability):
    assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
        values
    )


def test_approx_monthly_medians_are_within_tolerance(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT hcpcs_code, month_year, list(wac_per_unit), list(awp_per_unit)
        FROM ({DATED_STAGED_ROWS}) GROUP BY 1, 2""",
        data_dir,
    )
    result = {
        row[:2]: row
        for row in queries.approx_monthly_medians(spark, data_dir).collect()
    }
    assert len(result) == len(groups)
    for code, month, *prices in groups:
        for name, values in zip(("wac", "awp"), prices):
            non_null_values = [value for value in values if value is not None]
            assert result[code, month][f"{name}_count"] == len(non_null_values)
            assert (result[code, month][f"median_{name}"] is None) == (
                not non_null_values
            )
            assert_is_quantile(
                result[code, month][f"median_{name}"], non_null_values, 0.5
            )


def test_approx_median_preserves_digits_beyond_double_precision(feed_of):
    prices = ["1", "12345678901234.5678", "99999999999999"]
    rows = [
        make_feed_row("J1", "May.2024", billunitspkg="1", current_wac_package_price=p)
        for p in prices
    ]
    medians_df = estimates.approx_monthly_medians(feed_of(rows))
    assert collect_sorted_rows(medians_df) == [
        ("J1", "May.2024", 3, 0, Decimal(prices[1]), None)
    ]


def test_approx_median_of_large_group_is_within_tolerance(feed_of):
    package_df = feed_of([make_feed_row("J1", "May.2024", billunitspkg="1")])
    prices = explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    feed_df = package_df.withColumn("current_wac_package_price", prices).repartition(7)
    median = estimates.approx_monthly_medians(feed_df).first().median_wac
    assert Decimal(49_000) <= median <= Decimal(51_000)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        f"""SELECT coalesce(quarter_label, 'ALL') AS label, count(*), count(DISTINCT hcpcs_code),
            count(DISTINCT ndc2), count(DISTINCT labeler_name)
        FROM ({DATED_ROWS}) GROUP BY ROLLUP (quarter_label) ORDER BY label""",
        data_dir,
    )
    approx_rows = collect_sorted_rows(queries.approx_source_coverage(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_empty_feed_returns_grand_total_row(empty):
    assert collect_sorted_rows(estimates.approx_source_coverage(empty.feed())) == [
        ("ALL", 0, 0, 0, 0)
    ]


def test_approx_ratio_quantiles_are_within_tolerance(spark, data_dir):
    _, ratios = run_sql(
        f"""SELECT general_drug_class, quarter_label, {ratio("asp", "wac_per_unit")} AS ratio
        FROM ({DATED_STAGED_ROWS}) LEFT JOIN drug_classes USING (hcpcs_code)
        WHERE asp > 0 AND wac_per_unit > 0 AND ratio IS NOT NULL""",
        data_dir,
    )
    groups = defaultdict(list)
    for drug_class, quarter, value in ratios:
        groups[drug_class, quarter].append(value)
    result = queries.approx_ratio_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for drug_class, quarter, count, *quantiles in result:
        assert count == len(groups[drug_class, quarter])
        for estimate, probability in zip(quantiles, (0.1, 0.5, 0.9)):
            assert_is_quantile(estimate, groups[drug_class, quarter], probability)
