"""Tests of reports on small synthetic inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows, collect_as_strings
from tests.made_up_tables import make_feed_row, write_tables
from vialmark.cli import discover_queries


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_new_and_dropped_codes(run):
    months = {"J1": ["Jan", "Feb", "Apr"], "J2": ["Feb"], "J3": ["Apr"]}
    feed = [
        make_feed_row(code, f"{month}.2024")
        for code in months
        for month in months[code]
    ]
    assert collect_sorted_rows(run("new_and_dropped_codes", drug_price_feed=feed)) == [
        ("J1", date(2024, 1, 1), "new"),
        ("J1", date(2024, 3, 1), "dropped"),
        ("J1", date(2024, 4, 1), "returned"),
        ("J2", date(2024, 2, 1), "new"),
        ("J2", date(2024, 3, 1), "dropped"),
        ("J3", date(2024, 4, 1), "new"),
    ]


def test_late_correction_impact(run):
    on_time = date(2024, 3, 31)
    late = date(2024, 4, 1)
    rows = [
        ("J1", "Feb", "10", on_time),
        ("J1", "Jan", "8", late),
        ("J2", "Jan", "5", late),
        ("J3", "Jan", "7", on_time),
        ("J3", "Mar", "9", late),
    ]
    feed = [
        make_feed_row(code, f"{month}.2024", asp_override=asp, updateddate=updated_date)
        for code, month, asp, updated_date in rows
    ]
    impact = run("late_correction_impact", drug_price_feed=feed)
    assert collect_as_strings(
        impact, "hcpcs_code", "change_type", "late_rows", "asp_before", "asp_after"
    ) == [
        ("J1", "restated", "1", "10.00", "8.00"),
        ("J2", "added", "1", None, "5.00"),
    ]


def test_class_price_index(run):
    # In Q2, J1 quadruples and J2 is unchanged, so the index doubles. In Q3, J1 halves and J3 is
    # excluded because it has no price in the previous quarter.
    prices = {
        "J1": {1: "1.00", 2: "4.00", 3: "2.00"},
        "J2": {1: "9", 2: "9"},
        "J3": {3: "500"},
    }
    history = [
        {"hcpcs_code": code, "quarter_label": f"Q{quarter}2024", "asp": asp}
        for code in prices
        for quarter, asp in prices[code].items()
    ]
    classes = [{"hcpcs_code": code, "general_drug_class": "Eye"} for code in prices]
    assert collect_sorted_rows(
        run("class_price_index", stored_history=history, drug_classes=classes)
    ) == [
        ("Eye", "Q22024", 2, pytest.approx(2), pytest.approx(200)),
        ("Eye", "Q32024", 1, pytest.approx(0.5), pytest.approx(100)),
    ]


def test_feed_completeness(run):
    feed = [
        make_feed_row("J1", "May.2024", asp=raw_asp)
        for raw_asp in ("1.5", "2e1", "$5", " ", "", None)
    ]
    counts = run("feed_completeness", drug_price_feed=feed).filter(
        "column_name = 'asp'"
    )
    assert collect_sorted_rows(
        counts.select("missing_rows", "readable_rows", "unreadable_rows")
    ) == [(3, 2, 1)]


def test_coverage_gaps(run):
    quarters = [("J1", "Q12024"), ("J1", "Q22024"), ("J2", "Q22024"), ("J1", "Q32024")]
    history = [{"hcpcs_code": code, "quarter_label": label} for code, label in quarters]
    snapshot = [
        make_feed_row("J1", label)
        for label in ("Feburary.2024", "May.2024", "June-2024")
    ]
    gaps = run("coverage_gaps", stored_history=history, stored_snapshot=snapshot)
    assert collect_sorted_rows(gaps) == [("Q22024", 2, 1), ("Q32024", 1, 0)]


def test_filter_report_measures(run):
    # The timeline starts in 2023 and weights its monthly averages equally: (10 + 20) / 2 and 30.
    rows = [
        ("Dec.2022", "1"),
        ("Jan.2023", "10"),
        ("Jan.2023", "20"),
        ("May.2024", "30"),
    ]
    feed = [
        make_feed_row("J1", month, asp=asp, current_wac_unit_price="45")
        for month, asp in rows
    ]
    measures = run(
        "filter_report_measures",
        drug_price_feed=[*feed, make_feed_row("J2", "May.2020", asp="1")],
    )
    expected = {
        "asp_per_unit_previous_quarter": "20.0000",
        "timeline_months": "2",
        "timeline_avg_asp": "22.5000",
        "timeline_asp_change_pct": "100.0000",
        "timeline_asp_wac_ratio": "0.5000",
    }
    assert collect_as_strings(measures, *expected) == [tuple(expected.values())]
