"""Test that the models beat simple baselines on held-out data and have no target leakage."""

import math
import statistics
from collections import Counter

import numpy
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.comparing import assert_dataframes_equal
from tests.made_up_tables import make_feed_row, write_tables
from vialmark.models import queries
from vialmark.models.asp_forecast import forecast_latest_quarter
from vialmark.models.drug_class import predict_drug_class
from vialmark.models.trend_clusters import price_paths, price_trend_clusters
from vialmark.models.wac_estimate import estimate_wac
from vialmark.sources.inputs import DataFolder

NINE_QUARTERS = [
    f"{month}.{year}"
    for year in (2022, 2023, 2024)
    for month in ("Jan", "Apr", "Jul", "Oct")
][-9:]


@pytest.fixture(scope="module")
def large(spark, test_data):
    return DataFolder(spark, str(test_data / "sf0.1"))


def update_where(df, condition, **values):
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def absolute_log_error(estimate, actual):
    return abs(math.log(float(estimate) / float(actual)))


def make_quarterly_price_rows(code, prices):
    return [
        make_feed_row(code, month, asp_override=str(asp))
        for month, asp in zip(NINE_QUARTERS, prices)
    ]


class TestDrugClass:
    def test_beats_majority_class_baseline(self, spark, test_data):
        predictions = queries.predict_drug_class(
            spark, str(test_data / "sf0.01")
        ).collect()
        class_counts = Counter(
            row.known_class for row in predictions if row.known_class
        )
        n_correct = sum(row.known_class == row.predicted_class for row in predictions)
        assert (n_correct - max(class_counts.values())) / class_counts.total() >= 0.15
        assert all(
            row.predicted_class in class_counts and 0 <= row.confidence <= 1
            for row in predictions
        )

    def test_prediction_ignores_own_label(self, sample):
        feed = sample.feed()
        classes = sample.drug_classes()
        code = classes.join(feed, "hcpcs_code").agg(F.min("hcpcs_code")).first()[0]
        is_target_code = col("hcpcs_code") == code
        before, after = (
            predict_drug_class(feed, labels).filter(is_target_code).drop("known_class")
            for labels in (
                classes,
                update_where(classes, is_target_code, general_drug_class="Misfiled"),
            )
        )
        assert_dataframes_equal(after, before)

    def test_handles_single_class_in_session_with_observed_metrics(self, spark, sample):
        spark.range(1).observe(Observation(), count("*")).collect()
        classes = sample.drug_classes().withColumn(
            "general_drug_class", lit("Blood care")
        )
        predictions = predict_drug_class(sample.feed(), classes).collect()
        assert {row[2:] for row in predictions} == {("Blood care", 1.0)}

    def test_predicts_majority_class_without_shared_features(self, spark, tmp_path):
        codes = [f"J{number}" for number in range(20)]
        feed = [
            make_feed_row(code, "May.2024", product_category=code) for code in codes
        ]
        classes = [
            {
                "hcpcs_code": code,
                "general_drug_class": "Rare" if code == "J0" else "Common",
            }
            for code in codes[:-1]
        ]
        folder = write_tables(tmp_path, drug_price_feed=feed, drug_classes=classes)
        predictions = queries.predict_drug_class(spark, folder).collect()
        assert [row.predicted_class for row in predictions] == ["Common"] * 20

    def test_rare_token_in_older_row_determines_class(self, spark, tmp_path):
        labels = {"J1": "Rare", **{f"J{number}": "Common" for number in range(2, 7)}}
        feed = [
            make_feed_row(code, "May.2024", drug_name="vial")
            for code in [*labels, "J0"]
        ]
        feed += [
            make_feed_row(code, "May.2019", drug_name="zorvex") for code in ("J0", "J1")
        ]
        classes = [
            {"hcpcs_code": code, "general_drug_class": labels[code]} for code in labels
        ]
        folder = write_tables(tmp_path, drug_price_feed=feed, drug_classes=classes)
        unclassified = queries.predict_drug_class(spark, folder).filter(
            "known_class IS NULL"
        )
        assert unclassified.first().predicted_class == "Rare"


class TestForecast:
    def test_beats_last_price_baseline(self, large):
        forecasts = (
            forecast_latest_quarter(large.feed())
            .filter(col("actual_asp") > 0)
            .collect()
        )
        model_error = statistics.mean(
            absolute_log_error(row.forecast_asp, row.actual_asp) for row in forecasts
        )
        baseline_error = statistics.mean(
            absolute_log_error(row.last_asp, row.actual_asp) for row in forecasts
        )
        assert len(forecasts) >= 500
        assert model_error < 0.9 * baseline_error

    def test_ignores_target_quarter(self, sample):
        in_target_quarter = col("month_year").rlike("(?i)^(oct|nov|dec).*2024")
        modified_feed = update_where(
            sample.feed(), in_target_quarter, asp_override="1", brand_generic="Generic"
        )
        before, after = (
            forecast_latest_quarter(feed).drop("actual_asp")
            for feed in (sample.feed(), modified_feed)
        )
        assert_dataframes_equal(after, before)

    def test_is_robust_to_misplaced_decimal_point(self, feed_of):
        feed = feed_of(
            make_quarterly_price_rows("J1", [5] * 7 + [500, 5])
            + make_quarterly_price_rows("J2", [5] * 9)
        )
        forecasts = forecast_latest_quarter(feed).collect()
        assert [row.forecast_asp for row in forecasts] == pytest.approx([5, 5])


class TestWacEstimate:
    def test_beats_asp_baseline(self, large):
        rows = estimate_wac(large.feed()).filter(col("median_wac") > 0).collect()
        model_error = statistics.median(
            absolute_log_error(row.estimated_wac, row.median_wac) for row in rows
        )
        baseline_error = statistics.median(
            absolute_log_error(row.asp, row.median_wac) for row in rows
        )
        assert len(rows) >= 5000
        assert model_error <= 0.8 * baseline_error

    def test_estimate_ignores_own_list_prices(self, sample):
        is_target_code = col("hcpcs_code") == "J9999999"
        list_price_columns = [
            name for name in sample.feed().columns if name.endswith("_price")
        ]
        modified_feed = update_where(
            sample.feed(), is_target_code, **dict.fromkeys(list_price_columns, "123456")
        )
        before, after = (
            estimate_wac(feed).filter(is_target_code).drop("median_wac")
            for feed in (sample.feed(), modified_feed)
        )
        assert_dataframes_equal(after, before)

    def test_estimate_approaches_peer_price_as_peer_count_grows(self, feed_of):
        def estimate(n_peers):
            prices = {
                "asp_override": "1",
                "billunitspkg": "1",
                "current_wac_package_price": "2",
            }
            feed = feed_of(
                [
                    make_feed_row(f"J{n}", "May.2024", **prices)
                    for n in range(n_peers + 1)
                ]
            )
            return estimate_wac(feed).filter("hcpcs_code = 'J0'").first().estimated_wac

        assert 1 < estimate(4) < estimate(12) < 2


class TestTrendClusters:
    def test_clusters_are_compact_and_report_distance_to_centroid(self, large):
        paths = dict(price_paths(large.feed()).collect())
        assignments = price_trend_clusters(large.feed()).collect()
        points = numpy.array([paths[row.hcpcs_code] for row in assignments])
        cluster_ids = numpy.array([row.cluster_id for row in assignments])
        centroids = numpy.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        distances = numpy.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[range(len(assignments)), cluster_ids]

        assert [row.distance for row in assignments] == pytest.approx(
            assigned_distances
        )
        assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
        assert (assigned_distances**2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()

    def test_four_distinct_price_paths_produce_four_clusters(self, feed_of):
        last_prices = [1000] * 40 + [1000.01, 1000.02, 900_000]
        paths = [
            make_quarterly_price_rows(f"J{n}", [1000] * 8 + [price])
            for n, price in enumerate(last_prices)
        ]
        assignments = price_trend_clusters(
            feed_of([row for path in paths for row in path])
        ).collect()
        assert sorted(Counter(row.cluster_id for row in assignments).values()) == [
            1,
            1,
            1,
            40,
        ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.forecast_quarter_asp, "forecast_asp"),
        (queries.estimate_missing_wac, "estimated_wac"),
    ],
)
def test_prices_are_positive_and_finite_on_edge_case_tables(
    spark, awkward, query, column
):
    estimates = [row[column] for row in query(spark, awkward.path).collect()]
    assert estimates
    assert all(0 < estimate < math.inf for estimate in estimates)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_drug_class,
        queries.forecast_quarter_asp,
        queries.estimate_missing_wac,
        queries.price_trend_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.path).isEmpty()
