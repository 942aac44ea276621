"""Entry points that train and apply the models on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialmark.models import asp_forecast, drug_class, trend_clusters, wac_estimate
from vialmark.sources.inputs import DataFolder


def predict_drug_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each code's general class from the other codes in the manually maintained lookup."""
    data = DataFolder(spark, data_dir)
    return drug_class.predict_drug_class(data.feed(), data.drug_classes())


def forecast_quarter_asp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each code's ASP for the feed's latest quarter from the earlier quarters."""
    return asp_forecast.forecast_latest_quarter(DataFolder(spark, data_dir).feed())


def estimate_missing_wac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median WAC from ASP and product attributes, even where the history has a value."""
    return wac_estimate.estimate_wac(DataFolder(spark, data_dir).feed())


def price_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drugs into four clusters by their ASP trend over the last two years."""
    return trend_clusters.price_trend_clusters(DataFolder(spark, data_dir).feed())
