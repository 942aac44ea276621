"""One-quarter-ahead ASP forecasting.

A code's forecast log change is the seasonal median for its peer group (brand or generic), plus the
code's own median residual against that group. The residual is shrunk toward zero, more strongly for
codes with a shorter history.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    exp,
    lag,
    lit,
    quarter,
    when,
)

from vialmark.functions.dates import quarter_label
from vialmark.models.features import (
    log_ratio,
    product_attributes,
    quarterly_prices,
    median_log_ratio,
)
from vialmark.plans.feed import filter_by_periods
from vialmark.plans.history import quarterly_asp
from vialmark.scratch import materialize

# Number of observed changes at which a code's own residual gets a weight of 0.5.
_CHANGES_FOR_HALF_WEIGHT = 2

# A log change larger than this, following a stable quarter, is treated as a transient outlier.
_OUTLIER_LOG_CHANGE = math.log(3)


def forecast_latest_quarter(feed: DataFrame) -> DataFrame:
    """Forecast the feed's latest quarter from earlier quarters and include the actual ASP."""
    prices = quarterly_prices(quarterly_asp(feed))
    target = prices.agg(F.max("quarter_start")).first()[0] or date.max
    actuals = prices.filter(col("quarter_start") == target).select(
        "hcpcs_code", col("asp").alias("actual_asp")
    )
    return (
        forecast_asp(feed, prices, target)
        .join(actuals, "hcpcs_code", "left")
        .select("hcpcs_code", "quarter_label", "last_asp", "actual_asp", "forecast_asp")
    )


def forecast_asp(feed: DataFrame, prices: DataFrame, target: date) -> DataFrame:
    """Forecast the quarter starting on ``target`` for every code priced in the previous quarter.

    No data from the target quarter or later is used.
    """
    history = prices.filter(
        (col("quarter_start") < target) & (col("asp") > 0) & (col("hcpcs_code") != "")
    )
    attributes = product_attributes(
        filter_by_periods(feed, None, target - timedelta(days=1))
    )
    changes = materialize(
        _with_log_changes(history).join(attributes.drop("category"), "hcpcs_code")
    )

    # Safe to broadcast: two drug types and four seasons give at most eight rows.
    peer_keys = ["generic", "season"]
    peer_changes = broadcast(
        changes.groupBy(peer_keys).agg(median_log_ratio(col("step")).alias("peer_step"))
    )
    residual = col("step") - col("peer_step")
    weight = count(residual) / (count(residual) + _CHANGES_FOR_HALF_WEIGHT)
    code_residuals = (
        changes.join(peer_changes, peer_keys)
        .groupBy("hcpcs_code")
        .agg((median_log_ratio(residual) * weight).alias("own_step"))
    )

    is_outlier = (F.abs("step") > _OUTLIER_LOG_CHANGE) & (
        F.abs("step_before") <= _OUTLIER_LOG_CHANGE
    )
    outlier_correction = when(is_outlier, -col("step")).otherwise(0.0)
    forecast_change = col("peer_step") + col("own_step") + outlier_correction
    return (
        changes.filter(col("quarter_start") == add_months(lit(target), -3))
        .withColumn("season", quarter(lit(target)))
        .join(peer_changes, peer_keys, "left")
        .join(code_residuals, "hcpcs_code", "left")
        .fillna(0.0, ["peer_step", "own_step"])
        .select(
            "hcpcs_code",
            quarter_label(lit(target)).alias("quarter_label"),
            col("asp").alias("last_asp"),
            (col("asp") * exp(forecast_change)).alias("forecast_asp"),
        )
    )


def _with_log_changes(prices: DataFrame) -> DataFrame:
    """Add the quarter-over-quarter log change in ASP, its lagged value, and the season."""
    code_window = Window.partitionBy("hcpcs_code").orderBy("quarter")
    is_consecutive = lag("quarter").over(code_window) == col("quarter") - 1
    log_change = when(
        is_consecutive, log_ratio(col("asp"), lag("asp").over(code_window))
    )
    changes = prices.withColumns(
        {"step": log_change, "season": quarter("quarter_start")}
    )
    return changes.withColumn("step_before", lag("step").over(code_window))
