"""Estimate median WAC from ASP.

WAC is estimated as ASP times the typical markup of similar products. Markups are computed out of
fold, so estimates for codes with a known WAC can be used for evaluation without target leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    sequence,
)

from vialmark.models.features import (
    NUM_FOLDS,
    assign_fold,
    log_ratio,
    product_attributes,
    quarterly_prices,
    median_log_ratio,
)
from vialmark.operators.joins import lookup_join
from vialmark.plans.history import quarterly_history
from vialmark.schemas import QUARTER_KEY
from vialmark.scratch import materialize

# Peer groups from broadest to narrowest. Each parent acts as a prior worth _PARENT_WEIGHT codes.
_PEER_GROUPS = ((), ("generic",), ("generic", "category"))
_PARENT_WEIGHT = 10


def estimate_wac(feed: DataFrame) -> DataFrame:
    """Return history rows with a positive ASP, with ``estimated_wac`` alongside any known WAC."""
    history = quarterly_history(feed, medians={"median_wac": "wac_per_unit"})
    prices = quarterly_prices(history).filter(col("asp") > 0)
    code_markup = median_log_ratio(log_ratio(col("median_wac"), col("asp")))
    code_features = materialize(
        prices.groupBy("hcpcs_code")
        .agg(code_markup.alias("own_markup"))
        .join(product_attributes(feed), "hcpcs_code")
        .withColumn("fold", assign_fold())
    )
    estimate = (col("asp") * exp("markup")).alias("estimated_wac")
    with_markup = prices.join(_peer_markups(code_features), "hcpcs_code")
    return with_markup.select(*QUARTER_KEY, "asp", "median_wac", estimate)


def _peer_markups(code_features: DataFrame) -> DataFrame:
    """Return the log ``markup`` of each code's narrowest peer group, shrunk toward its parents."""
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    training_df = code_features.filter(isnotnull("own_markup")).withColumn(
        "fold", explode(other_folds)
    )
    estimates_df = code_features.withColumn("markup", lit(0.0))
    parent_markup = col("markup")
    peer_weight = count("*") / (count("*") + _PARENT_WEIGHT)
    smoothed_markup = parent_markup + col("trust") * (
        col("peer_markup") - parent_markup
    )
    for attributes in _PEER_GROUPS:
        keys = ["fold", *attributes]
        markups = training_df.groupBy(keys).agg(
            median_log_ratio(col("own_markup")).alias("peer_markup"),
            peer_weight.alias("trust"),
        )
        estimates_df = (
            lookup_join(estimates_df, markups, keys)
            .withColumn("markup", coalesce(smoothed_markup, parent_markup))
            .drop("peer_markup", "trust")
        )
    return estimates_df.select("hcpcs_code", "markup")
