"""Approximate aggregates using single-pass, mergeable sketches with bounded state per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from vialmark.functions.numbers import PRICE, ratio
from vialmark.operators.joins import lookup_join
from vialmark.operators.merge import conform_to_schema
from vialmark.operators.summaries import total
from vialmark.plans.history import ALL_QUARTERS
from vialmark.plans.packages import monthly_medians
from vialmark.plans.staging import dated_rows, stage_dated_rows
from vialmark.schemas import CODE_KEY, MONTH_KEY
from vialmark.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Below this limit, a price with four decimal places fits in a double's 15 significant digits.
_EXACT_DOUBLE_LIMIT = 10**11

# A HyperLogLog sketch with 2**14 registers estimates cardinality with a standard error below 1%.
_SKETCH_BITS = 14

_DISTINCT_COUNTS = {
    "approx_codes": "hcpcs_code",
    "approx_packages": "ndc2",
    "approx_manufacturers": "labeler_name",
}
_RATIO_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_monthly_medians(feed: DataFrame) -> DataFrame:
    """Estimate median WAC and AWP per code and month label, with exact counts.

    The sketch stores doubles, so medians that exceed double precision are recomputed exactly.
    """
    estimates = materialize(
        stage_dated_rows(feed)
        .groupBy(*MONTH_KEY)
        .agg(
            count("wac_per_unit").alias("wac_count"),
            count("awp_per_unit").alias("awp_count"),
            _approx_median(col("wac_per_unit")).alias("median_wac"),
            _approx_median(col("awp_per_unit")).alias("median_awp"),
        )
    )
    exceeds_precision = (
        greatest(F.abs("median_wac"), F.abs("median_awp"), lit(0))
        >= _EXACT_DOUBLE_LIMIT
    )
    fallback_keys = estimates.filter(exceeds_precision).select(*MONTH_KEY)
    if fallback_keys.isEmpty():
        return estimates
    exact_medians = monthly_medians(
        lookup_join(dated_rows(feed), fallback_keys, MONTH_KEY, "left_semi")
    )
    return estimates.filter(~exceeds_precision).unionByName(
        conform_to_schema(exact_medians, estimates.schema)
    )


def approx_source_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct codes, packages and manufacturers by quarter and overall."""

    def build_hll_sketch(column: str) -> Column:
        # Hash strings first because the sketch would otherwise skip empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    quarterly_sketches = (
        dated_rows(feed)
        .groupBy("quarter_label")
        .agg(
            count("*").alias("total_rows"),
            *[
                build_hll_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNTS.items()
            ],
        )
    )
    overall_sketches = quarterly_sketches.agg(
        lit(ALL_QUARTERS).alias("quarter_label"),
        total(col("total_rows")).alias("total_rows"),
        *[hll_union_agg(name).alias(name) for name in _DISTINCT_COUNTS],
    )
    estimates = {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNTS}
    return quarterly_sketches.unionByName(overall_sketches).withColumns(estimates)


def approx_ratio_quantiles(feed: DataFrame, classes: DataFrame) -> DataFrame:
    """Estimate ASP/WAC ratio quantiles across packages, per drug class and quarter."""
    asp, wac = col("asp"), col("wac_per_unit")
    ratios = stage_dated_rows(feed).select(
        "hcpcs_code",
        "quarter_label",
        when((asp > 0) & (wac > 0), ratio(asp, wac)).alias("ratio"),
    )
    quantiles = percentile_approx(
        "ratio", list(_RATIO_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            ratios, classes.select("hcpcs_code", "general_drug_class"), CODE_KEY
        )
        .groupBy("general_drug_class", "quarter_label")
        .agg(
            count("ratio").alias("ratio_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_RATIO_QUANTILES)
            ],
        )
        .filter(col("ratio_count") > 0)
    )


def _approx_median(price: Column) -> Column:
    # The sketch stores doubles, so with prices over 15 digits the estimate can fall just outside
    # the observed range. Clamp it to the min and max.
    estimate = percentile_approx(price.cast("double"), 0.5, _QUANTILE_ACCURACY)
    widened_estimate = estimate.cast("decimal(19,4)")
    return greatest(F.min(price), least(widened_estimate, F.max(price))).cast(PRICE)
