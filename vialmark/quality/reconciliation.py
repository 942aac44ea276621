"""Reconciliation checks between tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from vialmark.functions.numbers import CENTS, divide_half_up
from vialmark.operators.joins import anti_join
from vialmark.operators.keys import key_presence, profile_keys
from vialmark.operators.ordering import top_rows
from vialmark.operators.summaries import combine_summaries, union_with_label
from vialmark.plans.both_tables import normalize_price_tables, union_price_rows
from vialmark.plans.series import count_known_prices
from vialmark.plans.staging import add_period, dated_rows
from vialmark.schemas import CODE_KEY, MONTH_KEY, PRICE_TYPES, QUARTER_KEY

_PACKAGE_MONTH_KEY = ("hcpcs_code", "ndc2", "month_year")

# Post-refresh checks, grouped by expected count: positive, exactly one, or zero.
_MUST_BE_POSITIVE = ("snapshot_rows", "history_rows", "history_quarters")
_MUST_BE_ONE = ("snapshot_quarters",)
_MUST_BE_ZERO = (
    "snapshot_duplicates",
    "history_duplicates",
    "feed_keys_missing",
    "snapshot_only_codes",
)


class ChecksFailed(Exception):
    """Raised when written tables fail their data quality checks."""


def grain_comparison(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return both tables' row, code and period counts and the monthly-to-quarterly row ratio."""

    def compute_counts(df: DataFrame, table_name: str, period_col: str) -> DataFrame:
        return df.agg(
            count("*").alias(f"{table_name}_rows"),
            count_distinct("hcpcs_code").alias(f"{table_name}_codes"),
            count_distinct(period_col).alias(f"{table_name}_periods"),
        )

    counts_df = combine_summaries(
        compute_counts(snapshot, "snapshot", "month_year"),
        compute_counts(history, "history", "quarter_label"),
    )
    row_ratio = divide_half_up(
        col("snapshot_rows").cast("decimal(19,0)"), col("history_rows"), CENTS
    )
    return counts_df.withColumn("row_ratio", row_ratio)


def duplicate_keys(
    snapshot: DataFrame, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count duplicates by key in the snapshot and history, and by package and month in the feed."""
    profiles = {
        "snapshot": profile_keys(snapshot, MONTH_KEY),
        "history": profile_keys(history, QUARTER_KEY),
        "feed": profile_keys(feed, _PACKAGE_MONTH_KEY),
    }
    return union_with_label("table_name", profiles)


def orphan_codes(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Count the codes found only in the snapshot and those found only in history."""
    counts_df = _code_presence(snapshot, history).agg(
        count_if(~col("in_history")).alias("snapshot_only"),
        count_if(~col("in_snapshot")).alias("history_only"),
    )
    return counts_df.unpivot([], counts_df.columns, "check_type", "code_count")


def find_orphan_rows(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return rows whose code appears in only one of the two tables."""
    return union_price_rows(
        anti_join(snapshot, history, CODE_KEY), anti_join(history, snapshot, CODE_KEY)
    )


def compare_code(
    snapshot: DataFrame, history: DataFrame, code: str | None = None, limit: int = 10
) -> DataFrame:
    """Return a code's earliest monthly and quarterly ASPs. Defaults to the lowest shared code."""
    if code is None:
        shared_codes_df = _code_presence(snapshot, history).filter(
            col("in_snapshot") & col("in_history")
        )
        code = shared_codes_df.agg(F.min("hcpcs_code")).first()[0]
    order_by = [asc_nulls_last("period_start"), asc("period_label")]
    monthly_df, quarterly_df = (
        top_rows(df.filter(col("hcpcs_code") == lit(code)), order_by, limit)
        for df in normalize_price_tables(snapshot, history)
    )
    combined_df = union_with_label(
        "data_type", {"monthly": monthly_df, "quarterly": quarterly_df}
    )
    return combined_df.select(
        "data_type", "row_no", "hcpcs_code", "period_label", "asp"
    )


def coverage_gaps(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Return the quarters in which history has codes that are missing from the snapshot."""
    snapshot_keys_df = (
        add_period(snapshot)
        .filter(isnotnull("period_date"))
        .select(*QUARTER_KEY)
        .distinct()
    )
    coverage_df = (
        history.join(
            snapshot_keys_df.withColumn("covered", lit(True)), list(QUARTER_KEY), "left"
        )
        .groupBy("quarter_label")
        .agg(
            count("*").alias("hcpcs_in_historical"),
            count("covered").alias("hcpcs_in_pricing"),
        )
    )
    return coverage_df.filter(col("hcpcs_in_historical") != col("hcpcs_in_pricing"))


def count_distinct_codes(feed: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Count distinct codes in the unfiltered feed and in the consolidated table."""
    code_count = count_distinct("hcpcs_code").alias("unique_hcpcs")
    return union_with_label(
        "table_name",
        {"feed": feed.agg(code_count), "consolidated": consolidated.agg(code_count)},
    )


def count_missing_codes(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row counting the dated feed codes each table lacks (``<name>_codes_missing``)."""
    presence_df = key_presence({"feed": dated_rows(feed), **tables}, CODE_KEY).filter(
        "in_feed"
    )
    missing_counts = [
        count_if(~col(f"in_{name}")).alias(f"{name}_codes_missing") for name in tables
    ]
    return presence_df.agg(*missing_counts)


def find_drug_class_issues(feed: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Return codes whose drug class mapping is missing, incomplete or unused by the feed."""
    usage_df = (
        dated_rows(feed)
        .groupBy("hcpcs_code")
        .agg(count("*").alias("feed_rows"), F.max("period_date").alias("latest_period"))
    )
    is_complete = (col("general_drug_class") != "") & (
        col("specialized_drug_class") != ""
    )
    mapping_df = drug_classes.select(
        "hcpcs_code", coalesce(is_complete, lit(False)).alias("complete")
    )
    issue = (
        when(isnull("complete"), "unclassified")
        .when(isnull("feed_rows"), "unused")
        .when(~col("complete"), "incomplete")
    )
    return (
        usage_df.join(mapping_df, "hcpcs_code", "full")
        .select("hcpcs_code", issue.alias("issue"), "feed_rows", "latest_period")
        .filter(isnotnull("issue"))
        .fillna({"feed_rows": 0})
    )


def unified_defects(unified: DataFrame) -> DataFrame:
    """Return invalid unified rows with a ``defect``: ``no_price`` or ``missing_ratio`` (ASP/WAC)."""
    has_no_price = count_known_prices() == 0
    is_ratio_missing = isnotnull("asp") & (col("wac") != 0) & isnull("asp_wac_ratio")
    defect = when(has_no_price, "no_price").when(is_ratio_missing, "missing_ratio")
    return unified.withColumn("defect", defect).filter(isnotnull("defect"))


def compute_unified_checks(series: DataFrame, unified: DataFrame) -> DataFrame:
    """Return one row with row counts for each series and the unified history, and defect counts."""
    price_type = col("price_type")
    defect = col("defect")
    series_counts = [
        count_if(price_type == name).alias(f"{name}_count") for name in PRICE_TYPES
    ]
    return combine_summaries(
        series.agg(*series_counts),
        unified.agg(count("*").alias("combined_count")),
        unified_defects(unified).agg(
            count_if(defect == "no_price").alias("empty_rows"),
            count_if(defect == "missing_ratio").alias("missing_ratios"),
        ),
    )


def compute_refresh_checks(
    feed: DataFrame, snapshot: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per post-refresh check, with the observed count and whether it passed."""

    def compute_key_counts(
        df: DataFrame, table_name: str, keys: tuple[str, ...]
    ) -> DataFrame:
        return profile_keys(df, keys).select(
            col("total_rows").alias(f"{table_name}_rows"),
            col("duplicate_count").alias(f"{table_name}_duplicates"),
        )

    quarter_presence_df = key_presence(
        {"feed": dated_rows(feed), "history": history}, QUARTER_KEY
    )
    missing_from_history_count = count_if(~col("in_history"))
    observed_df = combine_summaries(
        compute_key_counts(snapshot, "snapshot", MONTH_KEY),
        compute_key_counts(history, "history", QUARTER_KEY),
        history.agg(count_distinct("quarter_label").alias("history_quarters")),
        add_period(snapshot).agg(
            count_distinct("quarter_label").alias("snapshot_quarters")
        ),
        quarter_presence_df.agg(missing_from_history_count.alias("feed_keys_missing")),
        _code_presence(snapshot, history).agg(
            missing_from_history_count.alias("snapshot_only_codes")
        ),
    )
    check_names = [*_MUST_BE_POSITIVE, *_MUST_BE_ONE, *_MUST_BE_ZERO]
    check_name = col("check_name")
    observed_count = col("observed")
    passed = (
        when(check_name.isin(*_MUST_BE_POSITIVE), observed_count > 0)
        .when(check_name.isin(*_MUST_BE_ONE), observed_count == 1)
        .otherwise(observed_count == 0)
    )
    return observed_df.unpivot([], check_names, "check_name", "observed").withColumn(
        "passed", passed
    )


def _code_presence(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    return key_presence({"snapshot": snapshot, "history": history}, CODE_KEY)
