"""Analyses of changes over time.

Window partitions here have one row per month or quarter, so their size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    struct,
    trunc,
    when,
)

from vialmark.functions.numbers import percent_change
from vialmark.operators.groups import Groups, apply_per_group
from vialmark.operators.keys import max_row_per_key
from vialmark.plans.history import (
    HISTORY_PRICE_COLUMNS,
    parse_history,
    roll_up_quarters,
)
from vialmark.plans.staging import dated_rows, stage_dated_rows
from vialmark.schemas import PERIOD_KEY, QUARTER_KEY

# History versions: "before" uses only on-time rows; "after" also includes late-arriving rows.
_VERSIONS = ["before", "after"]


def detect_presence_changes(feed: DataFrame) -> DataFrame:
    """Return monthly ``new``, ``dropped`` and ``returned`` events for each code in the feed."""
    dated_df = dated_rows(feed)
    latest_period = dated_df.agg(F.max("period_date")).first()[0]
    period = col("period_date")
    next_month = add_months("period_date", 1)
    code_window = Window.partitionBy("hcpcs_code").orderBy(period)
    code_months = (
        dated_df.select(*PERIOD_KEY)
        .distinct()
        .withColumns(
            {
                "before": lag(period).over(code_window),
                "after": lead(period).over(code_window),
            }
        )
    )
    entry_type = when(isnull("before"), "new").when(
        add_months("before", 1) < period, "returned"
    )
    is_dropped = ~next_month.eqNullSafe(col("after")) & (period < lit(latest_period))

    def build_event(month: Column, change_type: Column) -> Column:
        return struct(month.alias("period_date"), change_type.alias("change_type"))

    events = array(
        build_event(period, entry_type),
        build_event(next_month, when(is_dropped, "dropped")),
    )
    return code_months.select("hcpcs_code", inline(events)).filter(
        isnotnull("change_type")
    )


def detect_package_price_changes(feed: DataFrame) -> DataFrame:
    """Return each change in a package's WAC relative to its previous priced month.

    Positive prices are deduplicated per code, package and month by the latest ``updateddate``.
    """
    package_month_key = ["hcpcs_code", "ndc2", "period_date"]
    prices = stage_dated_rows(feed.filter(col("ndc2") != "")).select(
        *package_month_key,
        "updateddate",
        col("current_wac_package_price").alias("price"),
    )
    package_window = Window.partitionBy("hcpcs_code", "ndc2").orderBy("period_date")
    return (
        max_row_per_key(
            prices.filter(col("price") > 0), package_month_key, by=["updateddate"]
        )
        .drop("updateddate")
        .withColumn("prev_period_date", lag("period_date").over(package_window))
        .withColumn("prev_price", lag("price").over(package_window))
        .filter(col("price") != col("prev_price"))
        .withColumn("change_pct", percent_change(col("price"), col("prev_price")))
    )


def late_correction_impact(feed: DataFrame) -> DataFrame:
    """Return the history rows ``added`` or ``restated`` by data that arrived after quarter end."""
    next_quarter = add_months(trunc("period_date", "quarter"), 3)
    is_late = coalesce(col("updateddate") >= next_quarter, lit(False))
    row_versions = when(col("is_late"), lit(["after"])).otherwise(lit(_VERSIONS))

    def pivot_prices(version: str) -> Column:
        return F.max(
            when(col("version") == version, struct(*HISTORY_PRICE_COLUMNS))
        ).alias(version)

    def compare_versions(dated_df: DataFrame, groups: Groups) -> DataFrame:
        with_late_counts = groups.attach(dated_df, late_rows=count_if("is_late"))
        versioned_df = with_late_counts.filter(col("late_rows") > 0).withColumn(
            "version", explode(row_versions)
        )
        quarterly_df = roll_up_quarters(
            versioned_df, groups.subdivided("version"), kept=["late_rows"]
        )
        return quarterly_df.groupBy(*QUARTER_KEY, "late_rows").agg(
            *map(pivot_prices, _VERSIONS)
        )

    return (
        apply_per_group(
            dated_rows(feed).withColumn("is_late", is_late),
            QUARTER_KEY,
            compare_versions,
        )
        .filter(~col("after").eqNullSafe(col("before")))
        .select(
            *QUARTER_KEY,
            when(isnull("before"), "added").otherwise("restated").alias("change_type"),
            "late_rows",
            *[
                col(version)[price_col].alias(f"{price_col}_{version}")
                for price_col in HISTORY_PRICE_COLUMNS
                for version in _VERSIONS
            ],
        )
    )


def class_price_index(history: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute a chained ASP index per drug class, with a base value of 100.

    Each quarter's factor is the geometric mean of the price relatives for codes priced in both
    that quarter and the previous one, so new and dropped codes do not affect the index.
    """
    code_window = Window.partitionBy("hcpcs_code").orderBy("quarter_start")
    asp = col("asp").cast("double")
    is_consecutive = add_months(lag("quarter_start").over(code_window), 3) == col(
        "quarter_start"
    )
    price_relatives = (
        parse_history(history)
        .filter(isnotnull("quarter_start") & (col("asp") > 0))
        .withColumn(
            "log_relative", when(is_consecutive, log(asp / lag(asp).over(code_window)))
        )
        .filter(isnotnull("log_relative"))
    )
    cumulative_window = Window.partitionBy("general_drug_class").orderBy(
        "quarter_start"
    )
    return (
        price_relatives.join(classes, "hcpcs_code", "left")
        .groupBy("general_drug_class", "quarter_label", "quarter_start")
        .agg(count("*").alias("matched_codes"), avg("log_relative").alias("log_factor"))
        .select(
            "general_drug_class",
            "quarter_label",
            "matched_codes",
            exp("log_factor").alias("quarter_factor"),
            (100 * exp(F.sum("log_factor").over(cumulative_window))).alias(
                "price_index"
            ),
        )
    )
