"""Feed row counts per code and month label, computed once and used to plan a whole job.

Computing the statistics reads two columns and parses each label once per code. They identify the
quarters present, the skewed keys that are too large for one task, and the months a table needs, so
that all other months can be pruned before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    octet_length,
    trunc,
    when,
)

from vialmark.operators.joins import lookup_join
from vialmark.operators.spread import fits_broadcast
from vialmark.plans.feed import billing_code
from vialmark.plans.staging import add_quarter, dated_rows
from vialmark.schemas import MONTH_KEY, PERIOD_KEY, QUARTER_KEY
from vialmark.scratch import materialize
from vialmark.settings import get_broadcast_threshold_bytes, get_skew_threshold_rows

# Estimated broadcast size of one (code, period) pair, excluding the bytes of the code itself.
_PAIR_BYTES = 32


@dataclass(frozen=True, order=True)
class QuarterStats:
    """Statistics for one quarter. ``labels`` counts the (code, month label) pairs in each month."""

    start: date
    first_period: date
    last_period: date
    codes: int
    labels: Sequence[int]
    most_rows_in_month: int
    most_rows_in_quarter: int
    late_starter_bytes: int


class FeedStats:
    """Row count statistics for a feed, also usable for any subset that keeps months complete."""

    def __init__(self, feed: DataFrame):
        self._months = dated_rows(materialize(_label_counts(feed)))
        self._hot_rows = get_skew_threshold_rows(feed.sparkSession)
        self._broadcast_bytes = get_broadcast_threshold_bytes(feed.sparkSession)

    @cached_property
    def quarters(self) -> list[QuarterStats]:
        """Statistics per quarter with dated rows, oldest first. The calendar bounds their count."""
        quarter_start = trunc("period_date", "quarter")
        summary = (
            self._per_code_and_quarter()
            .groupBy(quarter_start)
            .agg(
                F.min("period_date"),
                F.max("last_period"),
                count("*"),
                array(*[F.sum(col("labels")[month]) for month in range(3)]),
                F.max("most_rows"),
                F.max("rows"),
                F.sum(when(_is_quarter_start(), 0).otherwise(_pair_bytes())),
            )
        )
        return sorted(QuarterStats(*row) for row in summary.collect())

    @cached_property
    def hot_months(self) -> DataFrame | None:
        """The (code, month label) keys above the skew threshold, or None if there are none."""
        if all(
            quarter.most_rows_in_month <= self._hot_rows for quarter in self.quarters
        ):
            return None
        return self._months.filter(col("count") > self._hot_rows).select(*MONTH_KEY)

    @cached_property
    def hot_quarters(self) -> DataFrame | None:
        """The skewed (code, quarter) keys, each with its first ``period_date``, or None."""
        if all(
            quarter.most_rows_in_quarter <= self._hot_rows for quarter in self.quarters
        ):
            return None
        hot_keys = self._per_code_and_quarter().filter(col("rows") > self._hot_rows)
        return materialize(hot_keys.select(*QUARTER_KEY, "period_date"))

    def narrow_to_first_months(self, dated_df: DataFrame) -> DataFrame:
        """Prune rows after each code's first month in a quarter, unless that requires a shuffle."""
        if (
            sum(quarter.late_starter_bytes for quarter in self.quarters)
            > self._broadcast_bytes
        ):
            return dated_df
        return _filter_needed_periods(
            dated_df, _is_quarter_start(), self._per_code_and_quarter()
        )

    def _per_code_and_quarter(self) -> DataFrame:
        month_in_quarter = (F.month("period_date") - 1) % 3
        return self._months.groupBy(*QUARTER_KEY).agg(
            F.min("period_date").alias("period_date"),
            F.max("period_date").alias("last_period"),
            array(*[count_if(month_in_quarter == month) for month in range(3)]).alias(
                "labels"
            ),
            F.max("count").alias("most_rows"),
            F.sum("count").alias("rows"),
        )


class FirstMonthStats:
    """Statistics for codes' first months in a quarter, from ``rows`` counts by code and period.

    Used to filter to those months and plan their history without recounting them.
    """

    def __init__(self, counts: DataFrame):
        self._months = counts
        hot_keys = counts.filter(
            col("rows") > get_skew_threshold_rows(counts.sparkSession)
        )
        self.hot_quarters = (
            None if hot_keys.isEmpty() else add_quarter(hot_keys).select(*QUARTER_KEY)
        )

    def pick(self, dated_df: DataFrame) -> DataFrame:
        """Filter to the counted months, which must cover every quarter-start month in ``dated_df``.

        A quarter-start month is always a code's first month, so its rows are kept without a
        shuffle. Only codes that first appear later in a quarter need a lookup.
        """
        is_quarter_start = _is_quarter_start()
        late_start_keys = self._months.filter(~is_quarter_start).select(*PERIOD_KEY)
        if fits_broadcast(late_start_keys):
            return _filter_needed_periods(dated_df, is_quarter_start, late_start_keys)
        late_start_rows = lookup_join(
            dated_df.filter(~is_quarter_start), late_start_keys, PERIOD_KEY, "left_semi"
        )
        return dated_df.filter(is_quarter_start).unionByName(late_start_rows)


def prune_to_latest_months(feed: DataFrame, n_rows: int) -> DataFrame:
    """Return dated rows, pruning most months that hold none of a code's latest ``n_rows`` rows.

    Feed rows are not shuffled. The required (code, period) keys are broadcast, oldest first, up to
    the broadcast threshold. All rows are kept from the first period that does not fit onward.
    """
    period = col("period_date")
    recency_window = Window.partitionBy("hcpcs_code").orderBy(
        period.desc(), "month_year"
    )
    required_keys = materialize(
        dated_rows(_label_counts(feed))
        .withColumn("newer_rows", F.sum("count").over(recency_window) - col("count"))
        .filter(col("newer_rows") < n_rows)
        .select(*PERIOD_KEY)
        .distinct()
    )
    dated_df = dated_rows(feed)
    remaining_bytes = get_broadcast_threshold_bytes(feed.sparkSession)
    for month, size in sorted(
        required_keys.groupBy(period).agg(F.sum(_pair_bytes())).collect()
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            return _filter_needed_periods(dated_df, period >= month, required_keys)
    return _filter_needed_periods(dated_df, lit(False), required_keys)


def _label_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy(billing_code().alias("hcpcs_code"), "month_year").count()


def _filter_needed_periods(
    dated_df: DataFrame, predicate: Column, required_keys: DataFrame
) -> DataFrame:
    """Keep rows whose period matches ``predicate`` or whose (code, period) is in ``required_keys``.

    The keys must be distinct, and the caller must check that those failing the predicate are small
    enough to broadcast.
    """
    lookup_keys = (
        required_keys.filter(~predicate)
        .select(*PERIOD_KEY)
        .withColumn("_listed", lit(1))
    )
    joined = dated_df.join(broadcast(lookup_keys), list(PERIOD_KEY), "left")
    return joined.filter(predicate | isnotnull("_listed")).select(dated_df.columns)


def _is_quarter_start() -> Column:
    return F.month("period_date") % 3 == 1


def _pair_bytes() -> Column:
    return octet_length("hcpcs_code") + _PAIR_BYTES
