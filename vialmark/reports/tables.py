"""Report table sources: read from the warehouse if built, otherwise derived from the feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vialmark.functions.dates import is_in_date_range
from vialmark.operators.summaries import union_with_label
from vialmark.plans.consolidated import consolidated_drugs
from vialmark.plans.feed import filter_by_codes, filter_by_periods
from vialmark.plans.series import (
    listed_prices,
    price_points,
    union_series,
    unified_history,
)
from vialmark.reports.lookups import optional_isin
from vialmark.sources.inputs import DataFolder
from vialmark.sources.warehouse import (
    CONSOLIDATED,
    REPORT_TABLES,
    SERIES,
    UNIFIED,
    Warehouse,
)

PeriodRange = tuple[date | None, date | None]


class StoredTables:
    """Reads the latest persisted report tables without scanning the feed."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def consolidated(self) -> DataFrame:
        return self._warehouse.table(CONSOLIDATED).read()

    def prices(self) -> DataFrame:
        """Return all listed prices, with one column per price type."""
        return union_series(self._series())

    def series(self, period_range: PeriodRange = (None, None)) -> DataFrame:
        """Return the union of the three price series, labeled by ``price_type``."""
        return union_with_label("price_type", self._series()).filter(
            is_in_date_range(col("period_date"), *period_range)
        )

    def unified(
        self,
        codes: Sequence[str] | None = None,
        period_range: PeriodRange = (None, None),
    ) -> DataFrame:
        predicate = optional_isin("hcpcs_code", codes) & is_in_date_range(
            col("period_date"), *period_range
        )
        return self._warehouse.table(UNIFIED).read().filter(predicate)

    def _series(self) -> dict[str, DataFrame]:
        return {
            name: self._warehouse.table(spec).read() for name, spec in SERIES.items()
        }


class DerivedTables:
    """Computes the report tables on demand from only the required feed rows."""

    def __init__(self, feed: DataFrame):
        self._feed = feed

    def consolidated(self) -> DataFrame:
        return consolidated_drugs(self._feed)

    def prices(self) -> DataFrame:
        return listed_prices(self._feed)

    def series(self, period_range: PeriodRange = (None, None)) -> DataFrame:
        return price_points(listed_prices(filter_by_periods(self._feed, *period_range)))

    def unified(
        self,
        codes: Sequence[str] | None = None,
        period_range: PeriodRange = (None, None),
    ) -> DataFrame:
        feed = self._feed if codes is None else filter_by_codes(self._feed, codes)
        return unified_history(listed_prices(filter_by_periods(feed, *period_range)))


def get_report_tables(data_folder: DataFolder) -> StoredTables | DerivedTables:
    has_report_tables = data_folder.warehouse.has(REPORT_TABLES)
    return (
        StoredTables(data_folder.warehouse)
        if has_report_tables
        else DerivedTables(data_folder.feed())
    )
