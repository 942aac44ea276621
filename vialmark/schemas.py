"""Declared schemas and keys of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vialmark.functions.numbers import CENTS, FRACTION, PRICE, RATIO

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
LONG = LongType()
FLAG = ByteType()

CODE_KEY = ("hcpcs_code",)
MONTH_KEY = ("hcpcs_code", "month_year")
PERIOD_KEY = ("hcpcs_code", "period_date")
QUARTER_KEY = ("hcpcs_code", "quarter_label")

PRICE_TYPES = ("asp", "wac", "awp")


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


FEED = _build_schema(
    hcpcs_code=TEXT,
    short_description=TEXT,
    labeler_name=TEXT,
    ndc2=TEXT,
    drug_name=TEXT,
    hcpcs_code_dosage=TEXT,
    billunitspkg=TEXT,
    payment_limit=TEXT,
    apc_payment_limit=TEXT,
    asp=TEXT,
    asp_override=TEXT,
    current_wac_package_price=TEXT,
    current_wac_unit_price=TEXT,
    current_wac_effect_date=TEXT,
    current_awp_package_price=TEXT,
    current_awp_unit_price=TEXT,
    current_awp_effect_date=TEXT,
    j_code_desc=TEXT,
    product=TEXT,
    route_of_administration=TEXT,
    brand_generic=TEXT,
    product_category=TEXT,
    hcpcs_deactivation=TEXT,
    month_name=TEXT,
    year_name=TEXT,
    month_year=TEXT,
    updateddate=DATE,
)

# Feed columns required to build history alone, and to build both history and the snapshot.
HISTORY_INPUTS = _build_schema(
    hcpcs_code=TEXT,
    month_year=TEXT,
    labeler_name=TEXT,
    drug_name=TEXT,
    billunitspkg=TEXT,
    payment_limit=TEXT,
    asp_override=TEXT,
    current_wac_package_price=TEXT,
    current_awp_package_price=TEXT,
)
REFRESH_INPUTS = _build_schema(
    HISTORY_INPUTS,
    hcpcs_code_dosage=TEXT,
    current_wac_effect_date=TEXT,
    current_awp_effect_date=TEXT,
    j_code_desc=TEXT,
    month_name=TEXT,
    year_name=TEXT,
)

FILE_LINES = _build_schema(line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT)
REJECTED_LINES = _build_schema(FILE_LINES, reason=TEXT)
LOADED_FEED = _build_schema(_build_schema(line_id=LONG, file_name=TEXT), FEED)
FIRST_MONTHS = _build_schema(REFRESH_INPUTS, quarter_label=TEXT)
REJECTED_FEED = _build_schema(FEED, reason=TEXT)

STAGED = _build_schema(
    hcpcs_code=TEXT,
    manufacturer=TEXT,
    ndc2=TEXT,
    drug_name=TEXT,
    billunitspkg=PRICE,
    hcpcs_code_dosage=TEXT,
    payment_limit=PRICE,
    current_wac_package_price=PRICE,
    current_wac_effect_date=DATE,
    current_awp_package_price=PRICE,
    current_awp_effect_date=DATE,
    j_code_desc=TEXT,
    month_name=TEXT,
    year_name=TEXT,
    month_year=TEXT,
    asp_override=PRICE,
    wac_per_unit=PRICE,
    awp_per_unit=PRICE,
    asp=PRICE,
    period_date=DATE,
    quarter_label=TEXT,
)

SNAPSHOT_VALUES = _build_schema(
    hcpcs_code=TEXT,
    manufacturer=TEXT,
    drug_name=TEXT,
    hcpcs_drug=TEXT,
    billunitspkg=PRICE,
    hcpcs_code_dosage=TEXT,
    payment_limit=PRICE,
    current_wac_effect_date=DATE,
    current_awp_effect_date=DATE,
    j_code_desc=TEXT,
    month_name=TEXT,
    year_name=TEXT,
    month_year=TEXT,
    asp_override=PRICE,
    asp_current_quarter=PRICE,
    asp_prev_quarter=PRICE,
    asp_quarterly_change_pct=RATIO,
    median_wac=PRICE,
    median_awp=PRICE,
    asp_by_wac_ratio=RATIO,
    asp_by_awp_ratio=RATIO,
)
SNAPSHOT = _build_schema(SNAPSHOT_VALUES, updated_date=TIME)

CURRENT_MONTH_VALUES = _build_schema(
    hcpcs_code=TEXT,
    manufacturer=TEXT,
    drug_name=TEXT,
    billunitspkg=PRICE,
    hcpcs_code_dosage=TEXT,
    payment_limit=PRICE,
    apc_payment_limit=PRICE,
    current_wac_package_price=PRICE,
    current_wac_effect_date=DATE,
    current_awp_package_price=PRICE,
    current_awp_effect_date=DATE,
    j_code_desc=TEXT,
    month_name=TEXT,
    year_name=TEXT,
    month_year=TEXT,
    asp_override=PRICE,
    asp_current_quarter=PRICE,
    asp_prev_quarter=PRICE,
    asp_quarterly_change_pct=RATIO,
    median_wac=PRICE,
    median_awp=PRICE,
    wac_by_awp_ratio=RATIO,
    asp_by_wac_ratio=RATIO,
    asp_by_awp_ratio=RATIO,
)
CURRENT_MONTH = _build_schema(CURRENT_MONTH_VALUES, updated_date=TIME)

HISTORY_VALUES = _build_schema(
    hcpcs_code=TEXT,
    quarter_label=TEXT,
    manufacturer=TEXT,
    hcpcs_drug=TEXT,
    asp=TEXT,
    median_wac=TEXT,
    median_awp=TEXT,
)
HISTORY = _build_schema(HISTORY_VALUES, updated_date=TIME)

CONSOLIDATED_VALUES = _build_schema(
    hcpcs_code=TEXT,
    brand_name=TEXT,
    concat=TEXT,
    manufacturer=TEXT,
    short_description=TEXT,
    j_code_desc=TEXT,
    asp_per_unit_previous_quarter=PRICE,
    asp_per_unit_current_quarter=PRICE,
    medicare_payment_limit=PRICE,
    asp_quarterly_change_pct=FRACTION,
    median_wac_per_hcpcs_unit=PRICE,
    median_awp_per_hcpcs_unit=PRICE,
    wac_awp_last_change=DATE,
    asp_wac_ratio=RATIO,
    asp_awp_ratio=RATIO,
    month_year=TEXT,
    month_name=TEXT,
    year_name=TEXT,
    period_date=DATE,
    product=TEXT,
    route_of_administration=TEXT,
    brand_generic=TEXT,
    product_category=TEXT,
    hcpcs_deactivation=TEXT,
)
CONSOLIDATED = _build_schema(CONSOLIDATED_VALUES, data_refresh_timestamp=TIME)

SERIES = _build_schema(
    hcpcs_code=TEXT, price=CENTS, quarter_label=TEXT, period_date=DATE
)

UNIFIED = _build_schema(
    hcpcs_code=TEXT,
    quarter_label=TEXT,
    period_date=DATE,
    asp=CENTS,
    wac=CENTS,
    awp=CENTS,
    asp_wac_ratio=RATIO,
    asp_awp_ratio=RATIO,
    has_asp=FLAG,
    has_wac=FLAG,
    has_awp=FLAG,
)
UNIFIED_DEFECTS = _build_schema(UNIFIED, defect=TEXT)
AUDIT_FINDINGS = _build_schema(
    table_name=TEXT, hcpcs_code=TEXT, finding=TEXT, stored_rows=LONG, expected_rows=LONG
)

CHART_POINTS = _build_schema(
    label=TEXT, period_date=DATE, metric=TEXT, metric_value=FRACTION
)

DRUG_CLASSES = _build_schema(
    hcpcs_code=TEXT, general_drug_class=TEXT, specialized_drug_class=TEXT
)

LOG = _build_schema(
    id=LONG,
    refresh_type=TEXT,
    status=TEXT,
    message=TEXT,
    started_at=TIME,
    completed_at=TIME,
)
LOG_ROW_COUNTS = _build_schema(
    rows_consolidated=LONG, rows_asp=LONG, rows_wac=LONG, rows_awp=LONG
)
LOG_WITH_ROW_COUNTS = _build_schema(LOG, LOG_ROW_COUNTS)

INTAKE_COUNTS = _build_schema(updateddate=DATE, outcome=TEXT, row_count=LONG)
SEEN_ENTRIES = _build_schema(
    id=LONG,
    refresh_type=TEXT,
    status=TEXT,
    started_at=TIME,
    completed_at=TIME,
    run_day=DATE,
)
LOG_ACTIVITY = _build_schema(
    run_day=DATE,
    refresh_type=TEXT,
    entries=LONG,
    completed=LONG,
    faults=LONG,
    longest_seconds=LONG,
)
