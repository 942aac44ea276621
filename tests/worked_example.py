"""A small synthetic feed and its hand-calculated expected tables."""

from datetime import datetime

FIRST_RUN = datetime(2024, 6, 1, 2)
SECOND_RUN = datetime(2024, 6, 2, 2)

_COLUMNS = (
    "hcpcs_code",
    "month_year",
    "labeler_name",
    "drug_name",
    "billunitspkg",
    "payment_limit",
    "asp_override",
    "current_wac_package_price",
    "current_awp_package_price",
)

FEED_ROWS = [
    dict(zip(_COLUMNS, row))
    for row in [
        (
            "J0001",
            "January.2024",
            "Acme",
            "Alpha",
            "10",
            "106.00",
            None,
            "1200",
            "1440",
        ),
        ("J0001", "January.2024", "Zenith", "Alpha", "5", "106.00", "0", "700", "840"),
        (
            "J0001",
            "Feburary.2024",
            "Acme",
            "Alpha",
            "10",
            "212.00",
            None,
            "9990",
            "9990",
        ),
        ("J0001", "April.2024", "Acme", "Alpha", "10", "116.60", None, "1200", "1440"),
        ("J0001", "April.2024", "Zenith", "Alpha", "5", "116.60", None, "700", "N/A"),
        ("J0001", "April.2024", "Zenith", "Alpha", "2", "116.60", None, "400", "480"),
        ("J0002", "October.2023", "Borea", "Beta", "1", "100.00", None, "1.0000", None),
        ("J0002", "January.2024", "Borea", "Beta", "0", "0", None, "50", "60"),
        ("J0002", "April.2024", "Borea", "Beta", "1", "100.00", None, "1.0000", None),
        ("J0002", "April.2024", "Borea", "Beta", "1", "100.00", None, "1.0001", None),
        ("J0003", "May.2024", "Corva", None, "4", "53.00", "42.5", "200", "240"),
        ("J0004", "January.2024", "Dovra", "Gamma", "1", "10.60", None, "12", "15"),
        ("J0004", "April.2024", "Dovra", "Gamma", "1", None, None, "12", "15"),
        (None, "April.2024"),
        ("J0005", "month_year"),
        ("J0005", "April-2024"),
        ("J0005", "May.24"),
        ("J0005", "Smarch.2024"),
    ]
]

HISTORY_ROWS = [
    ("J0001", "Q12024", "Zenith", "Alpha (J0001)", "100.00", "130.00", "156.00"),
    ("J0001", "Q22024", "Zenith", "Alpha (J0001)", "110.00", "140.00", "192.00"),
    ("J0002", "Q12024", "Borea", "Beta (J0002)", "NA", "NA", "NA"),
    ("J0002", "Q22024", "Borea", "Beta (J0002)", "94.34", "1.00", "NA"),
    ("J0002", "Q42023", "Borea", "Beta (J0002)", "94.34", "1.00", "NA"),
    ("J0003", "Q22024", "Corva", None, "42.50", "50.00", "60.00"),
    ("J0004", "Q12024", "Dovra", "Gamma (J0004)", "10.00", "12.00", "15.00"),
    ("J0004", "Q22024", "Dovra", "Gamma (J0004)", "NA", "12.00", "15.00"),
]

SNAPSHOT_MEASURES = (
    "hcpcs_code",
    "billunitspkg",
    "asp_current_quarter",
    "asp_prev_quarter",
    "asp_quarterly_change_pct",
    "median_wac",
    "asp_by_wac_ratio",
    "asp_by_awp_ratio",
)

# For J0002, the previous ASP skips the unpriced quarter and the ASP/WAC ratio uses the unrounded
# median, 1.00005.
APRIL_SNAPSHOT = [
    (
        "J0001",
        "5.0000",
        "110.0000",
        "100.0000",
        "10.0000",
        "140.0000",
        "0.7857",
        "0.5729",
    ),
    ("J0002", "1.0000", "94.3396", "94.3400", "-0.0004", "1.0001", "94.3349", None),
    ("J0004", "1.0000", None, None, None, "12.0000", None, None),
]
