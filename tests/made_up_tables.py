"""Synthetic input tables for the tests. Malformed values are intentional."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from vialmark import schemas

SCHEMAS = {
    "drug_price_feed": schemas.FEED,
    "supplement_feed": schemas.FEED,
    "feed_file_lines": schemas.FILE_LINES,
    "stored_snapshot": schemas.SNAPSHOT,
    "stored_history": schemas.HISTORY,
    "drug_classes": schemas.DRUG_CLASSES,
    "drug_class_lines": schemas.FILE_LINES,
    "refresh_log": schemas.LOG_WITH_ROW_COUNTS,
}

CODES = ["J9999999", "j9999999", "J1", "J1 ", "", "Ü😀", "￮", "L" * 100]
OVERLONG_CODES = ["L" * 100 + "a", "L" * 100 + "b"]
NAMES = [
    None,
    "",
    "Ab",
    "Ab !",
    "ab",
    "Pen-Kit",
    "(DEPOT)",
    "Depotex",
    "dépôt",
    "kit_2",
    "😀" * 600,
]
MANUFACTURERS = [
    None,
    "",
    "Quovrel Pharma",
    "QUOVREL PHARMA",
    "Oskwyn Biologics",
    "￮",
    "😀" * 300,
]
PACKAGES = [None, "", "1-1", "1-2", "2-1", "P" * 50 + "a", "P" * 50 + "b"]
NUMBERS = [
    *[
        "1",
        "1.0000",
        "1.0001",
        "2.005",
        "2.015",
        "3",
        "10",
        "106",
        "1e3",
        "1.2E+03",
        " 7.5 ",
    ],
    *["0", "-0.0", "0.00004", "0.00005", "-0.004", "-3", "+.5", "5.", "0.0001"],
    *[
        "99999999999999.9999",
        "99999999999999.99995",
        "-99999999999999.9999",
        "12345678.9012",
    ],
    *[
        None,
        "",
        " ",
        "NA",
        "NaN",
        "$5",
        "1,234.50",
        "1.2.3",
        "\t4",
        "4\n",
        "٣",
        "1e",
        ".",
    ],
]
EFFECTIVE_DATES = [
    *["1/5/69", "1/5/70", "02/29/24", "12/31/1999", "1/1/1000", "3/4/00"],
    *[
        None,
        "",
        "2/29/23",
        "13/1/20",
        "0/1/20",
        "1/1/0999",
        "1/1/202",
        " 1/5/20",
        "2020-01-05",
    ],
]
MONTH_LABELS = [
    *[
        "October.2023",
        "January.2024",
        "Feburary.2024",
        "February.2024",
        "MAR.2024",
        "May.2024",
    ],
    *[
        "September.2024",
        "October.2024",
        "oct.2024",
        "November.2024",
        "December.2024",
        "Jan.1600",
    ],
]
INVALID_MONTH_LABELS = [
    *[
        "October-2024",
        "January-2025",
        "feburary.2024",
        "Sept.2024",
        "May.24",
        "Mäi.024",
        "",
    ],
    *[
        "month_year",
        "May.2024\n",
        " May.2024",
        "May.0999",
        "ſep.2024",
        "a long-winded May.2024",
    ],
]
QUARTER_LABELS = [
    "Q42015",
    "Q32023",
    "Q42023",
    "Q12024",
    "Q22024",
    "Q32024",
    "Q42024",
    "Q12026",
]
INVALID_QUARTER_LABELS = ["", "q12024", "Q52024", "Q10999", "Q1 2024", "ALL"]
ARRIVAL_DATES = [
    None,
    *(date(2024, m, d) for m, d in [(3, 31), (4, 1), (7, 1), (12, 20), (12, 31)]),
]
STATUSES = [
    "STARTED",
    "IN_PROGRESS",
    "COMPLETED_QUARTER",
    "COMPLETED",
    "ERROR",
    "FAILED",
]
MESSAGES = [
    *[
        "✓ (Q3-2019) - Pricing: 4, Historical: 007",
        "a\n(Q3-2019) - Pricing: 5, Historical: 6",
    ],
    *[
        "(Q1-0999) - Pricing: 1, Historical: 2",
        "(Q1-2020) - Pricing: 1, Historical: 2\n",
    ],
    *[
        f"(Q1-2020) - Pricing: {'9' * 19}, Historical: 2",
        "(Q5-2020) - Pricing: 1",
        "",
        None,
    ],
]
# Covers both sides of midnight and a time that falls in the DST gap of some time zones.
TIMESTAMPS = [
    None,
    datetime(2024, 3, 10, 1, 59, 59, 900000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 2, 1, 30),
]


def make_feed_row(code: str | None, month: str | None, **columns: object) -> dict:
    """Build a feed row from an HCPCS code, a month label and any additional columns."""
    return {"hcpcs_code": code, "month_year": month, **columns}


def write_tables(data_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and missing values are null."""
    for name, schema in SCHEMAS.items():
        table = pyarrow.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pyarrow.parquet.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with many ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    feed_rows = [_random_feed_row(rng) for _ in range(700)]
    feed_rows += rng.choices(feed_rows, k=60)
    # Add near-duplicates that tie with their originals on every column but one.
    for row in rng.choices(feed_rows, k=200):
        column = rng.choice(schemas.FEED.names)
        feed_rows.append({**row, column: _random_feed_row(rng)[column]})
    return {
        "drug_price_feed": feed_rows + _random_recoded_drugs(rng),
        "feed_file_lines": _make_file_lines(
            [_random_price_line(rng) for _ in range(150)]
        ),
        "stored_snapshot": _random_snapshot_rows(rng),
        "stored_history": _random_history_rows(rng),
        "drug_classes": [
            _random_class_row(rng, code) for code in [*CODES[:6], "unused"]
        ],
        "drug_class_lines": _make_file_lines(
            [_random_class_line(rng) for _ in range(80)]
        ),
        "refresh_log": [
            _random_log_entry(rng, entry_id) for entry_id in rng.sample(range(999), 300)
        ],
        "supplement_feed": [
            {**_random_feed_row(rng), "updateddate": date(2025, 1, rng.randint(1, 30))}
            for _ in range(150)
        ],
    }


def _random_feed_row(rng: random.Random) -> dict:
    row = {name: rng.choice(NAMES) for name in schemas.FEED.names}
    for name in row:
        if name.endswith(("price", "limit", "pkg", "asp", "override")):
            row[name] = rng.choice(NUMBERS[:11] if rng.random() < 0.5 else NUMBERS)
        elif name.endswith("effect_date"):
            row[name] = rng.choice(EFFECTIVE_DATES)
    return {
        **row,
        "hcpcs_code": rng.choice([*CODES, *OVERLONG_CODES, None, *CODES[:1] * 5]),
        "labeler_name": rng.choice(MANUFACTURERS),
        "ndc2": rng.choice(PACKAGES),
        "asp_override": rng.choice([None, "0", row["asp_override"]]),
        "brand_generic": rng.choice(["Brand", "Generic", None]),
        "product_category": rng.choice(
            ["Biologic", "biologic", "Small molecule", None]
        ),
        "month_year": rng.choice([*MONTH_LABELS * 4, *INVALID_MONTH_LABELS, None]),
        "updateddate": rng.choice(ARRIVAL_DATES),
    }


def _random_recoded_drugs(rng: random.Random) -> list[dict]:
    """Generate short-lived codes that share packages, forming code families and recoding chains."""
    rows = []
    for index in range(60):
        code = f"R{index}"
        label = rng.choice(MONTH_LABELS)
        for package in rng.sample(range(70), 2):
            overrides = {
                "hcpcs_code": code,
                "ndc2": f"9-{package}",
                "month_year": label,
            }
            rows.append({**_random_feed_row(rng), **overrides})
    return rows


def _random_csv_line(rng: random.Random, values: Sequence[object]) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(map(format_field, values))
    corrupted_lines = [
        f"{line}\r",
        f"{line}\r\r",
        f"{line},",
        f'"{line}',
        f'a"{line}',
        line[:9],
        "",
        "\r",
    ]
    return rng.choice([line] * 12 + corrupted_lines)


def _random_price_line(rng: random.Random) -> str:
    row = {
        **_random_feed_row(rng),
        "short_description": rng.choice(
            ['5" vial', '"', '""', "a\\", "a\rb", "#x", " x ", ","]
        ),
        "month_year": rng.choice(
            ["January.2025", "JAN.2025", "March.2025", "October.2024"]
        ),
        "updateddate": rng.choice(
            ["2025-01-08", "2025-02-30", "2025-1-8", " 2025-01-08", None]
        ),
    }
    return _random_csv_line(rng, [row[name] for name in schemas.FEED.names])


def _random_class_row(rng: random.Random, code: str | None) -> dict:
    classes = [None, "", "Blood care", 'Eye, ear and "skin"', "😀" * 300]
    return dict(zip(schemas.DRUG_CLASSES.names, [code, *rng.choices(classes, k=2)]))


def _random_class_line(rng: random.Random) -> str:
    values = [
        *_random_class_row(rng, rng.choice([*CODES, *OVERLONG_CODES, None])).values(),
        "extra",
    ]
    return _random_csv_line(rng, values[: rng.choice([1, 2, 3, 3, 3, 4])])


def _make_file_lines(texts: Sequence[str], lines_per_file: int = 40) -> list[dict]:
    return [
        {
            "line_id": index + 1,
            "file_name": f"file_{index // lines_per_file}.csv",
            "line_no": index % lines_per_file + 1,
            "line_text": text,
        }
        for index, text in enumerate(texts)
    ]


def _random_snapshot_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "hcpcs_code": code,
            "month_year": label,
            "manufacturer": rng.choice(MANUFACTURERS),
            "drug_name": rng.choice(NAMES),
            "hcpcs_drug": rng.choice(NAMES),
            "asp_current_quarter": rng.choice([None, Decimal("1.5"), Decimal(0)]),
            "updated_date": rng.choice(TIMESTAMPS),
        }
        for code in [*CODES, "snapshot only"]
        for label in [*MONTH_LABELS, *INVALID_MONTH_LABELS]
        if label != "January-2025" and rng.random() < 0.6
    ]


def _random_history_rows(rng: random.Random) -> list[dict]:
    prices = ["NA", None, "0.00", "-1.00", "junk", "1.00", "2.50", "94.34", "100.00"]
    return [
        {
            "hcpcs_code": code,
            "quarter_label": label,
            "manufacturer": rng.choice(MANUFACTURERS),
            "hcpcs_drug": rng.choice(NAMES),
            **{
                name: rng.choice(prices) for name in ("asp", "median_wac", "median_awp")
            },
            "updated_date": rng.choice(TIMESTAMPS[:3]),
        }
        for code in [*CODES, "R1", "R2", "history only"]
        for label in [*QUARTER_LABELS, *INVALID_QUARTER_LABELS]
        if rng.random() < 0.8
    ]


def _random_log_entry(rng: random.Random, entry_id: int) -> dict:
    started_at = rng.choice(TIMESTAMPS)
    return {
        "id": entry_id,
        "refresh_type": rng.choice(
            ["manual", "manual", "manual", "daily_auto", "Manual", None]
        ),
        "status": rng.choice([*STATUSES, "failed", None]),
        "message": rng.choice(MESSAGES),
        "started_at": started_at and started_at - timedelta(seconds=rng.randrange(4)),
        "completed_at": rng.choice(TIMESTAMPS),
        "rows_asp": rng.choice([None, 5]),
    }
