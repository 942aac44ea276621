"""Tests for manufacturer name canonicalization. All company names are fictional."""

from tests.comparing import collect_sorted_rows, collect_as_strings
from tests.made_up_tables import make_feed_row, write_tables
from vialmark.analysis.manufacturers import (
    merge_manufacturer_names,
    with_canonical_names,
)
from vialmark.analysis.queries import merged_manufacturer_asp


def make_manufacturer_rows(name, ndc, times=1, asp=None):
    return [
        make_feed_row("J1", "May.2024", labeler_name=name, ndc2=ndc, asp_override=asp)
    ] * times


def test_merges_name_variants_but_not_distinct_manufacturers(feed_of):
    feed_df = feed_of(
        [
            *make_manufacturer_rows("Ardo Thérapie", "10-1", times=3),
            *make_manufacturer_rows("ARDO THERAPIE, INC. ", None),
            *make_manufacturer_rows("Ardo Thérapie, trading as Belvo", "77-1"),
            *make_manufacturer_rows("Ardo Co", "10-2"),
            *make_manufacturer_rows("Ardo Imaging", "20-1"),
            *make_manufacturer_rows("Belvo Labs", "10-1"),
            *make_manufacturer_rows("Ltd.", "30-1"),
            *make_manufacturer_rows("???", "30-1"),
            *make_manufacturer_rows(" ", "10-1"),
            *make_manufacturer_rows(None, "10-1"),
            make_feed_row("hcpcs_code", "month_year", labeler_name="labeler_name"),
        ]
    )
    name_mapping_df = merge_manufacturer_names(feed_df)
    assert collect_sorted_rows(name_mapping_df) == [
        ("???", "???", 1, 1, 1),
        ("ARDO THERAPIE, INC. ", "Ardo Thérapie", 1, 4, 6),
        ("Ardo Co", "Ardo Thérapie", 1, 4, 6),
        ("Ardo Imaging", "Ardo Imaging", 1, 1, 1),
        ("Ardo Thérapie", "Ardo Thérapie", 3, 4, 6),
        ("Ardo Thérapie, trading as Belvo", "Ardo Thérapie", 1, 4, 6),
        ("Belvo Labs", "Belvo Labs", 1, 1, 1),
        ("Ltd.", "Ltd.", 1, 1, 1),
    ]

    canonical_df = with_canonical_names(feed_df, name_mapping_df)
    assert (canonical_df.columns, canonical_df.count()) == (
        feed_df.columns,
        feed_df.count(),
    )
    assert (
        canonical_df.filter(canonical_df.labeler_name == "Ardo Thérapie").count() == 6
    )


def test_merges_typos_but_not_package_ownership_transfers(feed_of):
    feed_df = feed_of(
        [
            *make_manufacturer_rows("Ardo Imaging", "20-1", times=3),
            *make_manufacturer_rows("Ardo Imaging", "10-9"),
            *make_manufacturer_rows("Ardo Vaccines", "10-1"),
            *make_manufacturer_rows("Quovrel Pharma", "30-1", times=2),
            *make_manufacturer_rows("Qouvrel Pharma", "30-2"),
            *make_manufacturer_rows("Quovral Pharma", "40-1"),
        ]
    )
    assert collect_as_strings(
        merge_manufacturer_names(feed_df), "labeler_name", "manufacturer"
    ) == [
        ("Ardo Imaging", "Ardo Imaging"),
        ("Ardo Vaccines", "Ardo Vaccines"),
        ("Qouvrel Pharma", "Quovrel Pharma"),
        ("Quovral Pharma", "Quovral Pharma"),
        ("Quovrel Pharma", "Quovrel Pharma"),
    ]


def test_quarterly_asp_is_aggregated_across_name_variants(spark, tmp_path):
    rows = [
        *make_manufacturer_rows("Ardo", "10-1", 2, "1"),
        *make_manufacturer_rows("ARDO", "10-2", 1, "4"),
        *make_manufacturer_rows(None, "", 1, "9"),
    ]
    result_df = merged_manufacturer_asp(
        spark, write_tables(tmp_path, drug_price_feed=rows)
    )
    assert collect_as_strings(result_df, "manufacturer", "asp") == [
        (None, "9.00"),
        ("Ardo", "2.00"),
    ]
