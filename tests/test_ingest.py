"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

from datetime import date

from tests.comparing import assert_dataframes_equal, collect_sorted_rows
from vialmark import schemas
from vialmark.jobs import ingest
from vialmark.jobs.ingest import ClassLoadReport, IngestReport
from vialmark.sources.csv_files import read_file_lines
from vialmark.sources.inputs import read_feed, union_loaded_feed
from vialmark.sources.warehouse import DRUG_CLASSES, LOADED_FEED, REJECTED_LINES

HEADER = ",".join(schemas.FEED.names)


def make_price_line(code):
    return f'{code},"5"" vial, red"' + "," * 24 + "January.2025,2025-01-08"


def write_file(directory, name, lines):
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    for name in ("a.csv", "b.csv"):
        csv_dir = write_file(
            tmp_path / "files", name, [f"line {n}" for n in range(1, 301)]
        )
    assert collect_sorted_rows(read_file_lines(spark, csv_dir)) == [
        (offset + n, f"file:{csv_dir}/{name}", n, f"line {n}")
        for offset, name in [(0, "a.csv"), (300, "b.csv")]
        for n in range(1, 301)
    ]


def test_ingest_is_idempotent_and_records_rejected_lines(spark, tmp_path, warehouse):
    valid_line = make_price_line("J1")
    lines = [
        HEADER,
        valid_line,
        f"{valid_line}\r",
        "",
        valid_line[:-12],
        f"{valid_line},",
        f'"{valid_line}',
    ]
    csv_dir = write_file(tmp_path / "files", "january.csv", lines)
    assert ingest.ingest_feed_files(
        read_file_lines(spark, csv_dir), warehouse
    ) == IngestReport(2, 4)

    write_file(tmp_path / "files", "february.csv", [HEADER, make_price_line("J2")])
    for expected in (IngestReport(1, 0, files_already_loaded=1), IngestReport(0, 0, 2)):
        assert (
            ingest.ingest_feed_files(read_file_lines(spark, csv_dir), warehouse)
            == expected
        )

    loaded_df = (
        warehouse.table(LOADED_FEED).read().select("hcpcs_code", "short_description")
    )
    assert collect_sorted_rows(loaded_df) == [
        (code, '5" vial, red') for code in ("J1", "J1", "J2")
    ]
    assert collect_sorted_rows(
        warehouse.table(REJECTED_LINES).read().select("line_no", "reason")
    ) == [
        (4, "empty"),
        (5, "too_few_fields"),
        (6, "too_many_fields"),
        (7, "bad_quoting"),
    ]


def test_files_are_tracked_by_full_path_and_partitioned_by_quarter(
    spark, tmp_path, warehouse, feed_of
):
    for month in ("January", "April", "April"):
        line = make_price_line("J1").replace("January", month)
        csv_dir = write_file(tmp_path / month, "prices.csv", [HEADER, line])
        ingest.ingest_feed_files(read_file_lines(spark, csv_dir), warehouse)
    assert union_loaded_feed(feed_of([]), warehouse).count() == 2

    q2_df = union_loaded_feed(feed_of([]), warehouse, [date(2025, 4, 1)])
    assert collect_sorted_rows(q2_df.select("month_year")) == [("April.2025",)]
    assert (
        "PartitionFilters: [isnotnull(quarter_start"
        in q2_df._jdf.queryExecution().toString()
    )


def test_read_feed_logs_malformed_csv_lines(spark, tmp_path, caplog):
    malformed_line = make_price_line("J2").replace("vial", "vi\nal")
    csv_dir = write_file(
        tmp_path / "files", "feed.csv", [HEADER, make_price_line("J1"), malformed_line]
    )
    assert collect_sorted_rows(
        read_feed(spark, csv_dir, "csv").select("hcpcs_code")
    ) == [("J1",)]
    assert "2 malformed" in caplog.text and "feed.csv', 3, 'bad_quoting'" in caplog.text


def test_read_feed_supports_csv_and_catalog_tables(spark, tmp_path, sample):
    csv_dir = write_file(
        tmp_path / "files", "feed.csv", [HEADER, make_price_line("J1")]
    )
    (row,) = read_feed(spark, csv_dir, "csv").collect()
    assert (row.short_description, row.updateddate.day) == ('5" vial, red', 8)

    sample.feed().createOrReplaceTempView("raw_feed")
    assert_dataframes_equal(read_feed(spark, "raw_feed", "table"), sample.feed())


def test_load_drug_classes_keeps_first_line_per_code(spark, tmp_path, warehouse):
    lines = [
        "code,general,special",
        '"J1","Blood"',
        "J1,Nerve,x",
        ",Eye,y",
        '"J2,Eye',
        "J3,a,b,c",
    ]
    csv_dir = write_file(tmp_path / "files", "classes.csv", lines)
    report = ingest.load_drug_classes(read_file_lines(spark, csv_dir), warehouse)
    assert report == ClassLoadReport(codes=2, repeated_lines=1, rejected_lines=2)
    classes_df = warehouse.table(DRUG_CLASSES).read()
    assert collect_sorted_rows(classes_df) == [("J1", "Blood", None), ("J3", "a", "b")]


def test_loads_drug_classes_from_literal_rows(warehouse):
    rows = [("J1", "Blood", "tier 1"), ("J1", "Nerve", None), (None, "Eye", None)]
    assert ingest.load_drug_classes_from_rows(rows, warehouse) == ClassLoadReport(
        1, 1, 1
    )
    assert collect_sorted_rows(warehouse.table(DRUG_CLASSES).read()) == [rows[0]]
