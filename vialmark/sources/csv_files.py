"""Line-by-line CSV ingestion, so malformed lines can be quarantined and traced to their source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import DateType, StructType

from vialmark import schemas
from vialmark.functions.csv_text import is_well_formed, split_fields, strip_trailing_cr
from vialmark.functions.dates import parse_iso_date
from vialmark.functions.text import cut
from vialmark.operators.spread import broadcast_or_replicate_join
from vialmark.scratch import create_literal_df, materialize

# Maximum lengths of the drug class lookup columns, in code points.
CLASS_WIDTHS = {
    "hcpcs_code": 100,
    "general_drug_class": 255,
    "specialized_drug_class": 255,
}


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path``, adding per-file line numbers and global line IDs.

    Files are identified by full path because senders reuse file names across directories. Large
    files are read in parallel blocks, and only per-block line counts go to a single partition.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    block_keys = ["file_path", "file_block_start"]
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )

    def line_offset(window: Window) -> Column:
        return F.sum("lines").over(window) - col("last")

    offsets = block_stats.select(
        *block_keys,
        line_offset(Window.orderBy(*block_keys)).alias("in_load"),
        line_offset(Window.partitionBy("file_path").orderBy("file_block_start")).alias(
            "in_file"
        ),
    )
    return broadcast_or_replicate_join(lines, materialize(offsets), block_keys).select(
        (col("serial") + col("in_load")).alias("line_id"),
        col("file_path").alias("file_name"),
        (col("serial") + col("in_file")).alias("line_no"),
        "line_text",
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(col("line_no") != 1)


def parse_feed_records(lines: DataFrame) -> DataFrame:
    """Parse data lines containing exactly one feed record, keeping the line ID and file name."""
    return _parse_records(
        drop_header_lines(lines).filter(_is_feed_record()), schemas.FEED
    )


def find_malformed_feed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that `parse_feed_records` rejects, with a ``reason`` column."""
    line = col("line_text")
    reason = (
        when(strip_trailing_cr(line) == "", "empty")
        .when(~is_well_formed(line), "bad_quoting")
        .when(size(split_fields(line)) < len(schemas.FEED), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        drop_header_lines(lines).filter(~_is_feed_record()).withColumn("reason", reason)
    )


def parse_class_records(lines: DataFrame) -> DataFrame:
    """Parse a drug class export's well-formed lines. Missing fields are null; extras are ignored."""
    well_formed_lines = drop_header_lines(lines).filter(
        is_well_formed(col("line_text"))
    )
    return _parse_records(well_formed_lines, schemas.DRUG_CLASSES)


def class_records_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[str | None]]
) -> DataFrame:
    """Build drug class records from literal (code, general class, specialized class) rows."""
    schema = StructType([schemas.FILE_LINES["line_id"], *schemas.DRUG_CLASSES])
    records = [
        dict(zip(schema.names, (line_id, *row))) for line_id, row in enumerate(rows, 1)
    ]
    return create_literal_df(spark, records, schema)


def deduplicate_class_records(records: DataFrame) -> DataFrame:
    """Build the drug class lookup from the earliest record per code, with a ``records`` count."""
    truncated_df = records.withColumns(
        {name: cut(col(name), width) for name, width in CLASS_WIDTHS.items()}
    )
    earliest_record = F.min(
        struct("line_id", "general_drug_class", "specialized_drug_class")
    )
    return (
        truncated_df.filter(isnotnull("hcpcs_code"))
        .groupBy("hcpcs_code")
        .agg(earliest_record.alias("earliest"), count("*").alias("records"))
        .select("hcpcs_code", "earliest.*", "records")
        .drop("line_id")
    )


def _is_feed_record() -> Column:
    return is_well_formed(col("line_text"), len(schemas.FEED))


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    columns = []
    for index, field in enumerate(schema):
        raw_value = get("fields", index)
        value = (
            parse_iso_date(raw_value)
            if isinstance(field.dataType, DateType)
            else raw_value
        )
        columns.append(value.alias(field.name))
    split_df = lines.withColumn("fields", split_fields(col("line_text")))
    return split_df.select("line_id", "file_name", *columns)
