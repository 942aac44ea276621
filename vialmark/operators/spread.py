"""Skew-resistant joins and sorts that distribute a key's rows across tasks.

The input partition ID is used as a salt to split otherwise identical rows.
Unlike a random salt, it is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DataType, StringType, StructType

from vialmark.scratch import materialize
from vialmark.settings import get_broadcast_threshold_bytes

_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether a table of scalars and structs fits the session's broadcast threshold."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold_bytes(df.sparkSession)


def broadcast_or_replicate_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a much smaller, materialized lookup table using null-safe key equality.

    The lookup table is broadcast if it fits. Otherwise its rows are replicated once per shuffle
    partition, and the large side is salted to distribute it across the replicas.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_lookup = lookup_df.select(struct(*keys).alias("_key"), *value_cols)
    keys_match = struct(*keys) == col("_key")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(keyed_lookup), keys_match, how).drop("_key")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = keyed_lookup.withColumn(
        "_copy", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = df.withColumn("_salt", pmod(spark_partition_id(), lit(num_salts)))
    joined = salted.join(replicated, keys_match & (col("_salt") == col("_copy")), how)
    return joined.drop("_key", "_salt", "_copy")


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into balanced range partitions, splitting even long runs of equal sort keys."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition each group into sorted slices and add each slice's offset within its group.

    Adds ``_slice`` (partition ID), ``_in_slice`` (1-based position), and the summed ``weight`` of
    the group's earlier slices (``_before``), this slice (``_size``) and all slices (``_total``).
    """
    numbered = range_partition_and_sort(df, [*keys, *order_by]).withColumns(
        {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned = materialize(numbered)

    group_window = Window.partitionBy(*keys)
    slice_stats = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_size"), F.min("_serial").alias("_first"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_slice")) - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    with_offsets = broadcast_or_replicate_join(
        partitioned, materialize(slice_stats), [*keys, "_slice"]
    )
    position = col("_serial") - col("_first") + 1
    return with_offsets.withColumn("_in_slice", position).drop("_serial", "_first")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(_BYTES_PER_FIELD)
    if isinstance(data_type, StringType):
        return base_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    return base_bytes
