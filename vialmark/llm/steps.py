"""Materialize steps of long jobs in the shared checkpoint directory, with eager cleanup.

A checkpointed step survives executor loss, so its upstream shuffle files and tables can be deleted
immediately. Peak disk usage then depends on a job's largest step rather than the sum of its steps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vialmark.scratch import create_scratch_folder, scratch_scope
from vialmark.settings import with_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Python workers retain the memory of their largest batch, and Spark defaults to 64 MB batches.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, 'step')}/rows"
        with scratch_scope():
            result = build(rows, *args, **kwargs)
            with (
                with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
                with_setting(spark, _ARROW_BATCH_BYTES_CONF, "4m"),
            ):
                result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


@stored_step
def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and read it back."""
    return rows


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return ``ceil(total_size / partition_size)``, but at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // partition_size),
    )


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on an integer key, allowing AQE to split skewed partitions.

    Skew join optimization requires a shuffle on both sides. The no-op XOR on the key stops Spark
    from reusing the aggregate's partitioning, which would send all rows of a hot key to one task.
    """
    return rows.join(
        agg_df.withColumn(join_key, col(join_key).bitwiseXOR(0)), join_key, how
    )
