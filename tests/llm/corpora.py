"""Random text generators and assertion helpers shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialmark.scratch import create_literal_df

_SYLLABLES = (
    "ba che di fo gu ké lo mi nü pa qui ro su tä ve wo xi yo zu an el ir".split()
)


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 20) -> str:
    sizes = [
        min(words_per_line, n_words - start)
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(" ".join(word(rng) for _ in range(size)) + "." for size in sizes)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_literal_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def run_sql(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return sorted(connection.sql(sql).fetchall())


def collect_and_check_columns(
    result_df: DataFrame, docs: DataFrame, output_columns: list[str]
) -> list[dict]:
    """Collect the rows, asserting that `output_columns` come last and all others pass through."""
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in output_columns
    ]
    assert result_df.columns == passthrough_columns + output_columns
    rows = result_df.toArrow().to_pylist()
    assert all(
        row[name] == f"own {name}" for row in rows for name in passthrough_columns[5:]
    )
    return rows
