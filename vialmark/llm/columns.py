"""Column expressions and passthrough column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["_id", "_content"]

_MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, a key for joining results back to documents even with null or duplicate ids.

    It sorts like ``doc_id``, nulls last. Only rows with the same id and text have the same key.
    """
    return docs_df.withColumns(
        {
            "_id": coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
            "_content": xxhash64(isnull("doc_id"), isnull("text"), "text"),
        }
    )


def with_optimizer_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that the optimizer can't inline them into filters or lambdas."""
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", inline_outer(array(struct(*fields))))


def rename_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Rename all columns except ``input_cols`` to avoid collisions with intermediate columns."""
    return df.toDF(
        *[n if n in input_cols else f"_aside_{i}" for i, n in enumerate(df.columns)]
    )


def restore(
    transformed_df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo `rename_passthrough_columns`, selecting the original columns followed by ``results``.

    A result replaces any original column of the same name.
    """
    original_names = {
        f"_aside_{i}" if f"_aside_{i}" in transformed_df.columns else name: name
        for i, name in enumerate(original_df.columns)
        if name.lower() not in results
    }
    result_cols = [value.alias(f"_result_{name}") for name, value in results.items()]
    return transformed_df.select(*original_names, *result_cols).toDF(
        *original_names.values(), *results
    )
