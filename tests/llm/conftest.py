"""Synthetic corpus fixtures for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.llm.corpora import create_dataframe, generate_text

# The operators' intermediate and output column names, plus two names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "_id _content _aside_0 _key _path _secrets a.b `tick` words windows lines faults worded data "
    "spans kept removed converted found gaps path hash key line node label digest signature tokens "
    "rate copies col left topic n_tokens N_WORDS score clean_text token_ids decoded_text kept_text"
).split()


@pytest.fixture(scope="session")
def docs_of(spark: SparkSession) -> Callable[..., DataFrame]:
    def create_docs(
        texts: Sequence[str | None], ids: Sequence[int | None] | None = None
    ) -> DataFrame:
        rows = zip(range(len(texts)) if ids is None else ids, texts)
        return create_dataframe(spark, rows, "doc_id long, text string")

    return create_docs


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls, empty and long texts, duplicate ids and rows, column name collisions."""
    rng = random.Random(0)
    duplicate_row = (5, generate_text(rng, 120), "en", "web")
    rows = [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t\n", "de", None),
        (4, generate_text(rng, 60_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng, 120), "fr", "web"),
        (6, generate_text(rng, 130), "fr", "web"),
        (None, generate_text(rng, 120), None, None),
        (None, None, None, None),
    ]
    docs = create_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    conflicting_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return docs.select(
        "*", length("text").cast("long").alias("n_chars"), *conflicting_columns
    )


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.001")
