"""Test line-level and document-level quality rules and their underlying metrics."""

import random

from pyspark.sql.functions import avg, col

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text, collect_and_check_columns, run_sql
from vialmark.llm import queries
from vialmark.llm.expected_sql import TEXT_MEASURES
from vialmark.llm.quality_rules import clean_documents

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINE_DEFECT_COLUMNS = [
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
]


def test_metrics_match_known_values(docs_of):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "é\xa0🙂 <#>\n\n \n \nx\nx\nx\r",
        None,
    ]
    assert collect_sorted_rows(
        clean_documents(docs_of(texts)).select("doc_id", *METRIC_COLUMNS[:5])
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 5, 9, 3, 1, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_length_and_repetition_thresholds(docs_of):
    words = [f"w{i}" for i in range(50)]
    texts = [words[:49], words, ["x"] * 25 + words[:25], ["x"] * 26 + words[:25]]
    result_df = clean_documents(docs_of([" ".join(text) for text in texts])).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_removes_invalid_lines_and_rejects_documents_over_removal_threshold(docs_of):
    # These invalid lines are synthetic test data.
    invalid_lines = [
        "Home | Products | About us",
        "Read more",
        "All rights reserved.",
        "WIN!! CASH$$$ NOW!!",
        "no end",
    ]
    valid_lines = [
        "",
        "Stop!",
        'She said "it is 5% off."',
        "One of a | b is what the rule picks.",
        generate_text(random.Random(0), 60),
    ]
    nav_menu = " | ".join(f"item{i}" for i in range(100))
    texts = [
        "\n".join(invalid_lines[:2] + valid_lines + invalid_lines[2:]),
        "\n".join([*valid_lines, nav_menu]),
    ]
    result_df = clean_documents(docs_of(texts)).select(
        "doc_id", *LINE_DEFECT_COLUMNS, "base_failed", "kept", "clean_text"
    )
    clean_text = "\n".join(valid_lines)
    assert collect_sorted_rows(result_df) == [
        (0, 2, 1, 2, False, True, clean_text),
        (1, 1, 0, 0, False, False, clean_text),
    ]


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert collect_sorted_rows(result_df) == run_sql(
        TEXT_MEASURES, sample_dir, "documents"
    )


def test_filter_results_agree_with_quality_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labeled_df = queries.quality_rules(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        labeled_df.filter(~col("base_failed"))
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1


def test_handles_edge_case_rows(odd_docs):
    output_columns = [
        *METRIC_COLUMNS,
        "kept",
        *LINE_DEFECT_COLUMNS,
        "lost_share",
        "clean_text",
    ]
    rows = collect_and_check_columns(
        clean_documents(odd_docs), odd_docs, output_columns
    )
    assert [row["kept"] for row in rows] == [False] * 3 + [True] * 6 + [False]
    assert all(row["clean_text"] == (row["text"] or "") for row in rows)
    assert clean_documents(odd_docs.limit(0)).collect() == []
