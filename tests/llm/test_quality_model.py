"""Test the quality classifier and evaluate it on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_dataframe, collect_and_check_columns
from vialmark.llm import queries
from vialmark.llm.network import fit_temperature, fit_network
from vialmark.llm.quality_model import (
    fit_quality_model,
    learn_word_vectors,
    score_quality,
)


def test_held_out_accuracy_and_calibration(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_pdf = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.99
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    column_overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": lit("x"), "source": lit("x")},
    }
    for table, columns in column_overrides.items():
        modified_df = queries.read_table(spark, sample_dir, table).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, sample_dir))


def test_words_with_same_context_have_same_vector(docs_of):
    vectors = learn_word_vectors(
        docs_of(["the cat sat", "the dog sat", "alone"]).repartition(3)
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 3)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    predicted = (
        fit_network(features[:2000], labels[:2000]).probability(features[2000:]) > 0.5
    )
    assert (predicted == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, 0.1)


def test_handles_edge_case_rows(spark, odd_docs):
    labels = [
        (1, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    labels = create_dataframe(spark, labels, "doc_id long, quality int")
    scored_df = score_quality(odd_docs, fit_quality_model(odd_docs, labels))
    scores = [
        row["score"]
        for row in collect_and_check_columns(scored_df, odd_docs, ["score"])
    ]
    assert len(scores) == 10 and scores[0] == pytest.approx(scores[1])
    assert 0 <= scores[0] < 0.5 < scores[3] <= 1
    untrained_model = fit_quality_model(odd_docs.limit(0), labels.limit(0))
    untrained_scores = (
        score_quality(odd_docs, untrained_model).select("score").collect()
    )
    assert {row.score for row in untrained_scores} == {0.5}
