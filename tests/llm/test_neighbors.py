"""Test the nearest-neighbor block join against brute-force pairwise scoring."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_dataframe, run_sql
from vialmark.llm import queries
from vialmark.llm.expected_sql import EMBEDDING_NEIGHBORS
from vialmark.llm.neighbors import nearest_neighbors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("block_values", [2000, 1 << 20])
def test_full_recall_with_ties_tight_clusters_and_varying_norms(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 12)) * rng.choice([1e-3, 1, 1, 30], (4500, 1))
    vectors[:1500] = 40 * vectors[0] / np.abs(vectors[0]).max() + rng.normal(
        0, 1e-3, (1500, 12)
    )
    vectors[1500:1600] = 99
    vectors = rng.permutation(vectors.astype(np.float32)).astype(float)
    expected = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k_ids = [
            i for i in np.argsort(-scores, kind="stable")[:8] if i != query_id
        ][:7]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, 1)
        ]
    embeddings_df = create_dataframe(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    neighbors_df = nearest_neighbors(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 7, block_values
    )
    assert collect_sorted_rows(neighbors_df) == expected


def test_query_matches_sql(spark, sample_dir):
    actual = np.array(
        collect_sorted_rows(queries.embedding_neighbors(spark, sample_dir))
    )
    assert actual == pytest.approx(
        np.array(run_sql(EMBEDDING_NEIGHBORS, sample_dir, "embeddings")), 1e-12
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-3.0, 1.0]),
    ]
    embeddings_df = create_dataframe(
        spark,
        [*valid_rows, (4, [1.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'x' AS length", "'x' AS row", "'x' AS score"
    )
    assert collect_sorted_rows(nearest_neighbors(embeddings_df, embeddings_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -6.0),
        (3, 1, 1, -3.0),
        (3, 2, 2, -6.0),
    ]
    assert nearest_neighbors(embeddings_df.limit(0), embeddings_df).count() == 0
    assert nearest_neighbors(embeddings_df, embeddings_df.limit(0)).count() == 0
