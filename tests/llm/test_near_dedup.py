"""Test near-duplicate grouping against exact pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text, collect_and_check_columns, word
from vialmark.llm import queries
from vialmark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_near_dedup(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingles = {i: build_shingles(text) for i, text in texts.items()}
    groups = {i: {i} for i in texts}
    for a, b in combinations(texts, 2):
        if groups[a] is groups[b]:
            continue
        if (
            0
            < 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(texts)
    ]


def mutate_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def test_signatures_within_hamming_radius_are_paired_exactly_once():
    index = SimilarityConfig().index()
    rng = np.random.default_rng(0)
    for distance in [0, 1, *[index.radius] * 200, index.radius + 1]:
        signatures = np.tile(rng.integers(0, 2**16, index.n_symbols, np.uint16), (2, 1))
        signatures[1, rng.permutation(index.n_symbols)[:distance]] += 1
        shared_keys = np.intersect1d(*index.keys(signatures))
        matches = index.first_meeting(
            shared_keys, *signatures[:, None].repeat(len(shared_keys), axis=1)
        )
        assert len(matches) == (distance <= index.radius)


@pytest.mark.parametrize("n_words, percent", [(3, 85), (5, 80)])
def test_groups_transitive_matches_and_duplicates_near_threshold(
    docs_of, n_words, percent
):
    rng = random.Random(percent)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(25)]
    for _ in range(250):
        texts.append(mutate_words(rng, rng.choice(texts), rng.randint(0, 5)))
    texts += [
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "one\x0btwo",
        "É",
        "é",
        "a b c a b c",
        "a b c a b",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        docs_of(texts), SimilarityConfig(n_words, percent)
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(
        dict(enumerate(texts)), n_words, percent
    )


def test_groups_large_cluster_without_original_document(docs_of, plans_for_scale):
    rng = random.Random(0)
    original = generate_text(rng, 110)
    texts = [mutate_words(rng, original, rng.choice([1, 1, 2, 3])) for _ in range(700)]
    expected = brute_force_near_dedup(dict(enumerate(texts)), 5, 80)
    assert collect_sorted_rows(near_duplicate_groups(docs_of(texts))) == expected


def test_similarity_threshold_is_inclusive(docs_of):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (22, 19, 22, 18))
    ]
    groups_df = near_duplicate_groups(docs_of(texts), SimilarityConfig(3, 85))
    assert collect_sorted_rows(groups_df) == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 20, 2, True),
        (3, 16, 3, True),
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_dedup(texts, 3, 85)


def test_handles_edge_case_rows(odd_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    assert len(groups) == 10 and all(row.kept for row in groups)
    assert (
        len(collect_and_check_columns(drop_near_duplicates(odd_docs), odd_docs, []))
        == 9
    )
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0
