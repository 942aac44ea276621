"""Test that raked sampling rates, and the resulting samples, match all target marginals."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_dataframe, collect_and_check_columns
from vialmark.llm import queries
from vialmark.llm.mixing import (
    explode_copies,
    mix_documents,
    sampling_rates,
    with_tokens_and_topic,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 0.3, "general": 0.7},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "unlisted"], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = "law" if rng.random() < (0.4 if lang == "de" else 0.1) else "general"
        rows.append(
            (
                doc_id,
                source,
                lang,
                topic,
                rng.randint(1, 300 if source == "books" else 100),
            )
        )
    return create_dataframe(spark, rows, DOCS_SCHEMA)


def collect_sampling_rates(
    spark, strata: list[tuple], targets: dict, budget_share: float, **options
) -> list[float]:
    docs = create_dataframe(spark, strata, "source string, lang string, n_tokens long")
    return [
        row[-1]
        for row in collect_sorted_rows(
            sampling_rates(docs, targets, budget_share, **options)
        )
    ]


@pytest.mark.parametrize("budget_share, max_epochs", [(0.3, 1), (1.5, 10)])
def test_expected_and_sampled_tokens_match_target_marginals(
    corpus, budget_share, max_epochs
):
    mixed_df = mix_documents(corpus, TARGETS, budget_share, max_epochs)
    mixed_pdf = mixed_df.toPandas().fillna("none")
    token_budget = budget_share * mixed_pdf.n_tokens.sum()
    for dimension, shares in TARGETS.items():
        for value, share in shares.items():
            group = mixed_pdf[mixed_pdf[dimension] == (value or "none")]
            assert group.n_tokens @ group.rate / token_budget == pytest.approx(
                share, abs=1e-3
            )
            assert group.n_tokens @ group.copies / token_budget == pytest.approx(
                share, abs=0.03
            )
    assert (
        mixed_pdf.rate.max() <= max_epochs
        and mixed_pdf[mixed_pdf.source == "unlisted"].copies.sum() == 0
    )
    assert explode_copies(mixed_df).count() == mixed_pdf.copies.sum()


def test_sampling_rates_match_known_values(spark, every_plan):
    strata = [("a", "de", 100), ("a", "en", 400), ("b", "de", 300), ("b", "en", 1200)]
    rates = collect_sampling_rates(spark, strata, {"source": 0, "lang": 0}, 0.1)
    assert rates == pytest.approx([50 / 100, 50 / 400, 50 / 300, 50 / 1200])


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    strata = [("a", "en", 10), ("b", "en", 390), ("c", "en", 600)]
    assert collect_sampling_rates(spark, strata, {"source": 0}, 0.41) == pytest.approx(
        [1, 200 / 390, 200 / 600]
    )


def test_conflicting_targets_are_logged_and_last_takes_precedence(spark, caplog):
    targets = {"lang": {"en": 9, "de": 1}, "source": {"a": 1, "b": 1}}
    strata = [("a", "en", 50), ("b", "de", 50)]
    assert collect_sampling_rates(spark, strata, targets, 0.2) == pytest.approx(
        [0.2, 0.2]
    )
    assert "can't all be met" in caplog.text


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def sample_docs(docs, seed):
        return collect_sorted_rows(
            mix_documents(docs, {"lang": 0}, 0.3, seed=seed).select("doc_id", "copies")
        )

    assert (
        sample_docs(corpus.repartition(7), 0)
        == sample_docs(corpus, 0)
        != sample_docs(corpus, 1)
    )


def test_assigns_topics_by_keyword(docs_of):
    texts = ["The Court read the law; one customer left.", "Nothing to see", None]
    result_df = with_tokens_and_topic(docs_of(texts)).select(
        "doc_id", "n_tokens", "topic"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 8, "legal"),
        (1, 3, "general"),
        (2, 0, "general"),
    ]


def test_query_meets_token_budget(spark, sample_dir):
    mixed_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (
        mixed_pdf.n_tokens @ mixed_pdf.rate / mixed_pdf.n_tokens.sum()
        == pytest.approx(0.6, abs=0.01)
    )


def test_handles_edge_case_rows(odd_docs):
    mixed_df = mix_documents(with_tokens_and_topic(odd_docs))
    rows = collect_and_check_columns(
        mixed_df, odd_docs, ["n_tokens", "topic", "rate", "copies"]
    )
    assert len(rows) == 10 and all(
        0 < row["rate"] <= 1 for row in rows if row["n_tokens"]
    )
    assert mix_documents(with_tokens_and_topic(odd_docs.limit(0))).collect() == []
