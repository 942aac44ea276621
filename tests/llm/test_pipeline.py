"""Test that each pipeline stage applies its filtering and leaves clean documents unchanged."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text, collect_and_check_columns
from vialmark.llm.mixing import mix_documents, with_tokens_and_topic
from vialmark.llm.steps import store


def test_each_stage_removes_injected_defects(spark, docs_of, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(90)]
    unique_text = generate_text(rng, 80)
    nav_menu = " | ".join(generate_text(rng, 80).split())
    partial_duplicate = (
        f"{clean_texts[1].splitlines()[0][1:]}\n{unique_text}\nAll rights reserved."
    )
    texts = [
        *clean_texts,
        nav_menu,
        clean_texts[0],
        partial_duplicate,
        clean_texts[2].replace("\n", " ") + " More.",
    ]
    docs = docs_of(texts).withColumns(
        {
            "lang": lit("en"),
            "source": when(col("doc_id") % 10 == 0, "books").otherwise("web"),
            "n_chars": length("text").cast("long"),
        }
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    outputs, stage_df = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = store(stage(spark, stage_df, str(tmp_path)))
        assert (
            stage_df.dtypes == docs.dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        outputs[name] = dict(collect_sorted_rows(stage_df.select("doc_id", "text")))

    assert list(outputs["quality_rules"]) == [*range(90), 91, 92, 93]
    assert list(outputs["line_dedup"]) == [*range(90), 92, 93]
    assert outputs["near_dedup"] == dict(enumerate(clean_texts)) | {92: unique_text}
    assert (
        set(range(0, 90, 10)) < set(outputs["source_mix"])
        and 40 < len(outputs["source_mix"]) < 70
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).filter("n_tokens > 0")
    assert collect_sorted_rows(result_df.select("doc_id", "round_trips")) == [
        (i, True) for i in outputs["source_mix"]
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, name, stage
):
    result_df = stage(spark, odd_docs, "")
    if name == "bpe_encoding":
        assert [
            row.round_trips for row in result_df.select("round_trips").collect()
        ] == [True] * 10
    elif name == "source_mix":
        n_sampled = (
            mix_documents(with_tokens_and_topic(odd_docs))
            .agg(F.sum("copies"))
            .first()[0]
        )
        assert len(collect_and_check_columns(result_df, odd_docs, [])) == n_sampled
    else:
        expected_counts = {"quality_rules": 6, "line_dedup": 10, "near_dedup": 9}
        assert (
            len(collect_and_check_columns(result_df, odd_docs, []))
            == expected_counts[name]
        )
    assert stage(spark, odd_docs.limit(0), "").collect() == []
