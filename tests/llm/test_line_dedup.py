"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    md5,
    substring,
)

from tests.llm.corpora import generate_text, collect_and_check_columns
from vialmark.llm import buckets, queries
from vialmark.llm.edit_distance import is_within_edit_distance
from vialmark.llm.line_dedup import remove_repeated_lines
from vialmark.llm.templates import find_balanced_boundaries, split_oversized_buckets


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "語", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_chars: int
) -> list[str]:
    def is_near_duplicate(line: str, other: str) -> bool:
        shorter_len, longer_len = sorted([len(line), len(other)])
        is_candidate = (
            shorter_len >= min_chars and longer_len - shorter_len <= max_edits
        )
        return is_candidate and levenshtein(line, other) <= max_edits

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not (
                line in seen or any(is_near_duplicate(line, prev) for prev in seen)
            ):
                retained_lines.append(line)
            seen.add(line)
        results.append("\n".join(retained_lines))
    return results


def run_line_dedup(docs, **options) -> list[str]:
    return [
        row.clean_text
        for row in remove_repeated_lines(docs, **options).orderBy("doc_id").collect()
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_distance_on_short_strings(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        levenshtein(first, second) <= max_edits
    )


def test_banded_distance_on_long_similar_strings():
    rng = random.Random(0)
    for _ in range(150):
        line = "".join(rng.choices("ab", k=90))
        distance = levenshtein(
            line, edited := apply_random_edits(rng, line, rng.randint(1, 7))
        )
        assert [
            is_within_edit_distance(line, edited, max_edits) for max_edits in range(8)
        ] == [distance <= n for n in range(8)]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_matches_brute_force_on_randomly_edited_lines(docs_of, max_edits):
    rng = random.Random(max_edits)
    originals = ["", " ", *(generate_text(rng, rng.randint(1, 5)) for _ in range(60))]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    expected = brute_force_line_dedup(texts, max_edits, 12)
    assert run_line_dedup(docs_of(texts), max_edits=max_edits, min_chars=12) == expected


def test_deduplicates_template_bucket_spanning_multiple_tiles(docs_of):
    # Each id character is repeated three times, so distinct lines are at least three edits apart.
    lines = [
        f"This page was served to the visitor numbered {chr(0x4E00 + n) * 3}"
        for n in range(700)
    ]
    near_duplicates = [line[:-1] for line in lines[::7]]
    assert run_line_dedup(docs_of(lines + near_duplicates)) == lines + [""] * len(
        near_duplicates
    )


def test_splitting_oversized_buckets_preserves_results(docs_of, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_SIDE", 12)
    rng = random.Random(0)
    templates = ["Ticket № {}{}", "{}語 of page {}"]

    def generate_field() -> str:
        return "".join(rng.choices("abcdé🙂", k=3))

    lines = [
        rng.choice(templates).format(generate_field(), generate_field())
        for _ in range(260)
    ]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 3))
        for line in rng.sample(lines, 80)
    ]
    # These lines differ in only one character, so no segment boundaries can separate them.
    lines += [f"A lone varying sign: {chr(0x4E00 + n)}" for n in range(60)]
    rng.shuffle(lines)
    assert run_line_dedup(docs_of(lines), min_chars=12) == brute_force_line_dedup(
        lines, 2, 12
    )


def test_splitting_oversized_bucket_reduces_candidate_pairs(spark):
    n_lines = 20_000
    visitor_id = substring(md5(col("id").cast("string")), 1, 9)
    membership = buckets.bucket_membership(lit(True), "size", "size")
    members_df = (
        spark.range(n_lines)
        .withColumns({"key": lit(1).cast("long"), "size": lit(n_lines)})
        .withColumns({"line": concat(lit("Served to the visitor "), visitor_id)})
        .select("id", "line", array(membership).alias("memberships"))
    )
    memberships_df = split_oversized_buckets(members_df, 2).select(
        inline("memberships")
    )
    pair_counts_df = memberships_df.groupBy("key").agg(
        (count_if("is_left") * count("*")).alias("pairs")
    )
    assert pair_counts_df.agg(F.sum("pairs")).first()[0] < n_lines**2 / 500


def test_boundaries_balance_varying_characters_across_segments():
    lines = [f"<<{a}{b}--{c}>>" for a in "123456" for b in "123456" for c in "123456"]
    assert find_balanced_boundaries(lines, 3) == [0, 3, 4, 9]
    assert find_balanced_boundaries(lines, 4) is None
    assert find_balanced_boundaries(lines[:1], 3) is None


def test_query_removes_duplicate_lines(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    rows = queries.line_dedup(spark, sample_dir).collect()
    output_lines = [line for row in rows for line in row.clean_text.split("\n") if line]
    distinct_lines = {line for doc in docs for line in doc.text.split("\n")}
    assert len(rows) == len(docs) and 0.9 * len(distinct_lines) < len(
        output_lines
    ) == len(set(output_lines))


def test_handles_edge_case_rows(odd_docs):
    output_columns = ["n_removed_lines", "clean_text"]
    rows = collect_and_check_columns(
        remove_repeated_lines(odd_docs), odd_docs, output_columns
    )
    assert len(rows) == 10 and all(row["clean_text"] == row["text"] for row in rows)
    assert remove_repeated_lines(odd_docs.limit(0)).count() == 0


def test_null_doc_id_has_lowest_priority(docs_of):
    assert run_line_dedup(docs_of(["same\nown", "same\n\nsame"], ids=[None, 9])) == [
        "own",
        "same\n",
    ]
