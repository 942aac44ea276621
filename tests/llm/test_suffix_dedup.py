"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text, collect_and_check_columns
from vialmark.llm import queries
from vialmark.llm.suffix_dedup import remove_repeated_passages
from vialmark.llm.suffix_sort import multikey_quicksort


def brute_force_suffix_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return results


def run_suffix_dedup(docs_df, **options) -> list[tuple[list, bytes]]:
    rows = remove_repeated_passages(docs_df, **options).orderBy("doc_id").collect()
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]


def test_multikey_quicksort_sorts_rows_with_many_ties():
    keys = np.random.default_rng(0).integers(0, 3, (2000, 9))
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("length", [8, 21, 64])
def test_deduplicates_spliced_and_periodic_texts_with_small_buckets(docs_of, length):
    rng = random.Random(length)
    source = "".join(rng.choices("ab\0é", k=1500))

    def random_segment() -> str:
        start = rng.randrange(1400)
        size = rng.randint(1, 2 * length)
        periodic = source[start : start + rng.randint(1, 5)] * size
        noise = "".join(rng.choices("abcdefgh", k=size))
        return rng.choice(
            [source[start : start + size], source[:size], periodic, noise, noise]
        )

    texts = [
        "".join(random_segment() for _ in range(rng.randint(0, 9))) for _ in range(120)
    ]
    expected = brute_force_suffix_dedup(texts, length)
    assert (
        run_suffix_dedup(docs_of(texts), min_bytes=length, bucket_rows=150) == expected
    )


def test_matches_require_400_bytes_and_do_not_span_documents(docs_of):
    rng = random.Random(1)
    long, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 500)
    )
    texts = [
        f"1{long}2{short}3",
        f"4{short}5{long}",
        split[:250],
        split[250:],
        split,
        "z" * 400,
        "y" * 401,
    ]
    actual = run_suffix_dedup(docs_of(texts))
    assert [spans for spans, _ in actual] == [
        [(1, 401)],
        [(401, 801)],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize("sample_rows", [16, 16_000])
def test_removes_common_passage_across_buckets(
    docs_of, configure, monkeypatch, sample_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    monkeypatch.setattr("vialmark.llm.suffix_dedup._SAMPLE_ROWS", sample_rows)
    rng = random.Random(2)
    common = generate_text(rng, 45)
    prefixes = [generate_text(rng, 25) for _ in range(150)]
    texts = [
        rng.choice(prefixes) + common + generate_text(rng, 30) for _ in range(200)
    ] + [common * 2] * 90
    assert run_suffix_dedup(docs_of(texts), bucket_rows=40) == brute_force_suffix_dedup(
        texts, 400
    )


def test_query_matches_brute_force_on_sample_tables(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    expected = [
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_suffix_dedup([doc.text for doc in docs], 400)
        )
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
    )


def test_partial_utf8_character_is_replaced_in_text_but_not_in_bytes(docs_of):
    row = (
        remove_repeated_passages(docs_of(["abcdefghé", "abcdefghè"]), 8)
        .orderBy("doc_id")
        .first()
    )
    assert (bytes(row.kept_bytes), row.kept_text) == (b"\xa9", "�")


def test_handles_edge_case_rows(odd_docs):
    output_columns = [
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    rows = collect_and_check_columns(
        remove_repeated_passages(odd_docs), odd_docs, output_columns
    )
    assert len(rows) == 10
    assert all(
        row["kept_text"] == ("" if row["doc_id"] == 5 else row["text"] or "")
        for row in rows
    )
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
