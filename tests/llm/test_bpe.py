"""Test that streaming BPE encoding and decoding match the tokenizers library for any chunking."""

import hashlib
import os
import random
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_and_check_columns
from vialmark.llm import queries
from vialmark.llm.bpe import (
    decode_documents,
    encode_documents,
    load_vocabulary,
    unpack_ids,
)
from vialmark.llm.transducers import Decoder, Encoder

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'slre1é語🙂.-<",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_reference(tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def feed_in_chunks(transducer, data, chunk_size: int) -> list:
    outputs = [
        transducer.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    return [*outputs, transducer.feed(data[:0], final=True)]


def test_encoding_and_decoding_are_independent_of_chunk_size(vocabulary, library):
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    for _ in range(800):
        text = "".join(
            fragment * rng.choice([1, 1, 1, 2, 45])
            for fragment in rng.choices(TEXT_FRAGMENTS, k=12)
        )
        ids = b"".join(feed_in_chunks(encoder, text, rng.choice([1, 2, 7, 30, 500])))
        assert ids == encode_with_reference(library, text), repr(text)
        assert "".join(feed_in_chunks(decoder, ids, 4)) == text


def test_unicode_character_classes_match_reference(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert b"".join(
        feed_in_chunks(Encoder(vocabulary), text, 2048)
    ) == encode_with_reference(library, text)


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "0123456789", "-=_", " \n", "ÃÂ"])
def test_encoder_buffer_is_bounded_for_long_words(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder = Encoder(vocabulary)
    ids, max_buffered = b"", 0
    for start in range(0, len(text), 400):
        ids += encoder.feed(text[start : start + 400])
        max_buffered = max(max_buffered, encoder.held)
    assert ids + encoder.feed("", final=True) == encode_with_reference(library, text)
    assert max_buffered < vocabulary.sufficient_lookahead() + 200 < 2000


def test_lookahead_covers_backward_merge_chain(vocabulary):
    # With the merges "ef", "de", "cd", "bc", "ab" in that order, "f" affects how "a" is tokenized.
    pairs = [(left, left + 1) for left in reversed(b"abcde")]
    chained_vocab = replace(
        vocabulary,
        token_bytes=[*(bytes([byte]) for byte in range(256)), *map(bytes, pairs)],
        byte_ids=range(256),
        merges=[(*pair, 256 + rank) for rank, pair in enumerate(pairs)],
    )
    encoder = Encoder(chained_vocab)
    assert (
        encoder.feed("abcde", final=True)[:4] != encoder.feed("abcdef", final=True)[:4]
    )
    assert chained_vocab.sufficient_lookahead() == 5
    assert (
        replace(chained_vocab, merges=chained_vocab.merges[::-1]).sufficient_lookahead()
        == 1
    )


def test_decoding_arbitrary_ids_matches_reference(vocabulary, library):
    ids = (
        np.random.default_rng(0)
        .choice([*range(256), 1000, 50256, 99999], 3000)
        .astype("<u4")
    )
    expected = library.decode(ids.tolist(), skip_special_tokens=False)
    assert "".join(feed_in_chunks(Decoder(vocabulary), ids.tobytes(), 12)) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_query_matches_reference_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc in (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = encode_with_reference(library, doc.text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        expected.append((doc.doc_id, len(ids) // 4, *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_handles_edge_case_rows(odd_docs, vocabulary, library):
    round_trip_df = decode_documents(encode_documents(odd_docs, vocabulary), vocabulary)
    unpacked_df = round_trip_df.withColumn("token_ids", unpack_ids(col("token_ids")))
    rows = collect_and_check_columns(
        unpacked_df, odd_docs, ["n_tokens", "token_ids", "decoded_text"]
    )
    assert len(rows) == 10
    for row in rows:
        assert row["decoded_text"] == (row["text"] or "")
        assert row["token_ids"] == library.encode(row["decoded_text"]).ids
    assert encode_documents(odd_docs.limit(0), vocabulary).collect() == []
