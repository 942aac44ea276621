"""Byte-level BPE encoding and decoding of documents, compatible with the ``tokenizers`` library.

Token IDs are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map; `unpack_ids` converts them to an array. The jobs require no shuffle, and only the
vocabulary is broadcast. Texts are streamed through the transducers in chunks, so a task uses
constant memory beyond each row's input and output, even for a multi-megabyte word.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from vialmark.llm.batches import text_slices
from vialmark.llm.columns import restore, rename_passthrough_columns, text_or_empty
from vialmark.llm.transducers import ID_DTYPE, Decoder, Encoder, Vocabulary

_CHUNK_CHARS = 2048
_CHUNK_ID_BYTES = 16384 * ID_DTYPE.itemsize
# The code points with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(
    name: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from TOKENIZER_DIR."""
    config = json.loads(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
    )
    _validate_byte_level_config(config)
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
    }
    token_to_id = config["model"]["vocab"]
    bytes_to_id = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in token_to_id.items()
    }
    special_ids = {
        added_token["content"]: added_token["id"]
        for added_token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: token_bytes for token_bytes, token_id in bytes_to_id.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    merge_pairs = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    return Vocabulary(
        token_bytes=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=[bytes_to_id[bytes([byte])] for byte in range(256)],
        merges=[
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ],
        special_ids=special_ids,
        word_pattern=_build_pretokenizer_pattern(sys.maxunicode),
        basic_word_pattern=_build_pretokenizer_pattern(0xFFFF),
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize each row's text, adding packed ``token_ids`` and the token count ``n_tokens``.

    If ``decode`` is true, the same task also decodes the IDs into ``decoded_text``. Special tokens
    are recognized in the text but never inserted. Null text is treated as empty and has no tokens.
    Rows are encoded independently, regardless of other column values or duplicate rows.
    """

    def create_converter(task_vocabulary: Vocabulary) -> Callable[[str], tuple]:
        encoder = Encoder(task_vocabulary)
        decoder = Decoder(task_vocabulary)

        def convert(text: str) -> tuple:
            token_ids = b"".join(_feed_chunks(encoder, text, _CHUNK_CHARS))
            return token_ids, (
                "".join(_feed_chunks(decoder, token_ids, _CHUNK_ID_BYTES))
                if decode
                else None
            )

        return convert

    converted_df = _apply_converter(
        rename_passthrough_columns(docs, "text"),
        text_or_empty(),
        vocabulary,
        create_converter,
    )
    token_ids = col("converted.ids")
    n_tokens = (octet_length(token_ids) / ID_DTYPE.itemsize).cast("long")
    decoded_columns = {"decoded_text": col("converted.text")} if decode else {}
    return restore(
        converted_df, docs, n_tokens=n_tokens, token_ids=token_ids, **decoded_columns
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed ``token_ids`` into ``decoded_text``. Null decodes to empty text."""

    def create_converter(task_vocabulary: Vocabulary) -> Callable[[bytes], tuple]:
        decoder = Decoder(task_vocabulary)
        return lambda token_ids: (
            None,
            "".join(_feed_chunks(decoder, token_ids or b"", _CHUNK_ID_BYTES)),
        )

    converted_df = _apply_converter(
        rename_passthrough_columns(encoded_df, "token_ids"),
        col("token_ids"),
        vocabulary,
        create_converter,
    )
    return restore(converted_df, encoded_df, decoded_text=col("converted.text"))


def unpack_ids(packed_ids: Column | str) -> Column:
    """Convert packed token IDs to an array of integers."""
    big_endian_hex = regexp_replace(F.hex(packed_ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = regexp_extract_all(big_endian_hex, lit(".{8}"), 0)
    return transform(hex_ids, lambda hex_id: conv(hex_id, 16, 10).cast("long"))


def _apply_converter(
    df: DataFrame,
    input_column: Column,
    vocabulary: Vocabulary,
    converter_factory: Callable[[Vocabulary], Callable],
) -> DataFrame:
    """Add a ``converted`` struct column of (ids, text), creating the converter once per task."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("ids binary, text string")
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = converter_factory(Vocabulary(**broadcast_vocabulary.value))
        result_type = pa.struct({"ids": pa.binary(), "text": pa.string()})
        for batch in batches:
            for batch_slice in text_slices(batch):
                yield pa.array(
                    map(convert, batch[batch_slice].to_pylist()), result_type
                )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field access.
    return df.withColumn(
        "converted", convert_batches.asNondeterministic()(input_column)
    )


def _feed_chunks(
    transducer: Encoder | Decoder, data: str | bytes, chunk_size: int
) -> Iterator:
    for start in range(0, len(data), chunk_size):
        yield transducer.feed(
            data[start : start + chunk_size], final=start + chunk_size >= len(data)
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            added_token[option]
            for added_token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer or affixes, is supported"
        )


def _build_pretokenizer_pattern(max_code_point: int) -> str:
    """Build the pre-tokenizer regex for contractions, letters, digits, symbols and whitespace."""
    letter_class, digit_class = (
        _build_character_class(_get_category_code_points(category), max_code_point)
        for category in "LN"
    )
    return (
        f" ?[{letter_class}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit_class}]+| ?[^{_WHITESPACE_CHARS}{letter_class}{digit_class}]+"
        f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


@cache
def _get_category_code_points(name: str) -> list[int]:
    """Return the code points in category ``name`` for the Unicode version ``tokenizers`` uses."""
    category_chars = regex.findall(
        rf"\p{{{name}}}", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        ord(character)
        for character in category_chars
        if unicodedata.category(character)[0] == name
        or len(pre_tokenize(category_chars[0] + character)) == 1
    ]


def _build_character_class(code_points: list[int], max_code_point: int) -> str:
    indexed_code_points = enumerate(cp for cp in code_points if cp <= max_code_point)
    runs = (
        [chr(cp) for _, cp in run]
        for _, run in groupby(indexed_code_points, lambda x: x[1] - x[0])
    )
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
