"""Streaming byte-level BPE encoder and decoder that process text of any length in chunks.

The encoder relies on the finite lookahead result of Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023): later input can change a token only within a distance bounded by the merge
list.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

ID_DTYPE = np.dtype("<u4")

_NO_MERGE = 1 << 29
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_CHARS = 32
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. ``merges`` holds (left, right, merged) IDs in priority order."""

    token_bytes: Sequence[bytes]
    byte_ids: Sequence[int]
    merges: Sequence[tuple[int, int, int]]
    special_ids: Mapping[str, int]
    word_pattern: str
    # Equivalent pattern for text in the Basic Multilingual Plane; matches several times faster.
    basic_word_pattern: str

    def sufficient_lookahead(self) -> int:
        """Return how many bytes must follow a token before further input cannot change it.

        New input first affects the last token. A merge propagates the effect from its right token
        to its left one, and only a merge of later rank can propagate it further. A single pass over
        the merges therefore finds how far from the end each token can still be affected.
        """
        lookahead = [0] * len(self.token_bytes)
        for left, right, merged in self.merges:
            lookahead[left] = max(
                lookahead[left], len(self.token_bytes[left]) + lookahead[right]
            )
            lookahead[merged] = max(lookahead[merged], lookahead[left])
        return max(lookahead)


class Encoder:
    """Incremental encoder that emits packed token IDs as soon as they are stable.

    Between chunks it buffers a few characters of a possibly incomplete word, plus that word's
    earlier bytes up to the lookahead length and one token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lookahead = vocabulary.sufficient_lookahead()
        self._words = _WordCache(vocabulary)
        self._find_words = re.compile(vocabulary.word_pattern).findall
        self._find_basic_words = re.compile(vocabulary.basic_word_pattern).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._split_at_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        # A word is complete once enough text follows it to fit any special token or contraction.
        self._margin = max(map(len, [*special_tokens, "'ll"])) + 1
        self._text, self._word_start = "", b""

    @property
    def held(self) -> int:
        """The number of characters and bytes currently buffered."""
        return len(self._text) + len(self._word_start)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk and return the stable IDs. If ``final``, flush and reset the encoder."""
        words = self._split(self._text + chunk)
        pending = []
        pending_chars = 0
        while words and not final and pending_chars < self._margin:
            pending.append(words.pop())
            pending_chars += len(pending[-1])
        self._text = "".join(reversed(pending))
        ids = b""
        if words and self._word_start:
            ids = _pack(self._words.merge(self._word_start + words.pop(0).encode()))
            self._word_start = b""
        ids += b"".join(map(self._words.__getitem__, words))
        if pending and len(pending[-1]) > 2 * self._margin:
            ids += self._advance_in_word(len(pending[-1]) - self._margin - 1)
        return ids

    def _advance_in_word(self, n_chars: int) -> bytes:
        """Emit the tokens of an incomplete word that are followed by sufficient lookahead."""
        prefix = self._word_start + self._text[:n_chars].encode()
        tokens = self._words.merge(prefix)
        pending_bytes = 0
        while tokens and pending_bytes < self._lookahead:
            pending_bytes += len(self._vocabulary.token_bytes[tokens.pop()])
        self._text, self._word_start = (
            self._text[n_chars:],
            prefix[len(prefix) - pending_bytes :],
        )
        return _pack(tokens)

    def _split(self, text: str) -> list[str]:
        find_words = (
            self._find_words
            if _NON_BMP_PATTERN.search(text)
            else self._find_basic_words
        )
        first, *rest = self._split_at_specials(text)
        words = find_words(first)
        for special_token, plain_text in zip(rest[::2], rest[1::2]):
            words += [special_token, *find_words(plain_text)]
        return words


class Decoder:
    """Incremental decoder from packed token IDs to text. Buffers at most one partial character.

    Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = pa.array(vocabulary.token_bytes, pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, packed_ids: bytes, final: bool = False) -> str:
        """Decode IDs and return the complete characters. If ``final``, reset the decoder."""
        ids = np.frombuffer(packed_ids, ID_DTYPE)
        tokens = self._token_bytes.take(ids[ids < len(self._token_bytes)])
        data = bytes(tokens.buffers()[2] or b"")[: tokens.total_values_length]
        return self._characters.decode(data, final)


class _WordCache(dict):
    """Bounded cache of packed token IDs for special tokens and recently seen short words."""

    def __init__(self, vocabulary: Vocabulary):
        self._specials = {
            text: _pack([token]) for text, token in vocabulary.special_ids.items()
        }
        super().__init__(self._specials)
        self._byte_id = vocabulary.byte_ids.__getitem__
        self._rank = {
            merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)
        }.get
        self._merged = [merged for _, _, merged in vocabulary.merges]

    def __missing__(self, word: str) -> bytes:
        ids = _pack(self.merge(word.encode()))
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
            self.update(self._specials)
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges in priority order, leftmost first, until no pair can be merged."""
        get_rank = self._rank
        tokens = list(map(self._byte_id, data))
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        # The sentinel is the neighbor of both the last token and, as index -1, the first.
        tokens.append(-1)
        while (min_rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(min_rank)
            del ranks[idx], tokens[idx]
            tokens[idx] = merged = self._merged[min_rank]
            ranks[idx - 1] = get_rank((tokens[idx - 1], merged), _NO_MERGE)
            ranks[idx] = get_rank((merged, tokens[idx + 1]), _NO_MERGE)
        return tokens[:-1]


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
