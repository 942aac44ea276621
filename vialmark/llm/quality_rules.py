"""Rule-based quality filtering: remove non-prose lines, and reject documents that lose too much text.

All rules are row-level built-in expressions, so the job needs no shuffle and no Python UDFs. The
cost is at most O(n log n) in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vialmark.llm.columns import (
    WORD_PATTERN,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    text_or_empty,
    split_words,
)

# Terminal punctuation, optionally followed by closing quotes and brackets.
_SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+\z"""
_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&<>^~!]"
_MENU_SEPARATOR = r" [|»›•·>/] "
# Lines that consist only of a common link label.
_LINK_LABEL = (
    r"(?i)\A\W*+(home|menu|next|previous|back to top|skip to (main )?content|read more|click here"
    r"|log ?in|sign (in|up)|contact us|about us|share this|site ?map)\W*+\z"
)
# Phrases from legal notices and browser prompts.
_BOILERPLATE = (
    r"all rights reserved|(licensed|released) under|copyright (©|\(c\)|\d{4})|privacy policy"
    r"|terms of (use|service)|uses? (of )?cookies|cookie policy|enable javascript|lorem ipsum"
    r"|subscribe to our"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level rules."""

    # A line without terminal punctuation is a fragment if it has fewer words than this.
    fragment_words: int = 10
    max_noise_per_word: float = 0.5
    # A line is a menu if it has at least two separators and at most this many words per item.
    menu_item_words: int = 3
    # A longer line may mention a boilerplate phrase and still be prose.
    boilerplate_words: int = 30
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to every row.

    Removed lines are counted under the first rule they fail, in ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines``; ``lost_share`` is the fraction of characters
    removed. Lines with no words are kept. A document is rejected if ``lost_share`` is too high, or
    if its original text is too short or too repetitive (``base_failed``). Metrics on that text:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.

    Null text is treated as empty, and is therefore too short. Each row is evaluated independently,
    regardless of its other columns or any duplicate rows.
    """
    text = text_or_empty()
    df = _with_word_metrics(rename_passthrough_columns(docs, "text"), text)
    df = with_optimizer_barrier(df, lines=split(text, "\n"))
    lines = col("lines")
    failed_rules = col("faults")
    lines_with_counts = transform(
        lines,
        lambda line: struct(
            line.alias("line"), _count(line, WORD_PATTERN).alias("n_words")
        ),
    )
    df = with_optimizer_barrier(
        df,
        faults=transform(
            lines_with_counts,
            lambda x: _first_failed_rule(x["line"], x["n_words"], thresholds),
        ),
        worded=F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
    )
    valid_lines = F.filter(lines, lambda _, i: isnull(failed_rules[i]))
    df = with_optimizer_barrier(df, clean_text=array_join(valid_lines, "\n"))

    def count_failed_lines(rule: str) -> Column:
        return size(
            F.filter(failed_rules, lambda failed_rule: failed_rule == rule)
        ).cast("long")

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    removed_fraction = (length(text) - length("clean_text")) / greatest(
        length(text), lit(1)
    )
    return restore(
        df,
        docs,
        n_words=n_words,
        word_chars=col("word_chars"),
        n_symbols=_count(text, _SYMBOL).cast("long"),
        n_dup_lines=(size("worded") - size(array_distinct("worded"))).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (removed_fraction <= thresholds.max_lost_share),
        n_navigation_lines=count_failed_lines("navigation"),
        n_boilerplate_lines=count_failed_lines("boilerplate"),
        n_punctuation_lines=count_failed_lines("punctuation"),
        lost_share=removed_fraction,
        clean_text=col("clean_text"),
    )


def _first_failed_rule(
    line: Column, n_words: Column, thresholds: QualityThresholds
) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""
    # Require at least two separators and (words - separators) / (separators + 1) <= menu_item_words.
    min_separators = (n_words - thresholds.menu_item_words) / (
        thresholds.menu_item_words + 1
    )
    is_menu = _count(line, _MENU_SEPARATOR) >= greatest(min_separators, lit(2))
    is_boilerplate = (n_words <= thresholds.boilerplate_words) & line.rlike(
        f"(?i)(?<![a-z])({_BOILERPLATE})"
    )
    is_fragment = (n_words < thresholds.fragment_words) & ~line.rlike(_SENTENCE_END)
    is_noisy = _count(line, _NOISE) > greatest(
        thresholds.max_noise_per_word * n_words, lit(1)
    )
    return (
        when(n_words == 0, lit(None))
        .when(is_menu | line.rlike(_LINK_LABEL), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )


def _with_word_metrics(df: DataFrame, text: Column) -> DataFrame:
    """Add word count and repetition metrics. Trigrams are sorted to make duplicates adjacent."""
    df = with_optimizer_barrier(df, words=split_words(text))
    n_trigrams = greatest(size("words") - 2, lit(0))
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    shifted_words = [
        F.slice("words", shift + 1, n_trigrams).alias(f"word{shift}")
        for shift in range(3)
    ]
    df = with_optimizer_barrier(
        df, windows=sort_array(arrays_zip(*shifted_words, positions))
    )

    def matches_trigram_at(trigram: Column, index: Column) -> Column:
        other = get("windows", index)
        third_equal, second_equal, first_equal = (
            trigram[f"word{i}"] == other[f"word{i}"] for i in (2, 1, 0)
        )
        return third_equal & second_equal & first_equal

    repeated_trigrams = F.filter(
        "windows",
        lambda trigram, i: matches_trigram_at(trigram, i - 1)
        | matches_trigram_at(trigram, i + 1),
    )
    covered_positions = transform(
        repeated_trigrams["place"], lambda pos: array(pos, pos + 1, pos + 2)
    )
    return with_optimizer_barrier(
        df,
        n_words=size("words").cast("long"),
        word_chars=length(array_join("words", "")).cast("long"),
        n_repeat_words=size(array_distinct(flatten(covered_positions))).cast("long"),
    ).drop("words", "windows")


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
