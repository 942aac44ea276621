"""Entity resolution for manufacturer names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from vialmark.functions.text import words
from vialmark.operators.graphs import connected_components
from vialmark.operators.groups import attach_aggregates
from vialmark.operators.joins import lookup_join
from vialmark.plans.feed import HEADER_LABEL
from vialmark.scratch import materialize

# Legal-form tokens, ignored in matching because they do not distinguish companies.
LEGAL_FORMS = (
    "ag co company corp corporation gmbh inc incorporated limited llc lp ltd plc sa"
).split()

# Matches a trailing trade name clause, which is not part of the company's legal name.
_TRADE_NAME_PATTERN = r"(?is)\s(?:trading as|doing business as|d/b/a)\s.*"

# Token length range for fuzzy matching. In shorter tokens a single edit gives a different word,
# and longer tokens are not names.
_TYPO_WORD_LENGTHS = (5, 40)

_LATIN_LETTERS = [chr(code_point) for code_point in range(0xC0, 0x180)]
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
}


def merge_manufacturer_names(feed: DataFrame) -> DataFrame:
    """Map each distinct ``labeler_name`` to its canonical ``manufacturer``.

    Two names match if they are equal ignoring case, accents, punctuation, legal form and trade
    names. They also match if they share both a first token (allowing for one typo) and a most
    frequent labeler number, the first segment of ``ndc2``. Neither of those is sufficient alone:
    unrelated companies share first tokens, and packages are transferred between companies. The
    canonical name is the company's most frequent spelling.
    """
    name = col("labeler_name")
    labeler_number = nullif(regexp_extract("ndc2", r"\A([0-9]+)-", 1), lit(""))
    labeler_frequency = when(
        isnotnull("labeler_number"), struct("count", "labeler_number")
    )
    name_stats = materialize(
        feed.filter((trim(name) != "") & ~col("month_year").eqNullSafe(HEADER_LABEL))
        .groupBy(name, labeler_number.alias("labeler_number"))
        .count()
        .groupBy(name)
        .agg(
            F.sum("count").alias("feed_rows"),
            F.max(labeler_frequency).labeler_number.alias("main_number"),
        )
        .withColumn("words", tokenize_company_name(name))
    )
    normalized_name = when(size("words") > 0, array_join("words", " "))
    fuzzy_keys = transform(
        _deletion_variants(get("words", 0)),
        lambda variant: concat(variant, lit("/"), "main_number"),
    )
    match_keys = name_stats.select(
        name, explode(array_append(fuzzy_keys, normalized_name)).alias("key")
    )
    clustered_names = name_stats.join(
        connected_components(match_keys, "labeler_name", "key"), "labeler_name"
    )
    resolved_names = attach_aggregates(
        materialize(clustered_names),
        ["component"],
        commonest=F.min(struct((-col("feed_rows")).alias("rarity"), name)),
        spellings=count("*"),
        manufacturer_rows=F.sum("feed_rows"),
    )
    manufacturer = trim("commonest.labeler_name").alias("manufacturer")
    return resolved_names.select(
        name, manufacturer, "feed_rows", "spellings", "manufacturer_rows"
    )


def with_canonical_names(feed: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace ``labeler_name`` with its canonical name for downstream filters and price tables."""
    lookup_df = materialize(name_mapping.select("labeler_name", "manufacturer"))
    joined_df = lookup_join(feed, lookup_df, ["labeler_name"])
    return joined_df.withColumn(
        "labeler_name", coalesce("manufacturer", "labeler_name")
    ).select(feed.columns)


def tokenize_company_name(name: Column) -> Column:
    """Split a company name into lowercase tokens, removing accents, legal forms and trade names."""
    legal_name = regexp_replace(name, _TRADE_NAME_PATTERN, "")
    folded_name = translate(
        legal_name, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    unaccented_name = regexp_replace(folded_name, r"\p{M}", "")
    return F.filter(words(unaccented_name), lambda token: ~token.isin(LEGAL_FORMS))


def _deletion_variants(token: Column) -> Column:
    """Return the token and its single-character deletions for fuzzy matching.

    Tokens that are one typo apart share a variant. No deletions are generated for tokens whose
    length is outside ``_TYPO_WORD_LENGTHS``.
    """

    def delete_char_at(position: Column) -> Column:
        return overlay(token, lit(""), position, 1)

    variants = transform(sequence(lit(1), length(token) + 1), delete_char_at)
    return when(length(token).between(*_TYPO_WORD_LENGTHS), variants).otherwise(
        array(token)
    )
