"""Prediction of a code's general drug class from all of its descriptions in the feed.

The model is naive Bayes on words, word suffixes and attributes. Suffixes matter most, because
substances in the same class share a stem. The model is just a table of counts per term and class,
so it keeps every term and needs no iterative training. Scoring is leave-one-out: each code's own
label is excluded from the counts, so a confident disagreement with the lookup suggests a
misclassified code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    log1p,
    right,
    sqrt,
    struct,
    transform,
)

from vialmark.functions.text import words
from vialmark.operators.joins import lookup_join
from vialmark.plans.staging import dated_rows
from vialmark.schemas import CODE_KEY
from vialmark.scratch import materialize

_SUBSTANCE_TEXT_COLUMNS = ("product", "short_description")
_TEXT_COLUMNS = (*_SUBSTANCE_TEXT_COLUMNS, "j_code_desc", "drug_name")
_ATTRIBUTE_COLUMNS = ("route_of_administration", "brand_generic", "product_category")
_SUFFIX_LENGTHS = (3, 4, 5)

# Every code has this term, so its counts equal the class sizes.
_ANY_CODE = "*"


def predict_drug_class(feed: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each code's ``known_class``, ``predicted_class`` and model ``confidence``.

    The last two are null when no training data is available.
    """
    descriptions = (
        dated_rows(feed)
        .select(*CODE_KEY, *_TEXT_COLUMNS, *_ATTRIBUTE_COLUMNS)
        .distinct()
    )
    code_terms = descriptions.select(
        *CODE_KEY, explode(_extract_terms()).alias("term")
    ).distinct()
    labels = classes.select(*CODE_KEY, col("general_drug_class").alias("known_class"))
    terms = materialize(lookup_join(materialize(code_terms), labels, CODE_KEY))
    codes = terms.filter(col("term") == _ANY_CODE).select(*CODE_KEY, "known_class")

    code_window = Window.partitionBy(*CODE_KEY)
    score = col("score")
    # Terms from the same word are correlated, so evidence grows sublinearly with the term count.
    odds = exp(
        (score - F.max(score).over(code_window))
        / sqrt(F.max("terms").over(code_window))
    )
    best = F.max(struct(F.round(score, 9), "drug_class"))
    predictions = (
        _class_scores(terms, codes.filter(isnotnull("known_class")))
        .withColumn("odds", odds)
        .groupBy(*CODE_KEY)
        .agg(
            best["drug_class"].alias("predicted_class"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return codes.join(predictions, list(CODE_KEY), "left")


def _class_scores(terms: DataFrame, labelled_codes: DataFrame) -> DataFrame:
    """Compute the leave-one-out log likelihood, up to a constant, for each code and class.

    Each term is smoothed with one pseudocount, split across classes in proportion to their sizes.
    """
    drug_class = col("known_class").alias("drug_class")
    is_labelled = isnotnull("known_class")
    class_sizes = labelled_codes.groupBy(drug_class).agg(count("*").alias("class_size"))
    term_counts = materialize(
        terms.filter(is_labelled).groupBy("term", drug_class).count()
    )
    own_count = col("known_class").eqNullSafe(col("drug_class")).cast("int")
    other_count = col("count") - own_count
    prior = (col("class_size") - own_count) / (
        labelled_codes.count() - is_labelled.cast("int")
    )
    score = log(F.max(prior)) + F.sum(log1p(other_count / prior))
    return (
        lookup_join(
            terms,
            lookup_join(term_counts, class_sizes, ["drug_class"]),
            ["term"],
            "inner",
        )
        .filter(other_count > 0)
        .groupBy(*CODE_KEY, "drug_class")
        .agg(score.alias("score"), count("*").alias("terms"))
    )


def _extract_terms() -> Column:
    def extract_suffixes(word: Column) -> Column:
        return array(*[concat(lit("-"), right(word, lit(n))) for n in _SUFFIX_LENGTHS])

    suffixes = flatten(
        transform(words(concat_ws(" ", *_SUBSTANCE_TEXT_COLUMNS)), extract_suffixes)
    )
    attributes = [concat_ws("=", lit(name), name) for name in _ATTRIBUTE_COLUMNS]
    base_terms = array(lit(_ANY_CODE), *attributes)
    return array_distinct(
        concat(words(concat_ws(" ", *_TEXT_COLUMNS)), suffixes, base_terms)
    )
