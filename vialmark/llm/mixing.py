"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents are aggregated into *cells*, one per combination of margin values. Iterative proportional
fitting then rescales the cells' sampling rates to each margin in turn until they converge, and each
document is sampled at its cell's rate. Fitting uses only DataFrame operations on the cells. The
documents are scanned twice and are not shuffled unless there are too many cells to broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from vialmark.llm.columns import (
    WORD_PATTERN,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    text_or_empty,
)
from vialmark.llm.steps import store, stored_step
from vialmark.operators.groups import attach_aggregates
from vialmark.operators.spread import broadcast_or_replicate_join
from vialmark.settings import get_skew_threshold_rows

# Either a weight per value, or a smoothing exponent for the observed shares: 1 leaves them
# unchanged, and 0 makes them uniform.
Target = Mapping[object, float] | float
DEFAULT_MIX_EXPONENTS = {"topic": 0.9, "lang": 0.7, "source": 0.5}

# Common keywords used to infer a topic when the corpus has no topic labels.
TOPIC_KEYWORDS = {
    "business": ("customer", "company", "market", "price", "revenue", "sales"),
    "legal": ("copyright", "court", "law", "license", "licensed", "rights"),
    "science": ("analysis", "clinical", "experiment", "research", "study", "theory"),
    "software": ("api", "code", "function", "server", "software", "token"),
    "web": ("com", "email", "http", "https", "website", "www"),
}

_SWEEPS_PER_STEP = 3
# Fitting has stalled if more than this fraction of the previous gap remains after a step.
_STALL_RATIO = 0.98
_LOG = logging.getLogger(__name__)


def with_tokens_and_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add the word count as ``n_tokens``, and the ``topic`` with the most distinct keyword matches.

    Ties go to the alphabetically last topic. Null texts and texts with no keywords get ``general``.
    """
    vocabulary = lit(sorted({word for words in keywords.values() for word in words}))
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)
    df = with_optimizer_barrier(
        rename_passthrough_columns(docs, "text"),
        found=array_intersect(words, vocabulary),
    )
    scores = [
        struct(
            size(array_intersect("found", lit(list(topic_keywords)))).alias("n"),
            lit(name).alias("name"),
        )
        for name, topic_keywords in keywords.items()
    ]
    topic = when(size("found") > 0, array_max(array(*scores))["name"]).otherwise(
        "general"
    )
    n_tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return restore(df, docs, n_tokens=n_tokens, topic=topic)


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_MIX_EXPONENTS,
    budget_share: float = 0.6,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's calibrated sampling ``rate`` and its number of sampled ``copies``.

    ``docs`` must have ``doc_id``, ``n_tokens`` and one column per target. See `sampling_rates` for
    how rates are computed. The random draw depends only on the seed and the id, so retries are
    deterministic and rows with the same id, including null, get the same draw.
    """
    margins = list(targets)
    rates = sampling_rates(docs, targets, budget_share, max_epochs).select(
        *margins, "rate"
    )
    df = broadcast_or_replicate_join(
        rename_passthrough_columns(docs, "doc_id", *margins), rates, margins, "left"
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    return restore(df, docs, rate=col("rate"), copies=floor(col("rate") + uniform_draw))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_documents` output ``copies`` times."""
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return restore(
        rename_passthrough_columns(mixed_docs, "copies").select("*", copies), mixed_docs
    )


@stored_step
def sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float,
    max_epochs: float = 1.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each cell's ``tokens`` and the sampling ``rate`` that meets the budget and targets.

    The budget is ``budget_share`` of all tokens. Rates are capped at ``max_epochs``: a value with
    too few tokens for its share is sampled at the cap, and the shortfall is redistributed
    proportionally. Null is treated as a regular value, and values without a weight are excluded.
    Null token counts are treated as zero, and cells with no tokens get a rate of 0.

    Fitting converges when the error on every margin is within ``tolerance`` times the budget. If
    targets conflict, it stops once the error stalls, logs the gap, and favors the last margin.
    """
    if not targets or budget_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "Mixing needs a target, and a positive budget and number of epochs"
        )
    tokens = F.sum(greatest(col("n_tokens"), lit(0))).cast("double")
    cells = store(docs.groupBy(*targets).agg(tokens.alias("tokens")))
    n_cells, n_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    if not n_tokens:
        return cells.withColumn("rate", lit(0.0))
    raking = _Raking(
        list(targets), n_cells, budget_share * n_tokens, max_epochs, tolerance
    )
    return raking.fit(raking.with_goals(cells, targets)).select(
        *targets, "tokens", "rate"
    )


class _Raking:
    """Iterative proportional fitting with an upper bound on the rates."""

    def __init__(
        self,
        margins: list[str],
        n_cells: int,
        budget: float,
        cap: float,
        tolerance: float,
    ):
        self.margins, self.n_cells = margins, n_cells
        self.budget = budget
        self.cap = float(cap)
        self.allowed_gap = tolerance * budget

    def with_goals(self, cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
        """Add ``goal_<margin>``, the target token-weighted mean rate for each margin value."""
        cells = self._gathered(cells)
        for margin, target in targets.items():
            cells = attach_aggregates(
                cells, [margin], self.n_cells, available=F.sum("tokens")
            )
            weight = zeroifnull(
                try_divide(_target_weight(col(margin), target), "available")
            )
            cells = cells.withColumn(f"pull_{margin}", weight).drop("available")
        cells = store(cells)
        target_rates = {
            f"goal_{margin}": self._filled(cells, col(f"pull_{margin}"))
            for margin in targets
        }
        return cells.withColumns(target_rates).select(*targets, "tokens", *target_rates)

    def fit(self, cells: DataFrame) -> DataFrame:
        """Add each cell's ``rate``, iterating until the fit converges or stalls."""
        scalers = [self._scaling_to(margin) for margin in self.margins]
        gaps = [F.sum(f"gap_{margin}") for margin in self.margins]
        initial_rate = when(col("tokens") > 0, self.cap).otherwise(0.0)
        cells = cells.withColumn("rate", initial_rate)
        gap = float("inf")
        while gap > self.allowed_gap:
            cells = self._gathered(cells)
            for scale in scalers * _SWEEPS_PER_STEP:
                cells = scale(cells)
            cells, prev_gap = store(cells), gap
            gap = max(cells.agg(*gaps).first())
            if gap > max(self.allowed_gap, _STALL_RATIO * prev_gap):
                _LOG.warning(
                    "The targets can't all be met: %.0f tokens are misplaced", gap
                )
                break
        return cells

    def _scaling_to(self, margin: str) -> Callable[[DataFrame], DataFrame]:
        """Build a transform that rescales rates to the targets for ``margin``.

        A surplus scales down all of a value's cells. A shortfall scales up those below the cap.
        """
        tokens, rate = col("tokens"), col("rate")
        aggregates = {
            "wanted": F.sum(tokens * col(f"goal_{margin}")),
            "taken": F.sum(tokens * rate),
            "adjustable": F.sum(when(rate < self.cap, tokens * rate)),
            "n_cells": count("*"),
        }
        shortfall = col("wanted") - col("taken")
        adjustment = try_divide(
            shortfall, when(shortfall > 0, col("adjustable")).otherwise(col("taken"))
        )
        updates = {
            "rate": least(rate * (1 + coalesce(adjustment, lit(0.0))), lit(self.cap)),
            f"gap_{margin}": F.abs(shortfall) / col("n_cells"),
        }

        def scale(cells: DataFrame) -> DataFrame:
            with_totals = attach_aggregates(cells, [margin], self.n_cells, **aggregates)
            return with_totals.withColumns(updates).drop(*aggregates)

        return scale

    def _filled(self, cells: DataFrame, weight: Column) -> Column:
        """Allocate the budget by water-filling: rates are proportional to ``weight``, then capped."""
        tokens = col("tokens")
        multiplier = 0.0
        prev_capped_tokens = None
        while True:
            is_capped = weight * multiplier >= self.cap
            capped_tokens, uncapped_weight = cells.agg(
                F.sum(when(is_capped, tokens).otherwise(0)),
                F.sum(when(~is_capped, tokens * weight)),
            ).first()
            if not uncapped_weight or capped_tokens == prev_capped_tokens:
                return least(weight * multiplier, lit(self.cap))
            multiplier = max(
                multiplier, (self.budget - self.cap * capped_tokens) / uncapped_weight
            )
            prev_capped_tokens = capped_tokens

    def _gathered(self, cells: DataFrame) -> DataFrame:
        """Coalesce a small cell table to one partition so that repeated scaling avoids shuffles."""
        return (
            cells.coalesce(1)
            if self.n_cells <= get_skew_threshold_rows(cells.sparkSession)
            else cells
        )


def _target_weight(value: Column, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("available", float(target))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("A target weight can't be negative")
    cases = [
        when(value.eqNullSafe(lit(key)), float(weight))
        for key, weight in target.items()
    ]
    return coalesce(*cases, lit(0.0))
