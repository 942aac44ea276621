"""Secret detection using high-recall regexes and a random forest to filter out false positives.

A *candidate* is a private key block, a long run of token characters, a value assigned to a name
such as ``password``, or the password in a URL. Most are checksums, identifiers, placeholders
or just long words. The forest classifies each candidate by its length, character class
transitions, dictionary coverage, file path and surrounding words.

Scanning and scoring use built-in expressions. Only candidates are shuffled, never full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vialmark.llm.columns import (
    ROW_KEY,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    text_or_empty,
    with_row_key,
)
from vialmark.llm.forest import Forest, fit_forest
from vialmark.llm.steps import store
from vialmark.scratch import scratch_scope

FINDING_COLUMNS = ["path", "before", "candidate", "after"]

_TOKEN = r"[A-Za-z0-9+/_-]"
_CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
        rf"(?<!{_TOKEN}){_TOKEN}{{16,}}+(?:\.{_TOKEN}{{16,}}+){{0,2}}+={{0,2}}+",
        r"""(?<=[:=][ ]?["']?)"""
        r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']?[ ]?[:=][ ]?["']?)"""
        r"""[^\s"']{6,}+""",
        r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/]{4,}+(?=@)",
    ]
)
_CONTEXT_CHARS = 48
# Keywords that indicate a credential, a harmless identifier and a placeholder, respectively.
_SECRET_WORDS = (
    r"(?i)secret|token|passw|pwd|(api|access|private).?key|auth|bearer|credential"
)
_IDENTIFIER_WORDS = (
    r"(?i)commit|sha\d|md5|hash|checksum|digest|uuid|etag|revision|version|(\b|_)id\b"
)
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|placeholder|change.?me|your.|xxxx|redacted|[<${]"
)
# Path patterns where credentials are usually fake and usually real, respectively.
_HARMLESS_PATH = r"(?i)test|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$"
_SETTINGS_PATH = (
    r"(?i)\.env|config|settings|credential|secret|deploy|\.(ya?ml|ini|pem|properties)$"
)
# Common words in identifiers and placeholders.
_CODE_WORDS = (
    "access account api application auth builder change client config connection controller create "
    "data default dummy example exception factory file get handler here http index insert key "
    "manager message name number pass password placeholder private public replace request response "
    "sample secret server service session set string test token update user value with word your"
).split()


@dataclass(frozen=True)
class SecretModel:
    dictionary: Sequence[str]
    forest: Forest


def fit_secret_model(
    findings: DataFrame, max_examples: int = 10_000, dictionary_words: int = 500
) -> SecretModel:
    """Train the classifier on findings with `FINDING_COLUMNS` and a boolean ``is_secret`` label.

    At most ``max_examples`` distinct findings are used, sampled by hash. Unlabelled findings are
    ignored, and null text is treated as empty. The dictionary includes the ``dictionary_words``
    most frequent context words, so it adapts to the corpus's languages. With no findings, every
    candidate scores 0.5.
    """
    columns = [*FINDING_COLUMNS, "is_secret"]
    labelled = (
        findings.select(columns).filter(isnotnull("is_secret")).fillna("").distinct()
    )
    with scratch_scope():
        sample = store(labelled.orderBy(xxhash64(*columns)).limit(max_examples))
        context = lower(concat_ws(" ", "before", "after"))
        words = regexp_extract_all(context, lit("[a-z]{3,}"), 0)
        word_counts = (
            sample.select(explode(words).alias("word")).groupBy("word").count()
        )
        top_words = word_counts.orderBy(desc("count"), "word").head(dictionary_words)
        dictionary = sorted({*_CODE_WORDS, *(row.word for row in top_words)})
        features = _build_features(dictionary)
        examples = store(sample.withColumns(features).drop(*FINDING_COLUMNS))
        return SecretModel(
            dictionary, fit_forest(examples, list(features), "is_secret")
        )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, with the model's ``score`` and the ``is_secret`` prediction.

    Also includes ``doc_id``, the 0-based ``start`` and ``length`` in code points, and
    `FINDING_COLUMNS` for review and retraining. ``path_col`` names the column holding each text's
    source path. Null text has no candidates, a null path is treated as empty, and duplicate rows
    are reported once.
    """
    df = with_row_key(
        docs.select("doc_id", "text", text_or_empty(path_col).alias("path"))
    )
    doc_window = Window.partitionBy(*ROW_KEY, "path").orderBy("number")
    end_offset = F.sum(col("gap") + length("candidate")).over(doc_window)
    candidates = _extract_candidates(df).repartition(*ROW_KEY).distinct()
    candidates_with_offsets = candidates.withColumn(
        "start", end_offset - length("candidate")
    )
    return _score_candidates(candidates_with_offsets, model).select(
        "doc_id",
        "start",
        length("candidate").cast("long").alias("length"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
        *FINDING_COLUMNS,
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_secrets`` and ``clean_text``, with secrets masked as ``[SECRET]``. Null text stays null."""
    df = with_row_key(rename_passthrough_columns(docs, "doc_id", "text", path_col))
    df = df.withColumn("_path", text_or_empty(path_col))
    secrets = (
        _score_candidates(
            _extract_candidates(df.withColumn("path", col("_path"))), model
        )
        .filter(col("score") >= threshold)
        .groupBy(*ROW_KEY, col("path").alias("_path"))
        .agg(collect_set("number").alias("_secrets"))
    )
    df = df.join(secrets, [*ROW_KEY, "_path"], "left")
    replacements = transform(
        regexp_extract_all("text", lit(_CANDIDATE), 0),
        lambda value, index: when(
            array_contains("_secrets", index), "[SECRET]"
        ).otherwise(value),
    )
    segments = zip_with(
        split("text", _CANDIDATE),
        replacements,
        lambda gap, value: concat_ws("", gap, value),
    )
    return restore(
        df,
        docs,
        n_secrets=coalesce(array_size("_secrets"), lit(0)).cast("long"),
        clean_text=when(isnull("_secrets"), col("text")).otherwise(
            array_join(segments, "")
        ),
    )


def _extract_candidates(df: DataFrame) -> DataFrame:
    """Extract each candidate with its index (``number``), context and preceding ``gap`` length."""
    matches_df = with_optimizer_barrier(
        df, found=regexp_extract_all("text", lit(_CANDIDATE), 0)
    )
    split_df = with_optimizer_barrier(
        matches_df.filter(size("found") > 0), gaps=split("text", _CANDIDATE)
    )

    def add_context(candidate: Column, index: Column) -> Column:
        before = get("gaps", index)
        after = get("gaps", index + 1)
        return struct(
            index.alias("number"),
            length(before).alias("gap"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            candidate.alias("candidate"),
            left(after, lit(_CONTEXT_CHARS)).alias("after"),
        )

    return split_df.select(
        "doc_id", *ROW_KEY, "path", inline(transform("found", add_context))
    )


def _score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    features_df = with_optimizer_barrier(
        candidates, **_build_features(model.dictionary)
    )
    return with_optimizer_barrier(features_df, score=model.forest.probability())


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    path, before, candidate, after = map(col, FINDING_COLUMNS)
    n_chars = greatest(length(candidate), lit(1))
    preceding_context = right(before, lit(_CONTEXT_CHARS // 2))
    dictionary_pattern = "|".join(sorted(dictionary, key=len, reverse=True))
    unmatched_chars = regexp_replace(lower(candidate), dictionary_pattern, "")

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / n_chars

    features = {
        "n_chars": n_chars,
        "digit_share": match_ratio("[0-9]"),
        "letter_digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_changes": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "unchanged_share": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - length(unmatched_chars) / n_chars,
        "is_placeholder": candidate.rlike(_PLACEHOLDER_WORDS),
        "has_harmless_path": path.rlike(_HARMLESS_PATH),
        "has_settings_path": path.rlike(_SETTINGS_PATH),
        "follows_secret_word": preceding_context.rlike(_SECRET_WORDS),
        "follows_identifier_word": preceding_context.rlike(_IDENTIFIER_WORDS),
        "is_assigned": before.rlike(r"""[:=]\s?["']?\z"""),
        "precedes_host": after.startswith("@"),
    }
    return {name: value.cast("double") for name, value in features.items()}
