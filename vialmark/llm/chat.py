"""Convert chat logs to training text by replaying events into messages and rendering them.

In an event log, ``conv_id``, ``turn`` and ``message_id`` identify a message and its position, and
``seq`` orders the events. The other columns are ``kind``, ``role`` and ``text``. Event kinds:

- ``message``, ``edit`` and ``regenerate`` overwrite the message's text;
- ``delta`` appends to the text;
- ``delete`` removes the message, unless a later event overwrites it.

Conversations are split into parts with a fixed number of turns, so that a very long one is
distributed across many tasks. Concatenating its parts gives the full text. Replay and rendering
share a single shuffle and use only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from vialmark.llm.columns import restore, rename_passthrough_columns, text_or_empty

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
TURNS_PER_PART = 256

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_TIEBREAK_COLUMNS = ["first_seq", "role", "text"]
# Matches what follows the "<" of a control token, at any level of escaping.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape_control_tokens(text: Column) -> Column:
    """Insert a backslash after the "<" of each control token, including already escaped ones."""
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def events_from_turns(turns_df: DataFrame) -> DataFrame:
    """Convert each completed (``conv_id``, ``turn``, ``role``, ``text``) row to a message event.

    Rows with the same turn, including duplicates, become separate messages. The generated ids are
    unique but nondeterministic, so they may change when a task is retried.
    """
    return turns_df.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).cast("long").alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with its ``part`` and ``first_seq``.

    The role is the last non-null role among the message's events. Events are deduplicated, and
    those with an unknown or null kind are ignored. Events are ordered by ``seq``, nulls first. On
    ties, overwrites precede deltas, and remaining ties are broken by text. A null text or role is
    treated as empty. Null is a valid id, and null turns sort first.
    """
    part = _part_index(turns_per_part)
    deduped_df = (
        events_df.select(
            "conv_id", part, "turn", "message_id", "seq", "kind", "role", "text"
        )
        .filter(col("kind").isin(*_RESET_EVENT_KINDS, "delta"))
        .repartition(*_PART_KEY)
        .distinct()
    )
    is_delta = col("kind") == "delta"
    event_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", is_delta, "text", "kind", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    replayed_df = deduped_df.withColumns(
        {
            "step": row_number().over(event_window),
            "is_current": count_if(~is_delta).over(running_window)
            == count_if(~is_delta).over(full_window),
            "last_role": last("role", ignorenulls=True).over(full_window),
            "first_seq": F.min("seq").over(full_window),
        }
    )
    return (
        replayed_df.filter("is_current")
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max(text_or_empty("last_role")).alias("role"),
            array_join(collect_ordered_list(col("text"), "step"), "").alias("text"),
            bool_or(col("kind") == "delete").alias("is_deleted"),
        )
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )


def render_messages(
    messages_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render replayed messages as one row per part, with ``formatted`` text and ``loss_spans``.

    Each turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Each span holds the
    zero-based ``start`` and the ``length``, in code points, of one ``trained_role`` message's text.
    Messages in the same turn are ordered by their first event, then by role and text.
    """
    header = concat(
        lit(TURN_START), escape_control_tokens(col("role")), lit(TEXT_START)
    )
    turns_df = messages_df.select(
        *_MESSAGE_KEY,
        *_TIEBREAK_COLUMNS,
        escape_control_tokens(col("text")).alias("body"),
    )
    turns_df = turns_df.withColumn("rendered", concat(header, "body", lit(TURN_END)))
    part_window = Window.partitionBy(*_PART_KEY).orderBy(
        "turn", *_TIEBREAK_COLUMNS, "message_id"
    )
    turn_end = F.sum(length("rendered")).over(part_window)
    body_start = col("end") - len(TURN_END) - length("body")
    span = struct(body_start.cast("int").alias("start"), length("body").alias("length"))
    spans = collect_ordered_list(when(col("role") == trained_role, span), "end")
    return (
        turns_df.withColumn("end", turn_end)
        .groupBy(*_PART_KEY)
        .agg(
            array_join(collect_ordered_list(col("rendered"), "end"), "").alias(
                "formatted"
            ),
            array_compact(spans).alias("loss_spans"),
        )
    )


def format_conversations(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay and render an event log. Conversations with no remaining messages are omitted."""
    return render_messages(replay_events(events_df, turns_per_part))


def find_multipart_conversations(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``n_parts`` for each conversation whose events span multiple parts."""
    parts_df = events_df.select("conv_id", _part_index(turns_per_part)).distinct()
    return (
        parts_df.groupBy("conv_id")
        .agg(count("*").alias("n_parts"))
        .filter(col("n_parts") > 1)
    )


def parse_rendered_turns(rendered_df: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_texts``, parsed using only ``formatted`` and ``loss_spans``."""
    formatted = col("formatted")
    raw_turns = F.filter(split(formatted, TURN_END), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        text = substring_index(turn, TEXT_START, -1)
        return struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return unescape_control_tokens(
            substring(formatted, span["start"] + 1, span["length"])
        )

    return restore(
        rename_passthrough_columns(rendered_df, "formatted", "loss_spans"),
        rendered_df,
        turns=transform(raw_turns, parse_turn),
        loss_texts=transform("loss_spans", extract_span_text),
    )


def collect_ordered_list(value: Column, order_col: str) -> Column:
    """Collect values into an array sorted by ``order_col``, which must be unique per group."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]


def _part_index(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part).alias("part")
