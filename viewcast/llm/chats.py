"""Convert chat logs to training text using built-in Spark functions.

A service that logs the full history on every call stores many snapshots of each conversation, each
one turn longer than the last. Only snapshots that are not a prefix of another are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from viewcast.llm.expressions import let, prefix_scan
from viewcast.llm.frames import materialize, clean_text_column
from viewcast.operators.joins import join_lookup
from viewcast.operators.ordered import SUM, OrderedRows

# Tie-break order for messages with the same turn number; other roles sort last.
ROLES = ("system", "user", "assistant")

_MAX_TURN = 2**63 - 1
_DIGEST_BYTES = 16
_MESSAGE_KEY = ["conv_id", "turn", "digest"]
_MESSAGE_ORDER = ["turn", "speaker", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, ``separator``, text and ``closing``, in that order."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    # Maximum messages per output row. Longer conversations are split to keep row size bounded.
    part_turns: int = 1024


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations, dropping duplicates and prefixes of other conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations are compared by hashing their exact roles and texts in order, regardless of turn
    numbers. Among duplicates the lowest id is kept. All branches of a shared prefix are kept.

    Returns ``conv_id``, ``part`` (0, unless there are more than ``part_turns`` messages), the
    conversation's ``n_turns``, its ``n_copies`` in the log, the ``text``, and ``assistant_spans``:
    the ``start`` and ``end`` code point offsets of each assistant message, including its closing,
    for use as training targets.

    Duplicate rows count once. Distinct messages with the same turn number are all kept, ordered by
    role and then by digest. Null turns sort last, null roles become ``unknown``, null text becomes
    empty, and long text is never truncated. Rows with a null ``conv_id`` are dropped. Empty input
    yields no rows.
    """
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = clean_text_column("text")
    role_rank = array_position(array(*map(lit, ROLES)), role)
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    messages = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        when(role_rank > 0, role_rank).otherwise(len(ROLES) + 1).alias("speaker"),
        substring(digest, 1, _DIGEST_BYTES).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = materialize(_prefix_hashes(messages))
    last_part = floor((col("n_turns") - 1) / template.part_turns)
    maximal_parts = materialize(
        _find_maximal_conversations(prefixes).withColumn(
            "part", explode(sequence(lit(0), last_part))
        )
    )
    parts = _group_messages_by_part(messages, prefixes, template.part_turns).join(
        maximal_parts, ["conv_id", "part"]
    )
    return _render(parts, template)


def _prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each message's position and a rolling hash of the conversation up to that message.

    The rolling hash is a cumulative sum of 95-bit hashes of position and message. The sum can be
    carried across slices of a very long conversation, and does not require shuffling the text.
    """
    ordered = OrderedRows.of(
        messages.select("conv_id", *_MESSAGE_ORDER).distinct(),
        "conv_id",
        _MESSAGE_ORDER,
    )
    ordered = ordered.with_earlier("n_earlier", SUM, lit(1))
    position = coalesce("n_earlier", lit(0))
    high_bits = xxhash64(position, "digest").cast("decimal(19, 0)")
    message_hash = high_bits * lit(2**31).cast("decimal(10, 0)") + F.hash(
        "digest", position
    )
    hashed_df = ordered.with_earlier("earlier", SUM, message_hash).rows
    prefix_hash = coalesce("earlier", lit(0)) + message_hash
    return hashed_df.select(
        *_MESSAGE_KEY,
        position.alias("position"),
        "earlier",
        prefix_hash.alias("prefix"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return one conversation per distinct history that is not a proper prefix of another."""
    histories = (
        prefixes.groupBy("conv_id")
        .agg(max_by("prefix", "position").alias("prefix"), count("*").alias("n_turns"))
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
    )
    # Map-side deduplication: each task shuffles a prefix once, however many conversations share it.
    proper_prefixes = (
        prefixes.select(col("earlier").alias("prefix")).dropna().distinct()
    )
    return histories.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _group_messages_by_part(
    messages: DataFrame, prefixes: DataFrame, part_turns: int
) -> DataFrame:
    """Collect each part's distinct messages in order. Only those after part 0 need a lookup."""
    part = floor(col("position") / part_turns).alias("part")
    part_lookup = prefixes.where(col("position") >= part_turns).select(
        *_MESSAGE_KEY, part
    )
    return (
        join_lookup(messages, part_lookup, _MESSAGE_KEY)
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(
            sort_array(collect_set(struct(*_MESSAGE_ORDER, "role", "text"))).alias(
                "messages"
            )
        )
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(message: Column) -> Column:
        header = concat(lit(template.opening), message["role"], lit(template.separator))
        body = concat(message["text"], lit(template.closing))
        is_assistant = message["role"] == "assistant"
        return struct(
            header.alias("head"), body.alias("body"), is_assistant.alias("is_answer")
        )

    texts = transform("messages", lambda msg: concat(msg["head"], msg["body"]))
    return (
        parts.withColumn("messages", transform("messages", format_message))
        .withColumn("text", array_join(texts, ""))
        .withColumn("assistant_spans", _assistant_spans(col("messages")))
        .drop("messages")
    )


def _assistant_spans(messages: Column) -> Column:
    def build_span(message: Column, end: Column) -> Column:
        start = end - length(message["body"])
        return when(
            message["is_answer"], struct(start.alias("start"), end.alias("end"))
        )

    lengths = transform(messages, lambda msg: length(msg["head"]) + length(msg["body"]))
    end_offsets = prefix_scan(lengths, lambda a, b: a + b)
    return let(zip_with(messages, end_offsets, build_span), array_compact)
