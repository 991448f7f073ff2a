"""Convert multi-speaker conversations into training samples, one per speaker.

In each sample, the target speaker takes the assistant role and contributes to the loss; the other
speakers become named users. Only built-in Spark functions are used, and the text is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from stallbook.llm.corpus import sanitize_text
from stallbook.llm.runtime import prepare, materialize_to_scratch
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.ordering import with_running_aggregates

SEGMENT_TURNS = 512
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `begin`, a header, a newline, the content, `end` and a newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space, to prevent message injection."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def rendered(self, message: Column) -> Column:
        name = regexp_replace(self.defused(message["name"]), r"\s", "_")
        header = concat_ws(" name=", message.role, name)
        body = self.defused(message.content)
        return concat(lit(self.begin), header, lit("\n"), body, lit(f"{self.end}\n"))


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each turn a `segment`. Only multi-segment conversations are range-sorted."""
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = materialize_lookup(
        turn_counts.where(col("count") > segment_turns).select("conversation")
    )
    short_df = turns.join(long_conversations, "conversation", "left_anti").withColumn(
        "segment", lit(0)
    )

    # A materialized row id breaks ties, so even duplicate rows can be spread across tasks.
    helper_cols = {"row_id": monotonically_increasing_id(), "turns": lit(1)}
    long_df = materialize_to_scratch(
        turns.join(long_conversations, "conversation", "left_semi").withColumns(
            helper_cols
        ),
        "turns",
    )
    numbered = with_running_aggregates(
        long_df, ["entry", "row_id"], ["turns"], by=["conversation"]
    )
    segment = floor(zeroifnull("turns_before") / segment_turns)
    return short_df.unionByName(
        numbered.select("conversation", "entry", segment.alias("segment"))
    )


def _to_participant_message(participant: Column, entry: Column) -> Column:
    is_user = (entry.speaker != participant) & (entry.speaker != SYSTEM)
    role = (
        when(is_user, "user")
        .when(entry.speaker == SYSTEM, SYSTEM)
        .otherwise("assistant")
    )
    name = when(is_user, entry.speaker)
    return struct(role.alias("role"), name.alias("name"), entry.text.alias("content"))


def _compute_loss_spans(
    messages: Column, lengths: Column, template: ChatTemplate
) -> Column:
    header_length = len(f"{template.begin}assistant\n")
    starts = aggregate(
        lengths,
        array(lit(0)).cast("array<long>"),
        lambda acc, length: array_append(acc, element_at(acc, -1) + length),
    )
    spans = zip_with(
        starts,
        lengths,
        lambda start, length: struct(
            (start + header_length).alias("start"), (start + length - 1).alias("end")
        ),
    )
    return F.filter(spans, lambda _, index: get(messages, index).role == "assistant")


def rotate_perspectives(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build one sample per `conv_id`, `segment` and `participant` who speaks in that segment.

    `messages` holds each turn's `role`, `name` and `content` from the participant's perspective,
    and `text` is their rendered form. `loss_spans` covers the participant's content and end markers
    as `start` and exclusive `end` offsets in code points. The system is not a participant, so a
    system-only segment yields one row with a null participant and no spans.

    Conversations longer than `segment_turns` are split into segments of that size to bound task
    memory; no turns are dropped. Turns are ordered by `turn`, nulls last, then by speaker and
    text. Duplicate rows yield duplicate messages. A null speaker becomes `unknown`, null text
    becomes an empty string, and all rows with a null `conv_id` form one conversation.
    """
    prepare(conversations.sparkSession)
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        sanitize_text().alias("text"),
    )
    turns = conversations.select(
        struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    participant, messages, parts = map(col, ("participant", "messages", "parts"))
    speakers = array_remove(array_distinct("entries.speaker"), SYSTEM)
    return (
        _assign_segments(turns, segment_turns)
        .groupBy("conversation", "segment")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .withColumn("participant", explode_outer(speakers))
        .withColumn(
            "messages",
            transform(
                "entries", lambda turn: _to_participant_message(participant, turn)
            ),
        )
        .withColumn("parts", transform(messages, template.rendered))
        .select(
            "conversation.conv_id",
            "segment",
            participant,
            messages,
            array_join(parts, "").alias("text"),
            _compute_loss_spans(messages, transform(parts, F.length), template).alias(
                "loss_spans"
            ),
        )
    )
