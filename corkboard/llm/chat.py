"""Convert each conversation into one ChatML training example per participant.

In a participant's example, their own turns take the assistant role and contribute to the loss.
All other participants are rendered as named users.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from corkboard.llm.blocks import to_list_array, split_batch
from corkboard.llm.corpus import text_or_empty
from corkboard.llm.tokenizing import (
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    read_tokenizer_definition,
)
from corkboard.llm.workspace import keep
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.operators.selection import number_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_CONVERSATION_KEY = ("conversation",)


def _escape_turn_markers(text: Column) -> Column:
    """Escape ChatML markers so the text cannot inject a turn."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def _system_turns_by_part(system_turns: DataFrame, part_starts: DataFrame) -> DataFrame:
    """Assign each system turn to its own part and all later ones. ``head`` marks a part's start."""
    part_ends = part_starts.select(
        *_CONVERSATION_KEY, (col("part") - 1).alias("part"), col("head").alias("end")
    )
    part_bounds = keep(
        part_starts.join(part_ends, [*_CONVERSATION_KEY, "part"], "left"), "parts"
    )
    return (
        salted_join(part_bounds, system_turns, _CONVERSATION_KEY)
        .filter(isnull("end") | (col("place") < col("end")))
        .withColumn("is_context", (col("part") > 0) & (col("place") < col("head")))
        .drop("head", "end")
    )


def _assign_turns_to_parts(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Deduplicate turns and emit one row for each ``part`` a turn appears in.

    No task has to hold an entire conversation.
    """
    turns = turns.distinct()
    is_system = col("speaker") == SYSTEM
    numbered = number_rows(turns.filter(~is_system), [*_CONVERSATION_KEY, "place"])
    participant_turns = numbered.rows
    offsets = keep(
        participant_turns.groupBy(*_CONVERSATION_KEY).agg(
            F.min("row_position").alias("opening")
        ),
        "openings",
    )
    with_offsets = salted_join(
        participant_turns,
        offsets,
        _CONVERSATION_KEY,
        hot=find_hot_keys(participant_turns, _CONVERSATION_KEY, numbered.count),
    )
    turn_idx = col("row_position") - col("opening")
    first_part = floor(turn_idx / max_turns)
    last_part = floor((turn_idx + context_turns) / max_turns)
    part_starts = with_offsets.filter(turn_idx % max_turns == 0)
    part_starts = part_starts.select(
        *_CONVERSATION_KEY, first_part.alias("part"), col("place").alias("head")
    )
    return (
        with_offsets.withColumn("part", explode(sequence(first_part, last_part)))
        .withColumn("is_context", col("part") > first_part)
        .drop("row_position", "opening")
        .unionByName(_system_turns_by_part(turns.filter(is_system), part_starts))
    )


def _split_conversations(
    conversations: DataFrame, speaker: str, max_turns: int, context_turns: int
) -> DataFrame:
    """Split conversations and collect the ordered ``turns`` of each ``part``, context first."""
    speaker_name = trim(
        regexp_replace(_escape_turn_markers(col(speaker).cast("string")), r"\s+", " ")
    )
    sort_key = struct(isnull("turn"), "turn", "speaker", xxhash64("text"))
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN)).alias("speaker"),
        _escape_turn_markers(text_or_empty()).alias("text"),
    ).select(*_CONVERSATION_KEY, sort_key.alias("place"), "speaker", "text")

    oversized = keep(
        turns.groupBy(*_CONVERSATION_KEY).count().filter(col("count") > max_turns),
        "long",
    )
    (largest_turn_count,) = oversized.agg(zeroifnull(F.max("count"))).first()
    assigned_turns = turns.withColumns(
        {"part": lit(0).cast("long"), "is_context": lit(False)}
    )
    if largest_turn_count:
        hot_keys = find_hot_keys(turns, _CONVERSATION_KEY, largest_turn_count)
        turns_to_split = salted_join(
            turns, oversized, _CONVERSATION_KEY, "left_semi", hot_keys
        )
        split_turns = _assign_turns_to_parts(turns_to_split, max_turns, context_turns)
        assigned_turns = salted_join(
            assigned_turns, oversized, _CONVERSATION_KEY, "left_anti", hot_keys
        ).unionByName(split_turns)
    sorted_turns = sort_array(
        collect_set(struct("place", "speaker", "text", "is_context"))
    )
    return assigned_turns.groupBy("conversation.conv_id", "part").agg(
        sorted_turns.alias("turns")
    )


def _render_turn_segments(turn: Column, assistant: Column) -> Column:
    """Render a turn as header, body and newline segments, each with a ``trained`` loss flag."""
    speaker = turn["speaker"]
    role = (
        when(speaker == SYSTEM, SYSTEM)
        .when(speaker == assistant, "assistant")
        .otherwise(concat(lit("user name="), speaker))
    )
    segments = (
        (concat(lit(TURN_START), role, lit("\n")), lit(False)),
        (
            concat(turn["text"], lit(TURN_END)),
            (speaker == assistant) & ~turn["is_context"],
        ),
        (lit("\n"), lit(False)),
    )
    return array(
        *(
            struct(text.alias("text"), trained.alias("trained"))
            for text, trained in segments
        )
    )


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        span = struct(acc["end"].alias("start"), end.alias("end"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return struct(end.alias("end"), coalesce(spans, acc["spans"]).alias("spans"))

    acc_schema = "struct<end: long, spans: array<struct<start: long, end: long>>>"
    return aggregate(
        segments, struct(lit(0), array()).cast(acc_schema), accumulate_spans
    )["spans"]


def rotate_perspectives(
    conversations: DataFrame,
    speaker: str = "role",
    max_turns: int = 512,
    context_turns: int = 64,
) -> DataFrame:
    """Render each conversation once per participant from ``conv_id``, ``turn`` and ``text`` rows.

    Participants are the values of the ``speaker`` column, excluding ``system``. A conversation with
    more than ``max_turns`` participant turns is split into parts, so no turn is dropped and no task
    has to hold them all. Each part after the first starts with context that is masked from the
    loss: all earlier system turns and the previous ``context_turns`` participant turns.

    Return one row per ``conv_id``, ``part`` and ``assistant`` who speaks in that part, with
    ``n_turns`` (excluding context), the rendered ``text``, its ``segments``, and ``loss_spans``.
    The spans cover the assistant's text and end markers, as code point offsets with an exclusive
    ``end``.

    Null text is treated as empty, and a null or blank speaker becomes ``unknown``. Turns with a
    null ``conv_id`` form one conversation, and a null ``turn`` sorts last. Ties are broken by
    speaker, then by text hash; duplicate rows count once. Text is never truncated, and other
    columns are ignored. Empty input and system-only conversations produce no rows.
    """
    if max_turns < 1:
        raise ValueError("a part needs at least one turn")
    if context_turns < 0:
        raise ValueError("context_turns can't be negative")
    non_context_turns = F.filter("turns", lambda turn: ~turn["is_context"])
    participants = array_remove(array_distinct(non_context_turns["speaker"]), SYSTEM)
    segments = flatten(
        transform("turns", lambda turn: _render_turn_segments(turn, col("assistant")))
    )
    return (
        _split_conversations(conversations, speaker, max_turns, context_turns)
        .withColumn("assistant", explode(participants))
        .withColumn("segments", segments)
        .select(
            "conv_id",
            "part",
            "assistant",
            size(non_context_turns).alias("n_turns"),
            array_join("segments.text", "").alias("text"),
            _loss_spans(col("segments")).alias("loss_spans"),
            "segments",
        )
    )


def _tokenize_batch(examples: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    texts, trained = examples["segments"].flatten().flatten()
    encoded = encoder.encode(texts).to_pylist()
    token_counts = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
    segment_counts = examples["segments"].value_lengths().to_numpy()
    offsets = (np.cumsum(token_counts) - token_counts)[
        np.cumsum(segment_counts) - segment_counts
    ]
    input_ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int32)
    loss_mask = np.repeat(trained.to_numpy(zero_copy_only=False), token_counts)
    return (
        examples.drop_columns("segments")
        .append_column("input_ids", to_list_array(input_ids, offsets))
        .append_column("loss_mask", to_list_array(loss_mask, offsets))
    )


def tokenize_examples(
    examples: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize rendered examples, replacing ``segments`` with ``input_ids`` and ``loss_mask``.

    Segments are encoded separately, so no token spans the boundary between a header and a reply.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, SLICE_BYTES)
        ):
            encoder = encoder or Encoder(definition)
            yield _tokenize_batch(chunk, encoder)

    passthrough_ddl = examples.drop("segments").schema.toDDL()
    return examples.mapInArrow(
        tokenize, f"{passthrough_ddl}, input_ids array<int>, loss_mask array<boolean>"
    )
