"""Build chat training examples from multi-speaker conversations by rotating the perspective.

Each conversation is rendered once per participant. That participant's turns take the assistant role
and contribute to the loss; the others become named users. Text is shuffled once, and rendering uses
only built-in SQL functions.
"""

import base64
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from arrears.llm.arrays import to_list_array, to_struct_array
from arrears.llm.frames import column, look_up, select_aliased, with_struct_fields
from arrears.operators.columns import union_all
from arrears.operators.parallel import get_shuffle_partitions
from arrears.operators.running import with_running_totals
from arrears.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "content"]
_CHATS_PER_BATCH = 64


def rotate_perspectives(
    turns: DataFrame,
    system_speakers: Sequence[str] = ("system",),
    part_chars: int = 1_000_000,
    part_turns: int = 1_000,
    key: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per conversation, ``part`` and participant (``perspective``).

    ``messages`` lists the turns as (role, name, content), and ``text`` renders them between turn
    markers. ``loss_spans`` holds the half-open code point ranges of ``text`` that cover the
    participant's own content and end markers. ``system_speakers`` keep the system role and
    get no perspective. Message content is never modified.

    Each perspective covers the whole conversation. To bound group size, conversations exceeding
    ``part_chars`` or ``part_turns`` are split into multiple rows at turn boundaries. Concatenating
    them in ``part`` order gives exactly the messages, text and tokens of an unsplit row. Span
    offsets are relative to each row's own text.

    Turns are sorted by number (nulls last), speaker and content, and deduplicated on all four
    input columns. A null speaker becomes 'unknown', null text becomes an empty string, and rows
    with a null key form one conversation. Empty input and conversations without participants
    produce no rows. Other columns are ignored.
    """
    rows = select_aliased(
        turns,
        conversation=struct(column(key).alias("id")),
        unnumbered=column(turn).isNull(),
        turn=turn,
        speaker=coalesce(column(speaker).cast("string"), lit(UNKNOWN_SPEAKER)),
        content=coalesce(column(text), lit("")),
    )
    is_system = col("speaker").isin(list(system_speakers))
    turn_chars = length("content") + length("speaker") + len(TURN_START + TURN_END)
    turn_chars = greatest(turn_chars, lit(part_chars // part_turns))
    totals = rows.groupBy("conversation").agg(F.sum(turn_chars).alias("total"))
    oversized = stage(totals.filter(col("total") > part_chars))
    if oversized.isEmpty():
        return _render_conversations(
            _expand_perspectives(rows, is_system), is_system, key
        )
    with_sizes = look_up(
        rows.withColumn("chars", turn_chars), oversized, ["conversation"], "turn"
    )
    expanded_dfs = (
        _expand_perspectives(with_sizes.filter("total IS NULL"), is_system),
        _expand_perspectives_chunked(
            with_sizes.filter("total IS NOT NULL"), is_system, part_chars
        ),
    )
    return union_all(_render_conversations(df, is_system, key) for df in expanded_dfs)


def with_token_masks(chats: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Tokenize each row's ``messages``, adding ``input_ids`` and an equal-length ``loss_mask``.

    ``vocab_path`` is a tiktoken rank file, and the two turn markers take the next free ids. These
    ids come only from the message structure, so marker text in the content cannot inject a turn.

    Messages are never truncated, and a null or empty message list yields no ids. Rows are encoded
    independently. Other columns pass through unless their names clash with the new columns.
    """
    lines = map(bytes.split, Path(vocab_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks_bc = chats.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks_bc.value,
            special_tokens={},
        )
        for batch in batches:
            for start in range(0, len(batch), _CHATS_PER_BATCH):
                chunk = batch[start : start + _CHATS_PER_BATCH].to_pylist()
                ids, masks = zip(
                    *(_encode(encoding, messages) for messages in chunk), strict=True
                )
                lengths = [len(token_ids) for token_ids in ids]
                yield to_struct_array(
                    input_ids=to_list_array(lengths, np.concatenate(ids)),
                    loss_mask=to_list_array(lengths, np.concatenate(masks)),
                )

    result_type = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    return with_struct_fields(chats, arrow_udf(encode, result_type)("messages"))


def _expand_perspectives(turns: DataFrame, is_system: Column) -> DataFrame:
    """Explode each turn into one row per ``perspective``, with one ``unit`` per conversation."""
    # Use one struct key throughout. Otherwise Spark would prune the constant part from some steps
    # and add another shuffle.
    unit = struct("conversation.id", lit(0).alias("part")).alias("unit")
    participants = collect_set(when(~is_system, col("speaker")))
    return (
        turns.select(unit, *_TURN_SORT_COLUMNS)
        .repartition(get_shuffle_partitions(turns.sparkSession), "unit")
        .distinct()
        .withColumn("participants", participants.over(Window.partitionBy("unit")))
        .withColumn("perspective", explode("participants"))
    )


def _expand_perspectives_chunked(
    turns: DataFrame, is_system: Column, part_chars: int
) -> DataFrame:
    """Expand perspectives for long conversations, chunked into units by distributed prefix sums."""
    totals = with_running_totals(
        turns.distinct(), ["conversation"], _TURN_SORT_COLUMNS, ["chars"]
    )
    part = expr(f"int((chars_so_far - chars) DIV {part_chars}) AS part")
    chunked = stage(totals.withColumn("unit", struct("conversation.id", part)))
    participants = chunked.filter(~is_system).selectExpr(
        "conversation", "speaker AS perspective"
    )
    units = chunked.select("conversation", "unit").distinct()
    perspectives = units.join(participants.distinct(), "conversation").drop(
        "conversation"
    )
    return chunked.join(stage(perspectives), "unit")


def _render_conversations(
    expanded_turns: DataFrame, is_system: Column, key: str
) -> DataFrame:
    is_assistant = col("speaker") == col("perspective")
    role = when(is_system, "system").when(is_assistant, "assistant").otherwise("user")
    name = when(~is_system & ~is_assistant, regexp_replace("speaker", r"[\s<|>]", "_"))
    header = concat(lit(TURN_START), concat_ws(" name=", role, name), lit("\n"))
    rendered = concat(header, "content", lit(f"{TURN_END}\n"))
    window = Window.partitionBy("unit", "perspective").orderBy(_TURN_SORT_COLUMNS)
    end = (
        F.sum(length(rendered)).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - 1
    )
    start = col("end") - length("content") - len(TURN_END)
    turn_struct = struct(
        "end",
        when(is_assistant, struct(start.alias("start"), "end")).alias("span"),
        struct(role.alias("role"), name.alias("name"), "content").alias("message"),
        rendered.alias("rendered"),
    )
    return (
        expanded_turns.withColumn("end", end)
        .groupBy("unit", "perspective")
        .agg(sort_array(collect_list(turn_struct)).alias("pieces"))
        .select(
            col("unit.id").alias(key),
            "unit.part",
            "perspective",
            col("pieces.message").alias("messages"),
            array_join("pieces.rendered", "").alias("text"),
            array_compact("pieces.span").alias("loss_spans"),
        )
    )


def _encode(
    encoding: tiktoken.Encoding, messages: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    newline_ids, segments, loss_flags = encoding.encode_ordinary("\n"), [], []
    for message in messages or ():
        name = "" if message["name"] is None else f" name={message['name']}"
        header = [start_id, *encoding.encode_ordinary(f"{message['role']}{name}\n")]
        segments += [
            header,
            [*encoding.encode_ordinary(message["content"]), end_id],
            newline_ids,
        ]
        loss_flags += [False, message["role"] == "assistant", False]
    mask = np.array(loss_flags, bool).repeat([len(segment) for segment in segments])
    return np.fromiter(chain.from_iterable(segments), np.int32), mask
