"""Deduplicate chat logs by prefix and render them as training texts.

A service that logs every request stores a new snapshot of a conversation each time it grows. Each
turn is assigned a rolling hash of the conversation up to that turn. A conversation whose final
hash matches a non-final hash of another is a prefix of it and is removed by an anti-join. The
remaining conversations are rendered.

The rolling hash is the running sum of a 90-bit hash of each turn and its position. Short
conversations use a window function; long ones use an equivalent range-partitioned running sum.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They
are ordered by ``turn`` (nulls last), then by role and a digest of the text. Gaps in the numbering
are ignored. Duplicate rows count once, null text is treated as empty, a null role becomes
'unknown', and rows with a null ``conv_id`` form one conversation. Empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnull,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import bind_once, coalesce_empty
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tallyhouse.storage.scratch import materialize

TURNS_PER_PART = 1000
UNKNOWN_ROLE = "unknown"
_HASHED_TURN_COLUMNS = ["chat", "place", "position", "is_last", "prefix_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering a turn: ``before_role``, role, ``before_text``, text, ``after_text``.

    ``reserved`` lists the control tokens. Any that appear in a role or text are escaped with a
    space after their first character, so logged text can't inject a fake turn.
    """

    before_role: str
    before_text: str
    after_text: str
    reserved: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def find_maximal_conversations(
    turns_df: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Find the conversations that are not a prefix of a longer one.

    Returns ``conv_id``, ``n_turns`` and ``copies``. Conversations with the same roles and texts
    are deduplicated to the smallest id and counted in ``copies``. Those with more than
    ``part_turns`` rows are distributed across tasks, which does not affect the result.
    """
    short_df, long_df = _compute_prefix_hashes(_normalize_turns(turns_df), part_turns)
    return _filter_maximal_conversations(short_df.union(long_df)).select(
        "chat.conv_id", "n_turns", "copies"
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations.

    Returns ``conv_id``, ``n_turns``, ``copies``, ``part``, ``text`` and ``trained_spans``. Each
    span covers a ``trained_role`` message and its closing delimiter, as code point offsets from
    ``start`` to ``end`` (exclusive). Conversations with more than ``part_turns`` turns are split
    into one row per part, numbered from 0, so no task holds an unbounded conversation. Text is
    never truncated.
    """
    normalized_df = _normalize_turns(turns_df)
    short_df, long_df = _compute_prefix_hashes(normalized_df, part_turns)
    parts = sequence(lit(0), floor((col("n_turns") - 1) / part_turns))
    maximal_df = _filter_maximal_conversations(short_df.union(long_df)).withColumn(
        "part", explode(parts)
    )

    # Usually few turns fall after the first part, so Spark can broadcast them and avoid
    # shuffling the texts for this join.
    part = floor((col("position") - 1) / part_turns).alias("part")
    overflow_df = long_df.select("chat", "place", part).filter("part > 0")
    grouped_df = (
        join_dimension(normalized_df, overflow_df, "chat", "place")
        .groupBy("chat", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(struct("place", "text"))).alias("turns"))
    )
    written = transform(
        "turns", lambda turn: _render_turn(turn, template, trained_role)
    )
    return grouped_df.join(maximal_df, ["chat", "part"]).select(
        "chat.conv_id",
        "n_turns",
        "copies",
        "part",
        array_join(written["text"], "").alias("text"),
        bind_once(written, _trained_spans).alias("trained_spans"),
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Return each turn's conversation key (``chat``), sort key (``place``) and ``text``.

    The keys are structs, which makes joins on them null-safe.
    """
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        unhex(sha2(coalesce_empty("text"), 256).substr(1, 32)).alias("digest"),
    )
    chat_key = struct("conv_id")
    return turns_df.select(
        chat_key.alias("chat"),
        sort_key.alias("place"),
        coalesce_empty("text").alias("text"),
    )


def _compute_prefix_hashes(
    normalized_df: DataFrame, part_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated, hashed turns as separate DataFrames for short and long conversations.

    Each turn has a 1-based ``position``, an ``is_last`` flag and a ``prefix_hash``, but no text.
    """
    if part_turns < 1:
        raise ValueError("a part has at least one turn")
    turn_keys_df = normalized_df.select("chat", "place")
    oversized_df = materialize(
        turn_keys_df.groupBy("chat").count().filter(col("count") > part_turns)
    )
    if oversized_df.isEmpty():
        short_df = _hash_prefixes_by_window(turn_keys_df)
        return short_df, short_df.limit(0)
    return (
        _hash_prefixes_by_window(
            join_dimension(turn_keys_df, oversized_df, "chat", how="left_anti")
        ),
        _hash_prefixes_by_range(
            join_dimension(turn_keys_df, oversized_df, "chat", how="left_semi")
        ),
    )


def _hash_prefixes_by_window(turn_keys_df: DataFrame) -> DataFrame:
    chat_window = Window.partitionBy("chat").orderBy("place")
    running_window = chat_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        turn_keys_df.repartition("chat")
        .distinct()
        .withColumn("position", row_number().over(chat_window).cast("long"))
        .withColumn("is_last", lead("position").over(chat_window).isNull())
        .withColumn("prefix_hash", F.sum(_turn_hash()).over(running_window))
        .select(*_HASHED_TURN_COLUMNS)
    )


def _hash_prefixes_by_range(turn_keys_df: DataFrame) -> DataFrame:
    def with_running_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        sort_keys = [xxhash64("chat"), col("chat"), col("place")]
        return with_running_totals(
            df, sort_keys, RunningTotal(name, value, within=("chat",))
        )

    numbered_df = with_running_sum(turn_keys_df.distinct(), "position", lit(1))
    is_last = (col("position") == col("position_overall")).alias("is_last")
    turn_hashes_df = numbered_df.select(
        "chat", "place", "position", is_last, _turn_hash().alias("term")
    )
    return materialize(
        with_running_sum(turn_hashes_df, "prefix_hash", col("term")).select(
            *_HASHED_TURN_COLUMNS
        )
    )


def _turn_hash() -> Column:
    hash_inputs = col("position").cast("long"), "place.role", "place.digest"
    high, low = (shiftright(xxhash64(lit(salt), *hash_inputs), 19) for salt in (0, 1))
    return high.cast("decimal(14,0)") * lit(2**45) + low


def _filter_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    prefix_keys = ["prefix_hash", "position"]
    conversations_df = (
        hashed_df.filter("is_last")
        .groupBy(*prefix_keys)
        .agg(F.min("chat.conv_id").alias("conv_id"), count("*").alias("copies"))
    )
    proper_prefixes_df = hashed_df.filter("NOT is_last").select(*prefix_keys).distinct()
    return conversations_df.join(proper_prefixes_df, prefix_keys, "left_anti").select(
        struct("conv_id").alias("chat"), col("position").alias("n_turns"), "copies"
    )


def _render_turn(turn: Column, template: ChatTemplate, trained_role: str) -> Column:
    def escape_control_tokens(text: Column) -> Column:
        for token in template.reserved:
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text

    role = turn["place"]["role"]
    header = concat(
        lit(template.before_role),
        escape_control_tokens(role),
        lit(template.before_text),
    )
    return struct(
        concat(
            header, escape_control_tokens(turn["text"]), lit(template.after_text)
        ).alias("text"),
        when(role == trained_role, length(header)).alias("trained_from"),
    )


def _trained_spans(written: Column) -> Column:
    def append_span(acc: Column, turn: Column) -> Column:
        offset = coalesce(try_element_at(acc, lit(-1))["end"], lit(0))
        start = offset + turn["trained_from"]
        end = offset + length(turn["text"])
        return concat(acc, array(struct(start.alias("start"), end.alias("end"))))

    spans = aggregate(
        written, array().cast("array<struct<start:long,end:long>>"), append_span
    )
    return F.filter(spans, lambda span: span["start"].isNotNull())
