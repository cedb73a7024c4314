"""Format conversations as training windows within a token budget, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent special-token injection, text is escaped by inserting a backslash between every ``<``
and a following ``|``, and roles are URL-encoded. `parse_turns` and `extract_loss_text` recover the
original values.

Window boundaries are computed from prefix sums of per-turn token counts. Each window starts with
the conversation's system turn, repeats a few earlier turns as history, and adds as many new turns
as fit. The loss mask covers only new assistant turns, so each contributes to the loss exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from grantlake.operators.joins import lookup_join
from grantlake.operators.sequences import number_rows
from grantlake.sources.scratch import materialize_and_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Chat template overhead per turn: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

# Maximum number of turns from one conversation that a task holds, excluding their history.
TURNS_PER_CHUNK = 1024

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total tokens and on the turns and tokens repeated as history."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256


def rough_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer, assuming four bytes per token."""
    return ceil(octet_length(text) / 4)


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = rough_tokens,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, ``first_turn`` (the index of its first new turn),
    ``n_repeated`` (the number of leading turns repeated from earlier windows), ``n_tokens``,
    ``text`` and ``loss_spans`` (zero-based ``start`` and ``length``, in code points). Turns are
    never truncated: a turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``.

    A null text or role is treated as empty. Turns are ordered by number, nulls last, with ties
    broken by role and text. Duplicate rows are preserved, rows with a null ``conv_id`` are
    dropped, and empty input produces no rows.
    """
    if not 0 <= budget.history_turns < turns_per_chunk:
        raise ValueError("the history must be shorter than a chapter")
    cleaned_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    window_spec = Window.partitionBy("conv_id", "chapter").orderBy(
        "is_new", *_TURN_ORDER
    )
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    body = _escape(col("text"))
    turn_struct = struct("end", "role", header.alias("heading"), body.alias("body"))
    chunks = (
        _chunk_conversations(cleaned_turns, turns_per_chunk, budget.history_turns)
        .withColumn(
            "end", F.sum(count_tokens(body) + TEMPLATE_TOKENS).over(cumulative_spec)
        )
        .groupBy("conv_id", "chapter")
        .agg(
            count_if(~col("is_new")).cast("int").alias("lent"),
            sort_array(collect_list(turn_struct)).alias("turns"),
        )
        .withColumn("before", array_prepend("turns.end", 0))
        .withColumn("pinned", (col("turns")[0]["role"] == "system").cast("int"))
    )
    windows = transform(
        _compute_window_spans(budget), lambda span: _build_window(span, turns_per_chunk)
    )
    return chunks.select("conv_id", inline_outer(windows)).withColumn(
        "over_budget", col("n_tokens") > budget.tokens
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered window into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        start = F.length(role) + 1
        body = substring(turn, start + 1, F.length(turn) - start - len(TURN_END))
        return struct(url_decode(role).alias("role"), _unescape(body).alias("text"))

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by a window's loss mask."""
    parts = transform(
        loss_spans,
        lambda span: _unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(parts, "")


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _chunk_conversations(
    turns: DataFrame, chunk_size: int, history_turns: int
) -> DataFrame:
    """Assign each turn a chunk index (``chapter``) and copy context turns into later chunks."""
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("length"))
    long_convs, num_long = materialize_and_count(
        turn_counts.filter(col("length") > chunk_size)
    )
    single_chunk_cols = {"chapter": lit(0).cast("bigint"), "is_new": lit(True)}
    if not num_long:
        return turns.withColumns(single_chunk_cols)
    numbered = number_rows(
        lookup_join(turns, long_convs, "conv_id"), ["conv_id", *_TURN_ORDER], "number"
    )
    start_offsets = numbered.groupBy("conv_id").agg(F.min("number").alias("start"))
    position = col("number") - col("start")
    chunk_index = floor(position / chunk_size)
    last_chunk = floor((col("length") - 1) / chunk_size)
    overlap_end = when(position == 0, last_chunk).otherwise(
        floor((position + history_turns) / chunk_size)
    )
    chunked_turns = (
        lookup_join(numbered, start_offsets, "conv_id")
        .withColumn(
            "chapter", explode(sequence(chunk_index, least(overlap_end, last_chunk)))
        )
        .select(
            *turns.columns, "chapter", (col("chapter") == chunk_index).alias("is_new")
        )
    )
    return (
        lookup_join(turns, long_convs, "conv_id", "left_anti")
        .withColumns(single_chunk_cols)
        .unionByName(chunked_turns)
    )


def _span_token_count(start: Column, stop: Column) -> Column:
    return col("before")[stop] - col("before")[start]


def _window_token_count(start: Column, stop: Column) -> Column:
    """Count the tokens in a window of turns ``[start, stop)``, including any system turn."""
    return col("before")[least("pinned", start)] + _span_token_count(start, stop)


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Compute the turn offsets of each window in a chunk.

    ``history`` and ``new`` are the start offsets of the history and the new turns, and ``stop`` is
    the exclusive end.
    """

    def start_window(turn_idx: Column) -> Column:
        min_start = greatest(turn_idx - budget.history_turns, least("pinned", turn_idx))
        valid_starts = F.filter(
            sequence(min_start, turn_idx),
            lambda start: (_span_token_count(start, turn_idx) <= budget.history_tokens)
            & (_window_token_count(start, turn_idx + 1) <= budget.tokens),
        )
        history_start = coalesce(array_min(valid_starts), turn_idx)
        return struct(
            history_start.alias("history"),
            turn_idx.alias("new"),
            (turn_idx + 1).alias("stop"),
        )

    def add_turn(spans: Column, turn_idx: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        fits_budget = (
            _window_token_count(last_span["history"], turn_idx + 1) <= budget.tokens
        )
        is_system_only = last_span["stop"] == col("pinned")
        closed_spans = F.slice(spans, 1, array_size(spans) - 1)
        return when(
            fits_budget | is_system_only,
            array_append(closed_spans, last_span.withField("stop", turn_idx + 1)),
        ).otherwise(array_append(spans, start_window(turn_idx)))

    empty_spans = array().cast("array<struct<history: int, new: int, stop: int>>")
    return aggregate(sequence("lent", array_size("turns") - 1), empty_spans, add_turn)


def _build_window(span: Column, turns_per_chunk: int) -> Column:
    num_system_turns = least("pinned", span["history"])
    repeated_turns = concat(
        F.slice("turns", 1, num_system_turns),
        _slice_turns(span["history"], span["new"]),
    )
    new_turns = _slice_turns(span["new"], span["stop"])

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["heading"])
        length = F.length(turn["body"])
        loss_span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["role"] == "assistant", array_append(acc["spans"], loss_span))
        return struct(
            (start + length + len(TURN_END)).alias("at"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>").alias("spans")
    initial_state = struct(
        F.length(_render_turns(repeated_turns)).alias("at"), empty_spans
    )
    return struct(
        (col("chapter") * turns_per_chunk + span["new"] - col("lent")).alias(
            "first_turn"
        ),
        array_size(repeated_turns).alias("n_repeated"),
        _window_token_count(span["history"], span["stop"]).alias("n_tokens"),
        _render_turns(concat(repeated_turns, new_turns)).alias("text"),
        aggregate(new_turns, initial_state, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def _slice_turns(start: Column, stop: Column) -> Column:
    return F.slice("turns", start + 1, stop - start)


def _render_turns(turns: Column) -> Column:
    rendered = transform(
        turns, lambda turn: concat(turn["heading"], turn["body"], lit(TURN_END))
    )
    return array_join(rendered, "")
