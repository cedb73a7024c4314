"""Tests for chat formatting. All conversations built here are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from grantlake.llm import queries
from grantlake.llm.chat import (
    TEMPLATE_TOKENS,
    WindowBudget,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.support import physical_plan, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(turns):
    def sort_key(row):
        return row[0], row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    sorted_turns = sorted((row for row in turns if row[0] is not None), key=sort_key)
    for conv_id, conv_turns in groupby(sorted_turns, lambda row: row[0]):
        messages = [(role or "", text or "") for *_, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_sample_conversations_round_trip_without_python_udfs(table):
    digests = queries.chat_digests(table("conversations"))
    assert not any(
        node in physical_plan(digests) for node in ("Python", "Arrow", "RDD")
    )
    assert [row[:5] for row in rows(digests)] == list(
        reference_digests(rows(table("conversations")))
    )


def test_edge_case_rows_and_special_tokens_round_trip(frame):
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\n>$𝄞 %+"]
    fuzzed_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(10**6)
    )
    roles = [rng.choice(["assistant", next(fuzzed_texts)]) for _ in range(400)]
    turns = [(i // 5, i, role, next(fuzzed_texts)) for i, role in enumerate(roles)]
    turns += [
        (-1, None, "assistant", "unnumbered"),
        (-1, 0, None, None),
        (-1, 1, "user", "tied"),
        (-1, 1, "assistant", "twice"),
        (-1, 1, "assistant", "twice"),
        (-1, 2, "assistant", "long " * 300_000),
        (-2, 0, "system", "alone"),
        (None, 0, "user", "nobody's"),
    ]
    conflicting_columns = dict.fromkeys(["chapter", "turns", "end", "length"], lit("x"))
    digests = queries.chat_digests(
        frame(TURN_SCHEMA, *turns).withColumns(conflicting_columns)
    )
    assert [row[:5] for row in rows(digests)] == list(reference_digests(turns))


def test_applies_chat_template_and_loss_mask(frame):
    turns = frame(TURN_SCHEMA, (1, 0, "user", "a<|b"), (1, 1, "assistant", "ok"))
    [(text, [(start, length)])] = rows(format_chats(turns), "text", "loss_spans")
    assert (
        text
        == "<|im_start|>user\na<\\|b<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert text[start : start + length] == "ok"


@pytest.mark.parametrize("chapter_turns", [1024, 7])
def test_windows_respect_token_budget_and_repeat_system_turn_and_history(
    frame, chapter_turns
):
    rng = random.Random(1)
    lengths = [rng.choice([3, 10, 20, 45, 120]) for _ in range(60)]
    messages = [
        (("user", "assistant")[i % 2], str(i).ljust(n, "."))
        for i, n in enumerate(lengths)
    ]
    conversations = [messages, [("system", "be brief"), *messages]]
    turn_rows = [
        (conv_id, 9 * i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    budget = WindowBudget(tokens=100, history_turns=2, history_tokens=40)
    windows = format_chats(
        frame(TURN_SCHEMA, *turn_rows), budget, F.length, chapter_turns
    )
    parsed = parse_turns(col("text")), extract_loss_text(col("text"), col("loss_spans"))
    actual = rows(
        windows,
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        "over_budget",
        *parsed,
    )

    def count_tokens(turns):
        return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)

    expected = []
    for conv_id, conv in enumerate(conversations):
        first = 0
        while first < len(conv):
            system, stop = conv[: min(conv_id, first)], first + 1
            start = max(first - 2, len(system))
            while start < first and (
                count_tokens(conv[start:first]) > 40
                or count_tokens(system + conv[start:stop]) > 100
            ):
                start += 1
            while stop < len(conv) and stop % chapter_turns:
                if (
                    count_tokens(system + conv[start : stop + 1]) > 100
                    and stop > conv_id
                ):
                    break
                stop += 1
            window = system + conv[start:stop]
            loss_text = "".join(
                text for role, text in conv[first:stop] if role == "assistant"
            )
            n_repeated = len(system) + first - start
            n_tokens = count_tokens(window)
            expected.append(
                (
                    conv_id,
                    first,
                    n_repeated,
                    n_tokens,
                    n_tokens > 100,
                    window,
                    loss_text,
                )
            )
            first = stop
    assert actual == expected


def test_empty_input_returns_no_windows(frame):
    assert queries.chat_digests(frame(TURN_SCHEMA)).isEmpty()
