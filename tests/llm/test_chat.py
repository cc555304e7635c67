"""Tests for chat event replay and rendering. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from kerbflow.llm.chat import (
    replay_events,
    masked_text,
    parse_turns,
    render_conversations,
    find_single_part_conversations,
)
from kerbflow.llm.jobs import build_chat_report

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"


def make_events_df(spark, rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    clashing_columns = dict.fromkeys(
        ["part", "step", "stands", "body", "start"], F.lit("mine")
    )
    return spark.createDataFrame(shuffled, EVENT_SCHEMA).withColumns(clashing_columns)


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Wrong"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, None),
        *[(1, 1, 0, 6, "delta", None, "ha")] * 2,
        (1, 1, 0, 7, "delta", None, "ha"),
        (1, 1, 0, 8, "typing", "user", "ignored"),
        (1, 1, 0, 9, None, None, "ignored"),
        (1, 1, 0, 10, "delta", None, " 😀"),
        (1, 2, 0, 11, "message", "user", "Oops"),
        (1, 2, 0, 12, "delete", None, None),
        (1, 2, 0, 13, "delta", None, "too late"),
        (1, 3, 0, 14, "delete", "assistant", None),
        (1, 3, 0, 15, "edit", None, "Back"),
    ]
    (row,) = render_conversations(
        replay_events(make_events_df(spark, events))
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\nHello<|im_end|>\n"
        "<|im_start|>assistant\nhaha 😀<|im_end|>\n"
        "<|im_start|>assistant\nBack<|im_end|>\n"
    )
    loss_texts = [row.formatted[start:][:length] for start, length in row.loss_spans]
    assert loss_texts == ["haha 😀", "Back"]


def test_replay_of_random_events_matches_python_reference(spark):
    rng = random.Random(1)
    kinds = ["delta"] * 5 + ["message", "edit", "regenerate", "delete"]
    events = [
        (rng.choice([None, 1, 2]), rng.choice([None, *range(9)]), rng.randrange(2), seq)
        + (rng.choice(kinds), "user", rng.choice(["a", "b", "", None]))
        for seq in range(600)
    ]
    state = {}
    for *message_key, _, kind, _, text in events:
        previous_text = state.get(tuple(message_key), "") if kind == "delta" else ""
        is_deleted = kind == "delete" or previous_text is None
        state[tuple(message_key)] = None if is_deleted else previous_text + (text or "")
    messages = replay_events(
        make_events_df(spark, events + events[:99]), turns_per_part=4
    ).collect()
    assert {(row.conv_id, row.turn, row.message_id): row.text for row in messages} == {
        message_key: text for message_key, text in state.items() if text is not None
    }


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "é",
        "$1",
        "+%",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(200)] + [
        "<\\|" * 100_000
    ]
    turns = [(rng.choice(["assistant", text[:30]]), text) for text in texts]
    events = [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)]
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    text, parsed, masked = (
        render_conversations(replay_events(make_events_df(spark, events)))
        .select(formatted, parse_turns(formatted), masked_text(formatted, spans))
        .first()
    )
    assert text.count("<|") == 2 * len(turns) and parsed == turns
    assert masked == "".join(text for role, text in turns if role == "assistant")


def test_long_conversation_report_is_independent_of_part_size(spark):
    turns = [("assistant" if n % 2 else None, f"text {n}") for n in range(-20, 500)]
    events = [
        (None, n - 20, 0, None, "message", *turn) for n, turn in enumerate(turns[:-1])
    ]
    events.append((None, None, 0, None, "message", *turns[-1]))
    transcript = "".join(f"{role or ''}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role)
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    expected = (
        None,
        520,
        digests[0],
        len(loss_text),
        digests[1],
        len(transcript) + 22 * 520,
    )
    for turns_per_part in (7, 1000):
        assert build_chat_report(
            make_events_df(spark, events), turns_per_part
        ).collect() == [expected]


def test_single_part_report_matches_streamed_report(spark):
    turns = {1: [0, 1, 2], 2: [3, 4], 3: [0, None], 4: [None], 5: [8, 9], None: [0, 1]}
    events = [
        (conv_id, turn, 0, 0, "message", "assistant" if turn else "user", f"é<|{turn}")
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    single_part_rows = find_single_part_conversations(
        make_events_df(spark, events), 4
    ).collect()
    assert set(single_part_rows) == {(1, 0), (4, None), (5, 2), (None, 0)}
    single_part_report, streamed_report = (
        set(build_chat_report(make_events_df(spark, events), n).collect())
        for n in (4, 1)
    )
    assert single_part_report == streamed_report and len(streamed_report) == len(turns)


def test_rendering_uses_one_shuffle_and_handles_empty_input(spark, capsys):
    render_conversations(replay_events(make_events_df(spark, []))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert build_chat_report(make_events_df(spark, [])).collect() == []
