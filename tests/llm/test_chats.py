import random

import pytest

from footfall.llm.chats import ChatTemplate, format_chats, find_maximal_conversations

# All chat turns in this module are synthetic test data.
CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_keeps_only_maximal_conversations(spark, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randint(1, 6)) for conv_id in range(300)
    }
    rows = [
        (conv_id, index * (1 + conv_id % 3), *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        conv_id
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < conv_id)
            for other_id, other in chats.items()
        )
    ]
    result_df = find_maximal_conversations(
        spark.createDataFrame(rows, CHAT_SCHEMA), part_turns
    )
    assert sorted(row.conv_id for row in result_df.collect()) == expected


def test_formats_edge_case_rows_with_training_spans(spark):
    long_text = "\U0001f9ea" * 200_000
    rows = [
        (1, 0, "user", "hi"),
        (2, 0, "user", "hi"),
        (2, 1, "assistant", long_text),
        (2, 1, "assistant", long_text),
        (3, 5, "assistant", None),
        (3, None, None, "first"),
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
        (5, 7, "user", "y"),
        (5, 7, "user", "x"),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS digest"
    )
    chats = {
        row.conv_id: row
        for row in format_chats(turns_df, ChatTemplate("[", "]", ";")).collect()
    }
    assert sorted(chats) == [2, 3, 4]
    assert chats[2].text == f"[user]hi;[assistant]{long_text};"
    assert [chats[2].text[start:end] for start, end in chats[2].trained_spans] == [
        long_text
    ]
    assert (chats[3].text, chats[3].trained_spans) == (
        "[unknown]first;[assistant];",
        [(26, 26)],
    )
    assert (chats[4].n_turns, chats[4].trained_spans) == (2, [])


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    parts = format_chats(turns_df, ChatTemplate("", ":", " ")).orderBy("part").collect()
    assert [part.n_turns for part in parts] == [1024, 1024, 452]
    assert "".join(part.text for part in parts) == "".join(
        f"user:{turn} " for turn in range(2500)
    )
