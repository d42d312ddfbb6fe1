"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from loanflow.llm.chat import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_texts,
)
from loanflow.llm.documents import SCHEMAS, read_text_table
from loanflow.llm.queries import chat_digests
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_TEXTS

TURNS_SCHEMA = SCHEMAS["conversations"]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def make_edge_case_rows():
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        *r"< [ \ /s> |im_end|> <\/s> $1 😀".split(),
        "\n",
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>x\n"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(1, 40)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for _ in range(400)
    ]
    return [
        *rows,
        *rows[:20],
        *((50, turn, "assistant", t) for turn, t in enumerate(EDGE_CASE_TEXTS)),
    ]


def test_formats_conversation_with_expected_text_and_loss_spans(table):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "user", "é </s>"),
        (1, 2, "assistant", "[INST]"),
    ]
    (chat,) = format_chats(table([*rows, (1, 1, "user", None)], TURNS_SCHEMA)).collect()
    assert chat.text == (
        "<s><|im_start|>user<|im_sep|>é <\\/s><|im_next|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>[\\INST]<|im_next|>b<|im_end|></s>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["[\\INST]", "b"]


def test_adversarial_turns_ties_and_nulls_round_trip(table, with_clashes):
    digests = chat_digests(with_clashes(table(make_edge_case_rows(), TURNS_SCHEMA)))
    assert_same_rows(
        digests.drop("formatted_chars"), expected_digests(make_edge_case_rows())
    )


def test_splits_long_conversations_at_max_turns_without_data_loss(table, as_if_large):
    turns = table(make_edge_case_rows(), TURNS_SCHEMA)
    turn_counts = format_chats(turns, max_turns=12).select(
        size(parse_turns(col("text")))
    )
    assert max(turn_counts.collect()) == (12,)
    digests = chat_digests(turns, max_turns=12)
    assert_same_rows(
        digests.drop("formatted_chars"), expected_digests(make_edge_case_rows())
    )


def test_hashes_long_conversations_across_batches_without_collecting_parts(
    table, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    roles = "user", "assistant", "assistant"
    rows = [
        (c, turn, roles[turn % 3], f"é😀 {turn}")
        for c in (None, 1)
        for turn in range(70)
    ]
    turns = table([*rows, (2, 0, "user", "short")], TURNS_SCHEMA).coalesce(2)
    digests = chat_digests(turns, max_turns=6)
    assert "collect_list(struct(part" not in get_physical_plan(digests)
    lengths = (
        format_chats(turns, max_turns=6).groupBy("conv_id").agg(F.sum(length("text")))
    )
    n_chars = dict(lengths.collect())
    expected = [(*row, n_chars[row[0]]) for row in expected_digests(turns.collect())]
    assert_same_rows(digests, expected)


def test_concatenated_parts_match_unsplit_text_and_loss_mask(table):
    def concat_parts(max_turns):
        texts, spans = defaultdict(str), defaultdict(list)
        parts = format_chats(
            table(make_edge_case_rows(), TURNS_SCHEMA), max_turns=max_turns
        ).collect()
        for part in sorted(parts, key=lambda row: row.part):
            offset = len(texts[part.conv_id])
            spans[part.conv_id] += [
                (offset + a, offset + b) for a, b in part.loss_spans
            ]
            texts[part.conv_id] += part.text
        return {
            conv_id: (sha256(text), spans[conv_id]) for conv_id, text in texts.items()
        }

    assert concat_parts(3) == concat_parts(1024)


def test_loss_texts_preserve_byte_order_marks(table):
    texts = ["\ufeff", "\ufeff\ufeffa", "\ufffeb", "\0", "", "\U0010ffff\ufeff"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    loss_texts = extract_loss_texts(col("text"), col("loss_spans"))
    assert format_chats(table(rows, TURNS_SCHEMA)).select(loss_texts).collect() == [
        (texts,)
    ]


def test_empty_input_returns_no_rows(table):
    assert chat_digests(table([], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("change", [{"end": "<s>>"}, {"end": "<<s>"}, {"end": "\n"}])
def test_rejects_control_tokens_vulnerable_to_injection(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_sample_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, sample_book, sample_rows
):
    digests = chat_digests(read_text_table(spark, sample_book, "conversations"))
    assert (
        "Python" not in get_physical_plan(digests)
        and get_physical_plan(digests).count("Exchange") == 1
    )
    expected = expected_digests(row.values() for row in sample_rows("conversations"))
    assert_same_rows(digests.drop("formatted_chars"), expected)
