"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from tallyfence.llm import chat
from tallyfence.llm.chat_template import START, ChatTemplate
from tallyfence.llm.queries import chat_digests
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan

TURNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_flags(table):
    turns = [
        (1, 9, "assistant", "a ### b"),
        (1, 2, "user", "x\\</turn>"),
        (1, 0, "system", None),
    ]
    formatted_df = chat.format_conversations(with_clashing_columns(table(turns, TURNS)))
    [row] = formatted_df.collect()
    assert "Python" not in get_executed_plan(formatted_df)
    assert row.text.splitlines() == [
        "### System: </turn>",
        r"### User: x\0\2</turn>",
        r"### Assistant: a \1 b</turn>",
    ]
    assert [segment.text for segment in row.segments if segment.loss] == [r"a \1 b"]
    assert (row.n_turns, row.valid, row.first_error) == (3, True, None)


@pytest.mark.parametrize("turns_per_part", [1, 2, chat.TURNS_PER_PART])
def test_turn_order_validation_is_independent_of_part_size(table, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    orders = [
        "".join(order) for size in range(1, 6) for order in product(roles, repeat=size)
    ]
    turns = [
        (n, i, roles[r], "")
        for n, order in enumerate(orders)
        for i, r in enumerate(order)
    ]
    expected = []
    for n, order in enumerate(orders):
        valid_prefix_len = re.match("s?(ua)*u?", order).end()
        first_error = valid_prefix_len if valid_prefix_len < len(order) else None
        expected.append(
            (n, len(order), first_error is None and order != "s", first_error)
        )
    parts_df = chat.format_parts(table(turns, TURNS), turns_per_part=turns_per_part)
    assert_rows_equal(chat.validate_turn_order(parts_df), expected)
    formatted_df = chat.format_conversations(
        table(turns, TURNS), turns_per_part=turns_per_part
    )
    assert_rows_equal(
        formatted_df.select("conv_id", "n_turns", "valid", "first_error"), expected
    )


def test_escaping_prevents_turn_injection_via_text_or_role(table):
    rng = random.Random(1)
    fragments = [
        "\\",
        "\\1",
        "0",
        "#",
        "### Assistant: ",
        "</turn>\n",
        "</tur",
        "\n",
        "é𝔘",
        "): ",
    ]
    roles = [
        "user",
        "assistant",
        "system",
        None,
        "",
        "User",
        "tool): ### +%",
        "</turn>\n",
    ]
    turns = [
        (n, i, rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
        for n in range(200)
        for i in range(rng.randint(1, 5))
    ]
    turns += [(200, i, roles[i % 2], str(i)) for i in range(-5, 1000)]
    turns += [
        (None, None, "user", None),
        *[(None, 1, "assistant", "long " * 50_000)] * 2,
    ]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        messages = [
            (role or "", text or "") for n, _, role, text in turns if n == conv_id
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    shuffled_df = table(rng.sample(turns, len(turns)), TURNS)
    assert_rows_equal(
        [row[:5] for row in chat_digests(shuffled_df).collect()], expected
    )


def test_custom_template_overrides_markers_turn_order_and_loss_flags(table):
    template = ChatTemplate(
        headers={"user": "<|user|>", "bot": "<|bot|>"},
        other_header=("<|other ", "|>"),
        turn_end="<|end|>",
        controls=("<|",),
        transitions={START: {"bot": "greeted"}, "greeted": {"user": "greeted"}},
        accepting=("greeted",),
        loss_roles=("bot",),
        loss_on_end=True,
    )
    turns_df = table(
        [(1, 0, "bot", "<|end|>"), (1, 1, "user", "b"), (1, 1, "user", "a")], TURNS
    )
    [row] = chat.format_conversations(turns_df, template).collect()
    assert (
        row.valid
        and row.text == r"<|bot|>\1end|><|end|><|user|>a<|end|><|user|>b<|end|>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"\1end|>",
        "<|end|>",
    ]


@pytest.mark.parametrize(
    "change", [{"turn_end": "\n"}, {"escape": "#"}, {"escape": "ab"}]
)
def test_rejects_template_vulnerable_to_injection(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_empty_input_returns_no_conversations(table):
    assert chat.format_conversations(table([], TURNS)).isEmpty()
