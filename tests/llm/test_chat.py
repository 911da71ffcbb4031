"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random

import pytest

from loanloom.llm.chat import format_chats, find_quotation_links, thread_messages
from loanloom.llm.jobs import reply_ordered_chats
from loanloom.llm.quoting import strip_quotes
from loanloom.llm.reply_order import compute_reply_positions
from loanloom.runtime import create_small_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

QUESTION = "Shall we meet on Monday? The room is free all day."
THREAD = [
    (1, 0, "ann", QUESTION),
    (
        1,
        1,
        "bo",
        "On Sunday, ann wrote:\n> shall we meet\n> on MONDAY?\n\nMonday is too early.",
    ),
    (1, 2, "cy", "I have booked it.\n\n> The room is free all day."),
    (1, 3, "ann", f"> ann wrote:\n> > {QUESTION}\n>\n> Monday is too early.\nFriday?"),
    (1, 4, "bo", "> Nobody ever said this.\nFine."),
    (2, 0, "cy", "> Monday is too early.\nThat is from another thread."),
]


def messages(spark, rows):
    return with_conflicting_columns(
        create_small_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        ).coalesce(2)
    )


def traverse_depth_first(parents, node=1):
    children = (child for child, parent in enumerate(parents, 1) if parent == node)
    return [
        node,
        *(
            descendant
            for child in children
            for descendant in traverse_depth_first(parents, child)
        ),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  no quote, 2 > 1 \n", "  no quote, 2 > 1 \n"),
        (
            "Bo schrieb:\r\n\r\n>> a\r\n > b\r\nfirst\n> c\n\n  second",
            "first\n\n  second",
        ),
        ("Try this:\n```\n>>> 1 + 1\n```\n> why?", "Try this:\n```\n>>> 1 + 1\n```"),
        ("Here is what I wrote:\nnothing.\n> quote", "Here is what I wrote:\nnothing."),
        ("> only a quote", ""),
    ],
)
def test_strips_quotes_and_attribution_lines(text, expected):
    assert strip_quotes(text) == expected


def test_links_nested_rewrapped_and_partial_quotes_to_source_messages(spark):
    links = find_quotation_links(messages(spark, THREAD)).drop("words")
    assert collect_sorted_rows(links) == [
        (1, 1, 1, 0),
        (1, 2, 1, 0),
        (1, 3, 1, 1),
        (1, 3, 2, 0),
    ]


def test_chats_are_in_reply_order_with_quotes_removed(spark, tmp_path):
    messages(spark, THREAD).write.parquet(str(tmp_path / "conversations.parquet"))
    first, second = sorted(reply_ordered_chats(spark, str(tmp_path)).collect())
    assert [
        (message.turn, message.reply_to, message.text) for message in first.messages[1:]
    ] == [
        (1, 1, "Monday is too early."),
        (3, 2, "Friday?"),
        (4, 3, "Fine."),
        (2, 1, "I have booked it."),
    ]
    assert (first.n_messages, first.n_linked) == (5, 3)
    assert second.chat == "<|im_start|>cy\nThat is from another thread.<|im_end|>\n"


def test_reply_order_is_depth_first_below_and_above_task_size_limit(spark):
    rng = random.Random(1)
    threads = [
        [0, *(rng.randint(1, number) for number in range(1, size))]
        for size in (1, 30, 90)
    ]
    rows = [
        (thread_id, node, parent, len(parents))
        for thread_id, parents in enumerate(threads)
        for node, parent in enumerate(parents, 1)
    ]
    tree = create_small_table(
        spark, rows, "thread int, number bigint, parent bigint, thread_size bigint"
    )
    expected = [
        (thread_id, node, position)
        for thread_id, parents in enumerate(threads)
        for position, node in enumerate(traverse_depth_first(parents), 1)
    ]
    assert collect_sorted_rows(
        compute_reply_positions(tree, max_messages_per_task=50)
    ) == sorted(expected)


def test_handles_nulls_duplicates_and_ties_and_splits_long_chats(spark, as_if_large):
    long_text = generate_text(1, 50_000)
    rows = [
        (None, 0, None, long_text),
        (None, 1, "a", None),
        (None, 1, "a", None),
        (None, None, "b", f"> {long_text}\nlast"),
    ]
    rows += [(7, 0, "a", "tie"), (7, 0, "b", "tie")]
    chats = format_chats(
        thread_messages(messages(spark, rows)), "%s:%s;", part_messages=2
    )
    *null_id_parts, tied_chat = collect_sorted_rows(chats.drop("messages"))
    assert null_id_parts == [
        (None, 0, 2, 0, f"unknown:{long_text};a:;"),
        (None, 1, 1, 1, "b:last;"),
    ]
    assert tied_chat[-1] in ("a:tie;b:tie;", "b:tie;a:tie;")


def test_empty_input_returns_no_chats(spark):
    assert format_chats(thread_messages(messages(spark, []))).count() == 0
