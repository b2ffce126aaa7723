import random
from collections import defaultdict

import pytest

from blotter.llm.quotations import thread_messages, build_transcripts
from blotter.plans.frames import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, rows

# Synthetic message thread.
THREAD = [
    "Which lens suits\nnight photos?\n\nMy budget is small.",
    "On Monday, someone wrote:\r\n> Which lens\r\n> suits NIGHT photos\r\n\r\nA fast prime.",
    "> My budget is small.\nBuy a used one.",
    "Or borrow one.",
    "What about a tripod?",
    "> One wrote:\n> > A fast prime.\n>\n> What about a tripod?\n\nIt helps.\n> unheard\nA lot.",
    "> Nobody said this.\n3 > 2",
]


def messages(spark, input_rows):
    schema = "conv_id long, turn long, role string, text string, position string, lines string"
    return create_local_df(
        spark, [(*row, "clash", "clash") for row in input_rows], schema
    )


def test_threading_orders_replies_and_strips_quotes(spark):
    threaded = thread_messages(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(THREAD)])
    )
    assert rows(threaded.orderBy("position").drop("conv_id", "role")) == [
        (0, 0, THREAD[0], None, None, 0),
        (1, 1, "A fast prime.", 0, "quote", 1),
        (2, 4, "What about a tripod?", 1, "nested_quote", 0),
        (3, 5, "It helps.\nA lot.", 2, "quote", 2),
        (4, 6, "3 > 2", 3, "order", 1),
        (5, 2, "Buy a used one.", 0, "quote", 1),
        (6, 3, "Or borrow one.", 5, "order", 0),
    ]
    assert "Python" not in get_physical_plan(threaded)
    parts = build_transcripts(threaded, messages_per_part=5).orderBy("part").collect()
    assert len(parts[0].messages) == 5
    assert parts[1].messages == [
        ("user", "Buy a used one."),
        ("user", "Or borrow one."),
    ]


@pytest.mark.parametrize("max_gathered", [0, 16, 300])
def test_random_reply_trees_are_ordered_depth_first(
    spark, many_partitions, max_gathered
):
    rng = random.Random(0)
    input_rows = []
    expected = []
    for conv_id, size in enumerate([1, 2, 3, 4, 5, 8, 9, 16, 17, 300]):
        replies = defaultdict(list)
        for turn in range(size):
            parent = rng.choice([0, turn - 1, rng.randrange(turn)]) if turn else None
            replies[parent].append(turn)
            input_rows.append(
                (conv_id, turn, "user", f"> made-up turn {parent}\nmade-up turn {turn}")
            )
        stack = [(0, None)]
        for position in range(size):
            turn, reply_to = stack.pop()
            stack += [(reply, position) for reply in reversed(replies[turn])]
            expected.append((conv_id, position, f"made-up turn {turn}", reply_to))
    threaded = thread_messages(messages(spark, input_rows), max_gathered)
    assert_same_rows(
        rows(threaded.select("conv_id", "position", "text", "reply_to")), expected
    )


def test_threading_handles_nulls_duplicates_and_long_messages(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    input_rows = [
        (None, 1, None, None),
        (None, None, "user", ""),
        (2, 0, "user", long_text),
    ]
    input_rows += [
        (2, 0, "user", long_text),
        (2, 5, "a", ">>> line 7"),
        (2, 5, "b", ">>> line 7"),
    ]
    threaded = thread_messages(messages(spark, input_rows))
    actual = rows(threaded.select("conv_id", "position", "turn", "text", "reply_to"))
    expected = [
        (None, 0, None, "", None),
        (None, 1, 1, "", 0),
        (2, 0, 0, long_text, None),
    ]
    assert_same_rows(actual, [*expected, (2, 1, 5, "", 0), (2, 2, 5, "", 0)])


def test_empty_table_has_no_messages(spark):
    assert rows(thread_messages(messages(spark, []))) == []
