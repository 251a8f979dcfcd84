"""Tests that each reply produces one training example that round-trips exactly. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from recoup.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, expand_replies
from tests.support import assert_tables_equal, create_df_from_tuples, rows

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def decode_examples(examples_df, template=DEFAULT_TEMPLATE):
    """Return each example's decoded turns and training target, keyed by ``(conv_id, n_turns)``."""
    decoded_df = examples_df.select(
        "conv_id", "n_turns", template.read_turns(col("text")), template.read_target()
    )
    return {
        (conv_id, n_turns): ([*map(tuple, turns)], target)
        for conv_id, n_turns, turns, target in decoded_df.collect()
    }


def test_each_reply_produces_one_example_with_full_history(spark):
    turns = [
        (1, 3, "user", "bye"),
        (1, 0, "user", "é🙂"),
        (1, 1, "assistant", "a</s>"),
        (1, 2, "assistant", "b"),
    ]
    first_example = "<|turn|>user<|text|>é🙂</s><|turn|>assistant<|text|>a<\\/s></s>"
    assert rows(expand_replies(create_df_from_tuples(spark, TURNS_SCHEMA, turns))) == [
        (1, 2, first_example, 51, 57, False),
        (1, 3, first_example + "<|turn|>assistant<|text|>b</s>", 86, 87, False),
    ]


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("$.",))],
)
def test_escapes_control_strings_in_text_and_role(spark, template):
    rng = random.Random(0)
    control_strings = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *control_strings,
        *(control[1:] for control in control_strings),
        *"<[$\\\\\n",
        "$1",
    ]
    conversations = [
        ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3)]
        for _ in range(500)
    ]
    expected = {
        (n, 2): ([(role, text), ("assistant", reply)], reply)
        for n, (role, text, reply) in enumerate(conversations)
    }
    turns = [
        (n, position, *turn)
        for (n, _), (conv_turns, _) in expected.items()
        for position, turn in enumerate(conv_turns)
    ]
    examples_df = expand_replies(
        create_df_from_tuples(spark, TURNS_SCHEMA, turns), template
    )
    assert decode_examples(examples_df, template) == expected
    for (text,) in rows(examples_df.select("text")):
        assert list(map(text.count, control_strings)) == [2, 2, 2] + [0] * len(
            template.reserved
        )


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = "x" * 300_000
    turns = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, None, None),
        ],
        *[(1, 1, "assistant", long_text)] * 2,
        (2, 0, "system", ""),
        (None, 0, "assistant", None),
        (None, 1, "assistant", ""),
    ]
    turns_df = create_df_from_tuples(spark, TURNS_SCHEMA, turns).withColumns(
        dict.fromkeys(["n_turns", "formatted", "stop"], lit("extra"))
    )
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert decode_examples(expand_replies(turns_df, keep_unanswered=True)) == {
        (1, 4): (ordered_turns[:4], long_text),
        (1, 5): (ordered_turns[:5], long_text),
        (1, 6): (ordered_turns, ""),
        (2, 1): ([("system", "")], ""),
        (None, 1): ([("assistant", "")], ""),
    }
    assert rows(expand_replies(create_df_from_tuples(spark, TURNS_SCHEMA, []))) == []


def test_long_conversation_is_expanded_across_multiple_partitions(spark):
    turns_df = create_df_from_tuples(
        spark,
        TURNS_SCHEMA,
        [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(200)],
    )
    partitioned_df = expand_replies(turns_df, chars_per_task=50_000)
    assert_tables_equal(partitioned_df, expand_replies(turns_df))
    assert len(set(rows(partitioned_df.select(spark_partition_id())))) > 3


@pytest.mark.parametrize("turn_end", ["$", "<c<", "<a>>", "<\\"])
def test_rejects_templates_with_unescapable_control_strings(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<a>", "<b>", turn_end, reserved=())
