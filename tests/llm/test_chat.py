"""Tests for prefix-target expansion of conversations. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from larder.llm.chat import expand_prefix_targets, extract_target, parse_turns
from tests.llm.corpora import collect_sorted


def create_turns_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("piece", "body", "end", "n_turns", "transcript"), F.lit("x")
    )
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumns(conflicting_columns)


def parse_examples(examples_df):
    target = extract_target(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    return collect_sorted(
        examples_df.select("conv_id", "n_turns", parse_turns(F.col("text")), target)
    )


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 3, "assistant", "😀 b"),
        (1, 0, "user", "q"),
        (1, 1, "assistant", "a"),
        (1, 4, "user", "bye"),
    ]
    first, second = (
        expand_prefix_targets(create_turns_df(spark, rows)).orderBy("n_turns").collect()
    )
    assert (
        first.text
        == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    )
    assert second.text == f"{first.text}<|im_start|>assistant\n😀 b<|im_end|>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a",
        "😀 b",
    ]


def test_special_tokens_and_escapes_in_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = (
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "&",
        "&amp;",
        "&lt;|",
        "&#10;",
        "<",
        "|",
        "\\",
        "assistant",
        "é",
    )

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(("user", "assistant", generate_fuzz_text())),
                generate_fuzz_text(),
            )
            for _ in range(6)
        ]
        for _ in range(80)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    expected = [
        (n, turn + 1, conversations[n][: turn + 1], text)
        for n, turn, role, text in rows
        if role == "assistant"
    ]
    assert (
        parse_examples(expand_prefix_targets(create_turns_df(spark, rows))) == expected
    )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, None, "n"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "assistant", "lost"),
        (3, 0, "assistant", long_text),
    ]
    messages = [("", "n"), ("assistant", ""), ("assistant", ""), ("user", "z")]
    assert parse_examples(
        expand_prefix_targets(create_turns_df(spark, rows), keep_unanswered=True)
    ) == [
        (1, 2, messages[:2], ""),
        (1, 3, messages[:3], ""),
        (1, 4, messages, ""),
        (2, 2, [("user", "a"), ("user", "b")], ""),
        (3, 1, [("assistant", long_text)], long_text),
    ]
    assert expand_prefix_targets(create_turns_df(spark, [])).count() == 0


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_tables, capsys):
    expand_prefix_targets(
        spark.read.parquet(f"{small_tables}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
