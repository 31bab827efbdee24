"""Tests for conversation path selection and chat formatting. All chat turns in this file are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from skilltide.llm import chat, queries
from tests.llm.corpus import sorted_rows
from tests.support import get_executed_plan

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_paths_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (70, 1), (60, 3), (60, 60), (2, 1)]
    ):
        parents = [
            None,
            *(rng.randrange(max(0, n - max_lookback), n) for n in range(1, size)),
        ]
        rows += [
            (tree_id, n, parent, "user", f"{tree_id}/{n}", float(rng.randrange(3)))
            for n, parent in enumerate(parents)
        ]
    expected = []
    for tree_id in range(5):
        messages_by_id = {row[1]: row for row in rows if row[0] == tree_id}
        paths = [
            [messages_by_id[leaf]]
            for leaf in messages_by_id.keys()
            - {row[2] for row in messages_by_id.values()}
        ]
        for path in paths:
            while path[0][2] is not None:
                path.insert(0, messages_by_id[path[0][2]])
        paths.sort(
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        expected += [
            (tree_id, rank, [row[4] for row in path])
            for rank, path in enumerate(paths[:3], 1)
        ]
    result_df = chat.select_best_paths(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), per_tree=3
    )
    assert sorted_rows(
        result_df.select("tree_id", "rank", "turns.text").collect()
    ) == sorted_rows(expected)
    assert "Python" not in get_executed_plan(result_df)


def test_reconstructs_full_chains_of_varying_length(spark):
    # In trees with a negative id, the first message references a missing parent.
    sizes = [*range(1, 19), *range(-18, 0)]
    rows = [
        (size, n, n - 1 if n or size < 0 else None, "user", str(n), 1.0)
        for size in sizes
        for n in range(abs(size))
    ]
    result_df = chat.select_best_paths(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).select("tree_id", "turns.text")
    assert dict(result_df.collect()) == {
        size: list(map(str, range(abs(size)))) for size in sizes
    }


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
    ]
    rows += [
        (2, 1, 2, "user", "loop", 1.0),
        (2, 2, 1, "user", "loop", 1.0),
        (2, 3, 2, "user", "under the loop", 1.0),
    ]
    rows += [(None, None, None, None, None, float("nan"))] * 2
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(
        dict.fromkeys(("node", "depth", "rank"), F.lit("extra"))
    )
    result_df = chat.select_best_paths(messages_df).select(
        "tree_id", "score", "turns.text"
    )
    assert sorted_rows(result_df.collect()) == [
        (1, 1.0, ["orphan", "better"]),
        (None, 0.0, [""]),
    ]
    assert chat.format_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []


def test_adversarial_turns_round_trip_exactly(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "\\",
        "|",
        "\n",
        "assistant",
        "😀",
        "$1",
        "%",
        "+ ",
        "\ufeff",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 7)
        ]
        for n in range(300)
    ]
    conversations.append(
        [("assistant", "<" + "\\" * 100_000 + "|"), ("assistant", "long " * 100_000)]
    )
    conversations_df = spark.createDataFrame(
        [(conversation,) for conversation in conversations],
        "turns array<struct<role: string, text: string>>",
    )
    rendered_df = conversations_df.select(
        "turns", F.inline(F.array(chat.render_conversation("turns")))
    )
    parsed_df = rendered_df.select(
        "turns",
        "text",
        chat.parse_conversation("text"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    for turns, text, parsed_turns, loss_text in parsed_df.collect():
        assert parsed_turns == turns and text.count("<|") == 2 * len(turns)
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )


@pytest.mark.parametrize("conv_id", [7, None])
def test_converts_turn_rows_to_single_reply_chain(spark, conv_id):
    rows = [
        (5, "assistant", "b"),
        (0, "user", None),
        (5, "assistant", "b"),
        (None, None, "c"),
    ]
    turns_df = spark.createDataFrame(
        [(conv_id, *row) for row in rows],
        "conv_id long, turn long, role string, text string",
    )
    (row,) = chat.format_trees(
        chat.to_reply_chains(turns_df.withColumn("score", F.lit("extra")))
    ).collect()
    expected_turns = ["user\n", "assistant\nb", "assistant\nb", "\nc"]
    assert row.text == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["b", "b"]


def test_conversation_with_50k_turns_round_trips(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    turn = F.struct("id", role, F.concat(F.lit("é" * 99), "id").alias("text"))
    conversation_df = spark.range(50_000).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered_df = conversation_df.select(
        F.inline(F.array(chat.render_conversation("turns")))
    )
    parsed_turns, loss_text = rendered_df.select(
        chat.parse_conversation("text"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
    ).first()
    texts = [f"{'é' * 99}{n}" for n in range(50_000)]
    assert [turn.text for turn in parsed_turns] == texts and loss_text == "".join(
        texts[1::2]
    )


def test_chat_digests_match_input_turns(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    turns_df = queries.read_table(spark, sample_dir, "conversations")
    conversations = {}
    for row in turns_df.orderBy("turn").collect():
        conversations.setdefault(row.conv_id, []).append((row.role, row.text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert sorted_rows(
        queries.compute_chat_digests(turns_df).drop("formatted_chars").collect()
    ) == sorted_rows(expected)
