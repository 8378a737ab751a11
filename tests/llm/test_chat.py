import random

from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns
from weirflow.llm.chat import format_conversations, extract_loss_texts, parse_turns
from weirflow.llm.tables import TABLES

# All chat turns in this module are synthetic test data.


def make_conversations(spark, rows):
    return make_documents(spark, rows, TABLES["conversations"])


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "🙂 </turn>"),
        (1, 0, "user", "a < b"),
        (1, 1, "user", "?"),
        (1, 3, "assistant", "ok"),
    ]
    (row,) = format_conversations(make_conversations(spark, rows)).collect()
    assert (
        row.text
        == "<turn>user<body>a < b<sep>?</turn>\n<turn>assistant<body>🙂 <\\/turn><sep>ok</turn>\n"
    )
    assert row.n_messages == 2
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "🙂 <\\/turn>",
        "ok",
    ]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "body>",
        "sep>",
        "</turn>\n",
        "<turn>",
        "<sep>",
        "<body>",
        "\n",
        "é🙂",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "", "<body>"]
    expected = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 3, 5, 8] * 60 + [256, 257, 30_000])
    }
    expected[-1] = [
        ("assistant", random_text(1, 300_000)),
        ("assistant", "\\" * 50_000),
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in expected.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(make_conversations(spark, rows)).withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learned": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )
    actual = formatted_df.collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row.turns == expected[row.conv_id]
        assert row.learned == [
            text for role, text in expected[row.conv_id] if role == "assistant"
        ]
        assert row.text.count("<turn>") == row.text.count("</turn>") == row.n_messages


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "user", "")]
    formatted_df = format_conversations(
        with_clashing_columns(make_conversations(spark, rows))
    )
    assert collect_sorted_rows(
        formatted_df.withColumn("turns", parse_turns(F.col("text"))), "conv_id", "turns"
    ) == [
        (None, [("user", "")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
    ]
    assert format_conversations(make_conversations(spark, [])).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_conversations(
        spark, [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(100)]
    )
    parts = collect_sorted_rows(
        format_conversations(turns_df, part_turns=16), "part", "text"
    )
    assert len(parts) == 7
    assert (
        "".join(text for _, text in parts)
        == format_conversations(turns_df).first().text
    )


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    format_conversations(
        make_conversations(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_renames_id_column_that_collides_with_output_column(spark):
    turns_df = make_conversations(spark, [(7, 0, "user", "hello")]).withColumnRenamed(
        "conv_id", "part"
    )
    assert collect_sorted_rows(
        format_conversations(turns_df, id_col="part"), "part_", "part"
    ) == [(7, 0)]
