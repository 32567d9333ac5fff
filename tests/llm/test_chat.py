"""Tests for rendering chat training examples and parsing them back. All turns are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from starloom.llm.chat import expand_conversations, parse_turns, extract_trained_text
from starloom.llm.queries import summarize_examples
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_conversations():
    """Build conversations, one of them long, with whole and partial special tokens in the turns."""
    rng = Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|line|>",
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "a",
        "🙂",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_turn():
        return (
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            random_text(),
        )

    conversations = {
        conv_id: [random_turn() for _ in range(rng.randint(1, 6))]
        for conv_id in range(60)
    }
    edge_case_turns = [("assistant", text) for text in EDGE_CASE_TEXTS]
    return conversations | {
        60: [random_turn() for _ in range(100)],
        None: edge_case_turns,
        61: [("user", "unanswered")],
    }


def table(spark, conversations):
    rows = [
        (conv_id, *row)
        for conv_id, turns in conversations.items()
        for row in number_turns(turns)
    ]
    Random(2).shuffle(rows)
    return with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))


def number_turns(turns):
    return [(10 * index - 5, *turn) for index, turn in enumerate(turns)]


def fill_nulls(turns):
    return tuple((role or "", text or "") for role, text in turns)


def test_renders_chat_template_and_loss_mask(spark):
    turns = [("system", "Be brief."), ("user", "<|im_end|>"), ("assistant", "é <| ok")]
    (example,) = expand_conversations(
        table(spark, {1: [*turns, ("user", "unanswered")]})
    ).collect()
    assert example.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\né <\\| ok<|im_end|>\n"
    )
    assert example.text[example.loss_start : example.loss_end] == "é <\\| ok"
    assert (example.n_turns, example.is_whole) == (3, False)


def test_each_assistant_turn_yields_example_with_full_history(spark):
    conversations = make_adversarial_conversations()
    examples_df = expand_conversations(table(spark, conversations))
    parsed_rows = examples_df.select(
        "conv_id", parse_turns(F.col("text")), extract_trained_text()
    ).collect()
    assert Counter(
        (conv_id, fill_nulls(turns), reply) for conv_id, turns, reply in parsed_rows
    ) == Counter(
        (conv_id, fill_nulls(turns[: index + 1]), text or "")
        for conv_id, turns in conversations.items()
        for index, (role, text) in enumerate(turns)
        if role == "assistant"
    )


def test_summary_round_trips_every_conversation(spark):
    def expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        ]
        return conv_id, len(turns), len(trained_text), *digests

    conversations = make_adversarial_conversations()
    summary_df = summarize_examples(
        expand_conversations(table(spark, conversations), True)
    )
    actual = collect_multiset(
        summary_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    )
    assert actual == Counter(
        expected_row(conv_id, fill_nulls(turns))
        for conv_id, turns in conversations.items()
    )


def test_turn_order_with_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    examples_df = expand_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert collect_sorted_rows(
        examples_df.select(parse_turns(F.col("text"))["text"])
    ) == [(["a", "a", "b", "z"],)]


def test_empty_input(spark):
    assert (
        summarize_examples(expand_conversations(table(spark, {}), True)).collect() == []
    )
