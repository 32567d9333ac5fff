"""Build chat training examples by prefix-target expansion.

Each assistant turn becomes one example: all preceding turns are the context, and the loss mask
covers only that turn's text. A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``.

Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as
empty, duplicate rows become duplicate turns, and rows with a null ``conv_id`` form one
conversation. Nothing is truncated. Other columns are ignored, and empty input yields no examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ROLE_NEWLINE_TOKEN = "<|line|>"
_TURNS_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def expand_conversations(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build an example per assistant row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask spanning code
    points ``loss_start`` (inclusive) to ``loss_end`` (exclusive). ``is_whole`` flags examples that
    contain the full conversation. With ``keep_unanswered``, a conversation that does not end with
    an assistant turn also gets a full example, with an empty mask.
    """
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), _render_turn).alias("turns"),
        F.count("*").cast("int").alias("all_turns"),
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    is_full_conversation = F.col("n_turns") == F.col("all_turns")
    examples = (
        _split_into_turn_chunks(conversations)
        .withColumn("n_turns", F.explode(F.sequence("first", F.size("turns"))))
        .filter(last_turn["is_reply"] | (is_full_conversation & keep_unanswered))
        .select(
            "conv_id",
            F.col("n_turns").cast("long"),
            F.array_join(F.slice("turns", 1, F.col("n_turns"))["formatted"], "").alias(
                "text"
            ),
            F.when(last_turn["is_reply"], last_turn["text_chars"])
            .otherwise(0)
            .alias("loss_chars"),
            is_full_conversation.alias("is_whole"),
        )
    )
    loss_end = (F.length("text") - len(TURN_END)).cast("long")
    loss_columns = {"loss_start": loss_end - F.col("loss_chars"), "loss_end": loss_end}
    return examples.withColumns(loss_columns).drop("loss_chars")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    segments = F.split(text, rf"\Q{TURN_START}\E")

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        role = F.replace(role, F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.filter(segments, lambda turn: turn != ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.col("text").substr(start + 1, end - start))


def _split_into_turn_chunks(conversations: DataFrame) -> DataFrame:
    """Return one row per chunk, with its start index ``first`` and all ``turns`` up to its end.

    Output size is quadratic in conversation length, so chunks after the first are repartitioned
    across tasks.
    """
    turn_prefix = F.slice("turns", 1, F.col("first") + _TURNS_PER_TASK - 1)
    chunk_starts = F.sequence(
        F.lit(_TURNS_PER_TASK + 1), "all_turns", F.lit(_TURNS_PER_TASK)
    )
    later_chunks = (
        conversations.filter(F.col("all_turns") > _TURNS_PER_TASK)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("turns", turn_prefix)
        .repartition("conv_id", "first")
    )
    return (
        conversations.withColumn("first", F.lit(1))
        .withColumn("turns", turn_prefix)
        .union(later_chunks)
    )


def _render_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN))
    text = escape(turn["text"])
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END)).alias(
            "formatted"
        ),
        F.length(text).alias("text_chars"),
        (turn["role"] == "assistant").alias("is_reply"),
    )
