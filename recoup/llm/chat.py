"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

ASSISTANT = "assistant"

_GROUP_KEYS = ("conv_id", "stray")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Inside roles and texts, these delimiters and the ``reserved`` strings are escaped by inserting a backslash
    after their first character. Occurrences that already have backslashes there get one more, so removing one
    backslash restores the original. All other content is left unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        tokens = self._controls
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        if any(token[0] in other[1:] for token in tokens for other in tokens):
            raise ValueError(
                "the first character of a control string may occur inside none"
            )
        if sum(token.startswith(other) for token in tokens for other in tokens) > len(
            tokens
        ):
            raise ValueError("no control string may begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opening_characters(self, quantifier: str) -> str:
        patterns = (
            rf"{re.escape(token[0])}(?=\\{quantifier}{re.escape(token[1:])})"
            for token in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        escaped = regexp_replace(text, self._opening_characters("*+"), r"$1\\")
        prefix_checks = (
            text.contains(prefix)
            for prefix in sorted({token[0] for token in self._controls})
        )
        return when(greatest(lit(False), *prefix_checks), escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(text, self._opening_characters("++") + r"\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.text_start, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_target(self) -> Column:
        """Return the unescaped text covered by an example's loss mask."""
        return self.unescape(
            expr("substring(text, int(loss_start + 1), int(loss_end - loss_start))")
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_unanswered: bool = False,
    chars_per_task: int = 8_000_000,
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context.

    The input has the columns ``conv_id, turn, role, text``. Each example has ``conv_id``, ``n_turns``, the
    formatted ``text``, ``is_whole`` (true if it covers the entire conversation) and a loss mask: the code point
    range from ``loss_start`` up to ``loss_end``, which covers the last reply's text. With ``keep_unanswered``, a
    conversation that doesn't end with a reply also yields a full example with an empty mask, so no turn is dropped.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows count as separate turns, and a row with a null id is grouped only with its duplicates.

    A conversation must fit in a single string, because its last example contains all of it. Output size is
    quadratic in conversation length, so long conversations are split across tasks in chunks of about
    ``chars_per_task`` characters.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    turn_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = col("role") == ASSISTANT
    formatted_turns_df = (
        turns_df.select("conv_id", "turn", role, text)
        .withColumn("stray", when(isnull("conv_id"), xxhash64("turn", "role", "text")))
        .withColumns(
            {
                "n_turns": count("*").over(cumulative_window),
                "is_whole": lead("role").over(turn_window).isNull(),
            }
        )
        .withColumn("text", template.escape(col("text")))
        .withColumn("formatted", concat(header, "text", lit(template.turn_end)))
        .withColumn("loss_chars", when(is_reply, length("text")).otherwise(0))
        .withColumn(
            "stop",
            F.sum(length("formatted")).over(
                Window.partitionBy(*_GROUP_KEYS).orderBy("n_turns")
            ),
        )
    )
    is_target = is_reply | (col("is_whole") & lit(keep_unanswered))
    sorted_turns = sort_array(collect_list(struct("n_turns", "formatted")))
    targets = sort_array(
        collect_list(
            when(is_target, struct("n_turns", "is_whole", "stop", "loss_chars"))
        )
    )
    conversations_df = formatted_turns_df.groupBy(*_GROUP_KEYS).agg(
        array_join(sorted_turns["formatted"], "").alias("formatted"),
        targets.alias("targets"),
    )
    return (
        _repartition_long_conversations(conversations_df.drop("stray"), chars_per_task)
        .select("conv_id", "formatted", inline("targets"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(formatted, int(stop)) AS text",
            f"stop - {len(template.turn_end)} - loss_chars AS loss_start",
            f"stop - {len(template.turn_end)} AS loss_end",
            "is_whole",
        )
    )


def _repartition_long_conversations(
    conversations_df: DataFrame, chars_per_task: int
) -> DataFrame:
    """Split the targets of long conversations into chunks and repartition them. Other rows are not shuffled."""
    num_partitions = int(
        conversations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sized_df = conversations_df.withColumn(
        "portion", expr(f"int(1 + {chars_per_task} DIV octet_length(formatted))")
    )
    chunks_df = (
        sized_df.filter("size(targets) > portion")
        .withColumn("first", expr("explode(sequence(1, size(targets), portion))"))
        .selectExpr("conv_id", "formatted", "slice(targets, first, portion) AS targets")
        .repartition(num_partitions, "conv_id", "targets")
    )
    return (
        sized_df.filter("size(targets) <= portion")
        .drop("portion")
        .unionByName(chunks_df)
    )
