"""Format conversations as training text with a loss mask, and parse them back, using native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from deskledger.llm.documents import let

SEGMENT_TURNS = 512

_MESSAGES_TYPE = "array<struct<role string, texts array<string>>>"
_SPANS_TYPE = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a message as `<turn>user<text>Hello<break>Anyone there?</turn>` plus a newline.

    `separator` delimits merged turns. A marker inside a text is escaped by inserting a backslash after its `<`.
    An already escaped marker gets one more backslash, so escaping is reversible. All other text is unchanged.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    separator: str = "<break>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if len(set(markers)) < len(markers) or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "Markers must differ and have the form <name>, with no backslash or further bracket"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._before_marker()}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._before_marker()}", "<")

    def render(self, message: Column) -> Column:
        texts = array_join(message["texts"], self.separator)
        return concat(
            lit(self.opening),
            message["role"],
            lit(self.body),
            texts,
            lit(f"{self.closing}\n"),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into its original, unmerged turns: an array of `role` and `text` structs."""

        def split_turns(role: Column, texts: Column) -> Column:
            parts = split(texts, re.escape(self.separator))
            return transform(
                parts,
                lambda part: struct(
                    role.alias("role"), self.unescape(part).alias("text")
                ),
            )

        def parse_message(message: Column) -> Column:
            role = substr(
                substring_index(message, self.body, 1), lit(len(self.opening) + 1)
            )
            return let(
                self.unescape(role),
                lambda role: split_turns(role, substring_index(message, self.body, -1)),
            )

        messages = array_remove(split(formatted, re.escape(self.closing) + r"\n"), "")
        return flatten(transform(messages, parse_message))

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss mask span."""
        return transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    def _before_marker(self) -> str:
        return rf"(?=\\*+(?:{'|'.join(re.escape(marker[1:]) for marker in astuple(self))}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, merging adjacent turns with the same role into one message.

    Returns `conv_id`, `segment`, `n_turns`, `n_messages`, `formatted` and `loss_spans`. Spans are zero-based,
    end-exclusive code point offsets that cover exactly the texts of `trained_role`, one span per turn.

    A conversation normally produces one row. To bound task memory for very long conversations, turn numbers are
    bucketed into ranges of `segment_turns`, and each range is split into segments of at most `segment_turns`
    rows. Segments sort in conversation order, and no turns are dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "unnumbered", "range").orderBy("turn")
    )
    segment_cols = "unnumbered", "range", "part"
    segments = (
        _group_turns_by_range(turns, segment_turns)
        .withColumn("part", floor((row_number - 1) / segment_turns))
        .groupBy("conv_id", *segment_cols)
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    escaped = transform(
        "turns",
        lambda turn: struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    return segments.withColumn("messages", _merge_adjacent_turns(escaped)).select(
        "conv_id",
        struct(*segment_cols).alias("segment"),
        size("turns").alias("n_turns"),
        size("messages").alias("n_messages"),
        array_join(
            transform("messages", lambda message: template.render(message)), ""
        ).alias("formatted"),
        _loss_spans(col("messages"), template, trained_role).alias("loss_spans"),
    )


def find_segmented_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the `conv_id` of each conversation that spans multiple segments, without reading the text column."""
    is_segmented_sql = f"count(*) > {segment_turns} OR min(range) < max(range) OR min(unnumbered) < max(unnumbered) AS several"
    return (
        _group_turns_by_range(turns, segment_turns)
        .groupBy("conv_id")
        .agg(expr(is_segmented_sql))
        .filter("several")
        .drop("several")
    )


def _group_turns_by_range(turns: DataFrame, segment_turns: int) -> DataFrame:
    return turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        expr(f"coalesce(CAST(turn AS long) div {segment_turns}, 0) AS range"),
        struct(
            "turn", *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
        ).alias("turn"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended_last = make_message(
            turn["role"], array_append(last["texts"], turn["text"])
        )
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended_last)
        appended = array_append(
            messages, make_message(turn["role"], array(turn["text"]))
        )
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_TYPE), add_turn)


def _loss_spans(messages: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Compute the spans of the `trained_role` texts from a running total of text and marker lengths."""

    def compute_lengths(message: Column) -> Column:
        header_length = (
            length(message["role"]) + len(template.opening) + len(template.body)
        )
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, header_length)
                .otherwise(len(template.separator))
                .alias("before"),
                length(text).alias("size"),
                when(index == size(message["texts"]) - 1, len(template.closing) + 1)
                .otherwise(0)
                .alias("after"),
                (message["role"] == template.escape(lit(trained_role))).alias(
                    "trained"
                ),
            ),
        )

    def accumulate(acc: Column, text_info: Column) -> Column:
        start = acc["at"] + text_info["before"]
        span = struct(start.alias("start"), (start + text_info["size"]).alias("end"))
        spans = when(text_info["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (span["end"] + text_info["after"]).alias("at"), spans.alias("spans")
        )

    initial = struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(
        flatten(transform(messages, compute_lengths)),
        initial,
        accumulate,
        lambda acc: acc["spans"],
    )
