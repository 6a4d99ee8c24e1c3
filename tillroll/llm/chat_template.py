"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Within the text, ``<|`` is escaped by inserting a backslash between the two characters, even if
backslashes already separate them. This prevents text from injecting turn delimiters, and removing
one backslash restores the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import unpack_row_struct

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_turns(records_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``turns`` into a ``formatted`` text column and add its ``loss_spans``.

    Spans are ``start:end`` code point ranges covering the text of each ``trained_role`` turn,
    excluding delimiters. Both columns replace existing ones with the same names and are null when
    ``turns`` is null. Roles are percent-encoded, which leaves standard roles unchanged. Rows are
    rendered independently, so concatenating a conversation's parts in order gives its full text.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        is_trained_role = turn["role"] == trained_role
        return F.struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_trained_role.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    turn_texts = F.transform(
        "written", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    return unpack_row_struct(
        records_df.select(
            F.struct("*").alias("row"),
            F.transform("turns", render_turn).alias("written"),
        ),
        formatted=F.array_join(turn_texts, ""),
        loss_spans=F.aggregate("written", initial_state, accumulate_spans)["spans"],
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns (role, text)."""

    def parse_turn(rendered_turn: Column) -> Column:
        role, text = (F.split(rendered_turn, "\n", 2)[index] for index in (0, 1))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    turn_pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return F.transform(F.regexp_extract_all(formatted, F.lit(turn_pattern)), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
