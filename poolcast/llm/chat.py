"""Chat formatting: one training text per conversation, with a loss mask over the assistant's words.

Everything is a Spark expression. Turns are collected as structs and sorted,
neighbouring turns of one role share a header, and the text is one
concatenation:

    <|im_start|>user\nfirst<|im_sep|>second<|im_end|>\n<|im_start|>assistant\n...<|im_end|>\n

Control strings inside a text, of this template or another, get a backslash
after their first character, so they never act as control strings. One more
backslash is added where some are there already, which makes it reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

_CONTROLS = r"(<|\[)(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"
_ESCAPED = _CONTROLS.replace(r"(\\*)", r"\\(\\*)")


def escape(text: Column) -> Column:
    """`text` without control strings."""
    return F.regexp_replace(text, _CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, `formatted`, and `loss_spans`.

    `loss_spans` lists the start and length, in characters from 1, of each
    text of `trained_role` inside `formatted`, without headers or separators.

    A null role or text is empty. Turns with the same number are ordered by
    role and text, repeated rows stay, and a null number comes first. Rows
    without a conversation id form one conversation with a null id. Other
    columns of `turns` are ignored.
    """
    rows = turns.select(F.col(conv_id).alias("c"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("c").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        """What stands before a turn's text, and the text."""
        first = i == 0
        same = ~first & (F.element_at("turns", F.greatest(i, F.lit(1)))["role"] == t["role"])
        header = F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
        before = F.when(same, F.lit(SEPARATOR)).when(first, header).otherwise(F.concat(F.lit(END), header))
        return F.struct(before.alias("before"), escape(t["text"]).alias("text"), t["role"].alias("role"))

    pieces = grouped.select("c", F.transform("turns", piece).alias("pieces"))
    start = F.struct(F.lit(1).alias("next"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        begin = state["next"] + F.length(p["before"])
        span = F.struct(begin.alias("start"), F.length(p["text"]).alias("length"))
        spans = F.when(p["role"] == trained_role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + F.length(p["text"])).alias("next"), spans.alias("spans"))

    parts = F.transform("pieces", lambda p: F.concat(p["before"], p["text"]))
    return pieces.select(F.col("c").alias(conv_id), F.concat(F.array_join(parts, ""), F.lit(END)).alias("formatted"),
                         F.aggregate("pieces", start, step)["spans"].alias("loss_spans"))


def loss_texts(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """The texts under the loss mask, read from the formatted conversation."""
    return F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), s["start"], s["length"])))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.split(F.col(formatted), r"<\|im_end\|>\n(?:<\|im_start\|>|$)")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column, i: Column) -> Column:
        block = F.when(i == 0, F.substring(block, len(START) + 1, 2**31 - 1)).otherwise(block)
        role = F.url_decode(F.substring_index(block, "\n", 1))
        body = F.substring(block, F.length(F.substring_index(block, "\n", 1)) + 2, F.lit(2**31 - 1))
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
