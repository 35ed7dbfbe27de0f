"""Chat formatting on the level of tokens.

Role and text of every turn are encoded on their own and set between reserved
ids that no text can encode to. Prefix sums of the segments' lengths place each
assistant text in the conversation, which gives the loss mask. In the rendered
form, control strings that occur inside a text are escaped, reversibly: each gets
one more backslash after its first character.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.bpe import codec, encode_text

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_FIRST = "".join(sorted({re.escape(s[0]) for s in CONTROL_STRINGS}))
_REST = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """Make sure that a text holds no control string."""
    return F.regexp_replace(text, rf"([{_FIRST}])(\\*)(?={_REST})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_FIRST}])(\\*)\\(?={_REST})", "$1$2")


def format_conversations(
    turns: DataFrame, ranks, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its token ids, the spans under the loss mask, and its rendered text.

    Returns (conversation, token_ids, loss_spans, rendered). A span holds the first
    token of an assistant text and the one after its last. Turns are in the order of
    ``turn``, ties by role and text, NULL first; a NULL role or text counts as
    empty, and rows that repeat are turns of their own. Any role is allowed. NULL is a conversation too.
    """
    order = ["nth", "role", "text"]
    plain = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("nth"),
        F.coalesce(role_col, F.lit("")).alias("role"), escape(F.coalesce(text_col, F.lit(""))).alias("text"))
    encoded = plain.select(
        "*", encode_text(F.col("role"), ranks).alias("role_ids"), encode_text(F.col("text"), ranks).alias("text_ids"))
    first = codec(ranks.value).reserved
    turn, text, end = (F.array(F.lit(first + k)) for k in range(3))
    size = F.size("role_ids") + F.size("text_ids") + 3
    so_far = Window.partitionBy("conv").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = encoded.withColumn("stop", F.sum(size).over(so_far).cast("int") - 1).select(
        "conv", F.struct(
            "stop", F.concat(turn, "role_ids", text, "text_ids", end).alias("ids"),
            F.when(F.col("role") == trained_role, F.struct(
                (F.col("stop") - F.size("text_ids")).alias("start"), F.col("stop").alias("end"))).alias("loss"),
            F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), "text", F.lit(END)).alias("rendered"),
        ).alias("segment"))
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list("segment")).alias("s"))
    return whole.select(
        F.col("conv").alias(conv_col), F.flatten("s.ids").alias("token_ids"),
        F.filter("s.loss", lambda x: x.isNotNull()).alias("loss_spans"), F.array_join("s.rendered", "").alias("rendered"))


def read_conversations(formatted: DataFrame, ranks) -> DataFrame:
    """Add ``turns`` (role, text) and ``trained`` (the text of each loss span), read from the token ids alone."""
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, trained: array<string>>")
    def read(ids: pa.Array, spans: pa.Array) -> pa.Array:
        bpe, out = codec(ranks.value), []
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        for start, stop, masked in zip(ends[:-1], ends[1:], spans.to_pylist()):
            tokens = values[start:stop]
            decode = lambda a, b: bpe.decode(tokens[a:b]).tobytes().decode()
            turn, text, end = (np.flatnonzero(tokens == bpe.reserved + k) for k in range(3))
            out.append({
                "turns": [{"role": decode(a + 1, b), "text": decode(b + 1, c)} for a, b, c in zip(turn, text, end)],
                "trained": [decode(span["start"], span["end"]) for span in masked]})
        return pa.array(out, pa.struct([
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("trained", pa.list_(pa.string()))]))

    back = formatted.withColumn("_read", read(F.col("token_ids"), F.col("loss_spans")))
    return back.withColumns({
        "turns": F.transform("_read.turns", lambda t: F.struct(t["role"].alias("role"), unescape(t["text"]).alias("text"))),
        "trained": F.transform("_read.trained", unescape)}).drop("_read")
