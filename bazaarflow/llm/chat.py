"""Render conversations as training text that can be read back without loss.

A turn is `<|start ROLE|>TEXT<|end|>` and a line break.  Each rendered turn is
parsed again; where the parser does not recover it, because its text holds
control strings, the text is escaped and its header marked with `&`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROLE_ESCAPES = (("&", "&amp;"), ("|", "&bar;"))
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))


def _replaced(text: Column, pairs: tuple) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _restored(text: Column, pairs: tuple) -> Column:
    return _replaced(text, [(new, old) for old, new in reversed(pairs)])


def parse_turns(formatted: Column) -> Column:
    """Read rendered text back: an array of turns with role and text."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>", 1)
        escaped = F.endswith(head, F.lit("&"))
        role = F.regexp_replace(F.substr(head, F.lit(7)), "&$", "")
        text = F.substr(part, F.char_length(head) + 3)
        return F.struct(_restored(role, _ROLE_ESCAPES).alias("role"),
                        F.when(escaped, _restored(text, _TEXT_ESCAPES)).otherwise(text).alias("text"))

    starts = F.filter(F.split(formatted, r"<\|"), lambda part: F.startswith(part, F.lit("start ")))
    return F.transform(starts, turn)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans to learn from.

    `turns` needs conv_id, turn, role and text; null roles and texts are empty.
    Turns are ordered by turn, then role and text, and repeated rows stay.
    Rows without conv_id form one conversation.  Returns conv_id, formatted and
    loss: start (characters before it), length and escaped of the text of each
    turn of the learned role.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def render(mark: str, body: Column) -> tuple[Column, Column]:
        head = F.concat(F.lit("<|start "), _replaced(F.col("role"), _ROLE_ESCAPES), F.lit(f"{mark}|>"))
        return head, F.concat(head, body, F.lit("<|end|>\n"))

    source = F.array(F.struct("role", "text"))
    head, plain = render("", F.col("text"))
    marked_head, marked = render("&", _replaced(F.col("text"), _TEXT_ESCAPES))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (rows.withColumn("escaped", parse_turns(plain) != source)
            .withColumn("piece", F.when(F.col("escaped"), marked).otherwise(plain))
            .withColumn("head", F.char_length(F.when(F.col("escaped"), marked_head).otherwise(head)))
            .withColumn("size", F.char_length("piece"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("size")))
    span = F.struct((F.col("before") + F.col("head")).alias("start"),
                    (F.col("size") - F.col("head") - len("<|end|>\n")).alias("length"), "escaped")
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))),
                                 lambda x: x["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss"))


def learned_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, unescaped, in order."""
    def part(span: Column) -> Column:
        text = F.substr(F.col(formatted), (span["start"] + 1).cast("int"), span["length"].cast("int"))
        return F.when(span["escaped"], _restored(text, _TEXT_ESCAPES)).otherwise(text)

    return F.array_join(F.transform(loss, part), "")
