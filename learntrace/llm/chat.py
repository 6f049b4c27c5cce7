"""Render conversations into one training string each, and read them back.

The template writes a turn as ``<|im_start|>role\\ntext<|im_end|>\\n``.  A
deterministic parser (``parse_turns``) recovers the turns from the string.  A
turn is first rendered as it is and parsed again; only when the parser does not
return the very same turn is its content escaped, and the whole conversation is
compared with its source once more.  Everything is built-in Spark functions.

Escaping puts one backslash between ``<`` and ``|`` wherever the two are
adjacent or already hold backslashes between them, and the parser takes one
away, so any text survives.

Defined results: a null role or text counts as empty, rows whose turn or
conversation id is null form a first turn or a conversation of their own,
rows that share a turn number are all kept, ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Add one backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on one line, so line ends and ``<`` are written as %-codes."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """Turns of a rendered string, as ``array<struct<role, text>>``.

    The text of a turn that is not closed, or that holds an unescaped control
    string, is null.
    """
    tail = END + "\n"

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(piece, start, F.length(piece) - start + 1 - len(tail))
        valid = F.endswith(piece, F.lit(tail)) & ~F.contains(text, F.lit("<|"))
        return F.struct(unescape_role(role).alias("role"),
                        F.when(valid, unescape_text(text)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` lists the code point ranges ``[start, end)`` of ``formatted``
    that hold the texts of ``learn_role``, the ones a model is trained on.
    """
    def source(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))

    rows = turns.select(F.col(f"`{conversation}`").alias("conv_id"),
                        F.col(f"`{turn}`").alias("turn"),
                        source(role).alias("role"), source(text).alias("text"))
    raw = render_turn(F.col("role"), F.col("text"))
    source_turn = F.array(F.struct("role", "text"))
    same = F.coalesce(parse_turns(raw) == source_turn, F.lit(False))
    rows = (rows.withColumn("same", same)
            .withColumn("out_role", F.when(F.col("same"), F.col("role"))
                        .otherwise(escape_role(F.col("role"))))
            .withColumn("out_text", F.when(F.col("same"), F.col("text"))
                        .otherwise(escape_text(F.col("text")))))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length(render_turn(F.col("out_role"), F.col("out_text")))
    text_start = (F.coalesce(F.sum(size).over(before), F.lit(0))
                  + len(START) + F.length("out_role") + 1)
    rows = rows.withColumn("start", text_start)
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "start", "role", "text", "out_role", "out_text"))).alias("turns"))
    formatted = F.array_join(F.transform(
        "turns", lambda t: render_turn(t["out_role"], t["out_text"])), "")
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == learn_role),
        lambda t: F.struct(t["start"].alias("start"),
                           (t["start"] + F.length(t["out_text"])).alias("end")))
    expected = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(parse_turns(F.col("formatted")) == expected, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a rendered conversation does not parse back to its turns")))
    return (grouped.withColumn("formatted", formatted)
            .select("conv_id", checked.alias("formatted"), spans.alias("loss_spans")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what the rendered strings hold, read back from them.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``: the turns as ``role\\ntext\\n`` each, and the texts under
    the loss mask one after the other.
    """
    turns = F.transform(parse_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescape_text(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"),
                    (s["end"] - s["start"]).cast("int"))))
    return (formatted.withColumn("turns", turns).withColumn("learnt", F.array_join(masked, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
