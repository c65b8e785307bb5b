"""Chat conversations as training text, with control marks, a loss mask and a proven way back.

The text follows a small grammar, one rule per kind of turn:

    user        [INST] text [/INST]
    system      [SYSTEM_PROMPT] text [/SYSTEM_PROMPT]
    assistant    text</s>
    any other   [ROLE] role [TEXT] text [/ROLE]

Every turn is rendered, parsed again and compared with its source. Where a text holds a mark of
its own, the turn doesn't come back; its marks are then escaped until it does. An escaped mark
has a backslash after its first character, and one more for every time that it is escaped again.
Everything runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What follows a mark's first character; the few strings that mix both kinds of bracket count as marks too.
REST = r"/?(?:(?:INST|SYSTEM_PROMPT|ROLE|TEXT)\]|s>)"
MARK = rf"[\[<]{REST}"

OPENING = {"user": "[INST] ", "system": "[SYSTEM_PROMPT] ", "assistant": " "}
CLOSING = {"user": " [/INST]", "system": " [/SYSTEM_PROMPT]", "assistant": "</s>"}
NAMED, NAMED_TEXT, NAMED_END = "[ROLE] ", " [TEXT] ", " [/ROLE]"
TURN = (
    r"(?s)\G(?:\[INST\] .*? \[/INST\]|\[SYSTEM_PROMPT\] .*? \[/SYSTEM_PROMPT\]"
    r"|\[ROLE\] .*? \[TEXT\] .*? \[/ROLE\]| .*?</s>)"
)


def escape(text: Column) -> Column:
    """The text with one more backslash in each of its control marks."""
    return F.regexp_replace(text, rf"[\[<](?=\\*{REST})", r"$0\\")


def unescape(text: Column) -> Column:
    """The text with one backslash fewer in each of its escaped control marks."""
    return F.regexp_replace(text, rf"([\[<])\\(?=\\*{REST})", "$1")


def _by_role(role: Column, of: dict[str, str], other: Column) -> Column:
    found = other
    for name, value in of.items():
        found = F.when(role == name, F.lit(value)).otherwise(found)
    return found


def _opening(role: Column, shown: Column) -> Column:
    """What stands before a turn's text; ``shown`` is the role as the text spells it."""
    return _by_role(role, OPENING, F.concat(F.lit(NAMED), shown, F.lit(NAMED_TEXT)))


def _closing(role: Column) -> Column:
    return _by_role(role, CLOSING, F.lit(NAMED_END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), by the grammar alone.

    A text that still holds an unescaped mark breaks the grammar and comes back as null.
    """

    def inner(turn: Column, opening: Column, closing: str) -> Column:
        start = F.length(opening)
        return F.substring(turn, start + 1, F.length(turn) - start - len(closing))

    def plain(text: Column) -> Column:
        return F.when(~text.rlike(MARK), unescape(text))

    def read(turn: Column) -> Column:
        named = F.substring(F.substring_index(turn, NAMED_TEXT, 1), F.lit(len(NAMED) + 1), F.length(turn))
        opening = F.concat(F.lit(NAMED), named, F.lit(NAMED_TEXT))
        found = F.struct(plain(named).alias("role"), plain(inner(turn, opening, NAMED_END)).alias("text"))
        for role, mark in OPENING.items():
            text = plain(inner(turn, F.lit(mark), CLOSING[role]))
            found = F.when(turn.startswith(mark), F.struct(F.lit(role).alias("role"), text.alias("text"))).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of (conv_id, turn, role, text).

    One row per conversation: conv_id and ``segments``, an array of (text, loss) whose texts
    make up the formatted conversation. ``loss`` marks what a model learns to write, the
    assistant's texts. Turns stand in the order of ``turn``, nulls first; equal ones by role
    and text. A null role or text is empty. Extra columns are dropped. A conversation is one
    value of the result, so it must fit in a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rendered = F.concat(_opening(F.col("role"), F.col("role")), F.col("text"), _closing(F.col("role")))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("same", F.coalesce(parse(rendered) == source, F.lit(False)))

    def spelled(name: str) -> Column:
        return F.when(F.col("same"), F.col(name)).otherwise(escape(F.col(name)))

    learned = F.col("role") == "assistant"
    parts = F.array(
        F.struct(_opening(F.col("role"), spelled("role")).alias("text"), F.lit(False).alias("loss")),
        F.struct(spelled("text").alias("text"), learned.alias("loss")),
        F.struct(_closing(F.col("role")).alias("text"), F.lit(False).alias("loss")),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.select("conv_id", F.row_number().over(order).alias("place"), parts.alias("parts"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "parts"))).alias("placed"))
    return whole.select("conv_id", F.flatten("placed.parts").alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda part: part["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was written, without escapes, end to end."""
    learned = F.filter(segments, lambda part: part["loss"])
    return F.array_join(F.transform(learned, lambda part: unescape(part["text"])), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says, as digests to compare with the source.

    One row per conversation: conv_id; n_turns; turns_sha256, of each turn's role and text, both
    ended by a newline; loss_chars and loss_sha256 of the text under the loss mask; and
    formatted_chars. A turn that doesn't parse makes turns_sha256 null.
    """
    rows = formatted.select("conv_id", formatted_text(F.col("segments")).alias("whole"), learned_text(F.col("segments")).alias("learned"))
    rows = rows.withColumn("turns", parse(F.col("whole")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    broken = F.exists("turns", lambda turn: turn["role"].isNull() | turn["text"].isNull())
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.when(~broken, F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("bigint").alias("formatted_chars"),
    )
