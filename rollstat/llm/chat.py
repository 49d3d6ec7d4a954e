"""Chat formatting: conversations to training text with a loss mask, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What opens and closes the turns of a role; a turn of any other role is
# "[ROLE]", the role's name, "[IS]", its text, "[/ROLE]".  NEXT stands between
# turns of the same role that follow each other and share one pair of marks.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER_ROLE = ("[ROLE]", "[IS]", "[/ROLE]")
NEXT = "[NEXT]"

# A control string, with any number of backslashes after its bracket.
CONTROL = r"([\[<])(\\*)(/?(?:INST\]|ROLE\]|IS\]|NEXT\]|s>))"
CONTROL_ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")
BLOCK = r"(?s)(?:\[INST\]|<s>|\[ROLE\]).*?(?:\[/INST\]|</s>|\[/ROLE\])"


def escape(text: Column) -> Column:
    """Add a backslash inside every control string of a text, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly, also for texts that held backslashes before."""
    return F.regexp_replace(text, CONTROL_ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Rows ``(id_column, formatted, loss_spans)``, one per conversation.

    Turns are ordered by turn number (null first), then role, then text, and
    every row counts, repeated ones too.  Turns of one role in a row are merged
    into one block.  ``loss_spans`` lists ``(start, length)`` in characters of
    ``formatted`` for each assistant text, without its marks.  Null texts and
    roles count as empty; rows with a null id form one conversation.  Other
    columns are not read.
    """
    role, text = F.coalesce(role_column, F.lit("")), F.coalesce(text_column, F.lit(""))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        role.alias("role"), text.alias("text"))
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    opening = F.concat(F.lit(OTHER_ROLE[0]), escape(F.col("role")), F.lit(OTHER_ROLE[1]))
    closing = F.lit(OTHER_ROLE[2])
    for name, (start, end) in MARKS.items():
        opening = F.when(F.col("role") == name, start).otherwise(opening)
        closing = F.when(F.col("role") == name, end).otherwise(closing)
    marked = rows.select(
        "id", "role", F.row_number().over(order).alias("place"), escape(F.col("text")).alias("text"),
        F.when(F.lag("role").over(order) == F.col("role"), NEXT).otherwise(opening).alias("before"),
        F.when(F.lead("role").over(order) == F.col("role"), "").otherwise(closing).alias("after"))
    so_far = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("before") + F.length("text") + F.length("after")
    placed = marked.withColumn("start", F.coalesce(F.sum(length).over(so_far), F.lit(0)) + F.length("before"))
    turn = F.struct("place", "role", "before", "text", "after", "start")
    chats = placed.groupBy("id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    answers = F.filter("turns", lambda t: t["role"] == "assistant")
    return chats.select(
        F.col("id").alias(id_column),
        F.array_join(F.transform("turns", lambda t: F.concat(t["before"], t["text"], t["after"])), "").alias("formatted"),
        F.transform(answers, lambda t: F.struct(t["start"].alias("start"), F.length(t["text"]).alias("length")))
        .alias("loss_spans"))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)`` in order."""
    def turns_of(block: Column) -> Column:
        role, body = F.lit(None).cast("string"), F.lit("")
        for name, (start, end) in MARKS.items():
            own = block.startswith(start)
            role = F.when(own, name).otherwise(role)
            body = F.when(own, F.substring(block, F.lit(len(start) + 1), F.length(block) - len(start + end))).otherwise(body)
        start, middle, end = OTHER_ROLE
        other = F.substring(block, F.lit(len(start) + 1), F.length(block) - len(start + end))
        role = F.coalesce(role, unescape(F.substring_index(other, middle, 1)))
        body = F.when(block.startswith(start), F.substring(
            other, F.length(F.substring_index(other, middle, 1)) + len(middle) + 1, F.length(other))).otherwise(body)
        return F.transform(F.split(body, NEXT.replace("[", r"\[")),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(BLOCK), F.lit(0)), turns_of))


def text_under_mask(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss mask covers, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, span["start"].cast("int") + 1, span["length"]))), "")
