"""Chat formatting: every assistant turn becomes a training example with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Marks of the template: before a role, between role and text, and after a text.
BEGIN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Escapes a bar after an angle bracket, so that no text holds a mark. `<~` itself is escaped as well.
_ESCAPES = (("<~", "<~~"), ("<|", "<~|"))


def escape(text: Column) -> Column:
    """Text in which no control string of the template can occur; `unescape` restores it."""
    for plain, safe in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(_ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """Training examples of conversations: one for each assistant turn, of which only that reply is trained.

    turns: `conv_id`, `turn`, `role`, `text`; other columns are ignored. Returns
    `conv_id`, `turn` (of the reply), `formatted` (the preceding turns and the
    reply in the template), and the loss mask as `loss_begin` and `loss_end`, code
    points of `formatted`. A conversation's last turns without a reply after them
    follow as a row whose mask is empty, so that no text is lost.

    Null roles and texts count as empty. Turns of equal number are ordered by role
    and text; turns without a number come first. Rows without a conversation id
    form one conversation.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    head = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(SAYS))
    said = said.select("conv_id", "turn", "role", "text", F.concat(head, escape(F.col("text")), F.lit(END)).alias("piece"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    last = F.lead(F.lit(False), 1, True).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    context = F.array_join(F.collect_list("piece").over(order), "")
    reply = F.col("role") == "assistant"
    end = F.when(reply, F.char_length("formatted") - len(END)).otherwise(0)
    size = F.when(reply, F.char_length(escape(F.col("text")))).otherwise(0)
    return (
        said.withColumn("last", last)
        .withColumn("formatted", F.when(reply | F.col("last"), context))
        .where("formatted is not null")
        .select(
            "conv_id", "turn", "formatted",
            (end - size).cast("long").alias("loss_begin"), end.cast("long").alias("loss_end"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of `role` and `text`."""
    pieces = F.filter(F.split(formatted, r"\Q" + END + r"\E", -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(BEGIN) + 1)), SAYS, 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, SAYS) + len(SAYS))).alias("text"),
        ),
    )


def read_trained(formatted: Column, begin: Column, end: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return unescape(F.substr(formatted, (begin + 1).cast("int"), (end - begin).cast("int")))


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted examples: turns, trained text and sizes."""
    per = examples.groupBy("conv_id").agg(
        F.max_by("formatted", F.char_length("formatted")).alias("whole"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.char_length("formatted").alias("n"),
                    read_trained(F.col("formatted"), F.col("loss_begin"), F.col("loss_end")).alias("text"),
                )
            )
        ).alias("trained"),
    )
    turns = per.withColumn("turns", read_turns(F.col("whole"))).withColumn("loss", F.array_join("trained.text", ""))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
