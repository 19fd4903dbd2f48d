"""Chat conversations as training examples: one per assistant reply.

An example is plain text: all turns before a reply, then the reply.  Only the
reply is trainable; its span is given in code points.  A turn is written as

    ### role: text</turn>

and a newline.  Inside roles and texts ``&``, ``###`` and ``</turn>`` are
escaped, so the turns can be read back from the text whatever they say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "### ", "</turn>\n"
#: Applied in this order to write, and backwards to read.
_ESCAPES = (("&", "&amp;"), ("###", "&hash;"), ("</turn>", "&turn;"))


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_turn(role: Column, text: Column) -> Column:
    """A turn as text; a colon in a role is escaped as well, since it ends the role."""
    role = F.replace(escape(role), F.lit(":"), F.lit("&colon;"))
    return F.concat(F.lit(_OPEN), role, F.lit(": "), escape(text), F.lit(_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as array of struct(role, text)."""
    # What follows the last closing mark is empty.
    pieces = F.split(formatted, _CLOSE)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(F.substr(p, F.lit(5)), ": ", 1), F.lit("&colon;"), F.lit(":"))).alias("role"),
            unescape(F.substr(p, F.instr(p, ": ") + 2)).alias("text"),
        ),
    )


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn into an example with all turns before it.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, and the trainable
    span ``loss_start`` and ``loss_length``.  Turns after the last reply come
    in one more example that trains nothing, so that no turn is lost.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated
    rows are turns of their own.  A null text or role counts as empty, and rows
    with a null ``conv_id`` form one conversation.  A conversation is put
    together in one task, as each of its examples holds it from the start.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.col("turns")
    is_reply = lambda i: F.get(turns, i)["role"] == "assistant"
    last = F.size(turns) - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: is_reply(i) | (i == last))
    reply = F.get("written", F.col("at"))
    before = F.array_join(F.slice("written", F.lit(1), F.col("at")), "")
    # The reply's text lies between its header and the closing mark.
    head = F.length(F.lit(_OPEN + "assistant: "))
    return (
        conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("written", F.transform("turns", lambda t: format_turn(t["role"], t["text"])))
        .select("conv_id", "written", F.posexplode(F.transform(ends, lambda i: F.struct(i.alias("at"), is_reply(i).alias("trains")))).alias("example", "end"))
        .select("conv_id", "example", "written", "end.at", "end.trains")
        .select("conv_id", "example", before.alias("before"), reply.alias("reply"), "trains")
        .select(
            "conv_id",
            "example",
            F.concat("before", "reply").alias("formatted"),
            F.when(F.col("trains"), F.length("before") + head).otherwise(0).alias("loss_start"),
            F.when(F.col("trains"), F.length("reply") - head - len(_CLOSE)).otherwise(0).alias("loss_length"),
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say when read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (all trainable text,
    unescaped, in order), and ``formatted_chars`` over all examples.
    """
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    one = F.struct("example", trained.alias("text"))
    said = F.transform(parse_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        examples.groupBy("conv_id").agg(
            F.max_by("formatted", "example").alias("whole"),
            F.array_join(F.transform(F.sort_array(F.collect_list(one)), lambda e: e["text"]), "").alias("trained"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size(said).cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
