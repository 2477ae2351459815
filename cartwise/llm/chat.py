"""Chat transcripts rebuilt from event logs and rendered as training text.

A log holds one row per event: a message begins, grows by deltas, is edited, or
is generated anew. Per conversation the events are put in sequence and reduced
to the final messages. The template writes each as ``<turn ROLE>TEXT</turn>``;
the control characters inside roles and texts are escaped, so no text can open
or close a turn and every formatted conversation reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control character and its escape, in the order of escaping.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
TURN = r"<turn ([^<>]*)>([^<>]*)</turn>"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Reduce events (conv_id, seq, message, kind, role, text) to the messages that stand.

    Kinds: ``message`` and ``delta`` add text, ``edit`` replaces the message's
    text so far, ``regenerate`` does too and discards all later messages written
    before it. A null text counts as empty. Returns conv_id, message, role, text.
    """
    after = Window.partitionBy("conv_id").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    later = Window.partitionBy("conv_id", "message").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    cut = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(after)
    replaced = F.max(F.col("kind").isin("edit", "regenerate")).over(later)
    standing = (events.withColumns({"cut": cut, "replaced": replaced})
                .where((F.col("cut").isNull() | (F.col("cut") >= F.col("message"))) & ~F.coalesce("replaced", F.lit(False))))
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return (standing.groupBy("conv_id", "message").agg(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
                                                       pieces.alias("pieces"))
            .select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text")))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Render each conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` holds the [start, end) code points of the texts to learn from.
    """
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    head, body = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")), escape(F.col("text"))
    written = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    piece = F.concat("head", "body", F.lit("</turn>"))
    start = F.coalesce(F.sum(F.length(piece).cast("long")).over(before), F.lit(0)) + F.length("head")
    placed = written.select("conv_id", "message", "role", piece.alias("piece"), start.alias("start"),
                            (start + F.length("body")).alias("end"))
    return (placed.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("message", "piece"))).alias("pieces"),
                 F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, F.struct("start", "end")))).alias("loss_spans"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    part = lambda k: F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k))
    return F.zip_with(part(1), part(2), lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order, nothing between them."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_events(conversations: DataFrame) -> DataFrame:
    """One event per stored turn; turns that share a number follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", F.row_number().over(order).alias("seq"), "role", "text") \
        .select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format stored conversations and summarize what reads back from the output.

    Takes conv_id, turn, role, text; returns conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars. Null texts and roles are empty;
    repeated rows are turns of their own.
    """
    output = format_conversations(final_messages(conversation_events(conversations)))
    read = output.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                         read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
