"""Chat logs to training text, with a loss mask and an exact way back.

A log is a series of events. Folding keeps, for each message, what was written
since its last start, edit or regeneration, streamed pieces in order. Rendering
marks every message with the template's control strings; the same strings inside
a text get a backslash in front (one more than they have), so that reading the
result back gives the texts unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Role, what opens a message and what closes it. The last entry is for every other role, named in a first line.
MARKS = (("assistant", "<s>", "</s>"), ("user", "[INST]", "[/INST]"), (None, "[TURN]", "[/TURN]"))
CONTROL = r"</?s>|\[/?INST\]|\[/?TURN\]"
MESSAGE = r"(?s)(?:<s>|\[INST\]|\[TURN\]) .*? (?:</s>|\[/INST\]|\[/TURN\])"


def turn_events(turns: DataFrame) -> DataFrame:
    """Whole messages as events, one per row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns that share a number follow each other by role and text; none is lost.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", order.alias("seq"), order.alias("message"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event logs: ``conv_id``, ``message``, ``role``, ``text``.

    ``kind`` is ``message`` (starts one), ``delta`` (adds text), ``edit``
    (replaces the text) or ``regenerate`` (drops it; deltas may follow). Events
    apply by ``seq``, ties by text. A NULL text adds nothing. A message takes
    the first role its events name; without one it has an empty role.
    """
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    piece = F.struct("seq", (F.col("kind") == "delta").alias("added"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        restart.alias("since"), F.array_sort(F.collect_list(piece)).alias("pieces"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role")
    )
    current = F.filter("pieces", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(current, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    The spans (``start`` from 0 and ``length``, in characters of ``formatted``)
    cover the assistant's texts without their marks.
    """
    named = F.concat(F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\n"), "text")
    body = _escaped(F.when(F.col("role").isin("assistant", "user"), F.col("text")).otherwise(named))
    opening, closing = (_by_role(F.col("role"), i) for i in (1, 2))
    written = messages.withColumn("body", body).withColumn("segment", F.concat(opening, F.lit(" "), "body", F.lit(" "), closing))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("segment")).over(before), F.lit(0)) + F.length(opening) + 1
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").alias("length")))
    parts = written.select("conv_id", "message", "segment", span.alias("span")).groupBy("conv_id")
    sorted_parts = parts.agg(F.array_sort(F.collect_list(F.struct("message", "segment", "span"))).alias("parts"))
    return sorted_parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["segment"]), "").alias("formatted"),
        F.filter(F.transform("parts", lambda p: p["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_back(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of ``role`` and ``text``."""

    def message(segment: Column) -> Column:
        role = F.lit(None).cast("string")
        body = None
        for name, opening, closing in reversed(MARKS):
            inner = F.substring(segment, F.lit(len(opening) + 2), F.length(segment) - len(opening) - len(closing) - 2)
            starts = segment.startswith(opening)
            role = F.when(starts, F.lit(name)).otherwise(role)
            body = inner if body is None else F.when(starts, inner).otherwise(body)
        text = unescaped(body)
        line = F.regexp_extract(text, r"^([^\n]*)\n", 1)
        own = F.regexp_replace(F.regexp_replace(line, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(F.coalesce(role, own).alias("role"), F.when(role.isNull(), F.substring(text, F.length(line) + 2, F.length(text))).otherwise(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(MESSAGE), F.lit(0)), message)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render a table of turns; see ``turn_events``, ``fold_events`` and ``render``.

    Other columns are ignored, a NULL ``conv_id`` is a conversation like any
    other, and an empty table gives no rows.
    """
    return render(fold_events(turn_events(turns)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what reading the result back gives.

    ``turns_sha256`` covers role, line break, text and line break of each
    message, ``loss_sha256`` all text under the loss mask.
    """
    trained = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "")
    read = format_conversations(turns).select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), trained.alias("trained"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _by_role(role: Column, part: int) -> Column:
    out = F.lit(MARKS[-1][part])
    for entry in MARKS[:-1]:
        out = F.when(role == entry[0], F.lit(entry[part])).otherwise(out)
    return out


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*)({CONTROL})", r"\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*)({CONTROL})", "$1$2")
