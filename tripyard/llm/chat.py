"""Chat formatting from an event log.

A conversation is logged as events: whole messages, streamed deltas, edits and regenerations. Events are put in
order within each conversation and turn and folded into the final messages; those are rendered with markers around
each turn, together with a loss mask that covers what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """Put a backslash into every turn marker inside a text, and one more into those that have some already."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def folded(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per final message: ``conv_id, turn, part, role, text``.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. In the order of ``seq``, a ``message`` opens a message
    in its turn, a ``delta`` adds text to it, an ``edit`` replaces its text and a ``regenerate`` starts its text
    anew, keeping only what follows. A turn with several ``message`` events has as many messages (``part`` counts
    them); events before the first one make up a message of their own. Null texts are empty. Events with equal
    ``seq`` are taken by kind (messages first), role and text, nulls first. A null ``conv_id`` or ``turn`` is a
    value like any other.
    """
    opens = F.col("kind").eqNullSafe("message")
    order = ["seq", F.when(opens, 0).otherwise(1), "role", "text"]
    so_far = Window.partitionBy("conv_id", "turn").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    restarts = F.col("kind").isin("message", "edit", "regenerate")
    drafts = (
        events.select("conv_id", "turn", "seq", "kind", "role", "text")
        .withColumn("part", F.count(F.when(opens, 1)).over(so_far))
        .withColumn("draft", F.count(F.when(restarts, 1)).over(so_far))
        .withColumn("place", F.row_number().over(so_far))
        .groupBy("conv_id", "turn", "part", "draft")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("text", F.lit("")).alias("text")))).alias("texts"),
            F.min_by("role", "place").alias("role"), F.min("place").alias("first"),
        )
    )
    return drafts.groupBy("conv_id", "turn", "part").agg(
        F.min_by("role", "first").alias("role"),
        F.array_join(F.max_by("texts.text", "draft"), "").alias("text"),
    )


def formatted(events: DataFrame) -> DataFrame:
    """Render every conversation of an event log: ``conv_id, formatted, loss``.

    Each turn reads ``<turn ROLE>``, a line end, the text, ``</turn>`` and a line end. Markers inside texts are
    escaped reversibly and roles are URL-encoded (a null role is empty), so the turns can be read back exactly.
    ``loss`` has one entry per turn: where in the turn the text to train on starts, and how many characters it has
    (none unless the role is ``assistant``).
    """
    head = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    turns = folded(events).select(
        "conv_id", "turn", "part", "role", head.alias("head"), escaped(F.col("text")).alias("body")
    ).select(
        "conv_id", "turn", "part", F.concat("head", "body", F.lit(TURN_END)).alias("rendered"),
        F.length("head").alias("start"),
        F.when(F.col("role") == "assistant", F.length("body")).otherwise(0).alias("chars"),
    )
    return turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "part", "rendered", "start", "chars"))).alias("turns")
    ).select(
        "conv_id", F.array_join("turns.rendered", "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t["start"].alias("start"), t["chars"].alias("chars"))).alias("loss"),
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations: ``conv_id, formatted, turns``, a turn being ``role, text, trained``.

    ``trained`` is the text that the loss mask covers, cut out of the formatted turn by the mask alone.
    """
    rendered = F.filter(F.split("formatted", f"(?<={TURN_END})"), lambda turn: turn != "")

    def turn(pair: Column) -> Column:
        line_end = F.locate(">\n", pair["rendered"])
        role = F.url_decode(F.substring(pair["rendered"], 7, line_end - 7))
        body = F.substring(
            pair["rendered"], line_end + 2, F.length(pair["rendered"]) - line_end - 1 - len(TURN_END)
        )
        trained = F.substring(pair["rendered"], pair["loss"]["start"] + 1, pair["loss"]["chars"])
        return F.struct(
            role.alias("role"), unescaped(body).alias("text"), unescaped(trained).alias("trained")
        )

    pairs = F.arrays_zip(rendered.alias("rendered"), F.col("loss"))
    return conversations.withColumn("pairs", pairs).select(
        "conv_id", "formatted", F.transform("pairs", turn).alias("turns")
    )
