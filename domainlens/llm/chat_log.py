"""Final conversations from their event logs, rendered for training.

Chat services store what happened rather than the outcome: answers arrive in
small pieces, messages are edited, answers are generated anew. ``fold_events``
replays such a log; ``render_conversations`` writes each conversation in a
template with marks between turns and says which parts a model is trained on;
``read_turns`` reads the turns back.

Texts may themselves hold control strings, such as the marks of this or of
another common template. These get a backslash after their first character
(one more, where there are some already), so no text can pretend to be a mark,
and reading takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, INNER, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Starts of marks like <|...|>, and the marks <s>, </s>, [INST] and [/INST], each with the backslashes that were put in.
_PLAIN = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column | str) -> Column:
    """The text with every control string made harmless."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column | str) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of all conversations: ``conv_id``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (which message it is about), ``event``, ``role`` and ``text``:

    * ``delta`` (or null) adds its text to the message;
    * ``edit`` puts its text in place of all the message said so far;
    * ``regenerate`` empties the message; the new answer follows as deltas.

    Messages stand in the order of their first event (``place``) and have the
    role of their last one. An event delivered twice counts once. Events of
    equal ``seq`` are taken by kind, then by text. Null texts and roles are
    empty; null ids are ids of their own; an empty log gives no rows.

    What an edit or a regeneration made void is dropped before the rest of a
    message is put together, so a message costs no more than it finally says.
    """
    kind, empty = F.coalesce("event", F.lit("delta")), F.lit("")
    words = F.when(kind == "regenerate", empty).otherwise(F.coalesce("text", empty))
    order = F.struct("seq", kind.alias("event"), words.alias("text"), F.coalesce("role", empty).alias("role"))
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(kind.isin("edit", "regenerate"), order)).over(message)
    log = events.select("conv_id", "message", order.alias("at"), restart.alias("restart"), F.min("seq").over(message).alias("place"))
    valid = log.where(F.col("restart").isNull() | (F.col("at") >= F.col("restart")))
    parts = F.array_sort(F.collect_set("at"))
    folded = valid.groupBy("conv_id", "message", "place").agg(parts.alias("parts"))
    text = F.array_join(F.col("parts.text"), "")
    return folded.select("conv_id", "place", F.element_at("parts", -1)["role"].alias("role"), text.alias("text"))


def render_conversations(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``segments`` are pieces of text with the flag ``loss``, true for what
    ``trained`` says; joined they are ``formatted``. Messages come from
    ``fold_events``; those of equal ``place`` are taken by role and text.
    """
    safe = messages.select("conv_id", "place", "role", escape("role").alias("name"), escape("text").alias("text"))
    turns = safe.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "name"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), turn["name"], F.lit(INNER))
        return F.array(segment(head, F.lit(False)), segment(turn["text"], turn["role"] == trained), segment(F.lit(CLOSE), F.lit(False)))

    rendered = turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return rendered.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    closed = F.split(formatted, CLOSE.replace("|", r"\|"), -1)

    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, INNER, 1), F.lit(OPEN), F.lit(""))
        return F.struct(unescape(role).alias("role"), unescape(F.substring_index(part, INNER, -1)).alias("text"))

    return F.transform(F.slice(closed, F.lit(1), F.size(closed) - 1), turn)


def trained_text(segments: Column | str) -> Column:
    """All text under the loss mask as its authors wrote it, joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
