"""Chat formatting: rebuild conversations from an event log and render them for training.

A conversation is logged as events: messages open, streamed deltas append to
them, edits replace their text, and a regeneration discards a message and all
that followed it.  Events are partitioned by conversation, sorted by sequence
number and folded into the final messages, which a template then renders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
# Strings that chat templates give a meaning.  None holds "<", "[" or "\" after
# its first character, so marking one never changes another.
AFTER_ANGLE, AFTER_BRACKET = r"(?=/?s>|\|\w+\|>)", r"(?=/?INST\])"


def escape(text: Column) -> Column:
    r"""Mark control strings inside a text: ``</s>`` becomes ``<\/s>``, ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(
        text, rf"(<\\*){AFTER_ANGLE}|(\[\\*){AFTER_BRACKET}", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(
        text, rf"(<\\*)\\{AFTER_ANGLE}|(\[\\*)\\{AFTER_BRACKET}", "$1$2")


def events_of_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text") -> DataFrame:
    """Finished turns as events, one opening event each.

    Turns are ordered by number, nulls first; equal numbers by role and text.
    Repeated rows are separate messages.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    return turns.select(F.col(conversation).alias("conversation"),
                        F.row_number().over(order).cast("long").alias("message"),
                        F.row_number().over(order).cast("long").alias("seq"),
                        F.lit("start").alias("kind"), F.col(role).alias("role"),
                        F.col(text).alias("text"))


def fold_events(events: DataFrame) -> DataFrame:
    """``(conversation, turns)``: the final messages as an array of ``role`` and ``text``, in order.

    ``events`` has ``conversation``, ``message`` (its place), ``seq``, ``kind``
    (``start``, ``delta``, ``edit`` or ``regenerate``), ``role`` and ``text``.
    An edit replaces what its message held; a regenerate event does too, and
    also removes every later message begun before it.  What still arrives for
    a removed message is dropped, until a start or regenerate event opens it
    again.  Null roles and texts are empty; a message takes the latest role
    that its events name.
    """
    message = Window.partitionBy("conversation", "message")
    before = (Window.partitionBy("conversation").orderBy("message")
              .rangeBetween(Window.unboundedPreceding, -1))

    def last(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("seq")))

    opens = F.col("kind").isin("start", "regenerate") | (F.col("seq") == F.min("seq").over(message))
    marked = events.select(
        "conversation", "message", "seq", "text", opens.alias("_opens"), last("regenerate").over(before).alias("_removed"),
        F.greatest(last("regenerate").over(message), last("edit").over(message)).alias("_rewritten"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message).alias("_role"))
    after_removal = F.coalesce(F.col("seq") > F.col("_removed"), F.lit(True))
    opened = F.min(F.when(F.col("_opens") & after_removal, F.col("seq"))).over(message)
    live = marked.withColumn("_opened", opened).where(
        F.col("_opened").isNotNull() & (F.col("seq") >= F.greatest("_opened", "_rewritten")))
    messages = live.groupBy("conversation", "message").agg(
        F.coalesce(F.first("_role"), F.lit("")).alias("role"),
        F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
        .alias("parts"))
    folded = messages.select("conversation", F.struct(
        "message", "role", F.array_join(F.col("parts.text"), "").alias("text")).alias("turn"))
    return folded.groupBy("conversation").agg(F.transform(
        F.array_sort(F.collect_list("turn")),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def render(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Adds ``segments``: pieces of text with a flag ``loss``; joined, they are the formatted text.

    Only the texts of ``learn_from`` carry the loss; turn marks never do.
    """
    def turn(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEWLINE))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                       piece(escape(t["text"]), t["role"] == learn_from),
                       piece(F.lit(END + "\n"), F.lit(False)))

    return conversations.withColumn("segments", F.flatten(F.transform("turns", turn)))


def formatted(segments: Column) -> Column:
    """The training text of a rendered conversation."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """What the loss covers, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The turns of a formatted text, as :func:`fold_events` gave them."""
    turns = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, i: i > 0)
    closing = len(END) + 1

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        body = F.substring(t, F.length(role) + 2, F.length(t) - F.length(role) - 1 - closing)
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
                        unescape(body).alias("text"))

    return F.transform(turns, turn)
