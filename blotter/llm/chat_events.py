"""Chat transcripts from an event log, rendered as training text with a loss mask.

A chat service logs what happened, not what was finally said: answers arrive as
streamed pieces, users edit messages, answers are generated again. The log is
folded message by message into final texts, and each conversation becomes one
text whose assistant parts are marked as learnable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Events of a message, in order of ``seq``. ``delta`` appends its text; ``edit``
# replaces the text so far; ``regenerate`` discards it, and new pieces follow.
APPENDS, RESETS = ("delta",), ("edit", "regenerate")

# Control strings look like <|name|>. In a text, a backslash after "<" keeps
# "<|" from occurring; texts without "<|" or "<\...|" stay as they are.
TURN_END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, message, role, text.

    ``events`` holds conv_id, message, seq, kind, role and text. An event
    delivered twice (same conv_id, message and seq) counts once; of differing
    ones, the greatest counts. Null texts are empty, unknown kinds are ignored,
    and a message whose events hold no role gets an empty one. Events without
    conv_id or message are left out. Each message is folded on its own, so a
    conversation that holds much of the log is spread over many tasks.
    """
    event = F.struct("seq", F.col("kind").isin(*RESETS).alias("resets"), F.when(
        F.col("kind").isin("edit", *APPENDS), F.coalesce("text", F.lit(""))).otherwise("").alias("text"))
    folded = (events.where(F.col("conv_id").isNotNull() & F.col("message").isNotNull())
              .groupBy("conv_id", "message").agg(F.max("role").alias("role"), F.sort_array(F.collect_list(event)).alias("log")))
    once = folded.withColumn("log", F.filter("log", lambda e, i: ~F.coalesce(F.get("log", i + 1)["seq"].eqNullSafe(e["seq"]) & (i + 1 < F.size("log")), F.lit(False))))
    last_reset = F.greatest(F.array_position(F.reverse(F.transform("log", lambda e: e["resets"])), True), F.lit(0))
    live = F.when(last_reset > 0, F.slice("log", F.size("log") - last_reset.cast("int") + 1, F.greatest(last_reset.cast("int"), F.lit(1)))).otherwise(F.col("log"))
    return once.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                       F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def rendered(messages: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id and ``pieces``, an array of (text, loss).

    The pieces joined in order are the training text; those with ``loss`` are
    what a model learns to write. Messages are ordered by number.
    """
    head = F.struct(F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n")).alias("text"), F.lit(False).alias("loss"))
    body = F.struct(escaped(F.col("text")).alias("text"), F.col("role").isin(*learn_roles).alias("loss"))
    tail = F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss"))
    turns = messages.select("conv_id", F.struct("message", F.array(head, body, tail).alias("pieces")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list("turn"), lambda a, b: F.when(a["message"] < b["message"], -1).when(a["message"] > b["message"], 1).otherwise(0)),
        lambda t: t["pieces"])).alias("pieces"))


def training_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def turns_in(formatted: Column) -> Column:
    """The (role, text) pairs of a training text, read back from its marks alone."""
    blocks = F.array_remove(F.split(formatted, r"<\|end\|>\n"), "")
    return F.transform(blocks, lambda b: F.struct(
        unescaped(F.regexp_extract(b, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(b, r"(?s)^<\|.*?\|>\n", "")).alias("text")))


def summary(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learnable text, read back from the rendered form."""
    whole = conversations.select("conv_id", "pieces", training_text(F.col("pieces")).alias("formatted"))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    read = whole.select("conv_id", "formatted", turns_in(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold an event log and render it: conv_id and pieces."""
    return rendered(final_messages(events))
