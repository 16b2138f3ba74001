"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import Workspace

QUOTE_MARKS = r"^(?:\x20?>)++"      # possessive, or a long row of marks would overflow the stack
PARTS = 1024                   # ranges of message ids, so that a line everybody uses is not one task's work


def _normal(line: Column) -> Column:
    """Text of a line without quote marks, case and extra space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"[\s\p{Z}]+", " "))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Every line with text of every message: message_id, level (0 for the author's own) and passage, a hash of its text."""
    lines = messages.select("message_id", F.explode(F.split("text", "\r?\n")).alias("line"))
    level = F.length(F.regexp_replace(F.regexp_extract("line", QUOTE_MARKS, 0), "[^>]", ""))
    return lines.select("message_id", level.alias("level"), _normal(F.col("line")).alias("said")).where("said <> ''").select(
        "message_id", "level", F.xxhash64("said").alias("passage")
    )


def without_quotes(text: Column) -> Column:
    """The author's own lines."""
    own = F.filter(F.split(text, "\r?\n"), lambda line: ~line.rlike(QUOTE_MARKS))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _last_speakers(lines: DataFrame) -> DataFrame:
    """For every quoted line the last message before its quoter that says it, and how many say it at all."""
    low, high = lines.agg(F.min("message_id"), F.max("message_id")).first()
    width = ((high or 0) - (low or 0)) // PARTS + 1
    lines = lines.distinct().withColumn("part", F.floor((F.col("message_id") - F.lit(low or 0)) / width))
    speaker = F.when(F.col("level") == 0, F.col("message_id"))
    earlier = Window.partitionBy("passage", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    passage = Window.partitionBy("passage")
    parts = lines.groupBy("passage", "part").agg(F.max(speaker).alias("last"), F.count(speaker).alias("said")).select(
        "passage", "part", F.sum("said").over(passage).alias("speakers"),
        F.max("last").over(passage.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("last_before_part"),
    )
    near = lines.withColumn("last", F.max(speaker).over(earlier)).where("level > 0")
    return near.join(parts, ["passage", "part"]).select(
        "message_id", "level", "speakers", F.coalesce("last", "last_before_part").alias("reply_to")
    ).where("reply_to IS NOT NULL")


def link_replies(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from messages (message_id, role, text) in which replies quote what they answer.

    Lines may be quoted at several levels. A quoted line points to the last message before the
    reply, by id, that says it itself; that message is joined by a hash of the normalised line.
    The lowest level that points to any message decides, so where the answered message is missing,
    the reply is linked to the nearest older one that it quotes. When lines of that level point to
    different messages, the line said by the fewest messages decides, then the later message, so
    phrases that everybody uses don't join strangers.

    Returns all input columns with text reduced to the author's own lines, reply_to (the answered
    message, the nearest older one or null), conversation_id (its first message) and depth (replies before it, 0 for the
    first message). Ordering a conversation by depth, then message_id, gives it in reply order.
    Null texts stay null. Messages with a null id are conversations of their own with a null
    conversation_id. Rows that share an id are one message. Input columns named like the results are replaced.
    """
    work = Workspace(messages.sparkSession, "quotes")
    lines = work.keep(quoted_lines(messages.where("message_id IS NOT NULL")))
    nearest = F.min(F.struct("level", "speakers", (-F.col("reply_to")).alias("back")))["back"]
    replies = work.keep(_last_speakers(lines).groupBy("message_id").agg((-nearest).alias("reply_to")))

    # Follow replies to their first message, doubling the distance in every round; only paths that go on are moved.
    repliers = replies.select(F.col("message_id").alias("reached"), F.lit(True).alias("replies"))
    paths = work.keep(replies.withColumnRenamed("reply_to", "reached").join(repliers, "reached", "left").select(
        "message_id", "reached", F.lit(1).cast("long").alias("depth"), F.col("replies").isNull().alias("ended")
    ))
    ended, going = paths.where("ended"), paths.where("NOT ended")
    while not going.isEmpty():
        further = ended.union(going).select(
            F.col("message_id").alias("reached"), F.col("reached").alias("next"), F.col("depth").alias("more"), "ended"
        )
        moved = work.keep(going.drop("ended").join(further, "reached").select(
            "message_id", F.col("next").alias("reached"), (F.col("depth") + F.col("more")).alias("depth"), "ended"
        ))
        ended, going = ended.union(moved.where("ended")), moved.where("NOT ended")
    found = replies.join(ended.select("message_id", "reached", "depth"), "message_id")
    kept = [F.col(f"message.`{c}`") for c in messages.columns if c not in ("reply_to", "conversation_id", "depth", "text")]
    joined = messages.alias("message").join(found.alias("found"), F.col("message.message_id") == F.col("found.message_id"), "left")
    return joined.select(
        *kept, without_quotes(F.col("message.text")).alias("text"), "found.reply_to",
        F.coalesce("found.reached", "message.message_id").alias("conversation_id"), F.coalesce("found.depth", F.lit(0)).alias("depth"),
    )
