"""Conversations rebuilt from messages that quote each other.

Replies in mail and forums repeat what they answer behind ``>`` marks, one more per round. The text at each quote level is
normalised and hashed, and joined to the messages that wrote it first, which tells what each message replies to.
Following the replies upwards gives the conversations, whose messages are returned without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import let, staged

_MARKS = r"^((?:>[ \t]?)*)"
#: The line by which mail programs introduce a quote.
_INTRODUCES = r"(?i)(wrote|writes|said|schrieb|a écrit|escribió)\s*:\s*$"


def _quoted_lines(text: Column) -> Column:
    """The lines of a text with their quote level, without marks and without lines that only introduce a quote."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("text"),
    ))
    return let(lines, lambda all_: F.filter(all_, lambda line, i: F.coalesce(
        ~line["text"].rlike(_INTRODUCES) | (F.get(all_, i + 1)["level"] <= line["level"]), F.lit(True)
    )))


def _passage(lines: Column, level: int) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"]), "\n")


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _keys(passage: Column, quoted_in_it: Column) -> Column:
    """What a passage is known by, best first: itself with what it quotes, itself, and each of its paragraphs."""
    key = lambda rank, text, *more: F.struct(F.lit(rank).alias("rank"), F.length(text).alias("size"), F.xxhash64(text, *more).alias("key"))
    paragraphs = F.transform(F.split(passage, r"\n\s*\n", -1), lambda p: _plain(p))
    whole = _plain(passage)
    return F.filter(
        F.concat(F.array(key(3, whole, _plain(quoted_in_it)), key(2, whole)), F.transform(paragraphs, lambda p: key(1, p))),
        lambda k: k["size"] > 0,
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id, sent, text, parent_id``: each message without quotes, and the one it replies to (null if none).

    ``messages`` has ``message_id``, ``text`` and ``sent``, which orders them. A quoted passage belongs to the earliest
    message that wrote it, the one with the smallest id among equals, so a phrase that many messages share gives each reply
    one link. A message only replies to earlier ones. Rows without an id are left out; a null text is empty.
    """
    parsed = messages.where(F.col("message_id").isNotNull()).select(
        "message_id", "sent", let(_quoted_lines(F.col("text")), lambda lines: F.struct(
            F.trim(_passage(lines, 0), F.lit(" \t\r\n")).alias("text"),
            _keys(_passage(lines, 0), _passage(lines, 1)).alias("wrote"),
            _keys(_passage(lines, 1), _passage(lines, 2)).alias("quotes"),
        )).alias("p"),
    ).select("message_id", "sent", "p.*")
    parsed = staged(parsed, "quotations")
    first = (
        parsed.select("message_id", "sent", F.explode("wrote").alias("k")).groupBy("k.rank", "k.key")
        .agg(F.min(F.struct("sent", "message_id")).alias("by"))
    )
    parents = (
        parsed.select("message_id", "sent", F.explode("quotes").alias("k")).select("message_id", "sent", "k.*")
        .join(first, ["rank", "key"]).where(F.col("by.sent") < F.col("sent"))
        .groupBy("message_id").agg(F.max(F.struct("rank", "size", F.col("by.message_id").alias("parent_id"))).alias("best"))
        .select("message_id", "best.parent_id")
    )
    return parsed.select("message_id", "sent", "text").join(parents, "message_id", "left")


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, text`` in reply order: every message after the one it answers.

    A conversation is named after its first message; ``depth`` counts the replies from there. The way up is followed in
    doubling steps, so long threads take few rounds."""
    linked = staged(link_replies(messages), "quotations-linked")
    up = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                       F.col("parent_id").isNotNull().cast("long").alias("depth")).distinct()
    while True:
        up = staged(up, "quotations-threads")
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        if up.join(above, "top").where(F.col("more") > 0).isEmpty():
            break
        up = up.join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    return (
        linked.join(up, "message_id").select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
        .orderBy("conversation_id", "depth", "message_id")
    )
