"""Conversations from messages that quote what they answer, as mail does.

Lines that begin with ``>`` are quotes, and each further ``>`` is one level deeper.
Consecutive lines of one level form a passage. Quoted passages, their sentences and
lines are looked up, by the hash of their letters and digits, among those that
messages of the same thread wrote themselves. The message that holds most of what the
first level quotes is the one answered. Following these links gives each
conversation's first message and the depth of each reply; the quotes are then
dropped. Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import stored

MARKS = r"'^(\\s*>)+'"
#: Between two sentences: white space after a closing mark, or an empty line.
SENTENCE_ENDS = r"(?<=[.!?…])\s+|(?<=[。！？])|\n\s*\n"


def parsed_lines(text_col: str) -> F.Column:
    """Quote level and words of each line of a text."""
    return F.expr(rf"""transform(split(coalesce(`{text_col}`, ''), '\n'), l -> struct(
        length(regexp_replace(regexp_substr(l, {MARKS}), '[^>]', '')) as level,
        regexp_replace(l, {MARKS}, '') as body))""")


def passages(text_col: str) -> F.Column:
    """Quote level and lines of each run of lines that have the same level."""
    def runs(lines: F.Column) -> F.Column:
        def level(i: F.Column) -> F.Column:
            return F.coalesce(F.get(lines, i)["level"], F.lit(0))

        def run(starts: F.Column, at: F.Column, i: F.Column) -> F.Column:
            held = F.slice(lines, at + 1, F.coalesce(F.get(starts, i + 1), F.size(lines)) - at)
            return F.struct(level(at).alias("level"), F.transform(held, lambda x: x["body"]).alias("lines"))

        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (level(i) != level(i - 1)))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda at, i: run(s, at, i)))[0]

    # transform(array(x), y -> ...)[0] computes x once, however often y is used.
    return F.transform(F.array(parsed_lines(text_col)), runs)[0]


def normalised(text: F.Column) -> F.Column:
    """Letters and digits without case, so that it does not matter where lines were wrapped."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def message_parts(messages: DataFrame) -> DataFrame:
    """Quote level and hash of each passage of a message, and of its sentences, pairs of sentences and lines."""
    runs = messages.select("thread", "id", "place", F.explode(passages("text")).alias("run"))
    runs = runs.select("thread", "id", "place", "run.level", "run.lines").withColumn("whole", F.array_join("lines", "\n"))
    runs = runs.withColumn("sentences", F.filter(F.transform(F.split("whole", SENTENCE_ENDS), normalised), lambda x: x != ""))
    pairs = F.transform("sentences", lambda x, i: F.concat(x, F.get("sentences", i + 1)))
    parts = F.concat("sentences", pairs, F.transform("lines", normalised), F.array(normalised(F.col("whole"))))
    parts = runs.select("thread", "id", "place", "level", F.explode(parts).alias("part")).where("part != ''")
    return parts.select("thread", "id", "place", "level", F.unhex(F.sha2("part", 256)).alias("hash")).distinct()


def reply_links(messages: DataFrame) -> DataFrame:
    """``id``, ``reply_to`` from ``thread``, ``id``, ``place`` and ``text``."""
    parts = stored(message_parts(messages), "message-parts")
    own, quoted = parts.where("level = 0"), parts.where("level > 0")
    # One holder for each part, so that a part which many messages share leads to one of them. What is quoted from a
    # message was first written by it or before it: if anything in the quote is its own, it is among these holders.
    first = stored(own.groupBy("thread", "hash").agg(F.min(F.struct("place", "id")).alias("holder")), "first-holders")
    found = (quoted.join(first, ["thread", "hash"]).where("holder.place < place")
             .groupBy("id", "level").agg(F.collect_set("holder").alias("holders")))
    nearest = stored(found.groupBy("id").agg(F.min(F.struct("level", "holders")).alias("nearest"))
                     .select("id", "nearest.level", "nearest.holders"), "nearest-holders")
    # Of several holders, the one that wrote most of the quote is answered, whoever wrote it first.
    several = nearest.where("size(holders) > 1").select("id", "level", F.explode("holders").alias("holder"))
    held = (quoted.select("thread", "hash", "id", "level").join(several, ["id", "level"])
            .join(own.select("thread", "hash", F.struct("place", "id").alias("holder")), ["thread", "hash", "holder"],
                  "left_semi"))
    best = (held.groupBy("id", "holder").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("id").agg(F.max(F.struct("n", "holder")).alias("best")).select("id", "best.holder"))
    only = nearest.where("size(holders) = 1").select("id", F.col("holders")[0].alias("holder"))
    return only.unionByName(best).select("id", F.col("holder.id").alias("reply_to"))


def with_roots(links: DataFrame) -> DataFrame:
    """Adds ``root`` and ``depth``, doubling the steps to the ancestor known so far in each round."""
    paths = stored(links.select("id", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth")), "paths")
    while True:
        above = paths.select(F.col("id").alias("above"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further = paths.join(above, F.col("root") == F.col("above"), "left")
        further = stored(further.select("id", "reply_to", F.coalesce("next", "root").alias("root"),
                                        (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                        F.col("next").isNotNull().alias("moved")), "paths")
        if further.where("moved").isEmpty():
            return further.drop("moved")
        paths = further.drop("moved")


def conversations(messages: DataFrame, id_col: str, text_col: str, role_col: str, place_col: str,
                  thread_col: str | None = None) -> DataFrame:
    """Each message without its quotes, and where it stands in its conversation.

    ``thread_col`` names what surely separates conversations, such as a list or mailbox; without it all messages
    are searched. ``place_col`` is the order of sending: only earlier messages are answered. Returns ``id``,
    ``role``, ``reply_to``, ``root``, ``depth`` (0 for a first message), ``text`` and ``formatted``, the chat turn. Sorted
    by root, depth and id, replies follow what they answer. If nothing of the first quoted level is found, the
    next level decides. A quote of which each part was written before counts as an earlier message's. Missing texts are empty;
    a missing role is ``user``. Messages without an id or place stand alone, and repeated rows stay.
    """
    thread = F.lit("") if thread_col is None else F.coalesce(F.col(thread_col).cast("string"), F.lit(""))
    messages = messages.select(thread.alias("thread"), F.col(id_col).alias("id"), F.col(place_col).alias("place"),
                               F.coalesce(role_col, F.lit("user")).alias("role"), F.col(text_col).alias("text"))
    known = messages.where("id is not null and place is not null")
    paths = with_roots(reply_links(known))
    own = F.filter(parsed_lines("text"), lambda x: F.coalesce(x["level"], F.lit(0)) == 0)
    text = F.trim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"))
    return (messages.withColumn("text", text).join(paths, "id", "left")
            .select("id", "role", "reply_to", F.coalesce("root", "id").alias("root"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), "text",
                    F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")).alias("formatted")))
