"""Conversations from mail-like messages, linked by what they quote.

Quoted lines carry one ``>`` per level.  Passages, which are whole runs of lines of
a level, their paragraphs and single lines, are normalised and hashed, and quoted
ones meet the messages that wrote them.  The passages that the fewest earlier
messages have decide which one a message answers, so greetings and signatures do
not outvote a sentence of its own.  Following these links to
their start gives the conversations, in reply order and without the quotes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.common import written
from salesframe.session import ship_package


def quote_level(line: str) -> tuple[int, str]:
    """How deep a line is quoted, and the line without its marks."""
    level, rest = 0, line.lstrip()
    while rest.startswith(">"):
        level, rest = level + 1, rest[1:].lstrip()
    return (level, rest) if level else (0, line)


def passage_hash(line: str) -> int:
    """Hash of a line or several without regard to case and white space."""
    value = xxhash.xxh64_intdigest("".join(line.casefold().split()))
    return value - (1 << 64) if value >> 63 else value


def passages_of(lines: list[tuple[int, str]]) -> list[tuple[int, int]]:
    """Level and hash of every run of lines of one level, of its paragraphs and of its lines."""
    filled = [(level, line) for level, line in lines if line.strip()]
    found = {(level, passage_hash(line)) for level, line in filled}
    for part, key in ((filled, lambda one: one[0]), (lines, lambda one: (one[0], not one[1].strip()))):
        for _, run in groupby(part, key):
            run = list(run)
            if len(run) > 1 and run[0][1].strip():
                found.add((run[0][0], passage_hash("".join(line for _, line in run))))
    return sorted(found)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Add own (text without quotes) and passages (level, hash) to ``messages`` (text)."""
    ship_package(messages.sparkSession)

    @F.pandas_udf("own string, passages array<struct<level: int, passage: bigint>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                lines = [quote_level(line) for line in (text or "").split("\n")]
                own = "\n".join(line for level, line in lines if not level).strip()
                rows.append((own, passages_of(lines)))
            yield pd.DataFrame(rows, columns=["own", "passages"])

    return messages.withColumn("parsed", parse("text")).select(*[c for c in messages.columns if c != "text"], "parsed.*")


def reply_links(parsed: DataFrame) -> DataFrame:
    """(thread, message, parent) for every message that quotes an earlier one."""
    passages = parsed.select("thread", "message", F.explode("passages").alias("p")).select("thread", "message", "p.*") \
        .where("level < 2 and thread is not null and message is not null")
    places = passages.repartition("thread", "passage").groupBy("thread", "passage", "message") \
        .agg(F.max(F.when(F.col("level") == 0, F.col("message"))).alias("author"), F.max("level").alias("quoted"))
    # Of several earlier authors of a passage the latest is the one quoted; one
    # candidate per quoted passage, however many messages share it.
    earlier = Window.partitionBy("thread", "passage").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    return places.select("thread", "message", "quoted", F.max("author").over(earlier).alias("parent"), F.count("author").over(earlier).alias("authors")) \
        .where("quoted = 1 and parent is not null") \
        .groupBy("thread", "message", "parent", "authors").agg(F.count("*").alias("passages")) \
        .groupBy("thread", "message").agg(F.max(F.struct(-F.col("authors"), "passages", "parent")).alias("best")) \
        .select("thread", "message", F.col("best.parent").alias("parent"))


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations of ``messages`` (thread, message, role, text; bigint ids).

    Messages link within a thread, for example a mailing list, and to lesser ids
    only.  Returns thread, conversation (its first message), depth (replies since
    then; the order), message, parent (null at the start), role and text without
    quotes.  A message that quotes nothing known starts a conversation.  Rows
    without a thread or message id are conversations of their own.  Of rows with
    equal ids each one is returned.  A null text is an empty one.
    """
    parsed = written(parsed_messages(messages.select("thread", "message", "role", "text")), "parsed-messages")
    links = written(reply_links(parsed), "reply-links")
    # Each round doubles how far back a message sees: top is depth replies before it.
    seen = links.select("thread", "message", F.col("parent").alias("top"), F.lit(1).cast("bigint").alias("depth"))
    open_links = seen
    while not open_links.isEmpty():
        further = seen.select("thread", F.col("message").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = written(seen.join(further, ["thread", "top"], "left"), "reply-depths")
        seen = joined.select("thread", "message", F.coalesce("next", "top").alias("top"),
                             (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        open_links = joined.where("next is not null")
    placed = seen.join(links, ["thread", "message"])
    return parsed.join(placed, ["thread", "message"], "left") \
        .select("thread", F.coalesce("top", "message").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"),
                "message", "parent", "role", F.col("own").alias("text"))
