"""Chat transcripts as training text that can be read back without loss.

A turn is rendered as

    ### <role>: <text>
    </turn>

Headers and end marks are control strings.  Text that contains one would be
misread, so rendering is checked by reading it back with the same parser: where
the turn does not come back as it was, a backslash goes before each control
string in its text.  The parser takes a control string after a backslash for
text and drops that backslash.  The finished conversation is read back once
more as a whole, and one that differs from its turns stops the job.

Roles are written URL-encoded, so any role can be told from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"
HEADER = "### [A-Za-z0-9_.*+%-]*: "
CONTROL = f"(?:{END}|{HEADER})"
#: Where one turn stops and the next starts: at an end mark or before a header, unless escaped.
BOUNDARY = rf"\n?(?<!\\){END}\n?|(?<!\\)(?={HEADER})"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def parse(formatted: Column) -> Column:
    """The turns of a rendered text as an array of (role, text)."""

    def turn(block: Column) -> Column:
        role = F.regexp_extract(block, f"^### ([^:]*): ", 1)
        text = block.substr(F.length(role) + F.lit(len("### : ") + 1), F.length(block))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, BOUNDARY, -1), lambda block: block != ""), turn)


def format_chats(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(key, formatted, loss_mask, source) per conversation of ``turns``.

    ``loss_mask`` lists the parts of ``formatted`` to learn from, the texts of
    the assistant, as (start, length) in characters.  ``source`` holds the
    (role, text) pairs as given.  Turns follow ``order``, nulls first, and where that ties
    role and text.  Null roles and texts count as empty; repeated rows stay.
    An empty table has no conversations.  Other columns play no part.

    A conversation is one string, so it has to fit into one row.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(order).alias("order"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    head = F.concat(F.lit("### "), F.url_encode("role"), F.lit(": "))
    tail = F.lit(f"\n{END}\n")
    same = parse(F.concat(head, "text", tail)) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("head", head).withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("block", F.concat("head", "body", tail))
    before = Window.partitionBy("key").orderBy("order", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("block")).over(before), F.lit(0).cast("bigint")))
    part = F.struct("at", "block", F.struct("role", "text").alias("turn"), (F.col("at") + F.length("head")).alias("start"),
                    F.length("body").cast("bigint").alias("length"))
    chats = rows.groupBy("key").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    learned = F.filter("parts", lambda p: p.turn.role == LEARNED_ROLE)
    chats = chats.select(
        "key", F.array_join("parts.block", "").alias("formatted"), F.col("parts.turn").alias("source"),
        F.transform(learned, lambda p: F.struct(p.start.alias("start"), p.length.alias("length"))).alias("loss_mask"))
    faithful = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.coalesce(F.col("key").cast("string"), F.lit("null")))))
    return chats.select(F.col("key").alias(key), faithful.alias("formatted"), "loss_mask", "source")


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        formatted.substr((s.start + 1).cast("int"), s.length.cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report lengths and SHA-256 digests of what the result reads back as."""
    chats = format_chats(turns).select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
                                       learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
