"""Training text from reply trees: each chosen branch becomes one conversation.

Messages name the message they answer.  Self-joins over pointers whose reach
doubles each time list the path from every leaf to its root, so a thread of
a thousand replies takes ten joins.  The branches of a tree are ranked by
the mean score of their messages, and the best become text.

The text marks every turn with control strings.  Where a message itself
holds one, the text gets a backslash after its first character, so a
tokenizer sees plain text there and ``read_turns`` gives back the original.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcome_mart.llm.storage import stored

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that common tokenizers read as marks and not as text.
CONTROL = [TURN, SAYS, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"

SPANS = T.ArrayType(T.StructType().add("start", "integer").add("stop", "integer"))
TURNS = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))

_PLAIN = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROL))
_READ = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@F.udf(T.StructType().add("text", "string").add("learned", SPANS))
def format_turns(turns):
    """One text for all (role, text) turns, and the characters to learn: those of the assistant's texts, end exclusive."""
    parts, learned, at = [], [], 0
    for turn in turns:
        head, text, tail = f"{TURN}{escape(turn.role)}{SAYS}", escape(turn.text), f"{END}\n"
        if turn.role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, tail]
        at += len(head) + len(text) + len(tail)
    return "".join(parts), learned


@F.udf(TURNS)
def read_turns(text):
    """The turns in a text made by ``format_turns``."""
    return [(unescape(m[1]), unescape(m[2])) for m in _READ.finditer(text)]


@F.udf(T.ArrayType(T.StringType()))
def read_learned(text, learned):
    """The messages to learn, as they were before formatting."""
    return [unescape(text[s.start : s.stop]) for s in learned]


def branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``message`` and ``distance`` to the leaf for every message on a path from a leaf to its root.

    ``messages`` holds each (tree, message) once, with ``parent``.  A message
    whose parent is missing is a root.  Messages that answer each other in a
    circle have no root and are left out.
    """
    links = messages.select("tree", "message", "parent")
    parents = links.select("tree", F.col("message").alias("parent"))
    hop = stored(links.join(parents, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up")), "reply-links")
    answered = hop.select("tree", F.col("up").alias("message")).distinct()
    paths = links.join(answered, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("distance"))
    reach, left, before = 1, hop.count(), None
    # A round without change leaves only messages that lead into circles: others would have run out of ancestors one by one.
    while left and left != before:
        further = paths.join(hop, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("distance") + reach).alias("distance"))
        paths = stored(paths.unionAll(further), "reply-paths")
        above = hop.select("tree", F.col("message").alias("up"), F.col("up").alias("top"))
        hop = stored(hop.join(above, ["tree", "up"]).select("tree", "message", F.col("top").alias("up")), "reply-links")
        reach, left, before = 2 * reach, hop.count(), left
    if left:
        paths = paths.join(hop.select("tree", F.col("message").alias("leaf")), ["tree", "leaf"], "left_anti")
    return paths


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every tree in ``messages`` (tree, message, parent, role, text, score) as text.

    Columns: ``tree``, ``leaf``, ``rank`` (from 1), ``text`` and ``learned``, the spans to train on.
    Branches rank by the mean score of their messages, then by the smaller
    leaf; a null score counts as 0.  A null role or text is empty.  Of
    messages repeated under one id the one with the least values counts.
    """
    said = F.struct("parent", F.coalesce("score", F.lit(0)).cast("double").alias("score"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    known = messages.groupBy("tree", "message").agg(F.min(said).alias("said"))
    known = stored(known.select("tree", "message", "said.*"), "messages")
    paths = branches(known)
    scored = paths.join(known.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = scored.select("tree", "leaf", rank.alias("rank")).where(F.col("rank") <= best)
    turns = paths.join(chosen, ["tree", "leaf"]).join(known, ["tree", "message"])
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text")
    whole = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.withColumn("made", format_turns("turns")).select("tree", "leaf", "rank", "made.text", "made.learned")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear ``conversations`` (conv_id, turn, role, text) as trees in which every row answers the one before.

    Rows with the same turn follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text")
    return rows.select("*", (F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"))
