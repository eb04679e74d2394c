"""Chat formatting of reply trees.

Messages answer each other and form trees. Every path from a root to a leaf is one possible
conversation; paths are ranked by the scores of their messages, and the chosen ones are written
with a template that marks turns.

Paths are found with few joins: each round doubles the distance over which a message knows its
ancestor, so a thread of a thousand replies takes ten rounds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlog.llm.tables import stored

TURN_END = "</turn>"
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Breaks up the template's control strings in a text; a backslash before a character stands for that character."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "(?<=#)#", r"\\#")
    return F.replace(text, F.lit(TURN_END), F.lit("<\\/turn>"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations: every turn answers the one before it.

    Turns are ordered by turn, then role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", number.alias("message_id"), F.lit(1.0).alias("score"), "role", "text").withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    )


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of every conversation.

    Takes conv_id, message_id, parent_id and score. A path's score is the mean over its messages (null counts
    as 0); ties go to the longer path, then the smaller leaf id. A message whose parent is missing is a
    root. Returns conv_id, branch (from 1), message_id and depth (0 for the root). Ids must not repeat in a
    conversation, and replies must not form a ring: one raises an error.
    """
    links = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    nodes = stored(
        links.join(known, ["conv_id", "parent_id"], "left").select(
            "conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"), F.col("score").alias("total"), F.lit(1).cast("long").alias("steps")
        ),
        "replies",
    )
    levels, longest = [nodes], nodes.count().bit_length() + 1
    while (open_ends := levels[-1].filter(F.col("above").isNotNull())).take(1):
        if len(levels) > longest:
            raise ValueError("replies form a ring")
        up = levels[-1].select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("_above"), F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        further = open_ends.join(up, ["conv_id", "above"]).select(
            "conv_id", "message_id", F.col("_above").alias("above"), (F.col("total") + F.col("_total")).alias("total"), (F.col("steps") + F.col("_steps")).alias("steps")
        )
        levels.append(stored(further.unionByName(levels[-1].filter(F.col("above").isNull())), "replies"))
    whole = levels[-1].select("conv_id", "message_id", "total", "steps")
    answered = nodes.filter(F.col("above").isNotNull()).select("conv_id", F.col("above").alias("message_id")).distinct()
    best = Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("steps")).desc(), F.col("steps").desc(), "message_id")
    on_path = (
        whole.join(answered, ["conv_id", "message_id"], "left_anti")
        .withColumn("branch", F.row_number().over(best))
        .filter(F.col("branch") <= branches)
        .select("conv_id", "message_id", "branch")
    )
    # From each leaf, jumps of every power of two reach every ancestor exactly once.
    for level in reversed(levels[:-1]):
        jump = level.filter(F.col("above").isNotNull()).select("conv_id", "message_id", "above")
        reached = on_path.join(jump, ["conv_id", "message_id"]).select("conv_id", F.col("above").alias("message_id"), "branch")
        on_path = stored(on_path.unionByName(reached), "paths")
    return on_path.join(whole.select("conv_id", "message_id", (F.col("steps") - 1).alias("depth")), ["conv_id", "message_id"]).select(
        "conv_id", "branch", "message_id", "depth"
    )


def format_threads(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The chosen paths as formatted turns: a conversation's text is its turns one after the other, by depth.

    One row per turn, so no conversation has to fit into one value. loss_start and loss_end mark the characters of
    ``formatted`` that a model learns to say: the text of ``learn_from`` turns, without marks; both are null in other turns.
    A null text or role counts as empty.
    """
    messages = stored(messages.select("conv_id", "message_id", "parent_id", "score", "role", "text"), "messages")
    head = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    body = escape(F.col("text"))
    learned = F.col("role") == learn_from
    return chosen_paths(messages, branches).join(messages, ["conv_id", "message_id"]).select(
        "conv_id",
        "branch",
        "depth",
        F.concat(head, body, F.lit(f" {TURN_END}\n")).alias("formatted"),
        F.when(learned, F.char_length(head)).cast("long").alias("loss_start"),
        F.when(learned, F.char_length(head) + F.char_length(body)).cast("long").alias("loss_end"),
    )


def read_back(threads: DataFrame) -> DataFrame:
    """Parses formatted conversations and returns digests of what they say.

    Turns stream through in order; only running digests are held, so a conversation may be of any length.
    Returns conv_id, branch, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and loss_sha256 (all
    text to learn from) and formatted_chars. A turn that doesn't follow the template raises an error.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns, learned, counts = None, None, None, None
        done = []

        def close() -> None:
            if current is not None:
                done.append((*current, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]))

        columns = ["conv_id", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            for conv_id, branch, text, start, end in zip(*(batch[c] for c in ("conv_id", "branch", "formatted", "loss_start", "loss_end"))):
                if (conv_id, branch) != current:
                    close()
                    current, turns, learned, counts = (conv_id, branch), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, said = map(unescape, TURN.fullmatch(text).groups())
                turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                if start >= 0:
                    lesson = unescape(text[int(start) : int(end)])
                    learned.update(lesson.encode("utf-8", "replace"))
                    counts[1] += len(lesson)
                counts[0] += 1
                counts[2] += len(text)
            if done:
                yield pd.DataFrame(done, columns=columns)
                done = []
        close()
        if done:
            yield pd.DataFrame(done, columns=columns)

    kind = threads.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, branch int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return (
        threads.fillna(-1, ["loss_start", "loss_end"])
        .repartition("conv_id", "branch")
        .sortWithinPartitions("conv_id", "branch", "depth")
        .mapInPandas(digest, schema)
    )
