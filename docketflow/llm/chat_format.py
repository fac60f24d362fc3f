"""Chat logs to training text.

A chat service logs what happens to a conversation: a message starts, text streams in,
a user edits a question, an answer is generated again. The log is partitioned by
conversation and message, put in sequence, and folded into the text each message ended
with; then every message is written between marks that no text can forge. A message is
a row of the output, so a conversation of any length spans as many tasks as it needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.session import ship_package

# Events that begin a message's text anew, with the text they carry. A `delta` adds to it.
RESETS = ("start", "edit", "regenerate")
ROLE, TEXT, END = "[ROLE]", "[/ROLE]", "</s>"
# Strings that a chat template or a tokenizer may read as marks, with any backslashes after their first character.
_MARK = r"(/?(?:s>|ROLE\]|INST\]))"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """`text` with one more backslash in each string that could be read as a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into the messages it ends with: conversation, message, role and text.

    `events` has the columns conversation, message, sequence, kind, role and text, and
    any others. `message` orders the messages of a conversation and may have any type
    that sorts; `sequence` orders the events of a message. An event delivered twice
    counts once; different events with one sequence follow each other by kind, then
    text. Null texts are empty, other kinds of events are left out. The role is the first
    that an event names, or empty. Null conversations and messages are values like others.
    """
    known = events.where(F.col("kind").isin("delta", *RESETS))
    step = F.struct("sequence", "kind", F.coalesce("text", F.lit("")).alias("text"))
    role = F.min(F.when(F.col("role").isNotNull(), F.struct("sequence", "role")))["role"]
    steps = known.groupBy("conversation", "message").agg(
        F.array_sort(F.collect_set(step)).alias("steps"), F.coalesce(role, F.lit("")).alias("role")
    )
    last = F.array_max(F.transform("steps", lambda s, i: F.when(s["kind"] != "delta", i + 1).otherwise(1)))
    kept = F.slice("steps", last, F.size("steps"))
    return steps.select("conversation", "message", "role", F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text"))


def format_messages(messages: DataFrame) -> DataFrame:
    """Write each message between marks: conversation, message, formatted, loss_start and loss_end.

    The formatted rows of a conversation, in order of `message`, are its training text.
    The characters from loss_start to before loss_end (code points from 0) are those a model
    learns to write: the texts of the assistant. Both are null in other rows.
    """
    head = F.concat(F.lit(ROLE), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.col("role") == LEARNED_ROLE
    rows = messages.select("conversation", "message", head.alias("head"), body.alias("body"), learned.alias("learned"))
    return rows.select(
        "conversation",
        "message",
        F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.when(F.col("learned"), F.length("head")).alias("loss_start"),
        F.when(F.col("learned"), F.length("head") + F.length("body")).alias("loss_end"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """The training text of a chat log, a row for each message; see `final_messages` and `format_messages`."""
    return format_messages(final_messages(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add role, text and learned (what the loss mask covers, else empty), read from the marks and the mask alone."""
    marks = F.instr("formatted", TEXT)
    role = F.substring(F.col("formatted"), F.lit(len(ROLE) + 1), marks - F.lit(len(ROLE) + 1))
    start = marks + len(TEXT)
    text = F.substring(F.col("formatted"), start, F.length("formatted") - len(END) + 1 - start)
    learned = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select(
        "*", unescape(role).alias("role"), unescape(text).alias("text"),
        F.coalesce(unescape(learned), F.lit("")).alias("learned"),
    )


def checksums(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its training text says when read back, to compare exports with their source.

    Returns conversation, n_turns, turns_sha256 (of role, newline, text, newline for each
    turn), loss_chars and loss_sha256 (of the learned texts, joined), and formatted_chars.
    A task hashes the sorted turns as they pass, so it never holds a conversation.
    """
    ship_package(formatted.sparkSession)
    rows = read_back(formatted).select(
        "conversation", "message", "role", "text", "learned", F.length("learned").alias("learned_chars"),
        F.length("formatted").alias("chars"),
    )
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "message").drop("message")
    kind = rows.schema["conversation"].dataType.simpleString()
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, role, text, learned, learned_chars, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or name != current:
                    if state:
                        done.append(close(current, state))
                    current, state = name, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += learned_chars
                state[3].update(learned.encode())
                state[4] += chars
            yield table(done, batch.schema.field(0).type)
        if state:
            yield table([close(current, state)], batch.schema.field(0).type)

    def close(name, state: list) -> tuple:
        return name, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def table(done: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        types = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*done, strict=True) if done else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(run, schema)
