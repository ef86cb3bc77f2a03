"""Training text from conversation logs.

A log holds events, not messages: a message starts, grows by streamed pieces, may be
edited or generated anew. Events are folded per message, in order of `seq`, into its last
text; the messages of each conversation are then written as one text, with the spans
that a model should learn.

The written form is

    ### user
    the text</turn>
    ### assistant
    ...

Where a text itself contains `### ` or `</turn>`, a backslash is put before it and
those that already stood there are doubled, as are those at the end of a text. So
`</turn>` ends a turn if an even number of backslashes stands before it, and every text can be read back.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
START, END = "### ", "</turn>"

_CONTROL = re.compile(rf"(\\*)({re.escape(START)}|{re.escape(END)}|\Z)")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[1] * 2 + ("\\" + found[2] if found[2] else ""), text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda found: f"{found[1][: len(found[1]) // 2]}{found[2]}", text)


def write_conversation(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns, and [from, to) code points of each learned turn's text."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role is one line: its backslashes and line breaks are written as \\ and \n.
        head = START + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END, "\n"
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_conversation(text: str) -> list[tuple[str, str]]:
    """The turns that `write_conversation` wrote."""
    turns, at = [], 0
    while at < len(text):
        line = text.index("\n", at)
        role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text[at + len(START) : line])
        end = line + 1
        while True:
            end = text.index(END, end)
            before = end
            while before > line + 1 and text[before - 1] == "\\":
                before -= 1
            if (end - before) % 2 == 0:
                break
            end += len(END)
        turns.append((role, unescape(text[line + 1 : end])))
        at = end + len(END) + 1
    return turns


def fold_events(events: DataFrame) -> DataFrame:
    """Conversations as `conv_id` and `turns`, an array of (message, role, text) in order of `message`.

    `events` has conv_id, message, seq, kind, role and text. Kinds are `start` and `delta`,
    which add text, `edit`, which replaces all of a message's text, and `regenerate`, which drops it
    to be written anew. Null texts and roles count as empty; a message has the
    first role given. Events that repeat a `seq` are taken in order of kind and text.
    """
    steps = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))

    def fold(so_far: Column, step: Column) -> Column:
        return F.when(step["kind"].isin("edit", "regenerate"), F.array(step["text"])).otherwise(F.concat(so_far, F.array(step["text"])))

    messages = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(steps.alias("steps"))
        .select(
            "conv_id",
            "message",
            F.coalesce(F.get(F.filter("steps.role", lambda role: role.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
            F.array_join(F.aggregate("steps", F.array().cast("array<string>"), fold), "").alias("text"),
        )
    )
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))


def format_conversations(events: DataFrame) -> DataFrame:
    """`conv_id`, `formatted` text and `learned`, the [start, end) code points to learn, per conversation."""

    @F.arrow_udf("formatted string, learned array<struct<start:long,end:long>>")
    def write(conversations: pa.Array) -> pa.Array:
        texts, learned = [], []
        for turns in conversations.to_pylist():
            text, spans = write_conversation([(turn["role"], turn["text"]) for turn in turns])
            texts.append(text)
            learned.append([{"start": start, "end": end} for start, end in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(learned, kind)], ["formatted", "learned"])

    return fold_events(events).select("conv_id", write("turns").alias("written")).select("conv_id", "written.*")


def read_formatted(conversations: DataFrame) -> DataFrame:
    """Add `turns` (role, text) and `learned_text`, as read back from formatted conversations."""

    @F.arrow_udf("turns array<struct<role:string,text:string>>, learned_text string")
    def read(texts: pa.Array, learned: pa.Array) -> pa.Array:
        turns, masked = [], []
        for text, spans in zip(texts.to_pylist(), learned.to_pylist()):
            turns.append([{"role": role, "text": said} for role, said in read_conversation(text)])
            masked.append("".join(unescape(text[span["start"] : span["end"]]) for span in spans))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(masked, pa.string())], ["turns", "learned_text"])

    return conversations.withColumn("found", read("formatted", "learned")).select(*conversations.columns, "found.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, as lengths and checksums of what is read back from them."""
    spoken = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_formatted(conversations).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
