"""Formatting conversations as single training texts, checked by reading them back.

Every turn is written between the control strings of its role.  A deterministic
parser reads the rendered turn again; if that does not give the source back
(because the text holds control strings), the conflicting content is escaped and
the turn rendered again, until both are identical.  An escaped control string
carries a backslash after its first character, and one that already has some
gets one more, so reading removes exactly what was added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings: before and after the text of each role.  A role not listed
# is written by name between those of OTHER.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")}
OTHER = ("[ROLE]", "[TEXT]", "[/TEXT]")
LEARNED_ROLE = "assistant"

_controls = [mark for pair in MARKS.values() for mark in pair] + list(OTHER)
# A control string with any number of backslashes after its first character.
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(?:\\*){re.escape(c[1:])}" for c in sorted(_controls)))
_role_of = {before: (role, after) for role, (before, after) in MARKS.items()}

TURNS_TYPE = "struct<turns:array<struct<role:string,text:string>>,learned:string>"


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # where the (escaped) text lies in what was parsed
    end: int


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + m[0][1:].replace("\\", "", 1), text)


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text; None if it does not follow the grammar.

    A control string without a backslash is always structure, never text.
    """
    marks = [m for m in CONTROL.finditer(formatted) if "\\" not in m[0]]
    turns, at, i = [], 0, 0
    while at < len(formatted):
        if i >= len(marks) or marks[i].start() != at:
            return None
        if marks[i][0] == OTHER[0]:
            found, expected = marks[i : i + 3], list(OTHER)
            if [m[0] for m in found] != expected:
                return None
            role = unescape(formatted[found[0].end() : found[1].start()])
        elif marks[i][0] in _role_of:
            role, after = _role_of[marks[i][0]]
            found, expected = marks[i : i + 2], [marks[i][0], after]
            if [m[0] for m in found] != expected:
                return None
        else:
            return None
        start, end = found[-2].end(), found[-1].start()
        turns.append(Turn(role, unescape(formatted[start:end]), start, end))
        at, i = found[-1].end(), i + len(found)
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn whose parse gives exactly ``role`` and ``text``."""
    name, content = role, text
    while True:
        if role in MARKS:
            before, after = MARKS[role]
            rendered = before + content + after
        else:
            rendered = OTHER[0] + name + OTHER[1] + content + OTHER[2]
        back = parse(rendered)
        if back is not None and [turn[:2] for turn in back] == [(role, text)]:
            return rendered
        name, content = escape(role), escape(text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, and ``loss_starts`` and
    ``loss_ends``, the code-point ranges of assistant texts to learn from.

    Turns follow ``turn``, ties by role and text; repeated rows stay repeated.
    Null roles and texts count as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.  Tasks stream over sorted rows
    and hold one conversation at a time.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "formatted", "loss_starts", "loss_ends"]
        open_id, parts, starts, ends, length, done = None, [], [], [], 0, []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if parts and conv != open_id:
                    done.append((open_id, "".join(parts), starts, ends))
                    parts, starts, ends, length = [], [], [], 0
                open_id = conv
                rendered = render_turn(role, text)
                if role == LEARNED_ROLE:
                    starts.append(length + len(MARKS[role][0]))
                    ends.append(length + len(rendered) - len(MARKS[role][1]))
                parts.append(rendered)
                length += len(rendered)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": object})
            done = []
        if parts:
            yield pd.DataFrame([(open_id, "".join(parts), starts, ends)], columns=columns).astype({"conv_id": object})

    empty = F.lit("")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        # As text, ids stay exact and comparable in pandas, nulls included.
        .select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text")
        .mapInPandas(assemble, "conv_id string, formatted string, loss_starts array<int>, loss_ends array<int>")
        .withColumn("conv_id", F.col("conv_id").cast(id_type))
    )


def read_back(formatted: Column, loss_starts: Column, loss_ends: Column) -> Column:
    """What a formatted text holds: its ``turns``, and the text under the loss
    ranges, unescaped and joined, as ``learned``."""

    @F.pandas_udf(TURNS_TYPE)
    def read(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, ends):
            learned = "".join(unescape(text[i:j]) for i, j in zip(a, b))
            rows.append(([{"role": t.role, "text": t.text} for t in parse(text)], learned))
        return pd.DataFrame(rows, columns=["turns", "learned"])

    return read(formatted, loss_starts, loss_ends)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what their formatted texts hold:
    number and digest of the turns, length and digest of the learned text."""
    f = format_conversations(turns)
    back = f.withColumn("back", read_back(f.formatted, f.loss_starts, f.loss_ends))
    lines = F.transform("back.turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("back.learned").cast("long").alias("loss_chars"),
        F.sha2("back.learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
