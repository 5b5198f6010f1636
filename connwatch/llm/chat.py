"""Chat turns as marked text with a loss flag for each segment.

A template states the marks around the turns of each role, which roles' texts
count for the loss, and which role may follow which.  A mark that occurs inside
a text gets one more backslash behind its first character, which ``unescaped``
takes away again, so that every text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``marks``: what stands before and behind a turn of each role, "" being any other role.

    ``order``: from each state of a conversation, the state that a role leads to;
    a conversation begins in ``start`` and is complete in one of ``complete``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
        "": ("[TURN] ", " [/TURN]"),
    })
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "opened", "user": "asked"},
        "opened": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    complete: tuple[str, ...] = ("answered",)

    def pattern(self, backslashes: str) -> Column:
        """Finds the marks: first character, backslashes, the rest."""
        marks = sorted({x.strip() for pair in self.marks.values() for x in pair} - {""})
        first, rest = ("|".join(sorted({re.escape(x) for x in own})) for own in zip(*((x[0], x[1:]) for x in marks)))
        return F.lit(f"({first}){backslashes}({rest})")


def escaped(text: Column, template: Template) -> Column:
    """``text`` with one more backslash in each of the template's marks."""
    return F.regexp_replace(text, template.pattern(r"(\\*)"), F.lit(r"$1\\$2$3"))


def unescaped(text: Column, template: Template) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, template.pattern(r"\\(\\*)"), F.lit("$1$2$3"))


def lookup(entries: dict[str, object], key: Column, other: Column) -> Column:
    """The entry for ``key``, or ``other``."""
    pairs = [F.lit(x) for pair in entries.items() for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), other)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: its segments in order, and whether its turns follow the template.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored.  Turns go by number, those without one first; equal numbers go by
    role and text, and repeated rows each count.  A null text is empty and a null
    role is "".  Each turn gives three segments: the opening mark, the escaped
    text (``is_text``) and the closing mark; only texts of learned roles have
    ``loss``.  Every conversation is formatted, also one that isn't ``valid``.
    """
    steps = {f"{state} {role}": to for state, roles in template.order.items() for role, to in roles.items()}
    before = {role: marks[0] for role, marks in template.marks.items()}
    behind = {role: marks[1] for role, marks in template.marks.items()}

    def segment(turn: Column, text: Column, is_text: bool) -> Column:
        loss = turn.role.isin(*template.learned) if is_text else F.lit(False)
        return F.struct(turn.role.alias("role"), F.lit(is_text).alias("is_text"), loss.alias("loss"), text.alias("text"))

    def segments(turn: Column) -> Column:
        mark = lambda marks: segment(turn, lookup(marks, turn.role, F.lit(marks[""])), False)
        return F.array(mark(before), segment(turn, turn.text, True), mark(behind))

    text = escaped(F.coalesce("text", F.lit("")), template).alias("text")
    ordered = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text).alias("turn"))
    grouped = ordered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    state = F.aggregate(
        "turns", F.lit("start"), lambda state, turn: lookup(steps, F.concat_ws(" ", state, turn.role), F.lit("invalid"))
    )
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        state.isin(*template.complete).alias("valid"),
    )


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss, read back from the segments."""
    texts = F.transform(
        F.filter("segments", lambda x: x.is_text),
        lambda x: F.struct(x.role.alias("role"), x.loss.alias("loss"), unescaped(x.text, template).alias("text")),
    )
    joined = lambda items, text: F.array_join(F.transform(items, text), "")
    read = formatted.select("conv_id", "valid", "segments", texts.alias("texts"))
    learned = joined(F.filter("texts", lambda x: x.loss), lambda x: x.text)
    read = read.select("*", learned.alias("learned"))
    return read.select(
        "conv_id",
        F.size("texts").cast("long").alias("n_turns"),
        F.sha2(joined("texts", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(joined("segments", lambda x: x.text)).cast("long").alias("formatted_chars"),
        "valid",
    )
