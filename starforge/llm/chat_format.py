"""Write conversations as training text, with a mask that says which parts to learn from.

A template declares which role may follow which (a finite-state machine whose
state is the last role), how a turn is marked, and which roles are learned.
Every turn becomes three segments, its opening mark, its text and its closing
mark, each with a loss flag.  A control string inside a text gets a backslash
after its first character, one more than it had, so reading removes exactly
what writing added.

Turns are ordered by number, then role and text, so repeated rows stay side by
side.  A null role or text counts as empty, and rows without a conversation id
form one conversation.  Conversations that break the turn order are formatted
too, and flagged.  A conversation is cut into parts of ``part_turns`` turn
numbers that different tasks format, so a very long one doesn't hold up a task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``<|role|>``, a line break, the text, ``</s>`` and a line break."""

    open_role: str = "<|"
    close_role: str = "|>"
    end_turn: str = "</s>"
    #: Which roles may come after which; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def _inside_controls(self, found: str) -> str:
        """``found`` right after the first character of a control string, escaped or not."""
        marks = (self.open_role, self.close_role, self.end_turn)
        return "|".join(rf"(?<={re.escape(m[0])}){found}(?=\\*{re.escape(m[1:])})" for m in marks)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._inside_controls("")), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._inside_controls(r"\\")), F.lit(""))

    def allows(self, before: Column, role: Column) -> Column:
        """Whether the machine has a step from one role to the next."""
        steps = F.lit(False)
        for state, following in self.follows.items():
            steps = steps | ((before == state) & role.isin(*following))
        return steps

    def segments(self, role: Column, text: Column) -> Column:
        part = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(self.open_role), self.escape(role), F.lit(f"{self.close_role}\n")), F.lit(False)),
            part(self.escape(text), role.isin(*self.learned)),
            part(F.lit(f"{self.end_turn}\n"), F.lit(False)),
        )


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024) -> DataFrame:
    """Training text of every conversation: one row for each of its parts, in order of ``part``.

    Columns: ``conv_id``, ``part``, ``segments`` (text and loss flag, in
    order) and ``in_order`` (the part keeps the turn order, with the part
    before it, and a last part ends with a role that may end).
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = turns.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    roles = F.col("turns.role")
    steps = F.zip_with(F.slice(roles, 1, F.size(roles) - 1), F.slice(roles, 2, F.size(roles)), template.allows)
    in_turn = Window.partitionBy("conv_id").orderBy("part")
    is_last = F.lead(F.lit(True)).over(in_turn).isNull()
    pieces = parts.select(
        "conv_id", "part", F.element_at(roles, 1).alias("first_role"), F.element_at(roles, -1).alias("last_role"),
        F.forall(steps, lambda ok: ok).alias("steps_kept"),
        F.flatten(F.transform("turns", lambda t: template.segments(t["role"], t["text"]))).alias("segments"),
    )
    before = F.coalesce(F.lag("last_role").over(in_turn), F.lit(""))
    in_order = (F.col("steps_kept") & template.allows(before, F.col("first_role"))
                & (~is_last | F.col("last_role").isin(*template.final)))
    return pieces.select("conv_id", "part", "segments", in_order.alias("in_order"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.split(formatted, re.escape(f"{template.end_turn}\n"), -1)
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    close = f"{template.close_role}\n"

    def turn(piece: Column) -> Column:
        at = F.instr(piece, close)
        role = F.substring(piece, F.lit(len(template.open_role) + 1), at - len(template.open_role) - 1)
        text = F.substring(piece, at + len(close), F.length(piece))
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(whole, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from its segments."""
    whole = format_conversations(turns, template).groupBy("conv_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "segments"))), lambda p: p["segments"])).alias("segments"),
        F.bool_and("in_order").alias("in_order"),
    )
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    read = whole.select(
        "conv_id", "in_order", learned.alias("learned"), F.array_join("segments.text", "").alias("formatted")
    ).withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order",
    )
