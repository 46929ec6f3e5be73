"""Conversations as training texts, by a declarative template.

A template names the strings around a turn, the roles whose texts are learned, and the
moves of a finite-state machine over roles. Formatting gives each conversation its text
segments, each with a flag that says whether it counts in the loss, and the first turn
that the machine doesn't allow, if any.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REFUSED = "start", "refused"


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``middle`` text ``closing``, turn after turn.

    ``moves`` has for each state (``start``, then the last turn's role) the roles that may
    follow. Control strings inside roles and texts are written as a backslash and a letter,
    a backslash as ``\\e``, so a text can't open or close a turn and can be read back.
    """

    opening: str = "### "
    middle: str = ": "
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def codes(self) -> list[tuple[str, str]]:
        """Strings to hide and what is written for them, in the order of writing."""
        hidden = [self.opening.strip(), self.closing.strip()]
        if not all(hidden) or not self.middle or any("\\" in s for s in [*hidden, self.middle]):
            raise ValueError("control strings must be non-blank and free of backslashes")
        return [("\\", "\\e"), *((s, "\\" + chr(ord("f") + i)) for i, s in enumerate(hidden))]

    def escape(self, text: Column) -> Column:
        for plain, code in self.codes():
            text = F.replace(text, F.lit(plain), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, code in reversed(self.codes()):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return text

    def escape_role(self, role: Column) -> Column:
        """Roles also hide the string that ends them."""
        return F.replace(self.escape(role), F.lit(self.middle), F.lit("\\m"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(role, F.lit("\\m"), F.lit(self.middle)))


def _refused_turn(roles: Column, template: ChatTemplate) -> Column:
    """Place (from 1) of the first turn the machine refuses, one past the end for a wrong last role, or NULL."""
    moves = F.array(*(F.lit(f"{state}\n{role}") for state, after in template.moves.items() for role in after))

    def step(state, role):
        goes = F.array_contains(moves, F.concat(state["at"], F.lit("\n"), role))
        going = state["at"] != REFUSED
        return F.struct(F.when(going & goes, role).otherwise(REFUSED).alias("at"),
                        (state["turns"] + F.when(going & goes, 1).otherwise(0)).alias("turns"))

    begin = F.struct(F.lit(START).alias("at"), F.lit(0).alias("turns"))
    ended = F.aggregate(roles, begin, step)
    return F.when(~ended["at"].isin(*template.final), ended["turns"] + 1)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``segments`` (text, loss) and ``refused_turn``.

    Turns are ordered by ``turn`` (NULL first), equal ones by role and text; a NULL role or
    text is empty. Every conversation is formatted, also one that the machine refuses:
    ``refused_turn`` lets the caller decide. A conversation is one value, so it must fit in
    one row; rows with a NULL id make one conversation. Other columns are left out.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segments(row):
        head = F.concat(F.lit(template.opening), template.escape_role(row["role"]), F.lit(template.middle))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(row["text"]).alias("text"), row["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    return chats.select("conv_id", F.size("rows").cast("long").alias("n_turns"),
                        F.flatten(F.transform("rows", segments)).alias("segments"),
                        _refused_turn(F.col("rows.role"), template).alias("refused_turn"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns (role, text) of a formatted text."""
    pieces = F.split(text, F.concat(F.lit("\\Q"), F.lit(template.closing), F.lit("\\E")), -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    start, middle = len(template.opening), len(template.middle)

    def turn(piece):
        ends = F.instr(piece, template.middle)
        return F.struct(template.unescape_role(F.substring(piece, F.lit(start + 1), ends - start - 1)).alias("role"),
                        template.unescape(F.substring(piece, ends + middle, F.length(piece))).alias("text"))

    return F.transform(turns, turn)
