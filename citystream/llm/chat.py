"""Chat formatting: a role state machine and a declarative template.

A conversation becomes a list of text segments with a loss flag each.  The
template says how a turn opens and closes, which roles are trained on and
which role may follow which.  Control strings inside a text are escaped, so
the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders of roles are valid.

    ``follows[state]`` lists the roles that may come next; the state after a
    turn is its role, the first state is ``start``.  A conversation is valid
    when every step is listed and it ends in one of ``ends``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    line_break: str = "<|nl|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


def _escape(text: Column) -> Column:
    """No ``<|`` is left: a backslash goes between the two, one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _first_break(roles: Column, template: ChatTemplate) -> Column:
    """Number of the first turn the state machine rejects; -1 if it accepts all."""
    steps = F.create_map(*[F.lit(x) for state, roles_next in template.follows.items()
                           for role in roles_next for x in (f"{state}>{role}", role)])

    def step(acc: Column, role: Column) -> Column:
        to = F.try_element_at(steps, F.concat(acc["state"], F.lit(">"), role))
        broken = F.when(acc["broken"] >= 0, acc["broken"]).when(to.isNull(), acc["n"]).otherwise(F.lit(-1))
        return F.struct(role.alias("state"), (acc["n"] + 1).alias("n"), broken.alias("broken"))

    def finish(acc: Column) -> Column:
        return F.when((acc["broken"] < 0) & ~acc["state"].isin(*template.ends), acc["n"]).otherwise(acc["broken"])

    first = F.struct(F.lit("start").alias("state"), F.lit(0).alias("n"), F.lit(-1).alias("broken"))
    return F.aggregate(roles, first, step, finish)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss), ``formatted`` and ``broken_at``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by number;
    ties by role, then text, and repeated rows all stay.  A null role or text
    is empty, a null conversation id is a conversation.  ``broken_at`` is the
    first turn out of order (-1: none); such conversations are formatted too,
    and a caller may filter them.  One conversation is one text and must fit
    in a row.
    """
    rows = turns.select(F.col("conv_id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.replace(_escape(t["role"]), F.lit("\n"), F.lit(template.line_break))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(template.opening), head, F.lit("\n")), F.lit(False)),
                       part(_escape(t["text"]), t["role"].isin(*template.trained)),
                       part(F.lit(template.closing), F.lit(False)))

    return (talks.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                         _first_break(F.transform("turns", lambda t: t["role"]), template).alias("broken_at"))
            .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "")
                    .alias("formatted"), "broken_at"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) back from a formatted conversation."""
    parts = F.filter(F.split(formatted, re.escape(template.opening), -1), lambda p, i: i > 0)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - 1 - len(template.closing))
        return F.struct(_unescape(F.replace(head, F.lit(template.line_break), F.lit("\n"))).alias("role"),
                        _unescape(body).alias("text"))

    return F.transform(parts, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def chat_report(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them."""
    back = format_conversations(turns, template).select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"), trained_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"), "broken_at")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars", (F.col("broken_at") < 0).alias("valid_order"))
