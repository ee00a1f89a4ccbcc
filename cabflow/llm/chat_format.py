"""Format conversations for chat training by a declarative template.

A finite-state machine over roles checks the order of turns. Every turn gives
text segments (markers and content), each with a flag that says whether the
model learns from it. Control strings inside a text are escaped, so the parts
of a formatted conversation can always be told apart and read back exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Markers around a turn by role, the roles learned from, and which role may follow which.

    ``{role}`` in ``before`` stands for the role. ``order`` maps a state (the
    role before, None at the start) to the roles allowed next; a conversation
    may end after a role in ``final``.
    """

    before: str = "<|{role}|>\n"
    after: str = "<|end|>\n"
    learn: tuple[str, ...] = ("assistant",)
    order: tuple[tuple[str | None, tuple[str, ...]], ...] = (
        (None, ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    final: tuple[str, ...] = ("assistant",)


CHAT = Template()

# Every marker starts with "<|"; a backslash keeps these characters apart in texts and roles.
SEGMENTS = "array<struct<text:string,learn:boolean>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def follows_order(roles: list[str | None], template: Template = CHAT) -> bool:
    """Whether the machine accepts the roles in this order."""
    order, state = dict(template.order), None
    for role in roles:
        if role is None or role not in order.get(state, ()):
            return False
        state = role
    return state in template.final


def segments(turns: list[tuple[str | None, str | None]], template: Template = CHAT) -> list[dict]:
    """Marker, text and marker of each turn, with the texts to learn from flagged."""
    out = []
    for role, text in turns:
        out += [{"text": template.before.replace("{role}", escape(role or "").replace("|>", "|\\>")), "learn": False},
                {"text": escape(text or ""), "learn": role in template.learn},
                {"text": template.after, "learn": False}]
    return out


def read_turns(formatted: str, template: Template = CHAT) -> list[tuple[str, str]]:
    """The role and text of every turn of a formatted conversation."""
    opening, closing = map(re.escape, template.before.split("{role}"))
    turn = re.compile(f"{opening}((?:[^\\\\]|\\\\.)*?){closing}(.*?){re.escape(template.after)}", re.S)
    return [(unescape(role), unescape(text)) for role, text in turn.findall(formatted)]


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``n_turns``, ``valid`` (the roles follow the template's
    order), ``segments`` and ``formatted``, the segments' texts put together.
    Turns are ordered by ``turn``, then role and text, NULL first; repeated rows
    are repeated turns. A NULL text is empty, and a NULL role is an empty role,
    which no order allows. Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", "role", "text")
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, valid boolean, segments {SEGMENTS}"

    def build(batches):
        for batch in batches:
            talks = [[(t["role"], t["text"]) for t in talk] for talk in batch.column("turns").to_pylist()]
            parts = pa.array([segments(t, template) for t in talks],
                             pa.list_(pa.struct([("text", pa.string()), ("learn", pa.bool_())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(np.array([len(t) for t in talks], np.int64)),
                 pa.array([follows_order([role for role, _ in t], template) for t in talks], pa.bool_()), parts],
                ["conv_id", "n_turns", "valid", "segments"])

    return rows.mapInArrow(build, schema).withColumn("formatted", F.array_join("segments.text", ""))


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """What can be read back from each formatted conversation, as lengths and SHA-256 digests."""
    read = F.udf(lambda s: [(r, t) for r, t in read_turns(s, template)], "array<struct<role:string,text:string>>", useArrow=True)
    plain = F.udf(unescape, "string", useArrow=True)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: s["text"]), "")
    back = (format_conversations(turns, template)
            .withColumns({"_turns": read("formatted"), "_learned": plain(learned)}))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
