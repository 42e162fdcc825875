"""Formatting conversations as prefix trees for training.

Conversations that begin with the same turns share them: sorted by their turns, they form
a tree that is written depth-first, and a turn that several conversations share is written
once.  Position ids continue from a turn's parent, and attention is limited to a turn's
ancestors, given as intervals of the token stream.  A model then sees each conversation as
if it stood alone.

The stream is cut into packs of bounded size.  A tree larger than a pack continues in the
next one, which repeats the ancestors it needs.  So one first turn may open any share of all
conversations, and copies of one conversation may spread over many packs.

The template is ``<turn>role``, a line feed, the text, ``</turn>`` and a line feed.  Inside
roles and texts a backslash is put into each control string, ``<\\turn>``, and one more into
each that has some already, so that reading takes exactly one out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.bpe import Codec

#: New tokens in a pack, and conversations that end in it, at most (a longer conversation has its own).
PACK_TOKENS = 65_536
PACK_CONVERSATIONS = 4_096
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*)(/?turn>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?turn>)")
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.S)

_NODE = "struct<parent: int, start: int, end: int, loss_start: int, loss_end: int, position: int, attends: array<struct<start: int, end: int>>>"
PACKS = f"token_ids binary, nodes array<{_NODE}>, conversations array<struct<conv_id: bigint, leaf: int>>"
TURNS = "conv_id bigint, formatted string, turns array<struct<role: string, text: string, trained: boolean>>, trained_text string"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Pack:
    """One token stream with its tree of turns."""

    def __init__(self):
        self.parts: list[str] = []  # header, text and end of each turn
        self.parents: list[int] = []
        self.trained: list[bool] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and their nodes
        self.size = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        """Write what the conversation doesn't share with the last one."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self.parents.append(self.path[-1][1] if self.path else -1)
            self.trained.append(role == TRAINED_ROLE)
            self.path.append(((role, text), len(self.parents) - 1))
            self.parts += [f"<turn>{_escape_role(role)}\n", escape(text), "</turn>\n"]
            self.size += len(text) // 3 + 8
        self.conversations.append((conv_id, self.path[-1][1] if self.path else -1))

    def row(self, codec: Codec) -> dict:
        """The pack with its tokens; a turn attends to its ancestors' intervals and to itself."""
        ids, counts = codec.encode(self.parts)
        bounds = np.concatenate([[0], np.cumsum(counts)]).tolist()
        nodes: list[dict] = []
        for i, parent in enumerate(self.parents):
            start, loss_start, loss_end, end = bounds[3 * i : 3 * i + 4]
            above = nodes[parent] if parent >= 0 else None
            attends = [*above["attends"]] if above else []
            if attends and attends[-1]["end"] == start:
                attends[-1] = {"start": attends[-1]["start"], "end": end}
            else:
                attends.append({"start": start, "end": end})
            nodes.append(
                {
                    "parent": parent,
                    "start": start,
                    "end": end,
                    "loss_start": loss_start if self.trained[i] else end,
                    "loss_end": loss_end if self.trained[i] else end,
                    "position": above["position"] + above["end"] - above["start"] if above else 0,
                    "attends": attends,
                }
            )
        conversations = [{"conv_id": conv_id, "leaf": leaf} for conv_id, leaf in self.conversations]
        return {"token_ids": ids.astype("<u4").tobytes(), "nodes": nodes, "conversations": conversations}


def _arrow(ddl_rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(ddl_rows, schema=schema)


_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PACK_SCHEMA = pa.schema(
    [
        ("token_ids", pa.binary()),
        (
            "nodes",
            pa.list_(
                pa.struct(
                    [(name, pa.int32()) for name in ("parent", "start", "end", "loss_start", "loss_end", "position")]
                    + [("attends", _SPAN)]
                )
            ),
        ),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())]))),
    ]
)
_TURN_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.bool_())]))),
        ("trained_text", pa.string()),
    ]
)


def pack_conversations(turns: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Packs of conversations from rows (``conv_id``, ``turn``, ``role``, ``text``).

    A pack has ``token_ids`` (little-endian unsigned 32-bit), ``nodes`` (one for each turn
    in the stream: its parent, token interval, interval under the loss, first position id
    and the intervals it attends to, its own included) and ``conversations`` (the last node
    of each).  Null roles and texts count as empty; turns with equal numbers, repeated
    rows among them, are all kept, ordered by role and text.  Rows without a ``conv_id``
    form one conversation.  Only assistant texts are under the loss.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(tokens)
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumn("path", F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"])))
    )
    ordered = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pack = Codec(vocabulary.value), Pack()
        for batch in batches:
            for conv_id, found in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                own = [(x["role"], x["text"]) for x in found.as_py()]
                if pack.size > PACK_TOKENS or len(pack.conversations) >= PACK_CONVERSATIONS:
                    yield _arrow([pack.row(codec)], _PACK_SCHEMA)
                    pack = Pack()
                pack.add(conv_id, own)
        if pack.conversations:
            yield _arrow([pack.row(codec)], _PACK_SCHEMA)

    return ordered.select("conv_id", "turns").mapInArrow(run, PACKS)


def read_conversations(packs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The conversations of ``packs``, read back from the tokens that each one attends to.

    Returns ``conv_id``, ``formatted`` (its own text in the template), ``turns`` (role,
    text and whether it is under the loss) and ``trained_text``, all text under the loss.
    """
    vocabulary = packs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            for pack in batch.to_pylist():
                ids = np.frombuffer(pack["token_ids"], dtype="<u4").astype(np.int64)
                text = lambda start, end: codec.decode(ids[start:end]).tobytes().decode()
                for start in range(0, len(pack["conversations"]), 256):
                    some = pack["conversations"][start : start + 256]
                    yield _arrow([_read(x["conv_id"], x["leaf"], pack["nodes"], text) for x in some], _TURN_SCHEMA)

    return packs.mapInArrow(run, TURNS)


def _read(conv_id: int | None, leaf: int, nodes: list[dict], text) -> dict:
    formatted = "".join(text(x["start"], x["end"]) for x in nodes[leaf]["attends"]) if leaf >= 0 else ""
    under_loss, node = [], leaf
    while node >= 0:
        under_loss.append((nodes[node]["loss_start"], nodes[node]["loss_end"]))
        node = nodes[node]["parent"]
    under_loss.reverse()
    turns = [
        {"role": _unescape_role(role), "text": unescape(body), "trained": _unescape_role(role) == TRAINED_ROLE}
        for role, body in _TURN.findall(formatted)
    ]
    trained = "".join(unescape(text(start, end)) for start, end in under_loss if end > start)
    return {"conv_id": conv_id, "formatted": formatted, "turns": turns, "trained_text": trained}
