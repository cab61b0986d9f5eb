"""Format conversations for training: text, token ids and a mask of what the model learns to say.

Segments are encoded one by one and reserved ids are placed between them, so no text can ever produce
a control token. In the text form, control strings that occur in what people say are escaped.

A user's turn is ``[INST]text[/INST]``, an assistant's ``<s>text</s>`` and any other role's
``<s>[INST]role[/INST]text</s>``.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import map_batches
from mendtab.llm.packing import tokenizer_of

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
BEGIN, END, OPEN, CLOSE = range(4)
_PLAIN = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")

Segment = int | str


def escape(text: str) -> str:
    r"""Break up control strings with a backslash: ``</s>`` becomes ``<\/s>``, and that ``<\\/s>``."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def segments(role: str, text: str) -> tuple[list[Segment], int]:
    """A turn as control numbers and escaped texts, and which segment is learned (-1: none)."""
    if role == "user":
        return [OPEN, escape(text), CLOSE], -1
    if role == "assistant":
        return [BEGIN, escape(text), END], 1
    return [BEGIN, OPEN, escape(role), CLOSE, escape(text), END], -1


class ChatTokens:
    """Ids for segments: those of the vocabulary for text, the four after it for control strings."""

    def __init__(self, ranks_path: str) -> None:
        self.tokenizer = tokenizer_of(ranks_path)
        self.first = self.tokenizer.n_vocab

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
        """The formatted text, its ids and the loss mask (1: learned) of a conversation."""
        text, ids, learned = [], [], []
        for role, said in turns:
            parts, own = segments(role, said)
            for k, part in enumerate(parts):
                control = isinstance(part, int)
                text.append(CONTROLS[part] if control else part)
                ids.append(np.array([self.first + part]) if control
                           else self.tokenizer.encode_to_numpy(part, disallowed_special=()))
                learned.append(k == own)
        size = np.array([len(x) for x in ids], np.int64)
        ends = np.cumsum(size)
        steps = np.zeros(int(size.sum()) + 1, np.int64)
        np.add.at(steps, (ends - size)[learned], 1)
        np.add.at(steps, ends[learned], -1)
        return "".join(text), np.concatenate(ids).astype(np.int32), np.cumsum(steps[:-1]).astype(np.int8)

    def _text(self, ids: np.ndarray) -> str:
        return unescape(self.tokenizer.decode_bytes(ids.tolist()).decode())

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns that ``ids`` hold."""
        marks = np.flatnonzero(ids >= self.first)
        kinds, turns, i = (ids[marks] - self.first).tolist(), [], 0
        between = [self._text(ids[a + 1:b]) for a, b in zip(marks[:-1], marks[1:], strict=True)]
        while i < len(marks):
            if kinds[i] == OPEN:
                turns.append(("user", between[i]))
                i += 2
            elif kinds[i + 1] == OPEN:
                turns.append((between[i + 1], between[i + 2]))
                i += 4
            else:
                turns.append(("assistant", between[i]))
                i += 2
        return turns

    def learned(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """All text under the mask; each run of it is one text that was said."""
        edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).tolist()
        return "".join(self._text(ids[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True))


def format_conversations(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text): ``(conv_id, text, ids, mask)`` for each conversation.

    Turns are ordered by ``turn``, then role and text. NULL roles and texts are empty. Rows without a
    conv_id form one conversation. A conversation is one row, so it must fit in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(columns: dict[str, pa.Array]) -> dict:
        tokens = ChatTokens(ranks_path)
        made = [tokens.assemble(list(zip(*own, strict=True))) for own in
                zip(columns["role"].to_pylist(), columns["said"].to_pylist(), strict=True)]
        return {"conv_id": columns["conv_id"], **dict(zip(("text", "ids", "mask"), map(list, zip(*made, strict=True)),
                                                          strict=True))}

    return map_batches(turns.select("conv_id", "turns.role", F.col("turns.text").alias("said")), run,
                       f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, text string, ids array<int>, "
                       "mask array<tinyint>")


def read_back(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What formatted conversations hold: ``(conv_id, roles, texts, learned)``, from ids and mask alone."""
    def run(columns: dict[str, pa.Array]) -> dict:
        tokens, turns, learned = ChatTokens(ranks_path), [], []
        for ids, mask in zip(columns["ids"], columns["mask"], strict=True):
            own = ids.values.to_numpy()
            turns.append(tokens.read(own))
            learned.append(tokens.learned(own, mask.values.to_numpy()))
        return {"conv_id": columns["conv_id"], "roles": [[r for r, _ in t] for t in turns],
                "texts": [[x for _, x in t] for t in turns], "learned": learned}

    return map_batches(formatted.select("conv_id", "ids", "mask"), run,
                       f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, roles array<string>, "
                       "texts array<string>, learned string")
