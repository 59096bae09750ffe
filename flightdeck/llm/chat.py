"""Chat conversations as token ids with a loss mask, assembled segment by segment.

Markers are reserved ids beside the tokenizer's vocabulary.  Roles and texts
are encoded apart from each other and from the markers, so nothing in a text
can turn into a marker; written control strings are escaped besides, so the
formatted text is as unambiguous as the ids.  Reading the ids back gives the
turns and the text under the mask again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.tokens import decode_tokens, tokenizer_bytes, tokenizer_table

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The markers take the ids from ``first_marker_id`` on.  ``control_strings``
    are further strings that a trainer may treat specially; each control
    string starts with ``<`` or ``[``, which do not occur again in it.
    """

    first_marker_id: int
    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "<|end|>"
    control_strings: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def _pattern(self, escaped: str) -> regex.Pattern:
        rests = "|".join(regex.escape(s[1:]) for s in (*self.markers, *self.control_strings))
        return regex.compile(rf"([<\[]){escaped}(\\*)(?={rests})")

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of every control string, escaped ones included."""
        return self._pattern("").sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\").sub(r"\1\2", text)


def _format(batches: Iterator[pa.RecordBatch], tokenizer_file: str, template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    start, says, end = (np.array([template.first_marker_id + k]) for k in range(3))
    for batch in batches:
        conversations = batch.column("turns").to_pylist()
        texts = [template.escape(turn[k]) for turns in conversations for turn in turns for k in ("role", "text")]
        runs = tokenizer_table(tokenizer_file).encode(pa.array(texts, pa.large_string()))
        parts = (ids[a:b] for _, ids, bounds in runs for a, b in zip(bounds, bounds[1:]))
        for conv_id, turns in zip(batch.column("conv_id"), conversations):
            segments, learned = [], []
            for turn in turns:
                segments += [start, next(parts), says, next(parts), end]
                learned += [False, False, False, turn["role"] == template.learned_role, False]
            ends = np.cumsum([len(s) for s in segments])
            # +1 where a learned segment begins, -1 where it ends: the running sum is the mask.
            steps = np.zeros(int(ends[-1]) + 1, np.int8)
            for k in np.flatnonzero(learned):
                steps[ends[k] - len(segments[k])] += 1
                steps[ends[k]] -= 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id.as_py()], pa.int64()), pa.array([np.concatenate(segments).astype(np.int32)]), pa.array([np.cumsum(steps[:-1], dtype=np.int8)])],
                ["conv_id", "ids", "loss_mask"],
            )


def format_conversations(turns: DataFrame, tokenizer_file: str, template: ChatTemplate) -> DataFrame:
    """One row per conversation: ``conv_id``, ``ids`` and ``loss_mask``, 1 for ids of the learned role's texts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow
    their number, unnumbered ones first, and ties go by role and text; a
    repeated row is a turn of its own.  A null role or text is empty.  Rows
    without a ``conv_id`` form one conversation.  Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    conversations = grouped.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return conversations.mapInArrow(lambda batches: _format(batches, tokenizer_file, template), "conv_id bigint, ids array<int>, loss_mask array<tinyint>")


def _read(batches: Iterator[pa.RecordBatch], tokenizer_file: str, template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    first, vocabulary = template.first_marker_id, tokenizer_bytes(tokenizer_file)
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned_text", pa.string()), ("formatted_chars", pa.int64())])
    for batch in batches:
        rows = []
        for conv_id, ids, mask in zip(*(batch.column(name) for name in ("conv_id", "ids", "loss_mask"))):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
            markers = np.flatnonzero(ids >= first)
            # Without the markers, which have no bytes, id k of the conversation is id k minus the markers before it.
            data, at = decode_tokens(ids[ids < first], vocabulary)
            data = data.tobytes()

            def decode(begin: int, end: int, skipped: int) -> str:
                return data[at[begin - skipped] : at[end - skipped]].decode("utf-8", "replace")

            spans = enumerate(markers.reshape(-1, 3).tolist())
            written = [(decode(a + 1, b, 3 * k + 1), decode(b + 1, c, 3 * k + 2)) for k, (a, b, c) in spans]
            chars = sum(len(role) + len(text) + sum(map(len, template.markers)) for role, text in written)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).reshape(-1, 2)
            skipped = np.searchsorted(markers, edges[:, 0])
            learned = "".join(template.unescape(decode(a, b, n)) for (a, b), n in zip(edges.tolist(), skipped.tolist()))
            turns = [{"role": template.unescape(role), "text": template.unescape(text)} for role, text in written]
            rows.append({"conv_id": conv_id.as_py(), "turns": turns, "learned_text": learned, "formatted_chars": chars})
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_conversations(formatted: DataFrame, tokenizer_file: str, template: ChatTemplate) -> DataFrame:
    """What formatted conversations say: ``conv_id``, ``turns``, ``learned_text`` (all text under the mask) and ``formatted_chars``."""
    return formatted.mapInArrow(
        lambda batches: _read(batches, tokenizer_file, template), f"conv_id bigint, turns {TURNS}, learned_text string, formatted_chars bigint"
    )
