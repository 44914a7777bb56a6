"""Turning conversations into training windows of a bounded number of tokens.

A window holds whole turns. Running sums of turn tokens, template included, say how many further turns fit, and how
many of the last turns fit into the allowance for history, which the next window repeats. The
system turn opens every window. Only assistant turns that a window holds for the first time are
trained on, so each is a target exactly once.

The template writes a turn as ``<s>role``, a line break, the text and ``</s>``. Where role or text
hold one of these marks themselves, a backslash goes in behind its ``<``; reading takes it out.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewscope.llm.tokens import encoder, vocabulary_path

MAX_TOKENS = 1024
HISTORY_TOKENS = 256
WINDOW_SCHEMA = "conv_id long, window int, text string, repeated int, loss_starts array<int>, loss_ends array<int>"

_OPEN, _CLOSE = "<s>", "</s>"
_MARK = re.compile(r"<(\\*)(/?s>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?s>)")


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def _window_text(turns: list[tuple[str, str, bool]]) -> tuple[str, list[int], list[int]]:
    """Formatted (role, text, target) turns, and the code points that the loss covers."""
    pieces, starts, ends, at = [], [], [], 0
    for role, text, target in turns:
        head, body = f"{_OPEN}{_role_line(role)}\n", escape(text)
        if target:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        pieces += [head, body, _CLOSE]
        at += len(head) + len(body) + len(_CLOSE)
    return "".join(pieces), starts, ends


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, first and last code point of the text) of every turn of a window."""
    at = 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(_CLOSE, line)
        yield _role_of(text[at + len(_OPEN):line]), unescape(text[line + 1:end]), line + 1, end
        at = end + len(_CLOSE)


class _Conversation:
    """The window being filled, for turns that arrive in order."""

    def __init__(self, conv_id, max_tokens: int, history_tokens: int):
        self.conv_id, self.room, self.history = conv_id, max_tokens, history_tokens
        self.system, self.system_size, self.system_tokens = None, 0, 0
        self.turns: list[tuple[str, str]] = []
        self.sums = [0]  # tokens of the window's turns before each of them
        self.number = self.repeated = 0

    def add(self, role: str, text: str, tokens: int) -> tuple | None:
        """Take a turn; returns the window that it completes, if any."""
        done = None
        if len(self.turns) > self.repeated and self.system_tokens + self.sums[-1] + tokens > self.room:
            done = self.window()
            self.system_tokens = self.system_size  # later windows hold it besides their own turns
            room = min(self.history, self.room - self.system_tokens - tokens)
            keep = bisect_left(self.sums, self.sums[-1] - max(room, 0))
            if self.number == 0 and self.system and keep == 0:
                keep = 1  # it is repeated anyway
            self.turns, self.sums = self.turns[keep:], [s - self.sums[keep] for s in self.sums[keep:]]
            self.number, self.repeated = self.number + 1, len(self.turns)
        if self.number == 0 and not self.turns and role == "system":
            self.system, self.system_size = (role, text), tokens
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)
        return done

    def window(self) -> tuple:
        again = [self.system] if self.system and self.number else []
        turns = [(*t, False) for t in again + self.turns[:self.repeated]] + [(*t, t[0] == "assistant") for t in self.turns[self.repeated:]]
        text, starts, ends = _window_text(turns)
        return self.conv_id, self.number, text, len(again) + self.repeated, starts, ends


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _with_tokens(path: str):
    """Row function: adds the number of tokens of every turn as the template writes it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            turns = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            tokens = [len(encode(_window_text([(role, text, False)])[0])) // 4 for role, text in turns]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], names=[*batch.schema.names, "tokens"])
    return rows


def _window_rows(max_tokens: int, history_tokens: int):
    names = [c.split()[0] for c in WINDOW_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            out = []
            for conv_id, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        out.append(now.window())
                    now = _Conversation(conv_id, max_tokens, history_tokens)
                done = now.add(role, text, tokens)
                if done:
                    out.append(done)
            yield _batch(out, names, types)
        if now is not None:
            yield _batch([now.window()], names, types)
    return rows


def format_conversations(conversations: DataFrame, path: str | None = None, max_tokens: int = MAX_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, repeated turns, and the loss spans.

    Turns are read in order of ``turn`` (missing ones first, ties by role and text) as a stream, so
    a conversation of any length needs no more memory than one window. Tokens are counted where the
    turns lie, before they are brought together by conversation. A turn that does not fit into
    ``max_tokens`` together with the system turn gets a window of its own, beyond the bound. Null
    roles and texts are empty; turns without conv_id form one conversation; repeated rows are
    repeated turns. Without turns there are no windows.
    """
    path = path or vocabulary_path()
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    counted = turns.mapInArrow(_with_tokens(path), StructType([*turns.schema.fields, StructField("tokens", LongType())]))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text", "tokens")
    return ordered.mapInArrow(_window_rows(max_tokens, history_tokens), WINDOW_SCHEMA)


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    now, turns, loss, counts = None, None, None, None

    def row():
        return now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

    for batch in batches:
        out = []
        for conv_id, text, repeated, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "repeated", "loss_starts", "loss_ends"))):
            if now is None or now[0] != conv_id:
                if now is not None:
                    out.append(row())
                now, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            counts[2] += len(text)
            for role, own, _, _ in list(read_turns(text))[repeated:]:
                turns.update(f"{role}\n{own}\n".encode())
                counts[0] += 1
            for start, end in zip(starts, ends):
                target = unescape(text[start:end])
                loss.update(target.encode())
                counts[1] += len(target)
        yield _batch(out, names, types)
    if now is not None:
        yield _batch([row()], names, types)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold per conversation, read back from their texts: number and SHA-256 of the
    turns, length and SHA-256 of all text under the loss, and the length of the windows.

    ``windows`` is the result of ``format_conversations``, in its order.
    """
    return windows.mapInArrow(_digest_rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
