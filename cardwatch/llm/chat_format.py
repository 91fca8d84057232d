r"""Chat conversations as training text that can be read back exactly.

A turn is written as ``### role: text</turn>`` and a line break. Those three
marks - ``### ``, ``: `` behind a role, and ``</turn>`` - are control strings.
Each conversation is rendered as it stands and reparsed; where the turns found
differ from the source, the turns that hold a control string are escaped, and
that goes on until both are identical. An escaped control string has a backslash
before it, and backslashes that stand there already are doubled, so reading
knows one from the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPEN, _SAID, _CLOSE = "### ", ": ", "</turn>"
_LEARNED = "assistant"
# Control strings with the backslashes before them; each run of backslashes is looked at once.
_IN_ROLE = re.compile(r"(?<!\\)(\\*+)(### |</turn>|: )")
_IN_TEXT = re.compile(r"(?<!\\)(\\*+)(### |</turn>)")
_AT_END = re.compile(r"(?<!\\)(\\++)\Z")
# A conversation longer than this is given in several pieces, cut between turns.
PIECE = 1 << 20

Turn = tuple[str, str]


def _escape(text: str, controls: re.Pattern) -> str:
    r"""``text`` with its control strings escaped; backslashes at its end are doubled, as a control string follows."""
    return _AT_END.sub(r"\1\1", controls.sub(r"\1\1\\\2", text))


def _read(text: str, at: int, controls: re.Pattern, stop: str) -> tuple[str, int] | None:
    """The unescaped text from ``at`` to the next control string, which must be ``stop``, and where that ends."""
    parts = []
    while found := controls.search(text, at):
        slashes = len(found[1])
        parts += [text[at : found.start()], "\\" * (slashes // 2)]
        at = found.end()
        if slashes % 2 == 0:
            return ("".join(parts), at) if found[2] == stop else None
        parts.append(found[2])
    return None


def parse(text: str) -> list[Turn] | None:
    """The (role, text) turns of a rendered conversation, or None where it does not follow the grammar."""
    turns, at = [], 0
    while at < len(text):
        role = _read(text, at + len(_OPEN), _IN_ROLE, _SAID) if text.startswith(_OPEN, at) else None
        said = _read(text, role[1], _IN_TEXT, _CLOSE) if role else None
        if said is None or not text.startswith("\n", said[1]):
            return None
        turns.append((role[0], said[0]))
        at = said[1] + 1
    return turns


def _turn(role: str, text: str) -> str:
    return f"{_OPEN}{role}{_SAID}{text}{_CLOSE}\n"


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans [start, end) of it that a model learns to write."""
    written = list(turns)
    while parse("".join(_turn(*turn) for turn in written)) != turns:
        conflicts = [i for i, turn in enumerate(turns) if written[i] == turn and parse(_turn(*turn)) != [turn]]
        if not conflicts:
            raise ValueError("a conversation cannot be read back from its text")
        for i in conflicts:
            written[i] = (_escape(turns[i][0], _IN_ROLE), _escape(turns[i][1], _IN_TEXT))
    spans, at = [], 0
    for (role, _), (shown, text) in zip(turns, written):
        start = at + len(_OPEN) + len(shown) + len(_SAID)
        if role == _LEARNED:
            spans.append((start, start + len(text)))
        at = start + len(text) + len(_CLOSE) + 1
    return "".join(_turn(*turn) for turn in written), spans


_FORMATTED = "piece long, formatted string, loss array<struct<start: long, end: long>>"


def format_conversations(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``key``, ``piece`` (0), ``formatted``, and the spans under the ``loss`` mask.

    ``rows`` holds a turn each, in the order of ``turn`` (nulls first; equal
    numbers by role and text). A null role or text is empty, repeated rows are
    repeated turns, and rows without a key are one conversation. A conversation of
    more than about ``PIECE`` characters has several pieces, which follow one
    another in one partition, so that no task holds more than a piece. Other
    columns are left out; no rows give no conversations.
    """
    ordered = rows.select(
        F.col(key).alias("key"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    ordered = ordered.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
    kind = ordered.schema["key"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = spans_type = None
        done, held, waiting = [], 0, []
        current, piece, chars = object(), 0, 0

        def finish() -> None:
            if waiting:
                done.append((current, piece, *render(waiting)))

        def flush() -> pa.RecordBatch:
            keys, pieces, texts, spans = zip(*done)
            marked = [[{"start": a, "end": b} for a, b in of] for of in spans]
            columns = [pa.array(keys, key_type), pa.array(pieces, pa.int64()), pa.array(texts), pa.array(marked, spans_type)]
            return pa.record_batch(columns, ["key", "piece", "formatted", "loss"])

        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, speaker, said in zip(*(column.to_pylist() for column in batch.columns)):
                if name != current or chars >= PIECE:
                    finish()
                    current, piece = name, piece + 1 if name == current else 0
                    held, waiting, chars = held + chars, [], 0
                    if held >= PIECE and done:
                        yield flush()
                        done, held = [], 0
                waiting.append((speaker, said))
                chars += len(said)
        finish()
        if done:
            yield flush()

    return ordered.mapInArrow(write, f"key {kind}, {_FORMATTED}").withColumnRenamed("key", key)


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """What the rows of :func:`format_conversations` say when parsed: one row of counts and digests per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    rows = formatted.select(F.col(key).alias("key"), "formatted", "loss.start", "loss.end")
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals, key_type = object(), None, None

        def batch_of(done: list[list]) -> pa.RecordBatch:
            columns = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in column] for column in zip(*done)]
            return pa.record_batch([pa.array(columns[0], key_type), *map(pa.array, columns[1:])], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            done = []
            for name, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if name != current:
                    if totals:
                        done.append(totals)
                    current, totals = name, [name, 0, sha256(), 0, sha256(), 0]
                for role, said in parse(text):
                    totals[1] += 1
                    totals[2].update(f"{role}\n{said}\n".encode())
                for start, end in zip(starts, ends):
                    # What stands under the mask ends where the turn's closing mark starts.
                    learned = _read(text[start : end + len(_CLOSE)], 0, _IN_TEXT, _CLOSE)[0]
                    totals[3] += len(learned)
                    totals[4].update(learned.encode())
                totals[5] += len(text)
            if done:
                yield batch_of(done)
        if totals:
            yield batch_of([totals])

    schema = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(read, schema).withColumnRenamed("key", key)
