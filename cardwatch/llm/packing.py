"""Packing token sequences into fixed windows, guided by non-negative least squares.

Every document gives as many full windows as it fills; its remainder is packed
with others. Within a block of remainders, shallow combinations - two or three
lengths that fill a window exactly - are enumerated, and non-negative least
squares finds how often each should repeat to use up the histogram of lengths.
The counts are rounded and carried out. Remainders left over are laid end to end
and cut at the window's end, so that only the last sequence of a Spark partition
can need padding. Blocks are bounded, each partition packs its own documents, and
nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import tidy
from cardwatch.llm.word_ids import word_ids

WINDOW = 1024
# Remainders packed together; at most 4 bytes x WINDOW each are held in memory.
BLOCK = 4096
# Combinations kept for each length, those with the most material first.
_CHOICES = 4
_ID_BYTES = 4
# Text encoded at once, about.
_SLICE_BYTES = 1 << 20


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0 for none) that sum to the window; ``counts[length]`` remainders exist."""
    window = len(counts)
    present = np.flatnonzero(counts)
    halves = present[present <= window // 2]
    pairs = halves[counts[window - halves] > 0]
    pairs = np.stack([np.zeros_like(pairs), pairs, window - pairs], axis=1)
    a, b = np.meshgrid(present, present, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = window - a - b
    fits = (c >= b) & (counts[np.maximum(c, 0)] > 0)
    triples = np.stack([a[fits], b[fits], c[fits]], axis=1)
    # For each shortest length, the triples whose scarcest member is most plentiful.
    order = np.lexsort([-counts[triples].min(axis=1), triples[:, 0]])
    triples = triples[order]
    rank = np.arange(len(triples)) - np.searchsorted(triples[:, 0], triples[:, 0])
    return np.concatenate([pairs, triples[rank < _CHOICES]])


def repeat_counts(combos: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """x >= 0 that minimises ||A x - counts||, A[l, c] being how often combination c uses length l.

    Projected gradient steps with momentum on the sparse matrix: three entries a column.
    """
    used = (combos > 0).astype(float)
    goal = counts.astype(float)
    apply = lambda x: np.bincount(combos.ravel(), (used * x[:, None]).ravel(), len(counts))
    # The largest eigenvalue of A'A is at most (most uses of a length) x (most entries of a column).
    step = 1 / (3 * max(apply(np.ones(len(combos)))[1:].max(), 1))
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(rounds):
        slope = ((apply(ahead) - goal)[combos] * used).sum(axis=1)
        new = np.maximum(ahead - step * slope, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def plan_block(lengths: list[int], window: int = WINDOW) -> tuple[list[list[int]], list[int]]:
    """Numbers of the remainders in each exactly filled sequence, and those left over."""
    counts = np.bincount(lengths, minlength=window)
    combos = combinations(counts)
    stacks: dict[int, list[int]] = {}
    for number, length in enumerate(lengths):
        stacks.setdefault(length, []).append(number)
    sequences = []
    if len(combos):
        repeats = np.rint(repeat_counts(combos, counts)).astype(int)
        for at in np.argsort(-repeats, kind="stable"):
            members = [int(length) for length in combos[at] if length]
            for _ in range(repeats[at]):
                if any(len(stacks[m]) < members.count(m) for m in members):
                    break
                sequences.append([stacks[m].pop() for m in members])
    return sequences, sorted(number for stack in stacks.values() for number in stack)


class _Packer:
    """Packs the documents of one partition; pieces gather in ``rows``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.rows: list[tuple] = []
        self.remainders: list[tuple] = []

    def place(self, pieces: list[tuple]) -> None:
        """One sequence of (doc_id, start, ids, doc_tokens) pieces."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // _ID_BYTES
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, doc_id, ids: bytes) -> None:
        total, size = len(ids) // _ID_BYTES, self.window * _ID_BYTES
        full = len(ids) - len(ids) % size
        for at in range(0, full, size):
            self.place([(doc_id, at // _ID_BYTES, ids[at : at + size], total)])
        if full < len(ids):
            self.remainders.append((doc_id, full // _ID_BYTES, ids[full:], total))

    def pack(self, last: bool) -> None:
        """Fill sequences from the remainders; a tail that fills none waits, unless it is the ``last``."""
        sequences, left = plan_block([len(r[2]) // _ID_BYTES for r in self.remainders], self.window)
        for members in sequences:
            self.place([self.remainders[i] for i in members])
        filling, room = [], self.window * _ID_BYTES
        for doc_id, start, ids, total in (self.remainders[i] for i in left):
            if len(ids) >= room:
                self.place([*filling, (doc_id, start, ids[:room], total)])
                start, ids = start + room // _ID_BYTES, ids[room:]
                filling, room = [], self.window * _ID_BYTES
            if ids:
                filling.append((doc_id, start, ids, total))
                room -= len(ids)
        if last and filling:
            self.place(filling)
        self.remainders = [] if last else filling


def pack(docs: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document, placed in a sequence of at most ``window`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null text
    counts as empty. ``doc_id`` is the value of ``key``; ``start`` and ``length``
    tell which of the document's ``doc_tokens`` ids the piece holds, and
    ``ids_crc32`` is the checksum of those ids as little-endian unsigned 32-bit
    numbers. ``offset`` is the place in sequence ``sequence_id``. Repeated rows
    are documents of their own. ``tokenizer_path`` names a byte-level BPE .json
    file that is present on every executor.
    """
    chosen = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = chosen.select("doc_id").schema
    for name in names[1:]:
        schema = schema.add(name, "long")
    end_mark = end_id.to_bytes(_ID_BYTES, "little")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        key_type = None

        def taken() -> pa.RecordBatch:
            columns, packer.rows = list(zip(*packer.rows)), []
            types = [key_type] + [pa.int64()] * 6
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // _SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(bytes_before)) + 1).tolist(), batch.num_rows]
            for at, end in zip(cuts, cuts[1:]):
                part = batch.slice(at, end - at)
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(part.column(1))):
                    packer.add(doc_id, ids + end_mark)
                    if len(packer.remainders) >= BLOCK:
                        packer.pack(last=False)
                if packer.rows:
                    yield taken()
        if packer.remainders:
            packer.pack(last=True)
            yield taken()

    return chosen.mapInArrow(tidy(place), schema)
