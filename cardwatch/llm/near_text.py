"""Near-duplicate texts: fast similarity sketches, banding, and exact verification on whole shingle sets.

A text is the set of its five-word shingles. Its sketch has one coordinate per
bin: in each round, every shingle is hashed to a bin and a value, and a bin keeps
the smallest value of the first round that reached it. After as many rounds as
bins, one last round per bin puts every shingle into it, so that every coordinate is
filled, with sharper concentration than independent minima give. Bands of the
sketch propose pairs, and the full sets confirm them.

Groups of copies may hold much of the corpus, so pairs are never listed within
a group. Equal sets are one node. In a bucket, members are first compared with two
pivots; only members that are still in another component than the bucket's main
one are then compared with the rest, block by block, until they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cardwatch.llm.components import connected_components
from cardwatch.llm.tables import stored, tidy

WORDS = 5
# At similarity 0.75, 40 bands of 5 coordinates miss a pair with probability 0.00002.
BANDS = 40
ROWS = 5
BINS = BANDS * ROWS
# Sketches of a pair at similarity 0.75 agree less than this with probability 0.00001.
_AGREE = 0.62
# Members compared at once in a bucket.
_BLOCK = 128
# A list of ids up to this length is broadcast to pick rows; a longer one is joined by a shuffle.
_BROADCAST_ROWS = 4_000_000
_SLICE_BYTES = 1 << 21


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _bytes_table() -> np.ndarray:
    """A 64-bit number for each byte, the same for A-Z as for a-z."""
    codes = np.arange(256)
    codes[65:91] += 32
    return _mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts data[bounds[i]:bounds[i+1]], and how many words come before each text."""
    inside = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    # A word's hash is a polynomial of its bytes: a difference of running sums, shifted back to the word's start.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_bytes_table()[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]), np.searchsorted(starts, bounds)


def _shingles(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than WORDS words are one shingle."""
    words, first = _word_hashes(data, bounds)
    places = _powers(0xD6E8FEB86659FD93, WORDS)
    count = max(len(words) - WORDS + 1, 0)
    whole = _mix(sum((words[k : count + k] * places[k] for k in range(WORDS)), np.zeros(count, np.uint64)))
    found = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= WORDS:
            found.append(np.unique(whole[start : end - WORDS + 1]))
        elif end > start:
            short = (words[start:end] * places[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            found.append(_mix(np.array([short])))
        else:
            found.append(words[:0])
    return found


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS 16-bit coordinates for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(len(sets) * BINS, empty)
    for turn in range(2 * BINS):
        hashed = _mix(items + np.uint64((turn + 1) * _BASE % (1 << 64)))
        bins = (hashed >> np.uint64(48)).astype(np.int64) % BINS if turn < BINS else turn - BINS
        value = (hashed & np.uint64((1 << 48) - 1)) | np.uint64(turn << 48)
        np.minimum.at(table, owner * BINS + bins, value)
        if turn % 4 == 3 or turn < 4:
            open_sets = (table.reshape(-1, BINS) == empty).any(axis=1)
            if not open_sets.any():
                break
            items, owner = items[open_sets[owner]], owner[open_sets[owner]]
    return (_mix(table) >> np.uint64(48)).astype(np.uint16).reshape(-1, BINS)


def _each_slice(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids (column 0) and shingle sets (of column 1), for slices of bounded size."""
    texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE_BYTES, side="right")) - 1)
        bounds = ends[at : to + 1]
        yield batch.column(0).slice(at, to - at), _shingles(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        at = to


def profiles(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, ``set_hash`` (equal for equal sets) and ``sketch``, null for a text without words."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _each_slice(batch):
                some = [i for i, found in enumerate(sets) if len(found)]
                hashes, sketch = [None] * len(sets), [None] * len(sets)
                for i, row in zip(some, sketches([sets[i] for i in some]) if some else []):
                    sketch[i] = row.tobytes()
                    sums = [sets[i].sum(dtype=np.uint64), _mix(sets[i] + np.uint64(1)).sum(dtype=np.uint64)]
                    hashes[i] = np.array(sums).tobytes()
                sizes = pa.array([len(found) for found in sets], pa.int64())
                columns = [ids, sizes, pa.array(hashes, pa.binary()), pa.array(sketch, pa.binary())]
                yield pa.record_batch(columns, ["id", "n_shingles", "set_hash", "sketch"])

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = chosen.select("id").schema.add("n_shingles", "long").add("set_hash", "binary").add("sketch", "binary")
    return chosen.mapInArrow(tidy(profile), schema)


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``shingles``: the hashes of each text's whole set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _each_slice(batch):
                flat = np.concatenate(sets).view(np.int64)
                ends = np.concatenate([[0], np.cumsum([len(found) for found in sets])]).astype(np.int32)
                yield pa.record_batch([ids, pa.ListArray.from_arrays(ends, flat)], ["id", "shingles"])

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return chosen.mapInArrow(tidy(collect), chosen.select("id").schema.add("shingles", ArrayType(LongType())))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach ``percent`` similarity."""
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    joined = pairs.join(left, "a").join(right, "b")
    shared = joined.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return shared.where(100 * F.col("shared") >= percent * union).select("a", "b")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``component`` that ``links`` put each ``id`` into."""
    found = connected_components(links).toDF("id", "found")
    return members.join(found, "id", "left").withColumn("component", F.coalesce("found", "id")).drop("found")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each bucket's members paired with two of them, the same few ones wherever they meet."""
    pick = [F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id")) for turn in range(2)]
    pivots = members.groupBy("bucket").agg(F.array(*pick).alias("pivots"))
    joined = members.join(pivots, "bucket").select("id", F.explode("pivots.id").alias("pivot")).where("id != pivot")
    return joined.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def _straggler_pairs(members: DataFrame, sketched: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Linked pairs of different components in one bucket, enough of them to join all that are linked.

    Members outside their bucket's main component are compared with all others;
    members of the main component are not compared with each other. Sketches
    tell which sets to compare, and one link to a component is enough.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.mode("component", True).alias("main"), F.min("component").alias("low"),
        F.max("component").alias("high"))
    buckets = buckets.where("size > 2 and low < high").drop("low", "high")
    open_members = members.join(buckets, "bucket").join(sketched, "id").join(sets, "id")
    apart = F.col("component") != F.col("main")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _BLOCK))
    blocks = open_members.groupBy("bucket", "band", apart.alias("apart"), block.alias("block")).agg(
        F.collect_list(F.struct("id", "component", "sketch", "shingles")).alias("rows"))
    left = blocks.where("apart").select("bucket", "band", F.col("block").alias("number"), F.col("rows").alias("left"))
    right = blocks.select("bucket", "apart", "block", F.col("rows").alias("right"))
    pairs = left.join(right, "bucket").where("not apart or number <= block")
    # A hot bucket has many pairs of blocks: deal them out one by one.
    pairs = pairs.repartition("bucket", "number", "apart", "block").select("band", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
            ids, components, sketch, shingles = rows.flatten()
            table = np.frombuffer(b"".join(sketch.to_pylist()), dtype=np.uint16).reshape(-1, BINS)
            own = [row.values.to_numpy() for row in shingles]
            return ids.to_numpy(zero_copy_only=False), components.to_numpy(zero_copy_only=False), table, own

        for batch in batches:
            firsts, seconds = [], []
            for i in range(batch.num_rows):
                band = batch.column(0)[i].as_py()
                (a, of_a, x, sets_a), (b, of_b, y, sets_b) = (unpack(batch.column(c)[i].values) for c in (1, 2))
                for row in range(len(a)):
                    same = y == x[row]
                    agree = same.mean(axis=1)
                    # A pair that meets in several buckets is compared in the first band they share.
                    earlier = same[:, : band * ROWS].reshape(len(b), band, ROWS).all(axis=2).any(axis=1)
                    hits = np.flatnonzero((agree >= _AGREE) & (of_b != of_a[row]) & ~earlier)
                    linked = set()
                    for hit in hits[np.argsort(-agree[hits], kind="stable")]:
                        if of_b[hit] not in linked:
                            shared = len(np.intersect1d(sets_a[row], sets_b[hit], assume_unique=True))
                            if 100 * shared >= percent * (len(sets_a[row]) + len(sets_b[hit]) - shared):
                                linked.add(of_b[hit])
                                firsts.append(a[row])
                                seconds.append(b[hit])
            kind = batch.column(1).type.value_type.field("id").type
            yield pa.record_batch([pa.array(firsts, kind), pa.array(seconds, kind)], ["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    found = pairs.mapInArrow(tidy(compare), f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, key: str, text: str, percent: int = 75) -> DataFrame:
    """``id``, ``n_shingles``, ``component`` and ``kept`` for every row of ``docs``.

    Texts are linked when 100 x shared shingles >= ``percent`` x all shingles of
    both (``percent`` 75 or more). ``component`` is the smallest id reachable
    over links, and that row is ``kept``. A null text or one without words has
    no shingles and stays alone. Rows that share an id count as one document, and
    rows without an id are copies of others or stay alone.
    """
    profiled = stored(profiles(docs, key, text), "profiles")
    classes = profiled.where("n_shingles > 0").groupBy("set_hash").agg(F.min("id").alias("first_id"))
    classes = classes.where("first_id is not null")
    classes = stored(classes, "classes")
    sketched = profiled.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").select("id", "sketch")
    width = 2 * ROWS
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(sketch, b * {width} + 1, {width})))")
    members = sketched.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = stored(members.join(shared, "bucket", "left_semi"), "members")
    wanted = members.select("id").distinct()
    if wanted.count() <= _BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    sets = stored(shingle_sets(sets, "id", "text"), "shingles")

    links = stored(_similar(_pivot_pairs(members), sets, percent), "links")
    labelled = stored(_labelled(members, links), "labelled")
    links = links.union(_straggler_pairs(labelled, sketched, sets, percent))
    found = connected_components(links).toDF("first_id", "found")
    classes = classes.join(found, "first_id", "left").select("set_hash", F.coalesce("found", "first_id").alias("class"))
    grouped = profiled.drop("sketch").join(classes, "set_hash", "left")
    component = F.coalesce("class", "id")
    return grouped.select("id", "n_shingles", component.alias("component"), component.eqNullSafe(F.col("id")).alias("kept"))
