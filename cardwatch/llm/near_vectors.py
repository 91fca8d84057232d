"""Exact near-duplicate vectors by cosine, with cover trees traversed in pairs.

Unit vectors at cosine c lie sqrt(2 - 2c) apart, so a threshold on the cosine is
a radius. Spark holds the top level: cells around a few centres, split into
blocks of bounded size; pairs of cells that their covering radii keep too far
apart are never joined. A task takes two blocks, builds the lower levels - nets
whose radius halves from level to level - and descends both trees together,
dropping node pairs by the same bound. What is left is compared in full, in
double precision. Tasks return sums and component labels, never lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.tables import stored

# Vectors of a block, about; cells at most; vectors looked at to place the centres.
BLOCK = 16_384
_CELLS = 256
_SAMPLE = 20_000
# A node is split only if this many smaller balls cover it.
_NET = 32
_LEAF = 256
_SLACK = 1e-9
# Cosines held at once.
_PRODUCTS = 1 << 22


@dataclass
class _Node:
    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[_Node] = field(default_factory=list)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Dividing by the largest component first keeps tiny and huge vectors from under- or overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - center, axis=1)


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, center: np.ndarray | None = None) -> _Node:
    """A tree whose levels cover their points with balls of half the radius above.

    Points that no _NET smaller balls cover have no such structure and stay a leaf.
    """
    rows = np.arange(len(points)) if rows is None else rows
    center = points[rows[0]] if center is None else center
    own = points[rows]
    reach = _distances(own, center)
    node = _Node(center, float(reach.max()), rows)
    if len(rows) <= _LEAF or node.radius < _SLACK:
        return node
    nearest, owner, centers = reach, np.zeros(len(rows), dtype=int), [center]
    while nearest.max() > node.radius / 2:
        if len(centers) == _NET:
            return node
        centers.append(own[nearest.argmax()])
        away = _distances(own, centers[-1])
        owner = np.where(away < nearest, len(centers) - 1, owner)
        nearest = np.minimum(away, nearest)
    node.children = [build_tree(points, rows[owner == i], c) for i, c in enumerate(centers) if (owner == i).any()]
    return node


def linked_rows(x: np.ndarray, y: np.ndarray, a: _Node, b: _Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of ``x`` and ``y`` at ``cosine`` or more, by descending both trees."""
    apart = float(np.linalg.norm(a.center - b.center))
    if apart - a.radius - b.radius > np.sqrt(2 - 2 * cosine) + _SLACK:
        return
    if not a.children and not b.children:
        others, step = y[b.rows].T, max(1, _PRODUCTS // len(b.rows))
        for start in range(0, len(a.rows), step):
            some = a.rows[start : start + step]
            i, j = np.nonzero(x[some] @ others >= cosine)
            yield some[i], b.rows[j]
    elif a.children and (not b.children or a.radius >= b.radius):
        for child in a.children:
            yield from linked_rows(x, y, child, b, cosine)
    else:
        for child in b.children:
            yield from linked_rows(x, y, a, child, cosine)


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels``, the smallest row number reachable from each row, after the links (i, j) are added."""
    # Earlier links live on as one link from each row to its label.
    i, j = np.concatenate([i, np.arange(len(labels))]), np.concatenate([j, labels])
    while True:
        before = labels.copy()
        np.minimum.at(labels, i, before[j])
        np.minimum.at(labels, j, labels[i])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _centers(classes: DataFrame, wanted: int) -> np.ndarray:
    """Up to ``wanted`` vectors far from each other, out of a bounded sample."""
    sample = classes.orderBy(F.xxhash64("id")).limit(_SAMPLE // 10 if wanted < 32 else _SAMPLE).select("vector").toArrow()
    points = _unit(np.array(sample.column(0).to_pylist()))
    chosen, nearest = [0], _distances(points, points[0])
    while len(chosen) < min(wanted, len(points)) and nearest.max() > _SLACK:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1]]))
    return points[chosen]


def _block_links(classes: DataFrame, cosine: float) -> DataFrame:
    """``id``, ``linked`` (vectors linked to it in one pair of blocks) and ``root`` (a label of that pair's components)."""
    spark = classes.sparkSession
    total = classes.count()
    centers = _centers(classes, min(_CELLS, max(1, total // BLOCK)))
    shared = spark.sparkContext.broadcast(centers)
    kind = classes.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit(np.array(batch.column(1).to_pylist()))
            cell = (points @ shared.value.T).argmax(axis=1)
            reach = np.linalg.norm(points - shared.value[cell], axis=1)
            yield pa.record_batch([batch.column(0), pa.array(cell), pa.array(reach)], ["id", "cell", "reach"])

    cells = stored(classes.select("id", "vector").mapInArrow(place, f"id {kind}, cell long, reach double"), "cells")
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size"), F.max("reach").alias("radius")).collect()
    radius = np.sqrt(2 - 2 * cosine) + _SLACK
    # Each cell's number of blocks, and the cell pairs near enough: both bounded by _CELLS.
    near = [
        (int(a["cell"]), int(b["cell"]))
        for a in sizes
        for b in sizes
        if a["cell"] <= b["cell"]
        and np.linalg.norm(centers[a["cell"]] - centers[b["cell"]]) - a["radius"] - b["radius"] <= radius
    ]
    # Each cell's blocks are numbered on from those of the cells before it.
    counts = [-(-r["size"] // BLOCK) for r in sizes]
    reachable = {int(r["cell"]): [] for r in sizes}
    for cell, other in near:
        reachable[cell].append(other)
    split = spark.createDataFrame(
        [(int(r["cell"]), n, sum(counts[:at]), reachable[int(r["cell"])]) for at, (r, n) in enumerate(zip(sizes, counts))],
        "cell long, blocks long, first long, near array<long>")
    number = F.col("first") + F.pmod(F.xxhash64("id"), F.col("blocks"))
    blocks = cells.join(F.broadcast(split), "cell").join(classes, "id").groupBy(number.alias("number"))
    blocks = blocks.agg(F.first("cell").alias("cell"), F.first("near").alias("near"),
                        F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
    # One block per partition. The tasks of a cartesian product read their two blocks where they lie:
    # what is shuffled grows with the vectors, not with the pairs of blocks.
    blocks = stored(blocks, "blocks").repartitionById(sum(counts), F.col("number").cast("int"))
    left, right = blocks.toDF("number_a", "cell_a", "near_a", "a"), blocks.drop("near").toDF("number_b", "cell_b", "b")
    close = F.expr("array_contains(near_a, cell_b) and (cell_a < cell_b or number_a <= number_b)")
    pairs = left.join(right.hint("shuffle_replicate_nl"), close)
    pairs = pairs.select((F.col("number_a") == F.col("number_b")).alias("same"), "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, copies, x), (ids_b, copies_b, y) = (_unpack(batch.column(c)[row].values) for c in (1, 2))
                same = batch.column(0)[row].as_py()
                shift = 0 if same else len(ids)
                if not same:
                    ids, copies = np.concatenate([ids, ids_b]), np.concatenate([copies, copies_b])
                linked, labels = np.zeros(len(ids)), np.arange(len(ids))
                for i, j in linked_rows(x, y, build_tree(x), build_tree(y), cosine):
                    if same:
                        i, j = i[i < j], j[i < j]
                    if len(i):
                        j = j + shift
                        linked += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                        labels = _joined(labels, i, j)
                root, some = ids[labels], linked > 0
                columns = [pa.array(ids[some], id_type), pa.array(linked[some].astype(np.int64)), pa.array(root[some], id_type)]
                yield pa.record_batch(columns, ["id", "linked", "root"])

    id_type = pa.from_numpy_dtype(np.int64) if kind == "bigint" else None
    return pairs.mapInArrow(compare, f"id {kind}, linked long, root {kind}")


def _unpack(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, vectors = rows.flatten()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return (ids.to_numpy(zero_copy_only=False), copies.to_numpy(zero_copy_only=False),
            _unit(flat.reshape(len(vectors), -1)))


def group_near_vectors(vectors: DataFrame, key: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """``id``, ``n_links``, ``component`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked at ``cosine`` or more; ``n_links`` counts the other
    vectors linked directly, ``component`` is the smallest id reachable over
    links, and that row is ``kept``. Equal vectors are compared once. A vector
    that is null, zero, or holds a null or a non-finite component links with
    nothing. All others must have the same length.
    """
    usable = F.expr("""coalesce(size(v) > 0 and forall(v, x -> x is not null and not isnan(x)
        and abs(x) < double('infinity')) and exists(v, x -> x != 0), false)""")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    rows = rows.select("id", F.when(usable, F.col("v")).alias("vector"))
    # Two hashes name a vector; adding 0 makes the two zeros one.
    plain = F.transform("vector", lambda x: x + F.lit(0).cast("float"))
    names = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64(plain), F.xxhash64(plain, F.lit(1))))
    rows = rows.withColumn("name", names)
    classes = rows.where("name is not null").groupBy("name")
    classes = stored(classes.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).where("id is not null"), "vectors")
    named = rows.select("id", "name")
    if classes.isEmpty():
        return named.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"), F.lit(True).alias("kept"))
    found = stored(_block_links(classes, cosine), "links")
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    roots = connected_components(found.select("id", "root")).toDF("id", "root")
    table = classes.drop("vector").join(linked, "id", "left").join(roots, "id", "left").select(
        "name", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("class"))
    component = F.coalesce("class", "id")
    return named.join(table, "name", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"),
        component.eqNullSafe(F.col("id")).alias("kept"))
