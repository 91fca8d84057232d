"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Leaves are ranked within their group, and every node carries the interval of leaf
ranks that it covers. Nodes of one level are built from runs of ``FANOUT`` nodes
below. Going down again, each node finds its parent by a join on the level's
bucket and containment of intervals; the parent's other children - its interval
less the node's own - are the siblings that a proof needs. Group roots are the
leaves of one more tree, whose root covers the dataset. Ranks come from a range
sort, so neither a large group nor the whole table is ever in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

FANOUT = 16
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts laid end to end."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``rank`` in their ``grp`` by ``order``, and the group's ``size``."""
    spread = leaves.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    placed = stored(spread.withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    # Within a part, the rows of a group follow one another: one row for each part and group tells where they start.
    runs = placed.groupBy("part", "grp").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    group = Window.partitionBy("grp")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    runs = runs.select(F.col("part").alias("_part"), F.col("grp").alias("_grp"), F.sum("n").over(group).alias("size"),
                       (before - F.col("first")).alias("shift"))
    same = (F.col("part") == F.col("_part")) & F.col("grp").eqNullSafe(F.col("_grp"))
    return placed.join(runs, same).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift", "_part", "_grp")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first, until each group has one: ``grp``, ``size``, ``lo``, ``hi``, ``hash``.

    Parents also have their ``children``. A node that covers its whole group is carried up as it is.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("grp", "size", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "hash")
    levels, width = [nodes], 1
    while width < largest or len(levels) == 1:
        width *= FANOUT
        runs = levels[-1].groupBy("grp", "size", F.expr(f"lo div {width}").alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"),
            F.array_sort(F.collect_list(F.struct("lo", "hash"))).alias("children"),
        )
        joined = digest(F.array_join("children.hash", ""))
        parents = runs.withColumn("hash", F.when(_carried(), F.col("children")[0]["hash"]).otherwise(joined))
        levels.append(stored(parents, "nodes"))
    return levels


def _carried() -> Column:
    return (F.size("children") == 1) & (F.col("hi") - F.col("lo") == F.col("size"))


def _with_parent(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with their parents' path, to which their own siblings are added in front."""
    up = parents.select(*[F.col(c).alias(f"_{c}") for c in ("grp", "bucket", "lo", "hi", "children", "path")],
                        "top", _carried().alias("_carried"))
    within = (
        F.col("grp").eqNullSafe(F.col("_grp"))
        & (F.expr(f"lo div {width}") == F.col("_bucket"))
        & (F.col("_lo") <= F.col("lo"))
        & (F.col("hi") <= F.col("_hi"))
    )
    text = lambda condition: F.array_join(F.transform(F.filter("_children", condition), lambda c: c["hash"]), "")
    siblings = F.struct(text(lambda c: c["lo"] < F.col("lo")).alias("before"), text(lambda c: c["lo"] >= F.col("hi")).alias("after"))
    path = F.when(F.col("_carried"), F.col("_path")).otherwise(F.concat(F.array(siblings), F.col("_path")))
    return nodes.join(up, within).select(*nodes.columns, path.alias("path"), "top")


def _descend(levels: list[DataFrame], leaves: DataFrame, tops: DataFrame) -> DataFrame:
    """``leaves`` with ``path``, their siblings level by level, and what ``tops`` says of their group."""
    same = F.col("grp").eqNullSafe(F.col("_grp"))
    above = levels[-1].join(tops.withColumnRenamed("grp", "_grp"), same).drop("_grp")
    for level in range(len(levels) - 2, 0, -1):
        above = _with_parent(levels[level], above, FANOUT ** (level + 1))
    ranked = leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank") + 1})
    return _with_parent(ranked, above, FANOUT).drop("lo", "hi")


def prove(docs: DataFrame, group: str, order: str, leaf: Column, *keep: Column | str, claimed: Column | None = None) -> DataFrame:
    """The columns ``keep`` with ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` digests a row. Leaves are ordered by ``order`` within their
    ``group`` (null is a group of its own and comes first); equal keys are
    ordered by leaf, so repeated rows count as often as they come. ``subroot`` is
    the root of the row's group and ``root`` that of all groups. ``claimed`` is
    the digest that the row has now (null: unchanged): ``folded_root`` is the root
    that follows from it and the row's siblings, and ``verified`` says whether that
    is the root. ``proof_sha256`` digests the siblings, from the leaf up. No rows give no rows.
    """
    now = F.lit(None).cast("string") if claimed is None else claimed
    rows = docs.select(F.struct(*keep).alias("row"), F.col(group).alias("grp"), F.col(order).alias("key"),
                       leaf.alias("hash"), now.alias("claimed"))
    leaves = _ranked(rows, ["key", "hash"])
    levels = _levels(leaves)
    subroots = levels[-1].select(F.lit(0).alias("grp"), F.col("grp").alias("key"), "hash")
    groups = _ranked(subroots, ["key"])
    upper = _levels(groups)
    root = upper[-1].select("grp", F.col("hash").alias("top"), F.array().cast(_PATH).alias("path"))
    tops = _descend(upper, groups, root).select(
        F.col("key").alias("grp"), F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "path"
    )
    proven = _descend(levels, leaves, stored(tops, "subroots"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("path", F.coalesce("claimed", "hash"), lambda below, s: digest(s["before"], below, s["after"]))
    return proven.select(
        "row.*", F.col("hash").alias("leaf"), "top.subroot", "top.root",
        digest(siblings).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
