"""Mixing sources to target weights by weighted sampling without replacement, to budgets in words.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis), so good documents tend to come first within their source.
A source's budget is filled with complete epochs first; what remains goes to the
documents with the smallest keys, by a prefix sum of their sizes, and the
document at the edge gives just the words still missing. The prefix sum runs
over buckets of keys, then inside the single bucket that holds a source's edge:
a source of any size is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cardwatch.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Key buckets are this much finer than powers of e, so that none holds over 0.2 % of a source's keys.
FINENESS = 256


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling to 0.05 as signs and marks take over; 1 for an empty text."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.greatest(F.lit(0.05), 1 - 5 * marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], share: float, most_epochs: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: each source's budget.

    Sources in code-point order, null last, weigh ``cycle`` over and over and
    divide ``share`` of all sizes. No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight, again and again. That
    settles at one level per unit of weight, found here with two running sums over
    the sources - one row per source, however many documents they hold.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.row_number().over(order) - 1) % len(cycle) + 1)
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("top", F.col("source_size") * float(most_epochs))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").isNull(), "source")
    filled = weighed.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("top").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("capped"),
        F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)).alias("open"),
    )
    level = (F.col("total") * share - F.col("capped")) / F.col("open")
    filled = filled.withColumn("level", F.when(level * F.col("weight") <= F.col("top"), level))
    target = F.least("top", F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("top")))
    return filled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    text: str,
    source: str,
    key: str,
    *keep: Column | str,
    cycle: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """The columns ``keep`` with ``size``, ``source_size``, ``target`` and ``taken``, one row per row of ``docs``.

    ``size`` is the text's number of words (0 for null), ``taken`` the words the
    mix takes of it, repeats counted: every complete epoch takes the whole text.
    To keep columns that bear one of these names, hand them over as one struct.
    Runs agree, because keys come from a hash of ``key``, the text's length and
    ``seed``. Rows whose keys are equal (repeated rows) share the edge of a budget evenly.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    uniform = (F.pmod(F.xxhash64(F.col(key), F.length(value), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    draw = docs.select(
        *keep,
        F.col(source).alias("__source"),
        F.regexp_count(value, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(value)).alias("__draw"),
    )
    slim = stored(draw.select(F.col("__source").alias("source"), "size", F.col("__draw").alias("draw")), "draws")
    slim = slim.withColumn("bucket", F.floor(F.log("draw") * FINENESS).cast("int"))
    buckets = slim.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), cycle, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    # Each source's edge: the bucket of keys in which its budget ends, and the words wanted from that bucket.
    until = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    budgets = targets.select(F.col("source").alias("of"), "rest")
    edges = buckets.withColumn("until", until).join(budgets, F.col("source").eqNullSafe(F.col("of")))
    edges = edges.where("rest > 0 and until >= rest and until - words < rest").select(
        "of", F.col("bucket").alias("at"), (F.col("rest") - F.col("until") + F.col("words")).alias("wanted"))
    inside = slim.where("size > 0").join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    inside = inside.groupBy("of", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("ties"), F.first("wanted").alias("wanted"))
    inside = inside.withColumn("until", F.sum("words").over(Window.partitionBy("of").orderBy("draw")))
    missing = F.col("wanted") - F.col("until") + F.col("words")
    cuts = inside.where("until >= wanted and until - words < wanted").select(
        "of", F.col("draw").alias("edge"), F.floor(missing / F.col("ties")).alias("part"))
    plan = stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixture")
    plan = plan.withColumnRenamed("source", "__of")
    mixed = draw.join(plan, F.col("__source").eqNullSafe(F.col("__of")))
    once = F.when(F.col("__draw") < F.col("edge"), F.col("size"))
    once = once.when(F.col("__draw") == F.col("edge"), F.least("size", "part"))
    taken = F.col("epochs") * F.col("size") + F.coalesce(once, F.lit(0))
    names = draw.columns[:-3]
    return mixed.select(*names, "size", "source_size", "target", taken.cast("long").alias("taken"))


def materialise(docs: DataFrame, text: str) -> DataFrame:
    """One row of ``docs`` for each time the mix takes its text; needs ``size`` and ``taken`` from ``mix``.

    A text taken in part is cut behind its last word taken - one text for each
    source. Texts of which nothing is taken, such as empty ones, go.
    """
    part = F.col("taken") % F.col("size")
    cut = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, part), "")
    whole = F.array_repeat(F.col(text), F.floor(F.col("taken") / F.col("size")).cast("int"))
    texts = F.when(part > 0, F.concat(whole, F.array(cut))).otherwise(whole)
    return docs.where("taken > 0").withColumn(text, F.explode(texts))
