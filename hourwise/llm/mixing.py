"""Mixing sources to target weights by repeating and thinning documents.

Each source has a target number of words. Its rate is the target over the words it
has; every document is taken floor(rate) times, and once more with a chance of the
rate's fraction. The draws come from hashes, so reruns agree. Within a source they are
spread evenly over documents ordered by size: each document still has that chance, but
a few long documents can't take the mix far from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.words import WORD_PATTERN

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20240229
# Documents whose draws are spread together; larger sources have several such groups.
DRAWN_TOGETHER = 5_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Add `target` to a table of one row per source: `source`, `source_size` in words, `source_rows`.

    Sources in order of their names, null last, get `weights` in turn and divide `share`
    times all words by them. No target exceeds `most` times its source's size: the
    excess goes to the others by weight until none is above. With sources ordered by how
    soon they reach that limit, running totals give the common level in one pass.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    levels = (
        weighed.withColumn("_most", most * F.col("source_size"))
        .withColumn("_full", F.col("_most") / F.col("_weight"))
        .withColumn("_rest", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_rest") / F.col("_open"))
    )
    # The level rises with each source that its limit stops and falls after the last of them.
    level = F.max("_level").over(everything)
    return levels.select(
        "source",
        "source_size",
        "source_rows",
        F.least(F.col("_most"), F.col("_weight") * level).alias("target"),
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = SEED
) -> DataFrame:
    """Every document with its `size` in words, its source's size and target, how many
    `copies` of it the mix takes (possibly none) and `taken`, their words.

    Needs `doc_id`, `text` and `source`; keeps all columns, and replaces any named like the new ones.
    Null texts have no words; a source without words has target 0 and its documents are not taken.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    # The row travels as one column, so its other columns may have any names.
    rows = documents.select(F.struct("*").alias("row"))
    draw = F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("draw")
    sized = rows.select("row", F.col("row.source").alias("source"), word_count(F.col("row.text")).alias("size"), draw)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    chance = F.lit(float(1 << 53))
    group = F.pmod(F.col("draw"), F.ceil(F.col("source_rows") / DRAWN_TOGETHER))
    nth = F.row_number().over(Window.partitionBy("source", "group").orderBy("size", "draw"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "group"), chance.cast("long")) / chance
    more = F.floor(nth * F.col("fraction") + start) - F.floor((nth - 1) * F.col("fraction") + start)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("named")))
        .withColumn("group", group)
        .withColumn("fraction", rate - F.floor(rate))
        .withColumn("copies", (F.floor(rate) + more).cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in added], *added)
    )


def mixed_copies(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns it came with."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = mix_sources(rows, **settings).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
