"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Each source gets a share of the mix in proportion to its weight. No source may be repeated more than
``max_epochs`` times: one that would be is clamped there, and what it can't take goes to the others by
weight, until none is above its cap. A source then contributes its documents as many whole times as fit,
and a seeded sample of them once more for the fraction that is left.

Null or empty text has size 0 and adds nothing; documents without a source form one source of their own,
ordered last. Documents with the same id and source are sampled alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.operators.ordering import assign_positions
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

WORD = r"[^\x20\x09-\x0D]+"
_BLOCK_BITS = 12  # a source's documents fall into 2**12 blocks of the seeded order


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_epochs: int) -> DataFrame:
    """``target`` words of each source in ``sources`` (source, source_size): one row per source.

    Weights are dealt to the sources in code-point order and repeat. The water level (words per unit of
    weight) rises until the clamped sources and the rest together make ``share`` of all words; each round
    reads two sums, and at least one more source is clamped in each.
    """
    dealt = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = scratch_table(
        assign_positions(sources, [F.col("source").asc_nulls_last()], name="place", start=0)
        .select("source", "source_size", dealt.cast("double").alias("weight"), (F.col("source_size") * max_epochs).alias("cap")),
        "mix_sources",
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        clamped = F.col("weight") * level >= F.col("cap")
        held, open_weight = sources.agg(F.sum(F.when(clamped, F.col("cap"))), F.sum(F.when(~clamped, F.col("weight")))).first()
        risen = (wanted - (held or 0)) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * level)).drop("weight", "cap")


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    ``sizes`` has source, size and draw (the seeded order, ``draw``). Every document is taken ``whole``
    times; those before ``(cut_block, cut_draw)`` in the seeded order once more, as are a few at
    ``fill_draws`` that make up for most of the words still missing then. The running sum over a source
    is taken over its blocks first and over single documents in one block only, so a source that holds a
    third of all documents is never gathered in one task.
    """
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    rest = sources.select(F.col("source").alias("of"), "rest")
    same = F.col("source").eqNullSafe(F.col("of"))

    blocks = sizes.groupBy("source", block_of(F.col("draw")).alias("block")).agg(F.sum("size").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("block"))
    cut = (
        blocks.withColumn("before", up_to - F.col("size")).join(rest, same)
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
        .select("of", F.col("block").alias("cut_block"), "before", "rest")
    )
    inside = sizes.join(cut, same & (block_of(F.col("draw")) == F.col("cut_block")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = inside.withColumn("sum", running).filter(F.col("sum") <= F.col("rest")).groupBy("source").agg(
        F.max("draw").alias("cut_draw"), F.max("sum").alias("reached"))
    cut = scratch_table(
        cut.join(last, same, "left")
        .select("of", "cut_block", "cut_draw", (F.col("rest") - F.coalesce(F.col("reached"), F.col("before"))).alias("missing")),
        "mix_cuts",
    )
    # One later document of each range of sizes; those that still fit are taken, the largest first.
    later = sizes.join(cut, same).filter(~_before_cut(F.col("draw")) & (F.col("size") > 0) & (F.col("size") <= F.col("missing")))
    one = later.groupBy("source", "missing", F.floor(8 * F.log2("size"))).agg(F.min(F.struct("size", "draw")).alias("one"))
    take = lambda at, one: F.when(
        one["size"] <= at["missing"], F.struct((at["missing"] - one["size"]).alias("missing"), F.array_append(at["draws"], one["draw"]).alias("draws"))
    ).otherwise(at)
    none = F.struct(F.col("missing"), F.array().cast("array<long>").alias("draws"))
    fill = one.groupBy("source", "missing").agg(F.sort_array(F.collect_list("one"), asc=False).alias("ones")).select(
        "source", F.aggregate("ones", none, take).getField("draws").alias("fill_draws"))
    cut = cut.join(fill, same, "left").select("of", "cut_block", "cut_draw", "fill_draws")
    return scratch_table(sources.join(cut, same, "left").drop("of", "rest"), "mix_plan")


def draw(key: Column, seed: int) -> Column:
    """Place of a document in the seeded order."""
    return F.xxhash64(F.lit(seed), key)


def block_of(place: Column) -> Column:
    return F.shiftright(place, 64 - _BLOCK_BITS)


def _before_cut(place: Column) -> Column:
    return F.coalesce((block_of(place) < F.col("cut_block")) | ((block_of(place) == F.col("cut_block")) & (place <= F.col("cut_draw"))), F.lit(False))


def times_taken(place: Column) -> Column:
    """Repetitions of a document, next to its source's row of the plan."""
    more = _before_cut(place) | F.coalesce(F.array_contains("fill_draws", place), F.lit(False))
    return F.col("whole") + more.cast("long")


def mix(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("doc"))
    place = draw(F.col("doc.doc_id"), seed)
    sizes = scratch_table(rows.select(F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"), place.alias("draw")), "mix_sizes")
    plan = mixing_plan(sizes, **shares)
    taken = rows.join(plan, F.col("doc.source").eqNullSafe(plan.source))
    return (
        taken.withColumn("times", times_taken(place).cast("int")).filter("times > 0")
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")
    )


def source_mix(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents")
    sizes = scratch_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), seed).alias("draw")), "mix_sizes")
    plan = mixing_plan(sizes).withColumnRenamed("source", "of")
    times = times_taken(F.col("draw"))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source", times.alias("times"))
