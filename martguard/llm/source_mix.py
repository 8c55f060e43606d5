"""Mixing the sources of a corpus to target weights, in an order that keeps every stretch near the weights.

The documents of a source, in shuffled order, form one stream of words that is cut
into blocks of equal size and may be read twice. Slots of the mix get points of
the golden-ratio sequence; the source whose stretch of the cumulative weights
holds the point fills the slot with its next block. The sequence spreads
evenly, so each source turns up at near-constant intervals.

Streams and slots of a source are numbered in two steps, a sum for each of many
ranges and a count inside a range, so that no source has to fit into one task.
"""

from __future__ import annotations

from fractions import Fraction
from math import log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martguard.llm.scratch import Scratch
from martguard.llm.words import words_of
from martguard.session import read_table

BLOCK_WORDS = 256
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
REPEATS = 2
#: Documents in a range of a source's stream, and slots in a range of the schedule, on average.
RANGE_DOCUMENTS = 5000
RANGE_SLOTS = 1 << 16
#: Cells of the unit interval by which points find their source.
CELLS = 1024
#: The golden ratio's fraction to 30 digits.
GOLDEN = Fraction(618033988749894848204586834366, 10**30)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to the mix: ``number, source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row a source. Sources in code point order,
    NULL last, have the weights 3, 1, 2, repeating, and share 150% of all words. None gives
    more than its words twice; what it can't give is shared by the others by
    weight. The level of words per unit of weight at which all is shared follows from
    running sums over the sources in the order in which they reach their limit.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    weighed = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(REPEATS))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) * TOTAL_SHARE - before) / left)
    reached = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))
    shared = levels.withColumn("common", F.first(reached, ignorenulls=True).over(everything))
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("common"), F.col("limit")))
    return shared.select("number", "source", "source_size", target.alias("target"))


def slot_schedule(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """``slot, number, block``: the source of every slot of the mix, and which block of its stream fills it.

    ``sources`` has ``number`` and ``blocks``, which sum up to ``slots``. A source that
    the sequence gave a few slots too few gets them at the end.
    """
    order = Window.orderBy("number")
    upto = F.sum("blocks").over(order) / max(slots, 1)
    ranges = sources.withColumn("high", upto).withColumn("low", F.col("high") - F.col("blocks") / max(slots, 1))
    last = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = ranges.where("blocks > 0").withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last)))
    step = 1 << 20
    coarse = float(GOLDEN * step % 1)
    point = F.expr(f"(floor(id / {step}) * {coarse!r}D) % 1 + ((id % {step}) * {float(GOLDEN)!r}D) % 1") % 1
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= low and (point < high or high >= 1)")
        .select("slot", "number", F.floor(F.col("slot") / RANGE_SLOTS).alias("range"))
    )
    counts = placed.groupBy("number", "range").count()
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("number", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("number", "range").orderBy("slot")) - 1
    ranked = placed.withColumn("inside", inside).join(starts, ["number", "range"])
    ranked = ranked.select("slot", "number", (F.col("start") + F.col("inside")).alias("block"))
    given = counts.groupBy("number").agg(F.sum("count").alias("given"))
    late = sources.join(given, "number", "left").select("number", "blocks", F.coalesce("given", F.lit(0)).alias("given"))
    late = late.where("given < blocks").select("number", F.explode(F.expr("sequence(given, blocks - 1)")).alias("block"))
    kept = ranked.join(sources.select("number", "blocks"), "number").where("block < blocks")
    return kept.select("slot", "number", "block").unionByName(
        late.select((F.lit(slots) + F.col("block")).alias("slot"), "number", "block")
    )


def mix_sources(spark: SparkSession, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' places in the mix, and the mix itself.

    The first table has a row for each row of ``documents`` (``doc_id, source, text``):
    ``doc_id, copy, source, size, source_size, target, text_hash``. The second has the
    stretches of words in mixing order: ``slot, doc_id, copy, text_hash, size, first_word,
    n_words``. NULL and empty texts have no words and take no part; equal rows are told
    apart by ``copy``; a corpus without words gives an empty mix.
    """
    scratch = Scratch(spark, "source_mix")
    key = ["doc_id", "source", "size", "text_hash"]
    items = scratch.keep(
        documents.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size"), F.xxhash64("text").alias("text_hash"))
        .withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy("size")))
        .withColumn("place", F.xxhash64(*key, "copy"))
    )
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes).withColumn("quota", F.round("target").cast("long"))
    sources = scratch.keep(targets.withColumn("blocks", F.ceil(F.col("quota") / BLOCK_WORDS)))
    slots = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    schedule = slot_schedule(spark, sources.select("number", "blocks"), slots)

    bits = max(1, int(log2(max(items.count() / RANGE_DOCUMENTS, 2))))
    placed = items.join(sources, items.source.eqNullSafe(sources.source)).drop(sources.source)
    placed = placed.withColumn("range", F.shiftrightunsigned("place", 64 - bits))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("number", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "range").orderBy("place", "doc_id", "copy")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    streams = placed.withColumn("upto", upto).join(ranges, ["number", "range"])
    streams = streams.withColumn("start", F.col("base") + F.col("upto") - F.col("size"))
    read = streams.where("size > 0").withColumn("pass", F.explode(F.array(*map(F.lit, range(REPEATS)))))
    read = read.withColumn("low", F.col("start") + F.col("pass") * F.col("source_size"))
    read = read.withColumn("high", F.least(F.col("low") + F.col("size"), "quota")).where("low < high")
    cut = read.withColumn("block", F.explode(F.expr(f"sequence(low div {BLOCK_WORDS}, (high - 1) div {BLOCK_WORDS})")))
    first = F.greatest("low", F.col("block") * BLOCK_WORDS)
    last = F.least("high", (F.col("block") + 1) * BLOCK_WORDS)
    mix = cut.join(schedule, ["number", "block"]).select(
        "slot", *key, "copy", (first - F.col("low")).alias("first_word"), (last - first).alias("n_words")
    )
    facts = items.join(sources, items.source.eqNullSafe(sources.source)).drop(sources.source)
    return facts.select(*key, "copy", "source_size", "target"), mix


def mixed_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``documents``.

    ``taken`` counts the words that the mix reads from the document, repeats included.
    """
    facts, mix = mix_sources(spark, documents)
    key = ["doc_id", "source", "size", "text_hash", "copy"]
    rows = facts.withColumn("n_words", F.lit(0).cast("long")).unionByName(mix.drop("slot", "first_word"), allowMissingColumns=True)
    return (
        rows.groupBy(*key)
        .agg(F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum("n_words").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "text_hash")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixed_documents(spark, read_table(spark, sf_dir, "documents"))
