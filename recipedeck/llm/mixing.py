"""Mixing sources to target weights, in words, by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recipedeck.llm.tables import read_corpus, saved

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
#: Up to so many sources, their rates are sent to every task.
MAX_BROADCAST_SOURCES = 100_000
#: Draws among which each source has its choice.
SEEDS = 32
_SEED = 20_240_501


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets of ``sizes(source, source_size)``, which has one row per source.

    Sources share ``share`` times all words by weight. None gets more than
    ``max_repeats`` times its own words; what exceeds that is shared again by
    weight. So every source gets its weight times one common level, or its limit
    if that is less: ordered by limit per weight, the first ones get their limits.
    The sources are ordered in one task, which some millions of them fit in.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this one get their limits. It falls with every
    # further source that gets more than its share, so the highest that keeps to the limit holds.
    level = (F.sum(F.lit(share) * F.col("source_size")).over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = limited.withColumn("level", level).withColumn(
        "common", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
    target = F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most")))
    return levelled.select("source", "source_size", target.alias("target"))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 hashed from a document's id."""
    return F.pmod(F.xxhash64(seed + F.lit(_SEED), "doc_id"), F.lit(1 << 40)) / float(1 << 40)


def source_rates(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target, rate, seed) of each source of ``sized(doc_id, source, size)``.

    Of ``SEEDS`` draws, a source uses the one whose copies come nearest to its
    target. Large sources are near with any; small ones could miss by a third.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = saved(source_targets(sizes, weights, share, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    extra = F.col("rate") - F.floor("rate")
    totals = (sized.alias("d").join(_sent(rates), F.expr("d.source <=> r.source")).groupBy("r.source").agg(
        *[F.sum(F.when(_draw(F.lit(seed)) < extra, F.col("size")).otherwise(0)).alias(f"drawn_{seed}")
          for seed in range(SEEDS)]))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(wanted - F.col(f"drawn_{seed}")).alias("miss"), F.lit(seed).alias("seed"))
                                 for seed in range(SEEDS)]))
    return saved(rates.alias("r").join(totals.alias("t"), F.expr("r.source <=> t.source"))
                 .select("r.*", best["seed"].alias("seed")))


def _sent(rates: DataFrame) -> DataFrame:
    """``rates`` as ``r``, sent to all tasks if few: that spares the documents a shuffle by source."""
    return (F.broadcast(rates) if rates.count() <= MAX_BROADCAST_SOURCES else rates).alias("r")


def _copies() -> Column:
    """How often a document is taken, given its source's rate and seed."""
    whole = F.floor("rate")
    return (whole + (_draw(F.col("seed")) < F.col("rate") - whole).cast("int")).cast("int")


def _sizes(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    A source's rate is its target by its words. A document is taken as many times
    as the whole part of the rate, and once more if a number hashed from its id
    falls below the fraction, so reruns agree and rows with equal ids go together.
    Null sources count as one source; a source without words has rate 0. Returns
    doc_id, size, source_size, target, copies and taken (size times copies).
    """
    sized = _sizes(docs)
    rates = source_rates(sized, weights, share, max_repeats)
    return (sized.alias("d").join(_sent(rates), F.expr("d.source <=> r.source"))
            .select("doc_id", "size", "source_size", "target", _copies().alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
             share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it."""
    rates = source_rates(_sizes(docs), weights, share, max_repeats)
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row")).alias("d")
    return (rows.join(_sent(rates), F.expr("d.source <=> r.source"))
            .select("row", _copies().alias("copies")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of every document in the mix of all sources."""
    return mix_sources(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
