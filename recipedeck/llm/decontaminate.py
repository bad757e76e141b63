"""Benchmark passages in training documents: find, measure and remove them.

Every benchmark item is cut into windows of consecutive words; an item shorter
than a window is one window by itself.  The hashes of these windows are sent to
all tasks, which look up every window of the documents in them and compare the
words of those found.  Documents are neither shuffled nor compared with each other.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
count as lower case.  Texts that are null or without words hold and match nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm.tables import read_corpus, saved

WINDOW_WORDS = 10
#: Window and item pairs sent to the tasks at once; a larger benchmark is taken in parts.
MAX_BROADCAST_WINDOWS = 1_000_000
#: Documents with more than this share of benchmark words are dropped, not cleaned.
MAX_HIT_SHARE = 0.5
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_words(text: Column) -> Column:
    """The words of a text, with only A-Z lower-cased; none for a null text."""
    # lower() is faster but also changes letters beyond ASCII.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, f"{_SEPARATORS}+"), ""), F.array().cast("array<string>"))


def _starts(length: Column) -> Column:
    """Numbers of the words at which a window of ``length`` words starts."""
    return F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))


def _window(length: Column) -> Column:
    return F.slice("words", F.col("start") + 1, length)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(length, hash, window, item_ids) of every distinct window of ``benchmark(item_id, text)``.

    Windows of items with a null id are kept, with no id for them.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    starts = items.where(F.size("words") > 0).select(
        "item_id", "words", length.alias("length"), F.explode(_starts(length)).alias("start"))
    return (starts.select("item_id", "length", _window(F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select("length", F.xxhash64("window").alias("hash"), "window", "item_ids"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """What ``docs(doc_id, text)`` share with the benchmark.

    Returns doc_id, text_hash, n_words, hit_words (numbers of the words inside
    any benchmark window), item_ids (of the items these come from) and copies.
    Rows with equal ids and texts are one row here; ``copies`` counts them.
    """
    windows = saved(benchmark_windows(benchmark, window_words))
    # At most window_words lengths, as short items are single windows.
    lengths = sorted(row.length for row in windows.select("length").distinct().collect()) or [window_words]
    pairs = windows.agg(F.sum(F.greatest(F.size("item_ids"), F.lit(1)))).first()[0] or 0
    parts = -(-pairs // max_broadcast) or 1
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        normalised_words(F.col("text")).alias("words"))
    found = []
    for part in range(parts):
        for length in lengths:
            here = windows.where((F.col("length") == length) & (F.pmod("hash", F.lit(parts)) == part))
            # One row of every document stays without a hit, so that none is lost.
            first = F.coalesce(F.col("start") == 0, F.lit(True)) if not found else F.lit(False)
            placed = words.select("doc_id", "text_hash", "words",
                                  F.explode_outer(_starts(F.lit(length))).alias("start"))
            # nullif keeps the words out of the join's key, so they are compared on equal hashes only.
            hit = placed.join(
                F.broadcast(here.select("hash", "window", "item_ids")),
                (F.xxhash64(_window(F.lit(length))) == F.col("hash"))
                & F.nullif(F.col("window"), _window(F.lit(length))).isNull(), "left")
            found.append(hit.where(F.col("window").isNotNull() | first).select(
                "doc_id", "text_hash", F.when(first, F.size("words")).alias("n_words"),
                F.when(F.col("window").isNotNull(), F.struct("start", F.lit(length).alias("length"))).alias("span"),
                "item_ids"))
    spans = F.transform(F.collect_set("span"), lambda span: F.sequence(
        span["start"], span["start"] + span["length"] - 1))
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(spans))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        F.count("n_words").alias("copies"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                              max_hit_share: float = MAX_HIT_SHARE) -> DataFrame:
    """``docs`` without benchmark passages.

    Documents with more than ``max_hit_share`` of their words in such passages
    are dropped; others lose those words with the separators before them.
    Documents without hits keep their texts as they are.
    """
    hits = (benchmark_hits(docs, benchmark, window_words).where(F.size("hit_words") > 0)
            .select(F.struct("doc_id", "text_hash").alias("key"), "n_words", "hit_words"))
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
                       F.struct(*docs.columns).alias("row"))
    pieces = F.regexp_extract_all("row.text", F.lit(f"{_SEPARATORS}*{_WORD}+"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_words") - 1), "hit_words")
    tail = F.regexp_extract("row.text", f"{_SEPARATORS}*$", 0)
    cleaned = F.when(F.col("hit_words").isNull(), F.col("row.text")).otherwise(F.concat(
        F.array_join(F.transform(kept, lambda place: F.get("pieces", place)), ""), tail))
    return (rows.join(hits, "key", "left")
            .where(F.col("hit_words").isNull() | (F.size("hit_words") <= max_hit_share * F.col("n_words")))
            .withColumn("pieces", F.when(F.col("hit_words").isNotNull(), pieces))
            .select(*[(cleaned if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns]))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    hits = benchmark_hits(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
