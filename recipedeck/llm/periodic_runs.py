"""Periodic runs: words of a document that repeat over and over, one copy after another.

A run is a stretch whose words recur ``period`` words later, in which the period
fits at least four times, and which no neighbouring word extends.  Runs are found
through an enhanced suffix array.  Suffixes that agree on exactly ``d`` words lie
on different sides of a boundary inside an interval of the array.  Such a pair
that starts ``d`` words apart is a square whose next word breaks the period: the
end of a run.  For every boundary, only the suffixes of its smaller side look up
their partner, ``d`` words on or back, in the inverse array.  The square found is
then rotated to the left, one word at a time, up to the start of its run.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COPIES = 4
MIN_WORDS = 6
#: Texts are searched together up to so many words, and longer ones alone.
_WORDS_AT_ONCE = 200_000
_RUNS = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _suffix_array(codes: np.ndarray) -> tuple[list[int], list[int]]:
    """The suffixes in order and the place of each, by doubling the words compared."""
    _, rank = np.unique(codes, return_inverse=True)
    count, width = len(codes), 1
    while rank.max() < count - 1:
        after = np.zeros(count, np.int64)
        after[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (count + 1) + after, return_inverse=True)
        width *= 2
    order = np.empty(count, np.int64)
    order[rank] = np.arange(count)
    return order.tolist(), rank.tolist()


def _common_lengths(codes: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in order."""
    lengths, common, count = [0] * len(codes), 0, len(codes)
    for start, place in enumerate(rank):
        if place:
            other = order[place - 1]
            most = count - max(start, other)
            while common < most and codes[start + common] == codes[other + common]:
                common += 1
            lengths[place] = common
            common = max(common - 1, 0)
        else:
            common = 0
    return lengths


def _run_ends(order: list[int], rank: list[int], lengths: list[int]) -> dict[int, set[int]]:
    """Periods of the squares that end at each word and are broken by it."""
    ends, count = defaultdict(set), len(order)
    before, waiting = [0] * count, []

    def look_up(place: int, after: int) -> None:
        depth, first = lengths[place], before[place]
        if not depth:
            return
        low, high, side = (place, after, range(first, place))
        if place - first > after - place:
            low, high, side = first, place, range(place, after)
        for start in map(order.__getitem__, side):
            if start + depth < count and low <= rank[start + depth] < high:
                ends[start + 2 * depth].add(depth)
            if start >= depth and low <= rank[start - depth] < high:
                ends[start + depth].add(depth)

    for place, depth in enumerate(lengths):
        while waiting and lengths[waiting[-1]] >= depth:
            look_up(waiting.pop(), place)
        before[place] = waiting[-1] if waiting else 0
        waiting.append(place)
    while waiting:
        look_up(waiting.pop(), count)
    return ends


def runs_of_codes(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbers, in order."""
    if len(codes) < MIN_WORDS:
        return []
    order, rank = _suffix_array(codes)
    codes = codes.tolist()
    runs = []
    for end, periods in _run_ends(order, rank, _common_lengths(codes, order, rank)).items():
        found = []
        for period in sorted(periods):
            # Squares inside a run of a shorter period, which divides theirs, are no runs of their own.
            if any(period % shorter == 0 and end - start >= 2 * period for start, shorter in found):
                continue
            start = end - 2 * period
            while start and codes[start - 1] == codes[start - 1 + period]:
                start -= 1
            found.append((start, period))
        runs += [(start, end - start, period) for start, period in found
                 if end - start >= max(MIN_WORDS, MIN_COPIES * period)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeating(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in three words that its text has at least three times.

    All words of a run do, which fits in at least four times, so no run is lost.
    Counts are kept by hash: what shares one is kept too.
    """
    if len(codes) < 3:
        return np.zeros(len(codes), bool)
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + text.astype(np.uint64)
    triple = mixed[:-2]
    for shifted in (mixed[1:-1], mixed[2:]):
        triple = (triple ^ (triple >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + shifted
    bits = max(10, int(len(codes)).bit_length() + 3)
    slot = ((triple * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - bits)).astype(np.int64)
    often = np.bincount(slot, minlength=1 << bits)[slot] >= 3
    kept = np.zeros(len(codes), bool)
    for shift in range(3):
        kept[shift:len(codes) - 2 + shift] |= often
    return kept


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    words = pa.array([word for words in texts for word in words], pa.binary())
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    kept = _repeating(codes, text)
    # What is left keeps its words apart by text. A code of its own stands for every gap.
    places = np.flatnonzero(kept)
    gap = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) > 0)) + 1
    joined = np.insert(codes[places] + text[places] * (len(words) + 1), gap, -1 - np.arange(len(gap)))
    places = np.insert(places, gap, -1)
    runs = [[] for _ in texts]
    for start, length, period in runs_of_codes(joined):
        number = text[places[start]]
        runs[number].append((int(places[start] - first[number]), length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[place] for place in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """(n_words, runs, collapsed) of each text, searched whole.

    Words stand between ASCII white space and are numbered from 0. ``runs`` lists
    (start, length, period) by start; ``collapsed`` is the text with every run cut to
    its first period, its words joined by one space. Null texts count as empty ones.
    """

    @F.arrow_udf(_RUNS)
    def search(texts: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for place, item in enumerate(texts):
            waiting.append((item.as_py() or "").encode().split())
            size += len(waiting[-1])
            if size >= _WORDS_AT_ONCE or place == len(texts) - 1:
                rows += [{"n_words": len(words), "collapsed": collapse(words, runs).decode(),
                          "runs": [dict(zip(("start", "length", "period"), run)) for run in runs]}
                         for words, runs in zip(waiting, runs_of_texts(waiting))]
                waiting, size = [], 0
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(
            [(name, pa.int64()) for name in ("start", "length", "period")]))), ("collapsed", pa.string())])
        return pa.array(rows, kind)

    return search(text)


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of each row of ``docs(doc_id, text)``.

    Rows with null, repeated or clashing values each get their own result.
    """
    return docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """Counts, the run that repeats most often, and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("copies"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
