"""Near-duplicate documents by SimHash fingerprints, found through bit counts.

Links join fingerprints that differ in few bits.  Each fingerprint is embedded
as the bit counts of its 32 two-bit segments: the Manhattan distance of two such
vectors never exceeds the number of differing bits.  The segments form groups,
the axes of a grid.  Vectors within the distance allowed agree on all groups but
at most that many, so they share a cell in some projection of the grid onto the
remaining axes.  An equi-join on cells finds these pairs and the differing bits
are then counted exactly.

A crowded cell, such as that of a template with very many near copies, would give
all pairs of its fingerprints. Its fingerprints meet in another way: two differ in
at most four bits exactly if some value lies within two bits of both. Each goes to
all values that near, and those that meet at one are linked to the least of them.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm.components import connected_components
from recipedeck.llm.tables import join_spread, read_corpus, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
#: A cell with more fingerprints is crowded: there are fewer values within two bits.
CROWDED_CELL = 2081
_HASH_SEED = 42
_EVEN_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for one without words.

    Words are separated by ASCII white space and A-Z count as lower case.  A bit
    is set if it is set in over half of the hashes of all runs of
    ``shingle_words`` words, or of the whole text if it has fewer.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-shingle_words]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end - 1], _HASH_SEED) for start, end in
                       zip(starts, ends[shingle_words - 1:] or ends[-1:])], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(item.as_py(), shingle_words) for item in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text)


def _axis_masks(axes: int) -> list[int]:
    """Bits of each group of two-bit segments, as signed longs."""
    edges = [2 * (32 * axis // axes) for axis in range(axes + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def shared_axes(fingerprints: int, max_bits: int = MAX_BITS) -> int:
    """Axes that a cell keeps beyond those that may differ, for the least work in all.

    More axes make finer cells, and more of them for each fingerprint. A bit of the
    axes kept tells about as much as three quarters of a random one.
    """
    def work(shared: int) -> float:
        cells = comb(max_bits + shared, max_bits)
        return cells * fingerprints * (1 + fingerprints / 2 ** (48 * shared / (max_bits + shared)))

    return min(range(3, 13), key=work)


def _in_crowded_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a < b) that connect all ``prints(fingerprint)`` within ``max_bits`` of each other."""
    reach, odd = divmod(max_bits, 2)
    if odd:
        raise ValueError("crowded cells need an even number of differing bits")
    masks = [sum(1 << bit for bit in bits) for count in range(reach + 1) for bits in combinations(range(64), count)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    near = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks)).cast("array<long>")).alias("mask"))
    # At most as many fingerprints as masks meet at a value.
    met = (near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
           .agg(F.collect_set("fingerprint").alias("met")).where("size(met) > 1"))
    return met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a < b").distinct()


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded_cell: int = CROWDED_CELL) -> DataFrame:
    """Links (a < b) between distinct ``prints(fingerprint)`` that differ in at most ``max_bits``.

    All such pairs are linked, except in crowded cells, where a link may lead from
    one to the other by way of a third that is as near to some value as both.
    """
    shared = shared_axes(prints.count(), max_bits)
    axes = max_bits + shared
    masks = _axis_masks(axes)
    # Bit counts of the two-bit segments, side by side in one long.
    counts = ("((({0}fingerprint ^ shiftrightunsigned({0}fingerprint, 1)) & %dL)"
              " | ({0}fingerprint & shiftleft({0}fingerprint, 1) & ~%dL))") % (_EVEN_BITS, _EVEN_BITS)
    projections = []
    for kept in combinations(range(axes), shared):
        axes_kept, mask = sum(1 << axis for axis in kept), sum(masks[axis] for axis in kept)
        projections.append(f"struct({axes_kept} as kept, {(2 << kept[-1]) - 1} as upto, "
                           f"{counts.format('')} & {mask}L as cell)")
    placed = prints.selectExpr("fingerprint", f"inline(array({', '.join(projections)}))")
    crowded = saved(placed.groupBy("kept", "cell").count().where(F.col("count") > crowded_cell).select("kept", "cell"))
    dense = None
    if not crowded.isEmpty():
        dense = _in_crowded_cells(placed.join(crowded, ["kept", "cell"], "left_semi").select("fingerprint").distinct(), max_bits)
        placed = placed.join(crowded, ["kept", "cell"], "left_anti")
    # A pair may share several cells; it is reported in that of its first common axes.
    # A small file of fingerprints has very many cells: far too many to broadcast.
    common = " + ".join(
        f"if(({counts.format('l.')} ^ {counts.format('r.')}) & {mask}L = 0, {1 << axis}, 0)"
        for axis, mask in enumerate(masks))
    pairs = placed.alias("l").join(placed.alias("r").hint("merge"), F.expr(
        "l.kept = r.kept and l.cell = r.cell and l.fingerprint < r.fingerprint "
        f"and bit_count(l.fingerprint ^ r.fingerprint) <= {max_bits} "
        f"and ({common}) & l.upto = l.kept")).selectExpr(
            "l.fingerprint as a", "r.fingerprint as b")
    return pairs if dense is None else pairs.unionAll(dense)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs(doc_id, text)`` into classes connected by links.

    Returns per row doc_id, fingerprint (a long), component_id (the least doc_id
    of the class), component (its least fingerprint) and text_hash, which tells
    rows with the same doc_id apart.
    Texts without words, null ones included, share fingerprint 0 and are linked
    like any other.  Equal fingerprints meet once, however many rows have them.
    """
    prints = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    members = distinct.hint("merge").join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = join_spread(members, named, ["component"], "fingerprint").select("fingerprint", "component", "component_id")
    classes = distinct.join(classes, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, that with the least doc_id."""
    kept = (near_duplicates(docs, shingle_words, max_bits).groupBy("component")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("key")))
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(row.alias("key"), F.struct(*docs.columns).alias("row"))
    return (keyed.join(kept.select("key"), "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate class of every document."""
    groups = near_duplicates(read_corpus(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
