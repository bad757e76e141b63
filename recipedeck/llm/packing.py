"""Best-fit packing of tokenised documents into training sequences.

Only the number of pieces of each length decides how full sequences can get, so
the plan is made for that histogram, which has at most one row per length.
First come dominance reductions: a set of pieces that no other choice could
beat is fixed for good and leaves the instance.  Best fit in decreasing length
packs the rest.  The plan then maps the k-th piece of a length to its place, and
pieces are numbered per length in pieces of the data, never in one task.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recipedeck.llm.tables import read_corpus, saved
from recipedeck.llm.token_count import byte_characters, load_tokenizer, tokenizer_text

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
#: Rows numbered by one window partition, about.
ROWS_PER_RANKING = 10_000

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer's JSON as a faster encoder that gives the same ids."""
    parsed = json.loads(definition)
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[char] for char in token): rank
             for token, rank in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function giving the token ids of any text by a byte-level BPE tokenizer's JSON.

    The faster encoder refuses texts with about a million white-space characters
    in a row; the tokenizer itself, loaded when first needed, encodes those.
    """
    encoding, tokenizer = byte_level_encoding(definition), cache(load_tokenizer)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            encoded, = tokenizer(definition).encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoded.ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                 separator: int = SEPARATOR_ID) -> DataFrame:
    """Token ids of ``docs(doc_id, text)``, in pieces of at most ``capacity``.

    Each document is its ids and a separator; a null text is an empty one, so
    just the separator.  Only longer documents are cut, into full pieces after a
    first one that takes the remainder.  Returns doc_id, piece (from 0), start,
    length and ids (little-endian unsigned 32-bit integers).
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        token_ids = text_encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                source, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    tokens = np.append(token_ids(text.as_py() or ""), separator).astype("<u4")
                    begin, end = 0, len(tokens) % capacity or capacity
                    while begin < len(tokens):
                        source.append(row)
                        piece.append(0 if begin == 0 else piece[-1] + 1)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(tokens[begin:end].tobytes())
                        begin, end = end, end + capacity
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class PackingPlan:
    """Where the k-th piece of each length goes.

    An entry (first, sequence, per_sequence, offset) of a length says that its
    pieces from number ``first`` on fill consecutive sequences from ``sequence``,
    ``per_sequence`` side by side in each from ``offset``.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: count for length, count in histogram.items() if count}
        self.placed = dict.fromkeys(self.left, 0)
        self.entries: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in self.left}
        self.sequences = 0
        self._reduce()
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.entries[length].append((self.placed[length], sequence, each, offset))
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def _dominant_partner(self, length: int) -> int | None:
        """The one piece that fills a sequence with ``length`` at least as well as any set
        could, 0 if nothing fits beside it, or None if no single piece is sure to."""
        room = self.capacity - length
        beside = dict(self.left)
        beside[length] -= 1
        fitting = sorted(n for n, count in beside.items() if count and n <= room)
        if not fitting:
            return 0
        best = fitting[-1]
        if best == room:
            return best
        # The three smallest pieces, repeats included, tell how many can fit together.
        small = [n for n in fitting[:3] for _ in range(min(3, beside[n]))][:3]
        if len(small) > 2 and sum(small) <= room:
            return None
        low, high, pair = 0, len(fitting) - 1, 0
        while low <= high:
            both = fitting[low] + fitting[high]
            if both > room:
                high -= 1
            else:
                if low < high or beside[fitting[low]] > 1:
                    pair = max(pair, both)
                low += 1
        return best if pair <= best else None

    def _reduce(self) -> None:
        """Fix dominant sets, longest piece first, until a round fixes none."""
        fixed = True
        while fixed:
            fixed = False
            for length in sorted(self.left, reverse=True):
                while length in self.left:
                    partner = self._dominant_partner(length)
                    if partner is None:
                        break
                    fixed = True
                    if partner == length:
                        sets = self.left[length] // 2
                        self._place(length, 2 * sets, self.sequences, 2, 0)
                    else:
                        # A partner stays dominant while it lasts.
                        sets = min(self.left[length], self.left.get(partner, self.left[length]))
                        self._place(length, sets, self.sequences, 1, 0)
                        if partner:
                            self._place(partner, sets, self.sequences, 1, length)
                    self.sequences += sets

    def _best_fit(self) -> None:
        """Give each piece, longest first, to the fullest sequence that has room."""
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (sequence, count)
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                free = min((r for r in room if r >= length), default=self.capacity)
                each, left = free // length, self.left[length]
                if free in room:
                    sequence, count = room[free].pop()
                    if not room[free]:
                        del room[free]
                else:
                    sequence, count = self.sequences, -(-left // each)
                    self.sequences += count
                full = min(count, left // each)
                if full:
                    self._place(length, full * each, sequence, each, self.capacity - free)
                    room.setdefault(free - each * length, []).append((sequence, full))
                elif left:
                    self._place(length, left, sequence, left, self.capacity - free)
                    room.setdefault(free - left * length, []).append((sequence, 1))
                    full = 1
                if count > full:
                    room.setdefault(free, []).append((sequence + full, count - full))

    def find(self, length: int, number: int) -> tuple[int, int]:
        """Sequence and offset of piece ``number`` (from 0) of ``length``."""
        entries = self.entries[length]
        first, sequence, each, offset = entries[bisect_right(entries, number, key=lambda e: e[0]) - 1]
        along, beside = divmod(number - first, each)
        return sequence + along, offset + beside * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as the plan finds.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and is read more
    than once, so it should be a written table.  Other columns are kept; rows may
    repeat, and each gets a place of its own.  An empty table stays empty.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(histogram, capacity)
    parts = 1 + sum(histogram.values()) // ROWS_PER_RANKING
    # The rows travel as one struct, so no column of theirs can clash with these.
    dealt = pieces.select("doc_id", "piece", "length",
                          F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part"),
                          F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row"))
    before = (dealt.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(
                  Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("number", F.row_number().over(order) - 1)
                .join(before, ["length", "part"]))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = [plan.find(*at) for at in zip(length.to_pylist(), number.to_pylist())]
        sequence, offset = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            names=["sequence_id", "offset"])

    placed = numbered.select("row", place("length", F.col("before") + F.col("number")).alias("place"))
    return placed.select("row.*", "place.*")


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document with their sequence, offset in it, CRC-32 and token ids.

    A sequence is the ``ids`` of its pieces in the order of their offsets, as
    little-endian unsigned 32-bit integers.
    """
    pieces = token_pieces(docs, tokenizer_text(tokenizer), capacity)
    listed = saved(pieces.select("doc_id", "piece", "start", "length",
                                 F.crc32("ids").alias("ids_crc32"), "ids"), compression="zstd")
    return pack(listed, capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the corpus's documents goes in the training sequences."""
    return pack_documents(read_corpus(spark, base_dir, "documents")).drop("ids")
