"""Quality classifier: logistic regression over hashed word n-grams.

A text becomes counts of hashed features: its words and word pairs, and the
same for the words' shapes (``THE!!`` has the shape ``A!+``), where a word that
repeats the one before it has a shape of its own.  The weights are learned with
follow-the-regularised-leader updates, one row at a time, over a bounded sample
of labelled rows.  A score is a sparse dot product of counts and weights.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm.tables import id_fold, read_corpus

HASH_BITS = 18
MAX_TRAINING_ROWS = 3000
KEEP_SCORE = 0.7

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_RUNS = re.compile(r"(.)\1+")
_REPEATED_WORD = 1
_MAX_CACHED_WORDS = 400_000


def _word_shape(word: str) -> str:
    """Letters as ``A`` (capitals) or ``a``, digits as ``0``, runs as ``x+``."""
    shape = _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
    return _RUNS.sub(r"\1+", _DIGITS.sub("0", shape))[:8]


class _WordCodes(dict):
    """Word to (hash of the word) << 32 | (hash of its shape), computed once."""

    def __missing__(self, word: str) -> int:
        code = (zlib.crc32(word.lower().encode()) >> 1) << 32 | zlib.crc32(_word_shape(word).encode())
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = code
        return code


def text_features(text: str | None, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature indexes of a text and their values, of unit length."""
    words = (text or "").split()
    if not words:
        return np.zeros(1, np.int64), np.ones(1)
    packed = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    word, shape = packed >> 32, packed & 0xFFFFFFFF
    shape[1:][word[1:] == word[:-1]] = _REPEATED_WORD
    grams = np.concatenate((
        word, word[:-1] * 1_000_003 + word[1:] * 31 + 1,
        shape + 2, shape[:-1] * 1_000_003 + shape[1:] * 31 + 3))
    spread = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = np.sort((spread >> np.uint64(64 - HASH_BITS)).astype(np.int32))
    first = np.flatnonzero(np.concatenate(([True], hashed[1:] != hashed[:-1])))
    counts = np.diff(np.append(first, len(hashed))).astype(float)
    return hashed[first], counts / np.sqrt(counts @ counts)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def follow_the_leader(rows: list[tuple[str, int]], epochs: int = 2, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression from per-coordinate FTRL-proximal updates."""
    codes = _WordCodes()
    pull, squares = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights_at(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    examples = [(*text_features(text, codes), label) for text, label in rows]
    for _ in range(epochs):
        for index, value, label in examples:
            z, n = pull[index], squares[index]
            weights = weights_at(z, n)
            gradient = (_sigmoid(weights @ value) - label) * value
            step = (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / alpha
            pull[index] = z + gradient - step * weights
            squares[index] = n + gradient * gradient
    return weights_at(pull, squares)


def train_quality(docs: DataFrame, labels: DataFrame,
                  max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn weights from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    At most ``max_rows`` labels are used, those with the smallest hashed ids, so
    reruns learn the same.  They are few enough to broadcast and to train on in
    one task, which returns the non-zero weights.  Rows without a label or
    without a document do not count; with no rows every weight is zero and every
    score one half.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text"))

    def fit(batches):
        examples = [row for batch in batches
                    for row in zip(batch["text"].to_pylist(), batch["quality"].to_pylist())]
        weights = follow_the_leader(examples)
        index = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(index, pa.int32()), pa.array(weights[index], pa.float64())],
            names=["index", "weight"])

    weights = np.zeros(1 << HASH_BITS, np.float32)
    learned = rows.mapInArrow(fit, "index int, weight double").toPandas()
    weights[learned["index"].to_numpy(np.int64)] = learned["weight"]
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that a text is of good quality, for null and empty texts too."""
    codes = _WordCodes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for item in texts:
            index, value = text_features(item.as_py(), codes)
            scores.append(_sigmoid(weights[index] @ value))
        return pa.array(scores, pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; labels of one fold in four are held out of training."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    weights = train_quality(docs, read_corpus(spark, base_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
