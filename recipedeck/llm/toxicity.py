"""Toxicity scores: gradient-boosted trees over a few dense features of a text.

The lexicon is learned: stems that occur in many more toxic than clean labelled
documents. Features are densities of its stems, how many stand near a second
person, and rates of capitals, punctuation and obfuscated words (``st0op1d``).
An isotonic fit on labelled rows that the trees did not see turns their output
into probabilities.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from recipedeck.llm.tables import id_fold, read_corpus, saved

MAX_TRAINING_ROWS = 12_000
MAX_LEXICON_STEMS = 2000
TOXIC_SCORE = 0.5
#: A stem enters the lexicon if it is this many times as frequent in toxic documents.
LEAST_RATIO = 12.0
LEAST_DOCUMENTS = 3

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes".split())
#: Characters written in place of letters.
LOOKALIKES = str.maketrans({"@": "a", "4": "a", "8": "b", "3": "e", "1": "i", "!": "i",
                            "|": "l", "0": "o", "$": "s", "5": "s", "7": "t", "*": None})

_STEM_LETTERS = 4
_NEAR_WORDS = 3
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_PUNCTUATION = re.compile(r"[^\w\s]")
_OBFUSCATED = re.compile(r"[^\W\d_]+(?:[@$*!|0134578]+[^\W\d_]+)+")


def text_stems(text: str | None) -> set[str]:
    """The distinct first letters of the words of a text that have at least as many."""
    return {word[:_STEM_LETTERS] for word in _WORD.findall((text or "").lower())
            if len(word) >= _STEM_LETTERS}


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of a text; all but zero for one without words."""
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    hits = [place for place, word in enumerate(words) if word[:_STEM_LETTERS] in lexicon]
    addressed = sum(not SECOND_PERSON.isdisjoint(
        words[max(0, place - _NEAR_WORDS):place + _NEAR_WORDS + 1]) for place in hits)
    hidden = _OBFUSCATED.findall(lowered)
    hidden_hits = sum(word.translate(LOOKALIKES)[:_STEM_LETTERS] in lexicon for word in hidden)
    per_word = 100 / max(len(words), 1)
    return [math.log1p(len(hits) + hidden_hits), (len(hits) + hidden_hits) * per_word,
            addressed * per_word, len(_CAPITALS.findall(text)) * per_word,
            (text.count("!") + text.count("?")) * per_word,
            len(_PUNCTUATION.findall(text)) * per_word, len(hidden) * per_word,
            hidden_hits * per_word, math.log1p(len(words))]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """The features of each text as a vector for the trees."""

    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py(), lexicon) for text in texts],
                        pa.list_(pa.float64()))

    return array_to_vector(extract(text))


@F.arrow_udf(ArrayType(StringType()))
def _stems(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(text_stems(text.as_py())) for text in texts], pa.list_(pa.string()))


def learn_lexicon(rows: DataFrame) -> frozenset[str]:
    """Stems of ``rows(text, toxic)`` that mark toxic documents, the strongest first."""
    totals = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).first()
    toxic, clean = totals["toxic"] or 0, totals["rows"] - (totals["toxic"] or 0)
    stems = (rows.select("toxic", F.explode(_stems("text")).alias("stem")).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")))
    ratio = ((F.col("toxic") / max(toxic, 1)) /
             ((F.col("rows") - F.col("toxic") + 0.5) / (clean + 1)))
    chosen = (stems.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
              .orderBy(ratio.desc(), "stem").limit(MAX_LEXICON_STEMS).collect())
    return frozenset(row["stem"] for row in chosen)


class ToxicityModel:
    """A lexicon, the trees over its features, and their calibration.

    Learned from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, using at
    most ``max_rows`` labels, those with the smallest hashed ids. Without labels
    of both kinds every text gets the share of toxic labels as its score, or 0.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
        sample = (labels.where("doc_id is not null and toxic is not null")
                  .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
        # The sample has at most max_rows rows of two numbers.
        rows = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
        self.share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        self.lexicon = learn_lexicon(rows)
        self.trees = None
        if not 0 < self.share < 1:
            return
        known = saved(rows.select("toxic", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0)
                                  .alias("calibrates"), features(F.col("text"), self.lexicon)
                                  .alias("features")))
        apart = known.where("calibrates").agg(F.avg("toxic")).first()[0] or 0.0
        fitted, held = (known.where(~F.col("calibrates")), known.where("calibrates"))
        if not 0 < apart < 1 or fitted.agg(F.countDistinct("toxic")).first()[0] < 2:
            fitted = held = known  # too few labels to set some aside
        self.trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=10, maxDepth=3,
                                   seed=1).fit(fitted)
        self.calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw",
                                              predictionCol="score").fit(self._raw(held))

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) for every row of ``docs(doc_id, text)``."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(float(self.share)).alias("score"))
        rows = docs.select("doc_id", features(F.col("text"), self.lexicon).alias("features"))
        return self.calibration.transform(self._raw(rows)).select("doc_id", "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; labels of one fold in five are held out of training."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = ToxicityModel(docs, read_corpus(spark, base_dir, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
