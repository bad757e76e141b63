"""Hard negatives: vectors of another label that are nearly as near to an anchor as its positives.

Rows are kept in a multiway tree.  A node has several split points; every row
belongs to the one nearest to it, as if hyperplanes lay between them, and the node
stores from each split point the range of distances to the rows of every branch.
Rows wanted for an anchor have scores in a window, so their distances from the
anchor lie in a ring.  By the triangle inequality a branch whose stored ranges do
not meet that ring holds none of them.  Rows of the leaves left are compared exactly.

The first level spans the cluster: its branches are cut into shards of bounded size.
The deeper levels are built where a shard is searched.  Components are whole numbers,
so scores are exact.  A further component gives all rows the same length, which makes
a larger inner product a smaller distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recipedeck.llm.shards import as_matrix, ask_shards
from recipedeck.llm.tables import saved

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these hundredths of the positive's score.
WINDOW_PERCENT = (50, 95)
SCALE = 256
SHARD_ROWS = 50_000
#: Rows drawn by hash from which the first split points come; they also give first bounds.
SAMPLE_ROWS = 2048
SPLIT_POINTS = 32
LEAF_ROWS = 512
_LEAST, _MOST = -(1 << 62), 1 << 62


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) of usable rows; components are times ``scale``, rounded down.

    Leaves out rows with a null id, label or vector, with null or non-finite
    components, or with another number of components than most rows. Of rows with
    the same id, one counts.
    """
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0]
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                          & (F.size("embedding") == F.lit(length)) & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


class Node:
    """A branch of the tree over some rows: a leaf, or split points with their branches' ranges."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.rows, self.branches = rows, []
        if len(rows) <= leaf_rows:
            return
        self.splits = points[rows[_apart(points[rows[:: max(1, len(rows) // 512)]]) * max(1, len(rows) // 512)]]
        away = _distances(points[rows], self.splits)
        nearest = away.argmin(axis=1)
        members = [np.flatnonzero(nearest == branch) for branch in np.unique(nearest)]
        if len(members) < 2:
            return  # equal rows stay together
        self.low = np.array([away[own].min(axis=0) for own in members])
        self.high = np.array([away[own].max(axis=0) for own in members])
        self.branches = [Node(rows[own], points, leaf_rows) for own in members]


def _apart(points: np.ndarray, count: int = SPLIT_POINTS) -> np.ndarray:
    """Places of up to ``count`` points, each the farthest from those before it."""
    chosen, nearest = [0], _distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", one, one)[:, None] + np.einsum("ij,ij->i", other, other) - 2 * one @ other.T
    return np.sqrt(np.maximum(squares, 0))


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, which brings each to the length ``longest``."""
    wide = vectors.astype(float)
    return np.column_stack((wide, np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", wide, wide), 0))))


def _ring(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from an anchor to rows that score from ``low`` to ``high``."""
    wide = vectors.astype(float)
    together = np.einsum("ij,ij->i", wide, wide) + longest ** 2
    slack = 1e-6 * (1 + np.sqrt(together))  # above the rounding of any distance here
    return (np.sqrt(np.maximum(together - 2.0 * high, 0)) - slack,
            np.sqrt(np.maximum(together - 2.0 * low, 0)) + slack)


def _meets(away: np.ndarray, inner: np.ndarray, outer: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether rows at distances ``low`` to ``high`` from the split points can lie in each ring."""
    nearest = np.maximum(away - outer[:, None], inner[:, None] - away)
    return ((high >= nearest) & (low <= away + outer[:, None])).all(axis=1)


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if one.shape[1] * float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) < 2 ** 53:
        return (one.astype(float) @ other.T.astype(float)).astype(np.int64)
    return one @ other.T


class Search:
    """The best rows found so far for queries that share a task.

    ``queries`` has the vector, own id, label and window of scores (``low`` to ``high``)
    of each; ``same`` tells whether rows of its own label are wanted, or all others.
    """

    def __init__(self, queries: dict, same: bool, count: int):
        self.queries, self.same, self.count = queries, same, count
        self.low = queries["low"].copy()
        self.scores = np.full((len(self.low), count), _LEAST)
        self.ids = np.full((len(self.low), count), _MOST)

    def compare(self, active: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Offer rows, in order of their ids, to the ``active`` queries; raise the bounds of full ones."""
        queries, step = self.queries, max(1, 2_000_000 // max(1, len(ids)))
        for active in np.split(active, range(step, len(active), step)):
            anchors, anchor = np.unique(queries["anchor"][active], return_index=True)
            scores = _products(queries["vector"][active[anchor]], vectors)[np.searchsorted(anchors, queries["anchor"][active])]
            wanted = ((labels == queries["label"][active, None]) == self.same) & (ids != queries["anchor"][active, None])
            wanted &= (scores >= self.low[active, None]) & (scores <= queries["high"][active, None])
            asked, row = np.nonzero(wanted)
            order = np.lexsort((row, -scores[asked, row], asked))
            asked, row = asked[order], row[order]
            place = np.arange(len(asked)) - np.searchsorted(asked, asked)
            asked, row, place = (x[place < self.count] for x in (asked, row, place))
            found, names = (np.full((len(active), self.count), empty) for empty in (_LEAST, _MOST))
            found[asked, place], names[asked, place] = scores[asked, row], ids[row]
            found, names = np.hstack((self.scores[active], found)), np.hstack((self.ids[active], names))
            best = np.lexsort((names, -found), axis=1)[:, :self.count]
            self.scores[active] = np.take_along_axis(found, best, axis=1)
            self.ids[active] = np.take_along_axis(names, best, axis=1)
            self.low[active] = np.maximum(self.low[active], self.scores[active, -1])

    def walk(self, node: Node, active: np.ndarray, shard: dict) -> None:
        """Search the branches that may hold wanted rows, those nearest to the queries first."""
        if not node.branches:
            rows = np.sort(node.rows)
            return self.compare(active, shard["ids"][rows], shard["labels"][rows], shard["vectors"][rows])
        away = _distances(_with_zero(self.queries["vector"][active]), node.splits)
        for branch in np.argsort(np.maximum(node.low - away.mean(axis=0), 0).max(axis=1), kind="stable"):
            inner, outer = _ring(self.queries["vector"][active], self.low[active], self.queries["high"][active],
                                 shard["longest"])
            meets = _meets(away, inner, outer, node.low[branch], node.high[branch])
            if meets.any():
                self.walk(node.branches[branch], active[meets], shard)


def _with_zero(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack((vectors.astype(float), np.zeros(len(vectors))))


class VectorTree:
    """Vectors dealt to shards along the tree's first level, written to the shared store."""

    def __init__(self, vectors: DataFrame, shard_rows: int = SHARD_ROWS):
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().sort_by("vec_id")
        self.width = len(sample["vector"][0]) if sample.num_rows else 0
        self.longest = float(np.sqrt(vectors.agg(F.max(squares)).first()[0] or 0))
        self.sample = self._rows(sample["vec_id"], sample["label"], sample["vector"]) if self.width else None
        if not self.width:
            self.shards = None
            return
        points = _levelled(self.sample["vectors"], self.longest)
        self.splits = points[_apart(points)]
        width, longest, splits = self.width, self.longest, self.splits

        @F.arrow_udf("int")
        def nearest_split(column: pa.Array) -> pa.Array:
            return pa.array(_distances(_levelled(as_matrix(column, width), longest), splits).argmin(axis=1), pa.int32())

        dealt = saved(vectors.withColumn("branch", nearest_split("vector")))
        # One row per split point. A branch with many rows, equal ones included, has many shards.
        sizes = dealt.groupBy("branch").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
        placed = dealt.join(F.broadcast(sizes), "branch").withColumn(
            "shard", F.concat_ws("-", "branch", F.pmod(F.xxhash64("vec_id"), "parts")))

        def pack(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            away = _distances(_levelled(as_matrix(table["vector"], width), longest), splits)
            return pa.table({"shard": table["shard"][:1], **{name: pa.array([values], pa.list_(kind)) for name, values, kind in (
                ("ids", table["vec_id"].to_numpy(), pa.int64()), ("labels", table["label"].to_numpy(), pa.int64()),
                ("vectors", as_matrix(table["vector"], width).ravel(), pa.int64()),
                ("low", away.min(axis=0), pa.float64()), ("high", away.max(axis=0), pa.float64()))}})

        self.shards = saved(placed.select("shard", "vec_id", "label", "vector").groupBy("shard").applyInArrow(
            pack, "shard string, ids array<long>, labels array<long>, vectors array<long>, low array<double>, high array<double>"))

    def _rows(self, ids, labels, vectors) -> dict:
        return {"ids": np.asarray(ids), "labels": np.asarray(labels), "vectors": as_matrix(vectors, self.width),
                "longest": self.longest}

    def search(self, queries: DataFrame, same: bool, count: int) -> DataFrame:
        """The ``count`` best rows for each of ``queries(anchor, about, label, vector, low, high)``.

        Returns anchor, about (which tells an anchor's queries apart), vec_id, score
        and rank. Ties go to smaller ids.
        """
        width, longest, splits, sample = self.width, self.longest, self.splits, self.sample
        ranges = self.shards.select("shard", "low", "high").toArrow()  # two numbers per split point and shard
        names = ranges["shard"]
        low, high = (as_matrix(ranges[name], len(splits)) for name in ("low", "high"))

        def as_search(table: pa.Table) -> Search:
            asked = {name: table[name].to_numpy() for name in ("anchor", "label", "low", "high")}
            return Search(asked | {"vector": as_matrix(table["vector"], width)}, same, count)

        def route(batches):
            for batch in batches:
                if not len(batch):
                    continue
                table = pa.Table.from_batches([batch])
                search = as_search(table)
                search.compare(np.arange(len(table)), sample["ids"], sample["labels"], sample["vectors"])
                table = table.set_column(table.column_names.index("low"), "low", pa.array(search.low))
                inner, outer = _ring(search.queries["vector"], search.low, search.queries["high"], longest)
                away = _distances(_with_zero(search.queries["vector"]), splits)
                for shard in range(len(names)):
                    sent = table.filter(pa.array(_meets(away, inner, outer, low[shard], high[shard])))
                    yield from sent.append_column("shard", pa.array([names[shard].as_py()] * len(sent), pa.string())).to_batches()

        def load(row: dict) -> tuple[Node, dict]:
            shard = {name: row[name].values.to_numpy() for name in ("ids", "labels")}
            shard |= {"vectors": row["vectors"].values.to_numpy().reshape(-1, width), "longest": longest}
            return Node(np.arange(len(shard["ids"])), _levelled(shard["vectors"], longest)), shard

        def answer(loaded: tuple[Node, dict], table: pa.Table) -> pa.Table:
            tree, shard = loaded
            search = as_search(table)
            search.walk(tree, np.arange(len(table)), shard)
            query, place = np.nonzero(search.ids < _MOST)
            return pa.table({"anchor": table["anchor"].take(query), "about": table["about"].take(query),
                             "vec_id": search.ids[query, place], "score": search.scores[query, place]})

        columns = ["anchor", "about", "label", "vector", "low", "high"]
        sent = queries.select(*columns).mapInArrow(
            route, "anchor long, about long, label long, vector array<long>, low long, high long, shard string")
        found = ask_shards(self.shards.drop("low", "high"), sent, load, answer,
                           "anchor long, about long, vec_id long, score long", len(names))
        order = Window.partitionBy("anchor", "about").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _hundredths(score: Column, percent: int) -> Column:
    """So many hundredths of a whole number, rounded down."""
    product = score * percent
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window_percent: tuple[int, int] = WINDOW_PERCENT, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hard negatives for every anchor and positive among ``vectors(vec_id, label, vector)``.

    An anchor's positives are the rows of its label with the greatest inner products;
    a positive's negatives are the best rows of other labels whose score lies in the
    window. Returns anchor_id, positive_id, rank, negative_id and both scores. Anchors
    without positives, and positives without negatives, have no rows.
    """
    vectors = saved(vectors.select("vec_id", "label", "vector"))
    tree = VectorTree(vectors, shard_rows)
    if tree.shards is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "anchor")
    near = saved(tree.search(anchors.select("*", F.lit(0).cast("long").alias("about"), F.lit(_LEAST).alias("low"),
                                            F.lit(_MOST).alias("high")), True, positives))
    least, most = window_percent
    windows = near.select("anchor", F.col("vec_id").alias("about"), F.col("score").alias("positive_score"),
                          (-_hundredths(F.col("score"), -least)).alias("low"),
                          _hundredths(F.col("score"), most).alias("high")).where("low <= high")
    found = tree.search(anchors.join(windows, "anchor"), False, negatives)
    scores = near.select("anchor", F.col("vec_id").alias("about"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "about"]).select(
        F.col("anchor").alias("anchor_id"), F.col("about").alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
