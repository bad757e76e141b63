"""Approximate nearest neighbours by inner product, one small-world graph per shard.

Vectors are dealt to shards by their ids. Each shard builds a hierarchical
navigable small-world graph: every node links to diverse near nodes that came
before it and gets links back, first among few nodes, then among more. The graph
is stored as flat neighbour arrays, one row a shard. The queries walk every shard's
graph and the shards' results are merged.

Vectors get one more component that makes their lengths equal, so the nearest
vector is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recipedeck.llm.shards import ask_shards
from recipedeck.llm.tables import read_corpus, saved

NEIGHBOURS = 20
QUERY_EVERY = 20
MIN_SHARDS = 12
SHARD_ROWS = 50_000
LINKS = 16
CANDIDATES = 48
BEAM = 96
_STEP_QUERIES = 256
_EXPANDED_AT_ONCE = 4

_INDEX = ("shard int, ids array<long>, first_id array<int>, vectors binary, "
          "layer_nodes array<array<int>>, layer_links array<array<int>>")


def _diverse(near: np.ndarray, likeness: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """``near`` cut to ``most`` columns, preferring nodes not closer to a chosen one.

    ``near`` lists nodes by falling ``likeness`` to the row's own node, -1 for none.
    """
    between = np.matmul(vectors[near], vectors[near].transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for place in range(near.shape[1]):
        covered = (between[:, place] > likeness[:, place, None]) & chosen
        chosen[:, place] = ~covered.any(axis=1) & (near[:, place] >= 0)
    # Chosen ones first, then the nearest of the rest, up to the limit.
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def _link_layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each node, -1 for none: links to earlier nodes, then links back."""
    count = len(vectors)
    forward = np.full((count, LINKS), -1, np.int32)
    for start in range(0, count, _STEP_QUERIES):
        end = min(count, start + _STEP_QUERIES)
        likeness = vectors[start:end] @ vectors[:end].T
        likeness[np.arange(end)[None, :] >= np.arange(start, end)[:, None]] = -np.inf
        width = min(CANDIDATES, end)
        near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(
            -np.take_along_axis(likeness, near, axis=1), axis=1, kind="stable"), axis=1)
        likeness = np.take_along_axis(likeness, near, axis=1)
        picked = _diverse(np.where(np.isfinite(likeness), near, -1), likeness, vectors, LINKS)
        forward[start:end, :picked.shape[1]] = picked

    source, column = np.nonzero(forward >= 0)
    target = forward[source, column]
    likeness = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-likeness, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((count, 2 * LINKS), -1, np.int32)
    kept = place < 2 * LINKS
    back[target[kept], place[kept]] = source[kept]
    return np.concatenate((forward, back), axis=1)


def _equal_lengths(vectors: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.column_stack((vectors, rest)).astype(np.float32)


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A shard's index. Equal vectors are one node with the list of their ids."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1))))
    nodes = _equal_lengths(vectors[first])
    random = np.random.default_rng(len(first))
    height = (-np.log(1 - random.random(len(first))) / np.log(LINKS)).astype(int)
    arrival = random.permutation(len(first))
    layer_nodes, layer_links = [], []
    for layer in range(height.max() + 1):
        members = arrival[height[arrival] >= layer]
        links = _link_layer(nodes[members])
        layer_nodes.append(members.astype(np.int32))
        layer_links.append(np.where(links >= 0, members[links], -1).astype(np.int32).ravel())
    return {"ids": ids, "first_id": first.astype(np.int32), "vectors": vectors[first].tobytes(),
            "layer_nodes": layer_nodes, "layer_links": layer_links}


def _walk(queries: np.ndarray, nodes: np.ndarray, links: np.ndarray, entry: np.ndarray,
          beam: int) -> np.ndarray:
    """The ``beam`` best nodes found from each query's ``entry`` nodes, -1 for none."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(nodes) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    pool = np.full((len(queries), beam), -1, np.int64)
    pool[:, :entry.shape[1]] = entry[:, :beam]
    seen[rows, pool] = True
    likeness = np.where(pool >= 0, np.einsum("qd,qnd->qn", queries, nodes[pool]), -np.inf)
    open_ = pool >= 0
    while open_.any():
        waiting = np.where(open_, likeness, -np.inf)
        best = np.argpartition(-waiting, _EXPANDED_AT_ONCE - 1, axis=1)[:, :_EXPANDED_AT_ONCE]
        expanded = np.where(np.take_along_axis(open_, best, axis=1),
                            np.take_along_axis(pool, best, axis=1), -1)
        np.put_along_axis(open_, best, False, axis=1)
        found = np.sort(np.where(expanded[..., None] >= 0, links[expanded], -1)
                        .reshape(len(queries), -1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        reached = np.where(found >= 0, np.einsum("qd,qnd->qn", queries, nodes[found]), -np.inf)
        pool = np.concatenate((pool, found), axis=1)
        likeness = np.concatenate((likeness, reached), axis=1)
        open_ = np.concatenate((open_, found >= 0), axis=1)
        best = np.argpartition(-likeness, beam - 1, axis=1)[:, :beam]
        pool, likeness, open_ = (np.take_along_axis(x, best, axis=1) for x in (pool, likeness, open_))
    return pool


def search_graph(graph: dict, query_ids: np.ndarray, queries: np.ndarray, count: int,
                 beam: int = BEAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of each query's ``count`` best finds in a shard.

    A query's own id is left out. The products are those of the original vectors
    in double precision; ties go to smaller ids.
    """
    ids, first = graph["ids"], np.append(graph["first_id"], len(graph["ids"]))
    vectors = np.frombuffer(graph["vectors"], queries.dtype).reshape(len(first) - 1, -1)
    nodes = _equal_lengths(vectors)
    results = []
    for start in range(0, len(queries), _STEP_QUERIES):
        part, own = queries[start:start + _STEP_QUERIES], query_ids[start:start + _STEP_QUERIES]
        direction = np.column_stack((part, np.zeros(len(part)))).astype(np.float32)
        found = np.tile(graph["layer_nodes"][-1][:1], (len(part), 1))
        for layer in reversed(range(len(graph["layer_nodes"]))):
            links = np.full((len(nodes) + 1, 3 * LINKS), -1, np.int32)
            links[graph["layer_nodes"][layer]] = graph["layer_links"][layer].reshape(-1, 3 * LINKS)
            found = _walk(direction, nodes, links, found, beam if layer == 0 else 2 * LINKS)
        # Of equal vectors only the smallest ids can be among the best, the query's own aside.
        row, column = np.nonzero(found >= 0)
        node = found[row, column]
        product = np.einsum("ij,ij->i", part[row].astype(float), vectors[node].astype(float))
        copies = np.minimum(first[node + 1] - first[node], count + 1)
        at = np.repeat(first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        row, product, vector_id = np.repeat(row, copies), np.repeat(product, copies), ids[at]
        other = vector_id != own[row]
        row, product, vector_id = row[other], product[other], vector_id[other]
        order = np.lexsort((vector_id, -product, row))
        row, product, vector_id = row[order], product[order], vector_id[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < count
        results.append((own[row[best]], vector_id[best], product[best]))
    return tuple(np.concatenate(column) for column in zip(*results))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors(vec_id, embedding)`` that can be searched.

    Leaves out null ids, and vectors that are null, zero, of another length than
    most, or hold null or non-finite components.
    """
    length = vectors.agg(F.mode(F.size("embedding"))).first()[0]
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") == F.lit(length)) & finite
        & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS,
                min_shards: int = MIN_SHARDS) -> DataFrame:
    """One graph per shard of ``vectors``, written to the shared store.

    There are as many shards as keep each to about ``shard_rows`` vectors, which
    bounds a task's memory, and at least ``min_shards``.
    """
    shards = max(min_shards, -(-vectors.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        graph = build_graph(table["vec_id"].to_numpy(), _matrix(table["embedding"]))
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "ids": pa.array([graph["ids"]], pa.list_(pa.int64())),
            "first_id": pa.array([graph["first_id"]], pa.list_(pa.int32())),
            "vectors": pa.array([graph["vectors"]], pa.binary()),
            "layer_nodes": pa.array([graph["layer_nodes"]], pa.list_(pa.list_(pa.int32()))),
            "layer_links": pa.array([graph["layer_links"]], pa.list_(pa.list_(pa.int32())))})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return saved(dealt.groupBy("shard").applyInArrow(build, _INDEX))


def search_index(index: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found for each of ``queries(vec_id, embedding)``, best first.

    Every shard's graph is read once, and all queries stream past it.
    """
    shards = [row["shard"] for row in index.select("shard").collect()]
    asked = queries.select("vec_id", "embedding", F.explode(F.array(*map(F.lit, shards)).cast("array<int>")).alias("shard"))

    def load(row: dict) -> dict:
        graph = {name: row[name].values.to_numpy() for name in ("ids", "first_id")}
        graph |= {name: [layer.values.to_numpy() for layer in row[name]] for name in ("layer_nodes", "layer_links")}
        return graph | {"vectors": row["vectors"].as_py()}

    def search(graph: dict, table: pa.Table) -> pa.Table:
        found = search_graph(graph, table["vec_id"].to_numpy(), _matrix(table["embedding"]), count)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = ask_shards(index, asked, load, search, "query_id long, vec_id long, score double", 2 * len(shards) or 1)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors of every vector whose id is a multiple of ``QUERY_EVERY``."""
    vectors = usable_vectors(read_corpus(spark, base_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
