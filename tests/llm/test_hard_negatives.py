"""Hard negatives against brute force over made-up vectors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recipedeck.llm import hard_negatives as hn


def plain_negatives(rows, is_anchor):
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(np.dot(vector, other)), vec_id, kind) for vec_id, kind, other in rows if vec_id != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            found += [(anchor, positive_id, rank, vec_id, -positive, -score)
                      for rank, (score, vec_id, _) in enumerate(fits[:3], 1)]
    return Counter(found)


@pytest.mark.parametrize(("seed", "shard_rows"), [(1, 50_000), (2, 40)])
def test_negatives_equal_brute_force(spark, seed, shard_rows):
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(1500, 8)) + random.normal(size=(5, 8))[random.integers(0, 5, 1500)] * seed
    vectors[300:700] = vectors[300]  # one very common vector: ties between many rows
    table = spark.createDataFrame([(i, int(random.integers(0, 4)), v.tolist(), "theirs") for i, v in enumerate(vectors)],
                                  "vec_id long, label int, embedding array<double>, shard string")
    whole = hn.whole_vectors(table, 16)
    rows = [(r["vec_id"], r["label"], np.array(r["vector"])) for r in whole.collect()]
    assert all((r[2] == np.floor(16 * vectors[r[0]])).all() for r in rows)
    found = hn.mine_hard_negatives(whole, F.col("vec_id") % 50 == 0, shard_rows=shard_rows)
    expected = plain_negatives(rows, lambda vec_id: vec_id % 50 == 0)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 100


def test_odd_rows_take_no_part_and_few_rows_suffice(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.75, 9.0]), (2, 2, [0.75, 9.0]), (3, None, [0.8, 0.0]), (4, 2, None),
            (5, 2, [0.8, None]), (6, 2, [float("nan"), 0.0]), (7, 2, [0.8]), (None, 2, [0.8, 0.0]), (8, 2, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    whole = hn.whole_vectors(table)
    found = hn.mine_hard_negatives(whole, F.col("vec_id") == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 65536, 49152)]
    none = hn.whole_vectors(table.where("false"))
    assert hn.mine_hard_negatives(none, F.col("vec_id") == 0).count() == 0
