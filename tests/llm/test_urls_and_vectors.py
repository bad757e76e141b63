"""URL rules and nearest neighbours, against brute force over small made-up rows."""

import numpy as np
import pytest

from recipedeck.llm import neighbours, url_filter

URLS = [None, "", "no scheme", "http://", "https://A.Example.NET/en/1?x=/de/", "http://example.net", "http://example.net/",
        "http://badexample.net/en/", "http://net/x", "ftp://example.com/de/?q", "http://example.com/DE/",
        "http://m.example.org/fr/a#b", "http://example.org:80/fr/", "a://b://c.net/d", "http://x.net?y", "http://x.net/a\nb"]


def test_the_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame(url_filter.SITE_RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*URLS, URLS[4]])], "page_id long, url string")
    for row in url_filter.judge_urls(pages, rules).collect():
        url = [*URLS, URLS[4]][row["page_id"]] or ""
        rest = url.partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for v, h, p in url_filter.SITE_RULES
                if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(row) == (row["page_id"], host, path, rule, verdict)


@pytest.mark.parametrize("equal_lengths", [True, False])
def test_most_true_neighbours_are_found(spark, equal_lengths):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16)) + random.normal(size=(6, 16))[random.integers(0, 6, 3000)] * 3
    if equal_lengths:
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1000:1400] = vectors[1000]  # one very common vector
    vectors = vectors.astype(np.float32)
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<float>")
    usable = neighbours.usable_vectors(table)
    assert usable.count() == 3000
    found = neighbours.search_index(neighbours.build_index(usable, min_shards=3), usable.where("vec_id % 100 = 0"), 20)
    hits, wide = 0, vectors.astype(float)
    by_query = {}
    for row in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert len(by_query) == 30
    for query, near in by_query.items():
        scores = wide @ wide[query]
        assert np.allclose([score for _, score in near], scores[[i for i, _ in near]])
        best = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:20]
        hits += len(set(best) & {i for i, _ in near})
    assert hits / (20 * 30) >= 0.9


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = neighbours.search_index(neighbours.build_index(two), two).orderBy("query_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    none = neighbours.usable_vectors(two.where("false"))
    assert neighbours.search_index(neighbours.build_index(none), none).count() == 0


def test_a_host_of_very_many_labels_is_judged(spark):
    rules = spark.createDataFrame(url_filter.SITE_RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 100_000 + "example.net/en/x"), (2, "http://" + "." * 100_000)],
                                  "page_id long, url string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [row["rule"] for row in rows] == ["example.net/en/", None]
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert {row["verdict"] for row in url_filter.judge_urls(pages, rules.where("false")).collect()} == {"allow"}
