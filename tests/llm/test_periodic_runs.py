"""Periodic runs against a plain search over all periods. All texts are made up."""

import random

import numpy as np
import pytest

from recipedeck.llm import periodic_runs as pr


def plain_runs(words):
    """For each period, stretches of words that equal the one a period later; the shortest period counts."""
    runs, count = {}, len(words)
    for period in range(1, count // 4 + 1):
        start = 0
        while start + period < count:
            end = start
            while end + period < count and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_a_plain_search(letters):
    pick = random.Random(letters)
    texts = []
    for _ in range(300):
        words = [pick.choice("abcde"[:letters]) for _ in range(pick.randint(0, 40))]
        if words and pick.random() < 0.7:
            start, period = pick.randrange(len(words)), pick.randint(1, 7)
            words += (words[start:start + period] * 9)[:pick.randint(1, 40)] + [pick.choice("abcde")]
        texts.append([word.encode() for word in words])
    expected = [plain_runs(words) for words in texts]
    assert pr.runs_of_texts(texts) == expected and any(expected)
    assert [pr.runs_of_codes(np.array([ord(w) for w in words])) for words in texts] == expected


def test_long_texts_that_repeat_throughout():
    assert pr.runs_of_texts([[b"a"] * 30_000, [b"%d" % (i % 9000) for i in range(40_000)]]) == [
        [(0, 30_000, 1)], [(0, 40_000, 9000)]]


def test_rows_keep_their_own_results(spark):
    line = "one two three\n"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x " + line * 5 + "y"), (4, "x " + line * 5 + "y"), (None, "a " * 6),
            (5, "a b " * 5), (6, "a b a b a b a")]
    docs = spark.createDataFrame([(*row, "theirs") for row in rows], "doc_id long, text string, runs string")
    found = {(row["doc_id"], tuple(map(tuple, row["runs"])), row["collapsed"]) for row in pr.find_runs(docs).collect()}
    assert found == {(1, (), ""), (2, (), ""), (3, (), ""), (4, ((1, 15, 3),), "x one two three y"),
                     (None, ((0, 6, 1),), "a"), (5, (), "a b a b a b a b a b"),
                     (6, (), "a b a b a b a")}
    assert pr.find_runs(docs).count() == len(rows)
    assert pr.run_summary(pr.find_runs(docs.where("false"))).count() == 0


def test_the_summary_names_the_run_with_most_copies(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d d d d d d e"), (2, "")], "doc_id long, text string")
    first, second = pr.run_summary(pr.find_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 8, 6, 1, 6000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and second["runs_sha256"].startswith("e3b0c442")
