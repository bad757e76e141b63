"""Benchmark passages in documents, against a plain search. All texts are made up."""

import random
import re

import pytest

from recipedeck.llm import decontaminate as dc

ITEMS = [(1, "One two three four five six seven eight nine ten eleven TWELVE."), (2, "short item"), (3, None), (4, " ,; "),
         (5, "four five six seven eight nine ten eleven twelve thirteen"), (5, "short item"), (None, "nobody's item here"),
         (6, "É ß 日本 Ünder")]
TEXTS = [None, "", "?!", "a b c", "zero one, two-three four five six seven eight nine ten! After.", "Short\nITEM short item",
         "four five six seven eight nine ten eleven twelve thirteen fourteen", "x nobody s item here y", "é ß 日本 Ünder",
         "É ß 日本 ünder É ß 日本 ÜNDER É ß 日本 Ünder", "one two three four five six seven eight nine", "word " * 3000 + "short item"]


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        asked = plain_words(item)
        length = min(len(asked), 10)
        for start in range(len(asked) - length + 1 if asked else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == asked[start:start + length]:
                    hit |= set(range(at, at + length))
                    found |= {item_id} - {None}
    return len(words), sorted(hit), found


@pytest.fixture(scope="module")
def tables(spark):
    """Documents with one row twice, a null id and clashing columns; items with a repeated id."""
    pick = random.Random(5)
    mixed = [" ".join(pick.choice(["short", "item", "four", "five", "six"]) for _ in range(40)) for _ in range(5)]
    rows = [(i, text, i, "theirs") for i, text in enumerate([*TEXTS, *mixed])]
    docs = spark.createDataFrame([*rows, rows[5], (None, "short item", 0, "theirs")],
                                 "doc_id long, text string, start int, hash string")
    return docs, spark.createDataFrame([(*item, "theirs") for item in ITEMS], "item_id long, text string, window string")


@pytest.mark.parametrize("max_broadcast", [dc.MAX_BROADCAST_WINDOWS, 2])
def test_hits_equal_a_plain_search(tables, max_broadcast):
    docs, benchmark = tables
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    rows = dc.benchmark_hits(docs, benchmark, max_broadcast=max_broadcast).collect()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(map(str, texts))
    for row in rows:
        assert (row["n_words"], row["hit_words"], set(row["item_ids"])) == plain_hits(texts[row["doc_id"]], ITEMS)
        assert row["copies"] == (2 if row["doc_id"] == 5 else 1)


def test_passages_are_cut_out_and_copied_documents_dropped(tables):
    docs, benchmark = tables
    kept = {row["doc_id"]: row["text"] for row in dc.remove_benchmark_passages(docs, benchmark).collect()}
    assert not {5, 6, 7, 9, None} & set(kept)  # mostly benchmark text
    assert [kept[i] for i in range(4)] == TEXTS[:4]
    assert kept[11] == ("word " * 3000).rstrip()
    cleaned = dc.remove_benchmark_passages(docs, benchmark, max_hit_share=1.0)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert {row["doc_id"]: row["text"] for row in cleaned.collect()}[4] == "zero! After."


def test_empty_tables(tables):
    docs, benchmark = tables
    assert dc.benchmark_hits(docs.where("false"), benchmark).count() == 0
    clean = dc.benchmark_hits(docs, benchmark.where("false")).collect()
    assert len(clean) == docs.distinct().count() and not any(row["hit_words"] for row in clean)
