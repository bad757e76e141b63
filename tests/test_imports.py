"""Loads of exported files. All pages, records and files are made up for the tests."""

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recipedeck.plans import imports as I
from recipedeck.session import prepare
from recipedeck.sources import store
from recipedeck.sources.small_files import read_small_files, write_small_files


def issue(number, updated="2025-03-04T05:06:07.000001Z", **fields):
    return json.dumps({"number": number, "title": "t\r\nü ", "body": None, "state": "", "updated_at": updated,
                       "labels": [{"name": "b", "color": None}, {"name": None, "color": "x"}, {"name": "b", "color": ""}],
                       **fields}, ensure_ascii=False)


def write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)


@pytest.mark.parametrize("text, items", [
    ("", []), (" [ ] ", []), ("[1, {\"a\": [2]}]", [("1", True), ('{"a": [2]}', True)]),
    ('[{"a": 1}, {"b": "]', [('{"a": 1}', True), ('{"b": "]', False)]), ('{"a": 1}', [('{"a": 1}', True)]),
    ("[{},", [("{}", True)]), ("nonsense", [("nonsense", False)]),
])
def test_items_of_a_page(text, items):
    assert list(I.page_records(text)) == items


def test_overlapping_and_broken_pages_give_each_issue_once(spark, tmp_path):
    old = issue(2, "2024-01-01T00:00:00.000000Z", title="old")
    pages = [f"[{issue(1)},{issue(2)}]", f"[{old},{issue(3)},{issue(4)[:40]}", f"[{issue(4)},7,{{\"title\": \"no number\"}}]", ""]
    results = []
    for turn, order in enumerate([pages, pages[::-1], [*pages, pages[0]]]):
        folder = str(tmp_path / f"pages{turn}")
        write(folder, {f"p{i}.json": text for i, text in enumerate(order)})
        loaded = I.tracker_export_load(spark, folder, str(tmp_path / f"out{turn}"))
        results.append(sorted(map(tuple, loaded.collect())))
    assert results[0] == results[1] == results[2]
    rows = {row[0]: row for row in results[0]}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[2][2:6] == ("", "t\r\nü ", None, ["b", None, "b"])
    broken = spark.read.parquet(store.latest(spark, str(tmp_path / "out0/quarantine"))[1])
    assert sorted((os.path.basename(r["page"]), r["place"], r["reason"]) for r in broken.collect()) == [
        ("p1.json", 2, "broken_off"), ("p2.json", 1, "no_issue_number"), ("p2.json", 2, "no_issue_number")]


def test_job_files_load_once_and_again_only_when_written_again(spark, tmp_path):
    def job(name, **fields):
        return json.dumps({"tracking_id": name, "submitted_at": "2025-03-04T05:06:07+10:00", "output_files": ["a", None],
                           "metadata": {"n": 1}, **fields})

    folder, root = str(tmp_path / "jobs"), str(tmp_path / "out")
    write(folder, {"a.json": job("a"), "b.json": job("b"), "empty.json": "", "cut.json": job("c")[:30], "list.json": "[1]",
                   "bare.json": "{}", "other.txt": job("z")})
    loaded = I.job_file_load(spark, folder, root).collect()
    assert {r["tracking_id"]: (r["output_files"], json.loads(r["metadata"])) for r in loaded} == {
        "a": (["a", None], {"n": 1}), "b": (["a", None], {"n": 1})}
    reasons = store.read_changes(spark, root, I.LOADED_FILES).where("reason is not null").collect()
    assert {os.path.basename(r["path"]): r["reason"] for r in reasons} == {
        "empty.json": "empty", "cut.json": "not_json", "list.json": "not_object", "bare.json": "no_tracking_id"}
    assert I.job_file_load(spark, folder, root).collect() == loaded and store.latest_change(spark, root) == 1
    write(folder, {"a.json": job("a", status="longer"), "b.json": job("b")[:50], "d.json": job("d")})
    again = {r["tracking_id"]: r["status"] for r in I.job_file_load(spark, folder, root).collect()}
    assert again == {"a": "longer", "b": None, "d": None}
    assert store.read_changes(spark, root, I.LOADED_FILES).where("load = 2").count() == 3


def test_small_files_keep_their_names_and_texts(spark, tmp_path):
    rows = [("a b/[c]*.json", "x\r\ny"), ("ü%20.json", ""), ("d.json", "ß")]
    folder = str(tmp_path / "files")
    write_small_files(spark.createDataFrame(rows, "name string, content string"), folder)
    read = read_small_files(spark, folder, "*.json").withColumn("content", F.coalesce("content", F.lit("")))
    assert {(r["path"].split("/files/")[1], r["content"]) for r in read.collect()} == set(rows)
    assert os.path.exists(f"{folder}/_SUCCESS")


def test_names_of_small_files_do_not_pass_through_the_driver(spark, tmp_path, monkeypatch):
    write(str(tmp_path / "in/deep"), {"a.json": "[1]", "b.json": "", ".c.json": "2", "_d=1.json": "3"})
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "inputFiles", lambda self: pytest.fail("names were collected"))
    rows = read_small_files(spark, str(tmp_path / "in"), "*.json").collect()
    assert {(os.path.basename(r["path"]), r["content"]) for r in rows} == {("a.json", "[1]"), ("b.json", None), ("_d=1.json", "3")}


def test_python_workers_get_large_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    rows = prepare(spark).range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) as content")
    assert max(r["size"] for r in rows.mapInArrow(sizes, "size long").collect()) < 16_000_000
