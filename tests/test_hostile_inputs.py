"""Inputs that once stopped a job or slipped through; all of them made up for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from recipedeck.functions import values as V
from recipedeck.functions.config_text import normalize_config
from recipedeck.operators import catalog as C
from recipedeck.operators import launch as L
from recipedeck.operators import tracking as T
from recipedeck.plans import jobs as J
from recipedeck.plans.manifests import manifest_changes
from recipedeck.session import prepare
from recipedeck.sources.manifests import describe_manifest, parse_manifests
from recipedeck.sources.receipts import parse_receipts

NOON = dt.datetime(2025, 3, 4, 12)


def test_bad_manifests_fail_alone_and_keep_their_messages(spark):
    bad = ["recipes: [{name: a, config: {day: 2025-02-31}}]", "at: 2025-01-01 25:00:00",
           'n: !!int "zz"', "a: &x [*x]\nrecipes: [{name: *x}]", "k: '" + "long " * 300]
    rows = [(f"/m{i}.yml", text, len(text), NOON) for i, text in enumerate([*bad, "recipes: [{name: ok}]"])]
    files = prepare(spark).createDataFrame(
        rows, "file_path string, content string, size_bytes long, modified_at timestamp")
    parsed = {r["file_path"]: r for r in parse_manifests(files).collect()}
    assert [parsed[f"/m{i}.yml"]["ok"] for i in range(6)] == [False] * 5 + [True]
    assert all(parsed[f"/m{i}.yml"]["message"] for i in range(5))


def test_versions_keep_their_digits():
    entry = json.loads(describe_manifest("recipes: [{name: a, esmvaltool_version: 2.0}]")[5][0])
    assert repr(entry["esmvaltool_version"]) == "2.0"


def test_only_whole_json_objects_are_read(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}]{}', "[{}]", None]
    rows = prepare(spark).createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = rows.orderBy("i").selectExpr(f"{V.json_object_expr('t')} is not null as ok").collect()
    assert [r["ok"] for r in read] == [True, True] + [False] * 6


def test_every_form_of_config(spark):
    expected = {
        None: ("empty", {}), "": ("empty", {}), "{}": ("empty", {}),
        '{"queue": "normal"}': ("json", {"queue": "normal"}),
        "{'parallel': True, 'group': None}": ("python", {"parallel": True, "group": None}),
        "{walltime: 00:30:00, cores: 4, on: true}": (
            "repaired", {"walltime": "00:30:00", "cores": 4, "on": "true"}),
        "{a: {b, c}, , junk, d: 1.5}": ("repaired", {"a": "{b, c}", "d": 1.5}),
        '{"a": NaN}': ("repaired", {"a": "NaN"}),
        "{n: 007}": ("invalid", {}), "{n: .5}": ("invalid", {}), "[1]": ("invalid", {}),
    }
    rows = prepare(spark).createDataFrame([(t,) for t in expected], "t string")
    for row in rows.select("t", normalize_config("t").alias("c")).collect():
        assert (row["c"]["config_form"], json.loads(row["c"]["config_json"])) == expected[row["t"]], row["t"]


def test_days_and_ids_are_utc_in_any_session_time_zone(spark, small):
    def results():
        records = J.job_record_build(spark, small).select("submission_id", "tracking_id")
        state = J.job_updates_apply(spark, small).select("handle", "record_json")
        return [sorted(map(tuple, df.collect()), key=str) for df in (records, state)]

    zone = spark.conf.get("spark.sql.session.timeZone")
    before = results()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        assert results() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_receipt_times_need_a_date_and_an_offset(spark):
    times = ["2025-03-04T10:00:00+11:00", "2025-03-04T10:00:00", "10:00", "2025", "soon"]
    rows = spark.createDataFrame([(f"/s/.job_status_{i}.txt", f"submission_time={t}")
                                  for i, t in enumerate(times)], "file_path string, content string")
    read = [r[0] for r in parse_receipts(rows).orderBy("file_path").selectExpr(
        "unix_seconds(submission_time)").collect()]
    assert read == [1741042800, None, None, None, None]


def test_an_append_stopped_before_its_marker_is_not_repeated(spark, small, tmp_path):
    path = str(tmp_path / "ledger")
    records = J.job_record_build(spark, small).count()
    J.job_ledger_append(spark, small, path).count()
    for marker in (tmp_path / "ledger").rglob("*_SUCCESS*"):
        marker.unlink()
    assert J.job_ledger_append(spark, small, path).count() == records


def test_updates_are_folded_in_one_scan(spark, small):
    updates = spark.read.parquet(f"{small}/status_updates.parquet")
    plan = T.fold_patches(T.with_patch(updates))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_swapped_snapshots_swap_added_and_removed(spark, small):
    before, after = (spark.read.parquet(f"{small}/{name}.parquet")
                     for name in ("manifest_files_before", "manifest_files"))
    there = {r["file_path"]: r["change"] for r in manifest_changes(before, after).collect()}
    back = {r["file_path"]: r["change"] for r in manifest_changes(after, before).collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and back == {path: swap[change] for path, change in there.items()}
    assert manifest_changes(after, after).count() == 0


def test_resource_values_keep_their_text(spark):
    configs = ['{"memory": 2.0, "queue": null, "group": 1.50, "group": 1.5e3}', "{'memory': 2.0}",
               "{memory: 2.0}", '{"memory": {"a": [1, 2.0]}}']
    rows = prepare(spark).createDataFrame([(i, c, "esmvaltool") for i, c in enumerate(configs)],
                                          "i int, recipe_config string, recipe_type string")
    found = L.resolve_resources(L.with_config(rows)).orderBy("i").collect()
    assert [r["memory"] for r in found] == ["2.0", "2.0", "2.0", '{"a":[1,2.0]}']
    assert found[0]["queue"] is None and float(found[0]["group"]) == 1500 and found[1]["queue"] == "normal"


def test_updates_can_name_jobs_by_their_tracking_id(spark):
    jobs = prepare(spark).createDataFrame([("issue-1", "job-7-x"), ("issue-2", "job-8-y")],
                                          "handle string, tracking_id string") \
        .withColumn("record", F.expr(V.json_object_expr("""'{"status":"Q"}'""")))
    updates = spark.createDataFrame([("job-8-y", NOON, 1, '{"status":"R"}'), ("issue-1", NOON, 2, '{"status":"E"}')],
                                    "tracking_id string, updated_at timestamp, update_id long, patch string")
    state = T.current_jobs(jobs, updates, key="tracking_id").collect()
    assert {r["handle"]: r["status"] for r in state} == {"issue-1": "Q", "issue-2": "R"}


def test_huge_values_in_a_manifest_fail_no_other_file(spark):
    digits = "1" * 45
    texts = [f"recipes: [{{name: a, project: {digits}, config: {{n: {digits}, s: '{digits}'}}}}]",
             f"recipes: [{{name: a, n: {'9' * 1500}}}]", f"recipes: [{{name: a, ? {'k' * 60_000} : 1}}]",
             f"recipes: [{{name: a, n: {'9' * 5000}}}]", "recipes: [{name: b}]", "recipes: [{name: a, config: [2024-01-01]}]"]
    files = prepare(spark).createDataFrame(
        [(f"/m{i}.yml", text, len(text), NOON) for i, text in enumerate(texts)],
        "file_path string, content string, size_bytes long, modified_at timestamp")
    manifests = parse_manifests(files)
    kinds = {row["file_path"]: row["error_kind"] for row in manifests.collect()}
    assert [kinds[f"/m{i}.yml"] for i in range(6)] == [None, None, "yaml_syntax", "yaml_syntax", None, "date_in_config"]
    rows = {row["file_path"]: row for row in C.enabled_matrix_rows(manifests).collect()}
    assert rows["/m0.yml"]["project"] == digits
    assert json.loads(rows["/m0.yml"]["recipe_config"]) == {"n": int(digits), "s": digits}
    assert rows["/m4.yml"]["recipe_name"] == "b"


def test_half_a_surrogate_pair_in_a_config_stays_escaped(spark):
    rows = prepare(spark).createDataFrame([("{'a': '\\ud800'}",), ("{'b': 1}",)], "recipe_config string")
    found = [json.loads(row["config_json"]) for row in L.with_config(rows).orderBy("recipe_config").collect()]
    assert found == [{"a": "\ud800"}, {"b": 1}]
