"""Hand-written edge cases, each on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from recipedeck import schemas
from recipedeck.operators import catalog as C
from recipedeck.operators import launch as L
from recipedeck.operators import tracking as T
from recipedeck.plans.manifests import MatrixInputs
from recipedeck.sources import tracker as K
from recipedeck.sources.manifests import parse_manifests
from recipedeck.sources.receipts import extract_job_id
from recipedeck.session import prepare

NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def _manifests(spark, docs: dict):
    prepare(spark)
    rows = [(path, text, len(text), NOW) for path, text in docs.items()]
    return parse_manifests(spark.createDataFrame(rows, schemas.MANIFEST_FILES))


def _requests(spark, reqs):
    rows = [(i, path, flt, "matrix", "1", NOW) for i, (path, flt) in enumerate(reqs, 1)]
    return spark.createDataFrame(rows, schemas.MATRIX_REQUESTS)


def test_yaml_typing_and_errors(spark):
    m = _manifests(spark, {
        "bare.yml": "recipes:\n  - name: a\n    config:\n      walltime: 2:00:00\n",
        "bad.yml": "recipes:\n\t- name: a\n",
        "empty.yml": "# only a comment\n\n",
        "list.yml": "- a\n- b\n",
        "nullrecipes.yml": "recipes:\n",
        "dated.yml": "recipes:\n  - name: a\n    config:\n      start: 2024-01-01\n",
        "crlf.yml": "recipes:\r\n  - name: a\r\n",
    })
    got = {r["file_path"]: r for r in m.collect()}
    assert got["bad.yml"]["error_kind"] == "yaml_syntax" and not got["bad.yml"]["ok"]
    assert got["empty.yml"]["error_kind"] == "empty"
    assert got["list.yml"]["error_kind"] == "not_mapping"
    assert got["nullrecipes.yml"]["error_kind"] == "recipes_null"
    assert got["dated.yml"]["error_kind"] == "date_in_config" and got["dated.yml"]["ok"]
    assert got["crlf.yml"]["ok"] and got["crlf.yml"]["n_recipes"] == 1
    rows = C.enabled_matrix_rows(m).filter(F.col("file_path") == "bare.yml").collect()
    assert json.loads(rows[0]["recipe_config"]) == {"walltime": 7200}


def test_enabled_is_the_recipes_own_flag(spark):
    m = _manifests(spark, {"m.yml": (
        "defaults:\n  enabled: false\nrecipes:\n  - name: a\n  - name: b\n    enabled: 'false'\n"
        "  - name: c\n    enabled: no\n  - name: d\n    enabled: []\n  - name: e\n    enabled: 0\n"
        "  - name: f\n    enabled: null\n  - name: g\n    Enabled: false\n")})
    names = sorted(r["name"] for r in C.filter_enabled(C.explode_recipes(m)).collect())
    assert names == ["a", "b", "g"]


def test_first_selected_entry_hides_later_ones(spark):
    m = _manifests(spark, {"m.yml": (
        "recipes:\n  - name: a\n    enabled: false\n  - name: a\n  - name: b\n")})
    inputs = MatrixInputs(spark, "", manifests=m,
                          requests=_requests(spark, [("m.yml", "a"), ("m.yml", "a,"),
                                                      ("m.yml", " b\t, b ")]))
    out = {r["request_id"]: r for r in inputs.outcomes().collect()}
    assert out[1]["n_recipes"] == 0 and not out[1]["failed"]
    assert out[2]["failed"] and out[2]["reason"] == "selection_missing"
    assert out[3]["n_recipes"] == 1
    assert [r["request_id"] for r in inputs.matrix().collect()] == [3]


def test_merge_is_one_level_and_fallbacks_only_for_absent_keys(spark):
    m = _manifests(spark, {"m.yml": (
        "defaults:\n  project: tm70\n  config:\n    x: {a: 1}\n    queue: express\n"
        "recipes:\n  - name: a\n    project: null\n    config:\n      x: {b: 2}\n"
        "  - name: b\n    config: null\n")})
    rows = {r["name"]: r for r in C.enabled_matrix_rows(m).collect()}
    assert json.loads(rows["a"]["recipe_config"]) == {"x": {"b": 2}, "queue": "express"}
    assert rows["a"]["project"] is None
    assert rows["a"]["recipe_type"] == "esmvaltool" and rows["a"]["esmvaltool_version"] == "main"
    assert rows["b"]["merge_error"] and rows["b"]["recipe_config"] is None
    assert rows["b"]["project"] == "tm70"


def _run_requests(spark, rows):
    full = [(i, "1", "o/r", name, rtype, cfg, "v1", "conda/x", "w40", "", "/s/a/scripts", "true",
             "false", NOW) for i, (name, rtype, cfg) in enumerate(rows, 1)]
    return spark.createDataFrame(full, schemas.RUN_REQUESTS)


def test_config_forms_and_resources(spark):
    prepare(spark)
    # Config texts made up for the test, in each supported form.
    req = _run_requests(spark, [
        ("a", "COSIMA", "{queue: normal, walltime: 00:30:00, n: 4}"),
        ("b", "esmvaltool", "{queue: normal, n: 007}"),
        ("c", "esmvaltool", "{'memory': '8Gb', 'max_parallel_tasks': 0}"),
        ("d", "esmvaltool", '{"walltime": "100:00:00", "queue": null}'),
        ("e", "esmvaltool", '{"walltime": "99:99:99", "max_parallel_tasks": 3}'),
    ])
    out = {r["recipe_name"]: r for r in L.launch_fields(L.validate_resources(
        L.resolve_resources(L.with_config(L.validate_names(req))))).collect()}
    assert out["a"]["config_form"] == "repaired"
    assert json.loads(out["a"]["config_json"]) == {"queue": "normal", "walltime": "00:30:00",
                                                   "n": 4}
    assert out["a"]["error"] == "invalid_type" and out["a"]["memory"] == "8gb"
    assert out["b"]["config_form"] == "invalid" and out["b"]["config_json"] == "{}"
    assert out["c"]["config_form"] == "python" and out["c"]["parallel_flag"] is None
    assert out["c"]["violations"] == ["bad_memory"]
    assert out["d"]["queue"] is None and out["d"]["violations"] == ["bad_walltime", "bad_queue"]
    assert out["e"]["violations"] == [] and out["e"]["parallel_flag"] == "--max_parallel_tasks=3"


def test_extensionless_cosima_match_is_unsupported(spark):
    req = _run_requests(spark, [("x", "cosima", None), ("y", "cosima", None)])
    files = spark.createDataFrame(
        [("/s/a/COSIMA-recipes-ci", p, "file", 1, NOW) for p in ("x", "x.py", "scripts/y.ipynb")],
        schemas.CHECKOUT_FILES)
    out = {r["recipe_name"]: r for r in
           L.attach_resolution(L.with_checkout_root(req), files).collect()}
    assert out["x"]["recipe_path"] == "x" and out["x"]["runner"] == "unsupported"
    assert out["y"]["recipe_path"] is None and out["y"]["reason"] == "recipe_not_found"


def test_job_id_extraction(spark):
    df = spark.createDataFrame([("12345.gadi-pbs",), ("no id here",), ("mod pbs/2.3\n9.x",)],
                               "output string")
    assert [r[0] for r in df.select(extract_job_id("output")).collect()] == [
        "12345.gadi", None, "2.3"]


def _issue(spark, number, record, labels=("job-tracking", "status-Q", "urgent")):
    body = "prose\n<!-- TRACKING_DATA\n" + json.dumps(record, indent=2) + "\n-->\n"
    return spark.createDataFrame(
        [(number, f"u/{number}", "open", "t", body, [(l, None) for l in labels], NOW, NOW, None)],
        schemas.TRACKER_ISSUES)


def test_update_rules(spark):
    prepare(spark)
    record = {"job_id": "1.x", "recipe_name": "r", "status": "Q", "gadi_path": "/p"}
    jobs = K.scan_tracked_jobs(_issue(spark, 7, record))
    t = [NOW + dt.timedelta(minutes=15 * i) for i in range(4)]
    updates = spark.createDataFrame([
        (1, "issue-7", t[0], t[0], '{"status": "R"}'),
        (2, "issue-7", t[1], t[1], '{"output_files": ["f"]}'),
        (3, "issue-7", t[2], t[2], '{"gadi_path": null}'),
        (4, "issue-7", t[3], t[3], '{"note": "a"}'),
        (5, "issue-7", t[3], t[3], '{"note": "b", "note": "c"}'),
        (5, "issue-7", t[3], t[3], '{"note": "b", "note": "c"}'),
        (6, "issue-8", t[3], t[3], '{"status": "E"}'),
        (7, " issue-7", t[3], t[3], '{"status": "E"}'),
    ], schemas.STATUS_UPDATES)
    state = T.current_jobs(jobs, updates).collect()
    assert len(state) == 1
    row = state[0]
    rec = json.loads(row["record_json"])
    assert row["status"] == "R" and row["gadi_path"] is None and row["output_files"] == ["f"]
    assert rec["note"] == "c" and row["n_updates"] == 5
    labelled = T.job_labels(T.current_jobs(jobs, updates)).collect()[0]
    assert labelled["new_labels"] == ["job-tracking", "urgent", "status-R"]
    assert labelled["title"] == "\U0001F504 Job: r (1.x) - R"
