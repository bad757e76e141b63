"""Job-tracking jobs against the brute-force model."""

from __future__ import annotations

import json
from recipedeck.plans import jobs as J
from recipedeck.operators import tracking as T


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_scan_counts_skipped_issues(spark, folder, tmp_path):
    out = tmp_path / "scan"
    jobs = J.tracked_job_scan(spark, folder, str(out))
    (version,) = [p for p in (out / "scan_report").iterdir() if (p / "_SUCCESS").exists()]
    report = {r["outcome"]: r["n_issues"]
              for r in spark.read.parquet(str(version)).collect()}
    assert report == {r["outcome"]: r["n_issues"]
                      for r in J.tracked_issue_outcomes(spark, folder).collect()}
    assert report.get("ok", 0) == jobs.count()


def test_status_history_does_not_depend_on_buckets(spark, folder):
    from recipedeck.sources import tracker as K
    from recipedeck.sources.tables import read_table

    jobs = K.scan_tracked_jobs(read_table(spark, folder, "tracker_issues"))
    updates = read_table(spark, folder, "status_updates")
    runs = [sorted(tuple(r) for r in T.status_history(jobs, updates, bucket=b).collect())
            for b in ("year", "hour", "second")]
    assert runs[0] == runs[1] == runs[2]
    assert runs[0] == sorted(tuple(r) for r in J.status_history(spark, folder).collect())


def test_labels_and_embedding_round_trip(spark, small):
    from recipedeck.sources import tracker as K

    labels = {r["handle"]: r for r in _rows(J.job_labels(spark, small))}
    for handle, row in labels.items():
        assert row["labels"][-1].startswith("status-")
        assert sum(1 for l in row["labels"] if l.startswith("status-")) == 1
        assert row["title"].startswith("\U0001F504 Job: ")
    bodies = J.payload_embedding(spark, small)
    state = J.job_updates_apply(spark, small).select("handle", "record_json")
    checked = K.with_payload(bodies.withColumnRenamed("body", "b"), "b").join(state, "handle")
    for r in checked.select("outcome", "record_json", spark_to_json("record")).collect():
        assert r[0] == "ok"
        assert json.loads(r[2]) == json.loads(r[1])


def spark_to_json(col):
    from pyspark.sql import functions as F
    return F.to_json(col).alias("decoded")


def test_ledger_append_is_idempotent(spark, small, tmp_path):
    path = str(tmp_path / "ledger")
    first = sorted(r["submission_id"] for r in J.job_ledger_append(spark, small, path).collect())
    second = sorted(r["submission_id"] for r in J.job_ledger_append(spark, small, path).collect())
    records = sorted(r["submission_id"] for r in J.job_record_build(spark, small).collect())
    assert first == second == records


def test_job_state_refresh_upserts(spark, small, tmp_path):
    out = str(tmp_path / "refresh")
    one = sorted(tuple(r) for r in J.job_state_refresh(spark, small, out).collect())
    two = sorted(tuple(r) for r in J.job_state_refresh(spark, small, out).collect())
    assert one == two
    assert len(one) == len({r[0] for r in one})
