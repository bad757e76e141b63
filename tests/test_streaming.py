"""The streaming fold equals the batch fold, across batches and a restart."""

from __future__ import annotations

import hashlib
import os
import shutil

import pyarrow.parquet as pq

from recipedeck.operators import tracking as T
from recipedeck.operators import update_state as U
from recipedeck.plans import jobs as J
from recipedeck.sources import store
from recipedeck.sources.tables import read_table
from recipedeck.streaming import job_state as S


def _split_updates(source: str, target: str, parts: int) -> list[str]:
    """Write the update table as ``parts`` files, newest rows first."""
    table = pq.read_table(f"{source}/status_updates.parquet")
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_stream_equals_batch_across_restart(spark, small, tmp_path):
    inputs = tmp_path / "inputs"
    updates = inputs / "status_updates.parquet"
    staging = tmp_path / "staging"
    os.makedirs(updates)
    os.makedirs(staging)
    shutil.copy(f"{small}/tracker_issues.parquet", inputs / "tracker_issues.parquet")
    parts = _split_updates(small, str(staging), 4)
    for p in parts[:2]:
        shutil.copy(p, updates / os.path.basename(p))
    out = str(tmp_path / "state")
    S.job_state_stream(spark, str(inputs), out).collect()
    for p in parts[2:]:
        shutil.copy(p, updates / os.path.basename(p))
    streamed = sorted(tuple(r) for r in S.job_state_stream(spark, str(inputs), out).collect())
    batch = sorted(tuple(r) for r in J.job_updates_apply(spark, small).collect())
    assert streamed == batch


def test_summary_stream_equals_batch(spark, small, tmp_path):
    out = str(tmp_path / "summary")
    streamed = sorted(tuple(r) for r in S.status_summary_stream(spark, small, out).collect())
    again = sorted(tuple(r) for r in S.status_summary_stream(spark, small, out).collect())
    batch = sorted(tuple(r) for r in J.status_summary(spark, small).collect())
    assert streamed == batch == again


def test_inputs_are_told_apart_by_the_whole_digest_of_their_path():
    from recipedeck.sources.store import folder_key

    assert folder_key("/data/a/") == folder_key("/data/a") == hashlib.sha1(b"/data/a").hexdigest()


def state_rows(spark, root):
    return sorted(map(str, U.merge_changes(U.read_changes(spark, root)).collect()))


def test_replayed_batch_changes_nothing(spark, small, tmp_path):
    root = str(tmp_path / "replay")
    jobs = J.K.scan_tracked_jobs(read_table(spark, small, "tracker_issues"))
    batch = read_table(spark, small, "status_updates")
    fold = S._fold_batch(spark, root, jobs, summary=False)
    fold(batch, 0)
    before = state_rows(spark, root)
    fold(batch, 0)
    assert before == state_rows(spark, root)
    assert len(store.committed_versions(spark, f"{root}/changes")) == 1
    fold(batch, 1)  # the same updates, delivered again
    assert before == state_rows(spark, root)


def test_replay_writes_a_missing_summary(spark, small, tmp_path):
    root = str(tmp_path / "gap")
    jobs = J.K.scan_tracked_jobs(read_table(spark, small, "tracker_issues"))
    batch = read_table(spark, small, "status_updates")
    S._fold_batch(spark, root, jobs, summary=False)(batch, 0)
    state = state_rows(spark, root)
    assert store.committed_versions(spark, f"{root}/summary") == []
    S._fold_batch(spark, root, jobs, summary=True)(batch, 0)
    assert state_rows(spark, root) == state
    assert [v for v, _ in store.committed_versions(spark, f"{root}/summary")] == [1]
    summary = sorted(tuple(r) for r in store.read_latest(
        spark, f"{root}/summary", S.SUMMARY_SCHEMA).collect())
    assert summary == sorted(tuple(r) for r in J.status_summary(spark, small).collect())


def test_a_small_batch_writes_only_its_own_changes(spark, small, tmp_path):
    root = str(tmp_path / "changes")
    updates = read_table(spark, small, "status_updates")
    few = updates.where("update_id between 500 and 504")
    U.add_updates(spark, root, updates.where("update_id not between 500 and 504"), 1, compact_every=3)
    ids = U.read_changes(spark, root).where("kind = 'ids' and update_id < 4096").orderBy("update_id").collect()
    assert [(r["update_id"], r["last_id"]) for r in ids][0] == (1, 499) and ids[1]["update_id"] == 505
    U.add_updates(spark, root, few.union(updates.where("update_id < 500")), 2, compact_every=3)
    written = spark.read.parquet(store.latest(spark, f"{root}/changes")[1])
    assert written.where("kind = 'ids'").select("update_id", "last_id").collect() == [(500, 504)]
    assert written.where("kind = 'field'").count() <= 5 * 8 < U.read_changes(spark, root).count()
    whole = U.folded_patches(U.read_changes(spark, root))
    U.add_updates(spark, root, few, 3, compact_every=3)
    assert store.latest(spark, f"{root}/full")[0] == 3
    assert U.read_changes(spark, root).where("kind = 'ids' and update_id < 4096").count() == 1
    expected = {r["tracking_id"]: (r["n_updates"], r["last_update"]) for r in T.fold_patches(T.with_patch(updates)).collect()}
    for folded in (whole, U.folded_patches(U.read_changes(spark, root))):
        assert {r["tracking_id"]: (r["n_updates"], r["last_update"]) for r in folded.collect()} == {
            key: value for key, value in expected.items() if value[0]}


def test_refresh_reads_only_files_that_arrived_since(spark, small, tmp_path):
    inputs, staging = tmp_path / "in", tmp_path / "staging"
    updates = inputs / "status_updates.parquet"
    os.makedirs(updates)
    os.makedirs(staging)
    shutil.copy(f"{small}/tracker_issues.parquet", inputs / "tracker_issues.parquet")
    parts = _split_updates(small, str(staging), 3)
    root = str(tmp_path / "out")
    for number, part in enumerate(parts):
        shutil.copy(part, updates / f"part [{number}].parquet")
        J.job_state_refresh(spark, str(inputs), root).collect()
    refreshed = sorted(map(str, J.job_state_refresh(spark, str(inputs), root).collect()))
    assert store.latest_change(spark, root) == 3 and U.unread_files(spark, str(updates), root).count() == 0
    assert refreshed == sorted(map(str, J.job_state_refresh(spark, small, str(tmp_path / "once")).collect()))
    os.utime(updates / "part [0].parquet", (1, 1))  # written again: read again, counted once
    assert refreshed == sorted(map(str, J.job_state_refresh(spark, str(inputs), root).collect()))
    assert store.latest_change(spark, root) == 4
