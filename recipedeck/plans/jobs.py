"""Job-tracking jobs over submissions, tracker issues, status updates and receipts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from recipedeck.functions import values as V
from recipedeck.operators import sizing as Z
from recipedeck.operators import tracking as T
from recipedeck.operators import update_state as U
from recipedeck.sources import receipts as R
from recipedeck.session import table_dir
from recipedeck.sources import store
from recipedeck.sources import tracker as K
from recipedeck.sources.store import folder_key
from recipedeck.sources.tables import read_files, read_table


# Reference SQL (DuckDB dialect, input tables registered as views) stating
# what some of these jobs return; the tests compare the jobs with it.

SUBMISSION_JOB_IDS_SQL = r"""
SELECT log_id, run_request_id,
       nullif(regexp_extract(output, '[0-9]+\.[a-zA-Z0-9]+'), '') AS job_id
FROM submission_logs
"""

FAILED_SUBMISSIONS_SQL = r"""
WITH logs AS (
  SELECT run_request_id AS request_id, count(*) AS n_logs,
         count(nullif(regexp_extract(output, '[0-9]+\.[a-zA-Z0-9]+'), '')) AS n_ids
  FROM submission_logs
  GROUP BY run_request_id
)
SELECT r.request_id, l.request_id IS NOT NULL AS has_log,
       CAST(coalesce(l.n_logs, 0) AS INTEGER) AS n_logs
FROM run_requests r
LEFT JOIN logs l ON l.request_id = r.request_id
WHERE r.submit_job = 'true' AND coalesce(l.n_ids, 0) = 0
"""

UPDATE_DEDUP_SQL = """
SELECT DISTINCT update_id, tracking_id, updated_at, received_at, patch
FROM status_updates
"""

LATE_UPDATE_REPORT_SQL = """
WITH u AS (
  SELECT DISTINCT update_id, epoch_us(updated_at) AS t_us, epoch_us(received_at) AS r_us
  FROM status_updates
), lagged AS (
  SELECT DATE '1970-01-01' + CAST(floor(t_us / 86400000000.0) AS INTEGER) AS day,
         floor((r_us - t_us) / 1000000.0) AS lag
  FROM u
)
SELECT day, count(*) AS n_updates, count(*) FILTER (WHERE lag > 3600) AS n_late,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM lagged
GROUP BY day
"""


def _root(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else table_dir(spark, job, folder_key(base_dir))


def _scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues"))


def _state(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.current_jobs(_scan(spark, base_dir), read_table(spark, base_dir, "status_updates"))


STATE_COLUMNS = ["handle", "status", "gadi_path", "output_files", "last_checked", "n_updates",
                 "record_json"]


SCAN_REPORT_SCHEMA = StructType([StructField("outcome", StringType()),
                                 StructField("n_issues", LongType())])


def tracked_job_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracked jobs decoded from the tracker export; skipped issues are counted.

    Publishes the next version of ``{out}/scan_report``: per decode outcome of
    the labelled issues, how many there are (``ok`` ones become jobs, the
    others are skipped).  Returns the tracked jobs.
    """
    root = _root(spark, "tracked_job_scan", base_dir, out_dir)
    store.publish(K.scan_report(read_table(spark, base_dir, "tracker_issues")),
                  f"{root}/scan_report")
    return _scan(spark, base_dir).select(
        "handle", "issue_number", "issue_url", "tracking_id", "job_id", "recipe_name",
        "recipe_type", "status", F.to_json("record").alias("record_json"))


def payload_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every issue's embedded record, or why it has none."""
    issues = K.with_payload(read_table(spark, base_dir, "tracker_issues"))
    return issues.select("number", "outcome", F.when(F.col("outcome") == "ok",
                                                     F.to_json("record")).alias("payload_json"))


def tracked_issue_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decode outcome of the issues labelled for tracking: how many issues.

    ``ok`` issues become tracked jobs; the other outcomes (no body, no marker,
    no end, broken JSON) are skipped by the scan and counted here.
    """
    return K.scan_report(read_table(spark, base_dir, "tracker_issues"))


def job_updates_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every tracked job after all status updates."""
    return _state(spark, base_dir).select(*STATE_COLUMNS)


def status_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's current status mapped to a dashboard category."""
    return T.classify_status(_state(spark, base_dir)).select(
        "handle", "status", "category", "outcome_known")


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counts per recipe type of the current record."""
    state = T.with_current_fields(T.classify_status(_state(spark, base_dir)), "recipe_type")
    return T.status_summary(state)


def job_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """New title and labels of each updated tracked issue."""
    return T.job_labels(_state(spark, base_dir)).select(
        "handle", "title", F.col("new_labels").alias("labels"))


def payload_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's issue body with the current record embedded."""
    return _state(spark, base_dir).select("handle", K.embed_payload("body", "record_json")
                                          .alias("body"))


def issue_sync_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per updated issue: the title, labels and body to write back."""
    labelled = T.job_labels(_state(spark, base_dir))
    return labelled.select("issue_number", "title", F.col("new_labels").alias("labels"),
                           K.embed_payload("body", "record_json").alias("body"))


def job_output_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per output file each job currently reports."""
    return T.output_files(_state(spark, base_dir))


def update_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status updates with repeated deliveries dropped."""
    return T.dedup_updates(read_table(spark, base_dir, "status_updates"))


def late_update_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: updates, late arrivals (over an hour) and the largest lag."""
    return T.late_updates_by_day(read_table(spark, base_dir, "status_updates"))


def orphan_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status updates that name no tracked job, per handle."""
    return T.orphan_updates(_scan(spark, base_dir),
                            read_table(spark, base_dir, "status_updates"))


def status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job, its status changes in time order."""
    return T.status_history(_scan(spark, base_dir), read_table(spark, base_dir, "status_updates"))


def status_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each job spent queued and running."""
    return T.status_durations(status_history(spark, base_dir))


def queue_wait_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of queue waits per recipe type (rank error 1/accuracy)."""
    state = T.with_current_fields(_state(spark, base_dir), "recipe_type", "submitted_at")
    waits = (state.join(status_durations(spark, base_dir), "handle")
             .filter(F.col("first_run_at").isNotNull())
             .select("recipe_type", (F.unix_seconds("first_run_at") - F.unix_seconds(
                 F.expr("try_to_timestamp(submitted_at)"))).cast("double").alias("wait"))
             .filter(F.col("wait").isNotNull()))
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy("recipe_type").agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("q")) \
        .select("recipe_type", "n_jobs", F.col("q")[0].cast("double").alias("p50_seconds"),
                F.col("q")[1].cast("double").alias("p90_seconds"),
                F.col("q")[2].cast("double").alias("p99_seconds"))


def stale_jobs(spark: SparkSession, base_dir: str, as_of: _dt.datetime | None = None,
               max_age: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Queued, running or submitted jobs not checked for ``max_age`` before ``as_of``.

    ``as_of`` defaults to the latest ``updated_at`` among status updates.
    """
    updates = read_table(spark, base_dir, "status_updates")
    if as_of is None:
        as_of_col = updates.agg(F.max("updated_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = as_of_col - F.lit(max_age)
    state = T.current_jobs(_scan(spark, base_dir), updates)
    return (state.filter(F.col("status").isin("Q", "R", "submitted")
                         & (F.col("last_checked") < cutoff))
            .select("handle", "status", "last_checked",
                    (F.unix_seconds(as_of_col) - F.unix_seconds("last_checked"))
                    .cast("bigint").alias("age_seconds")))


def recipe_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipe name and type: job counts by dashboard category and failure rate."""
    state = T.with_current_fields(T.classify_status(_state(spark, base_dir)),
                                  "recipe_name", "recipe_type")
    counts = T.status_summary(state, by=("recipe_name", "recipe_type"))
    done = F.col("completed") + F.col("failed")
    return counts.withColumn("failure_rate", F.when(done > 0, F.col("failed") / done)).select(
        "recipe_name", "recipe_type", "total", "completed", "failed", "running", "queued",
        "other", "failure_rate")


def resource_usage_by_recipe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources jobs reported using, per recipe name and type.

    Only records whose ``resources_used.walltime`` is ``H:MM:SS`` text count;
    memory counts when it is digits followed by ``kb``.
    """
    state = T.with_current_fields(_state(spark, base_dir), "recipe_name", "recipe_type")
    used = F.expr(V.as_map(V.get("current", "resources_used")))
    staged = state.withColumn("_used", used).filter(F.col("_used").isNotNull())
    wall = F.expr(f"CASE WHEN {V.is_text(V.get('_used', 'walltime'))}"
                  f" THEN {V.text_of(V.get('_used', 'walltime'))} END")
    mem = F.expr(f"CASE WHEN {V.is_text(V.get('_used', 'mem'))}"
                 f" THEN {V.text_of(V.get('_used', 'mem'))} END")
    kb = F.when(mem.rlike(r"^[0-9]+kb\z"), F.regexp_extract(mem, r"^([0-9]+)kb\z", 1)
                .cast("decimal(38,0)"))
    valid = (staged.withColumn("_secs", Z.hms_seconds(wall)).withColumn("_kb", kb)
             .filter(F.col("_secs").isNotNull()))
    return valid.groupBy("recipe_name", "recipe_type").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.max("_secs").cast("bigint").alias("max_walltime_seconds"),
        F.avg(F.col("_secs").cast("double")).alias("mean_walltime_seconds"),
        F.max("_kb").cast("bigint").alias("max_mem_kb"))


def job_record_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracked job record of each submission call."""
    return T.job_records(read_table(spark, base_dir, "job_submissions")).drop(
        "github_repository")


def tracking_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracking ids shared by two or more submissions."""
    return T.tracking_id_collisions(T.job_records(read_table(spark, base_dir, "job_submissions")))


def submissions_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily submissions per repository and recipe type."""
    return T.submissions_per_day(T.job_records(read_table(spark, base_dir, "job_submissions")))


def submission_job_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduler job id in each captured submission output."""
    return read_table(spark, base_dir, "submission_logs").select(
        "log_id", "run_request_id", R.extract_job_id("output").alias("job_id"))


def failed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that asked for submission but whose output carries no job id."""
    wanted = read_table(spark, base_dir, "run_requests").filter(
        F.col("submit_job") == "true").select("request_id")
    logs = submission_job_ids(spark, base_dir).groupBy(
        F.col("run_request_id").alias("request_id")).agg(
        F.count(F.lit(1)).cast("int").alias("n_logs"),
        F.count("job_id").alias("n_ids"))
    return (wanted.join(logs, "request_id", "left")
            .filter(F.coalesce(F.col("n_ids"), F.lit(0)) == 0)
            .select("request_id", F.col("n_logs").isNotNull().alias("has_log"),
                    F.coalesce("n_logs", F.lit(0)).cast("int").alias("n_logs")))


RECEIPT_COLUMNS = ["receipt_id", "scripts_dir", "job_id", "gadi_path", "repository_path",
                   "status", "submission_time", "recipe_name", "recipe_type",
                   "wait_for_completion", "github_run_id", "github_repository"]


def receipt_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed columns of every key=value receipt."""
    return R.parse_receipts(read_table(spark, base_dir, "receipt_files")).select(
        *RECEIPT_COLUMNS)


def latest_receipt_rows(parsed: DataFrame) -> DataFrame:
    """The capture with the greatest (modified_at, receipt_id) per file path.

    An aggregate, not a window: a path captured very often is combined
    map-side instead of being sorted in one task.
    """
    cols = [c for c in parsed.columns if c != "file_path"]
    best = parsed.groupBy("file_path").agg(
        F.max_by(F.struct(*cols), F.struct("modified_at", "receipt_id")).alias("r"))
    return best.select("file_path", "r.*")


def latest_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current receipt of each receipt file."""
    parsed = R.parse_receipts(read_table(spark, base_dir, "receipt_files"))
    columns = ["file_path", "receipt_id", "job_id", "submission_time", "recipe_name", "recipe_type"]
    return latest_receipt_rows(parsed.select("modified_at", *columns)).select(*columns)


CURRENT_RECEIPT_COLUMNS = ["file_path", "receipt_id", "job_id", "submission_time",
                           "recipe_name", "recipe_type"]


def receipt_rows(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current submissions, quarantined captures) from raw receipt files.

    Current: the latest capture per file when it has a job id and a readable
    time.  Quarantine: every capture failing either test, latest or not, with
    reason ``no_job_id`` (checked first) or ``bad_time``.
    """
    parsed = R.parse_receipts(receipts)
    reason = (F.when(F.col("job_id").isNull() | (F.col("job_id") == ""), F.lit("no_job_id"))
              .when(F.col("submission_time").isNull(), F.lit("bad_time")))
    current = latest_receipt_rows(parsed).filter(reason.isNull()).select(*CURRENT_RECEIPT_COLUMNS)
    quarantine = parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("file_path", "receipt_id", "reason")
    return current, quarantine


def receipt_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current-submissions table and the receipt quarantine.

    Versions are content-identical when rerun on the same input; the current
    table is returned as written.
    """
    root = _root(spark, "receipt_ingest", base_dir, out_dir)
    current, quarantine = receipt_rows(read_table(spark, base_dir, "receipt_files"))
    written = store.publish(current, f"{root}/current")
    store.publish(quarantine, f"{root}/quarantine")
    return spark.read.schema(current.schema).parquet(written)


def receipt_tracker_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduler job ids seen in current receipts, tracked jobs, or both."""
    current, _ = receipt_rows(read_table(spark, base_dir, "receipt_files"))
    usable = ~F.col("job_id").isin("", "unknown") & F.col("job_id").isNotNull()
    receipts = current.filter(usable).groupBy("job_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_receipts"))
    jobs = _scan(spark, base_dir).filter(usable).groupBy("job_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_jobs"))
    both = receipts.join(jobs, "job_id", "full_outer")
    side = (F.when(F.col("n_receipts").isNotNull() & F.col("n_jobs").isNotNull(), F.lit("both"))
            .when(F.col("n_receipts").isNotNull(), F.lit("receipt_only"))
            .otherwise(F.lit("tracker_only")))
    return both.select("job_id", side.alias("side"),
                       F.coalesce("n_receipts", F.lit(0)).alias("n_receipts"),
                       F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"))


LEDGER_SCHEMA = StructType([
    StructField("submission_id", LongType()), StructField("tracking_id", StringType()),
    StructField("job_id", StringType()), StructField("recipe_name", StringType()),
    StructField("recipe_type", StringType()), StructField("status", StringType()),
    StructField("submitted_at", TimestampType()), StructField("gadi_path", StringType()),
    StructField("github_run_id", StringType()), StructField("github_run_url", StringType()),
    StructField("repository_path", StringType()), StructField("last_checked", TimestampType()),
    StructField("output_files", ArrayType(StringType())), StructField("metadata", StringType()),
    StructField("day", StringType()),
])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The whole day-partitioned ledger with its declared schema (empty if absent)."""
    # Day folders count whether or not the commit marker was written: an append that
    # stopped after moving its files into place must not be repeated.
    if not store.exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).option("basePath", path).parquet(path)


def append_ledger(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Append job records not yet in the ledger, partitioned by UTC day; return the ledger.

    Records whose ``submission_id`` is already present are skipped, so
    appending the same batch twice, or again after a stop, adds nothing.  A
    submission's day never changes, so only the ledger days that the batch
    touches are read: a filter on the partition column, so the scan skips
    every other day folder instead of reading every id ever appended.
    """
    staged = records.withColumn("day", F.expr(V.utc_day("submitted_at")).cast("string"))
    # One small row per UTC day the batch spans, not per record.
    days = sorted(r["day"] for r in staged.select("day").distinct().collect()
                  if r["day"] is not None)
    existing = (read_ledger(spark, path).filter(F.col("day").isin(days))
                .select("submission_id", "day"))
    fresh = (staged.join(existing, ["submission_id", "day"], "left_anti")
             .select(*LEDGER_SCHEMA.fieldNames()))
    fresh.write.mode("append").partitionBy("day").parquet(path)
    return read_ledger(spark, path)


def job_ledger_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append this folder's job records to the ledger and read the whole ledger back."""
    path = _root(spark, "job_ledger", base_dir, out_dir)
    records = T.job_records(read_table(spark, base_dir, "job_submissions"))
    return append_ledger(spark, records, path).select(
        "submission_id", "tracking_id", "job_id", "status", "submitted_at", "day")


JOB_TABLE_COLUMNS = ["handle", "status", "category", "last_checked", "n_updates", "record_json"]


def job_state_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled refresh: upsert the current job table by handle, then the summary.

    Only files of updates that no earlier run has folded are read; updates that
    are in a file no longer stay applied. Each run publishes a new version of
    ``{out}/jobs`` (previous rows whose handle is not refreshed, plus every
    refreshed row) and of ``{out}/summary``.  A run stopped midway publishes
    nothing partial; the next run starts again from the last published version.
    """
    root = _root(spark, "job_state_refresh", base_dir, out_dir)
    unread = U.unread_files(spark, f"{base_dir.rstrip('/')}/status_updates.parquet", root)
    # One short row for each file that arrived since the last run.
    new = [row.asDict() for row in unread.collect()]
    if new:
        updates = read_files(spark, [row["path"] for row in new], "status_updates")
        files = spark.createDataFrame([(row["file"],) for row in new], "file string")
        U.add_updates(spark, root, updates, store.latest_change(spark, root) + 1, files)
    applied = U.current_state(spark, _scan(spark, base_dir), root)
    state = T.with_current_fields(T.classify_status(applied), "recipe_type")
    fresh = state.select(*JOB_TABLE_COLUMNS, "recipe_type")
    previous = store.read_latest(spark, f"{root}/jobs", fresh.schema)
    table = previous.join(fresh.select("handle"), "handle", "left_anti").unionByName(fresh)
    written = store.publish(table, f"{root}/jobs")
    jobs = spark.read.schema(fresh.schema).parquet(written)
    store.publish(T.status_summary(jobs), f"{root}/summary")
    return jobs.select(*JOB_TABLE_COLUMNS)


def resource_sizing_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended walltime and memory per recipe from reported usage, vs. requests."""
    from recipedeck.operators import launch as L

    usage = Z.job_usage(_state(spark, base_dir))
    requests = L.resolve_resources(L.with_config(read_table(spark, base_dir, "run_requests")))
    return Z.recommend(usage, requests)


def recipe_outcome_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipe and week of submission, how many jobs completed and how many failed.

    Jobs are matched by scheduler id and counted once each, however often their
    submission or their tracking issue is repeated.
    """
    known = F.col("job_id").isNotNull() & ~F.col("job_id").isin("", "unknown")
    outcomes = (T.classify_status(_state(spark, base_dir)).where(known)
                .where(F.col("category").isin("completed", "failed"))
                .select("job_id", "category").distinct())
    records = T.job_records(read_table(spark, base_dir, "job_submissions")).select(
        "job_id", "recipe_name", "recipe_type",
        F.trunc(F.expr(V.utc_day("submitted_at")), "week").alias("week"))
    count = {name: F.count_distinct(F.when(F.col("category") == name, F.col("job_id"))).alias(name)
             for name in ("completed", "failed")}
    return records.join(outcomes, "job_id").groupBy("recipe_name", "recipe_type", "week").agg(
        count["completed"], count["failed"])


def run_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow every submitted run request through its scheduler jobs to their outcome.

    Per request that asked for submission: its distinct scheduler job ids, and
    how many of them have a tracked job, a completed one and a failed one. A
    request with fewer tracked jobs than job ids has lost track of some.
    """
    wanted = read_table(spark, base_dir, "run_requests").where("submit_job = 'true'").select("request_id")
    submitted = (submission_job_ids(spark, base_dir).where("job_id is not null")
                 .select(F.col("run_request_id").alias("request_id"), "job_id").distinct())
    tracked = (T.classify_status(_state(spark, base_dir))
               .groupBy(R.extract_job_id("job_id").alias("job_id"))
               .agg(F.bool_or(F.col("category") == "completed").alias("completed"),
                    F.bool_or(F.col("category") == "failed").alias("failed"),
                    F.lit(True).alias("tracked")))
    per_request = submitted.join(tracked, "job_id", "left").groupBy("request_id").agg(
        F.count("job_id").alias("n_job_ids"),
        *[F.count_if(name).alias(f"n_{name}") for name in ("tracked", "completed", "failed")])
    return wanted.join(per_request, "request_id", "left").na.fill(0).select(
        "request_id", "n_job_ids", "n_tracked", "n_completed", "n_failed")


def status_summary_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's status counts as they stood at the end of every UTC day."""
    return T.status_summary_by_day(_scan(spark, base_dir), read_table(spark, base_dir, "status_updates"))


def project_core_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core seconds that each project's jobs used, by how the jobs ended.

    Counts jobs that report both their walltime (``H:MM:SS``) and a whole number
    of processors. The project is the one named when the job was submitted.
    """
    jobs = T.classify_status(_state(spark, base_dir)).select(
        "category", F.expr(V.as_map(V.get("record", "metadata"))).alias("metadata"),
        F.expr(V.as_map(V.get("current", "resources_used"))).alias("used"))

    def value(source: str, key: str, kind: str) -> str:
        found = V.get(source, key)
        return f"CASE WHEN schema_of_variant({found}) = '{kind}' THEN {V.text_of(found)} END"

    used = jobs.select("category", F.expr(value("metadata", "project", "STRING")).alias("project"),
                       Z.hms_seconds(F.expr(value("used", "walltime", "STRING"))).alias("seconds"),
                       F.expr(value("used", "ncpus", "BIGINT")).cast("bigint").alias("ncpus"))
    return used.where("seconds is not null and ncpus >= 0").groupBy("project", "category").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.sum(F.col("seconds").cast("bigint") * F.col("ncpus")).alias("core_seconds"))
