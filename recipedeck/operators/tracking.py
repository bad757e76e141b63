"""Job tracking: build job records, fold status updates into current state,
and derive labels, categories, histories and summaries from it.

Status updates are the largest input and one job may receive a large share
of them.  The fold therefore aggregates per (job, key) with ``max_by`` —
combined map-side before any shuffle — and only joins the small per-job
result to the tracked jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recipedeck.functions import values as V

# Dashboard categories of status codes; codes compare exactly and anything
# else (submitted, null, lower-case r, H, ...) is "other".
STATUS_CATEGORIES = {"Q": "queued", "R": "running", "C": "completed", "E": "failed",
                     "completed": "completed"}
CATEGORIES = ["running", "queued", "completed", "failed", "other"]
RUN_URL = "https://github.com/{repo}/actions/runs/{run_id}"
TITLE_PREFIX = "\U0001F504 Job: "


# ---------------------------------------------------------------- job records

def job_records(submissions: DataFrame) -> DataFrame:
    """The tracked job record of each submission whose ``job_data`` is a JSON object.

    ``tracking_id`` is ``job-{job_id}-{yyyyMMdd-HHmmss}`` (UTC); ``job_id`` is
    ``unknown`` when the key is absent.  ``metadata`` is the submitted data.
    """
    data = submissions.withColumn("_data", F.expr(V.json_object_expr("job_data"))) \
        .filter(F.col("_data").isNotNull())
    job_id = F.expr(f"CASE WHEN {V.has('_data', 'job_id')}"
                    f" THEN {V.text_of(V.get('_data', 'job_id'))} ELSE 'unknown' END")
    staged = data.withColumn("job_id", job_id)
    stamp = F.translate(F.replace(F.expr(V.utc_wall_time("submitted_at")).cast("string"),
                                  F.lit(" "), F.lit("/")), "/-:", "-")
    before, rest = RUN_URL.split("{repo}")
    middle, after = rest.split("{run_id}")
    return staged.select(
        "submission_id",
        F.concat(F.lit("job-"), F.coalesce("job_id", F.lit("None")), F.lit("-"), stamp)
        .alias("tracking_id"),
        "job_id",
        *[F.expr(V.text_of(V.get("_data", k))).alias(k) for k in ("recipe_name", "recipe_type")],
        F.lit("submitted").alias("status"),
        "submitted_at",
        F.expr(V.text_of(V.get("_data", "gadi_path"))).alias("gadi_path"),
        "github_run_id",
        F.concat(F.lit(before), F.col("github_repository"), F.lit(middle),
                 F.coalesce("github_run_id", F.lit("None")), F.lit(after)).alias("github_run_url"),
        F.expr(V.text_of(V.get("_data", "repository_path"))).alias("repository_path"),
        F.col("submitted_at").alias("last_checked"),
        F.array().cast("array<string>").alias("output_files"),
        F.to_json("_data").alias("metadata"),
        "github_repository",
    )


def tracking_id_collisions(records: DataFrame) -> DataFrame:
    """Tracking ids that two or more submissions would receive."""
    return (records.groupBy("tracking_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_submissions"),
                 F.array_sort(F.collect_list("submission_id")).alias("submission_ids"))
            .filter(F.col("n_submissions") >= 2))


def submissions_per_day(records: DataFrame) -> DataFrame:
    """Daily submissions and distinct real job ids per repository and type."""
    real = F.when(~F.col("job_id").isin("unknown", ""), F.col("job_id"))
    per_job = (records.select(F.expr(V.utc_day("submitted_at")).alias("day"), "github_repository",
                              "recipe_type", real.alias("job"))
               .groupBy("day", "github_repository", "recipe_type", "job")
               .agg(F.count(F.lit(1)).alias("n")))
    return per_job.groupBy("day", "github_repository", "recipe_type").agg(
        F.sum("n").alias("n_submissions"), F.count("job").alias("n_jobs"))


# ------------------------------------------------------------ status updates

def dedup_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; repeated deliveries are identical rows."""
    return updates.dropDuplicates(["update_id"])


def with_patch(updates: DataFrame) -> DataFrame:
    """Add ``patch_map``: the patch when it is a JSON object, else null.

    Repeated keys in a patch keep their last value.
    """
    return updates.withColumn("patch_map", F.expr(V.json_object_expr("patch")))


def fold_patches(patches: DataFrame) -> DataFrame:
    """Per tracking id: the winning value of every key, update count and last time.

    For each key the value from the update with the greatest
    ``(updated_at, update_id)`` wins.  ``patches`` is ``with_patch`` output; an
    update whose ``patch_map`` is null does not apply.  Every other one gives a
    row per key and one that marks the update itself, so a single pass over the
    updates yields both winners and counts.  Repeated deliveries are identical
    rows, which the first aggregate merges.  Columns: ``tracking_id, fields``
    (``map<string,variant>``), ``n_updates``, ``last_update``.
    """
    entries = F.expr("concat(array(struct(cast(null as string) as key, cast(null as variant) as value)),"
                     " map_entries(patch_map))")
    # posexplode_outer and a test on the generated position: a filter on the map, or
    # a plain explode, would parse every patch twice.
    rows = (patches.select("tracking_id", "updated_at", "update_id",
                           F.posexplode_outer(entries).alias("pos", "entry"))
            .filter(F.col("pos").isNotNull())
            .select("tracking_id", "updated_at", "update_id", "entry.key", "entry.value",
                    F.when(F.col("pos") == 0, F.col("update_id")).alias("marked")))
    winners = rows.groupBy("tracking_id", "key", "marked").agg(
        F.max_by("value", F.struct("updated_at", "update_id")).alias("value"),
        F.max("updated_at").alias("at"))
    return winners.groupBy("tracking_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "value"))))
        .alias("fields"),
        F.count("marked").alias("n_updates"), F.max("at").alias("last_update"))


def apply_updates(jobs: DataFrame, folded: DataFrame, key: str = "handle") -> DataFrame:
    """Current state of every tracked job; updates never create jobs.

    ``jobs`` has ``handle`` and ``record``; ``folded`` is ``fold_patches``
    output. Updates name their job by its ``key`` column (compared exactly):
    the issue's handle or, with ``tracking_id``, the id given at submission.  Adds
    ``current`` (the patched record), ``n_updates`` and the typed state columns.
    """
    replaced = [c for c in ("status", "gadi_path", "output_files", "last_checked", "record_json",
                            "current", "n_updates") if c in jobs.columns]
    joined = jobs.drop(*replaced).join(folded.withColumnRenamed("tracking_id", key), key, "left")
    # In the order of their names, so a record's text does not depend on how rows arrived.
    names = "array_sort(map_keys(fields))"
    ordered = f"map_from_arrays({names}, transform({names}, n_ -> fields[n_]))"
    patched = V.overlay("record", f"coalesce({ordered}, {V.EMPTY_ATTRS})")
    stamp = f"parse_json(concat('\"', {V.iso_utc('last_update')}, '\"'))"
    current = (f"CASE WHEN n_updates > 0 THEN map_concat(map_filter({patched},"
               f" (ck_, cv_) -> ck_ <> 'last_checked'), map('last_checked', {stamp}))"
               f" ELSE record END")
    staged = joined.withColumn("current", F.expr(current)) \
        .withColumn("n_updates", F.coalesce("n_updates", F.lit(0)).cast("bigint"))
    return staged.select(
        "*",
        F.expr(V.text_of(V.get("current", "status"))).alias("status"),
        F.expr(V.text_of(V.get("current", "gadi_path"))).alias("gadi_path"),
        F.expr(f"try_variant_get({V.get('current', 'output_files')}, '$', 'array<string>')")
        .alias("output_files"),
        F.when(F.col("n_updates") > 0, F.col("last_update")).otherwise(
            F.expr(f"try_to_timestamp({V.text_of(V.get('record', 'last_checked'))})"))
        .alias("last_checked"),
        F.to_json("current").alias("record_json"),
    ).drop("fields", "last_update")


def current_jobs(jobs: DataFrame, updates: DataFrame, key: str = "handle") -> DataFrame:
    """``apply_updates`` over raw status updates, repeated deliveries included."""
    return apply_updates(jobs, fold_patches(with_patch(updates)), key)


def category_of(status_col: str) -> F.Column:
    cases = None
    for code, category in STATUS_CATEGORIES.items():
        cond = F.col(status_col) == code
        cases = F.when(cond, F.lit(category)) if cases is None else cases.when(cond, F.lit(category))
    return cases.otherwise(F.lit("other"))


def classify_status(state: DataFrame) -> DataFrame:
    """Add ``category`` and ``outcome_known`` (false for ``completed`` and other)."""
    return state.withColumn("category", category_of("status")).withColumn(
        "outcome_known",
        (F.col("category") != "other") & ~F.coalesce(F.col("status") == "completed", F.lit(False)))


def status_summary(classified: DataFrame, by: tuple[str, ...] = ("recipe_type",)) -> DataFrame:
    """Total and per-category job counts; categories add up to the total."""
    return classified.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES])


def with_current_fields(state: DataFrame, *keys: str) -> DataFrame:
    """Add (or replace) the current record's text value for each key."""
    return state.drop(*keys).select("*", *[F.expr(V.text_of(V.get("current", k))).alias(k) for k in keys])


def job_labels(state: DataFrame) -> DataFrame:
    """New title and labels of each updated job's issue.

    Old ``status-*`` labels are removed and ``status-{s}`` appended, ``s``
    being the current status, or ``unknown`` when null or not text.
    """
    status = V.get("current", "status")
    s = F.expr(f"CASE WHEN {status} IS NOT NULL AND {V.is_text(status)}"
               f" THEN {V.text_of(status)} ELSE 'unknown' END")
    name = F.coalesce(F.expr(V.text_of(V.get("current", "recipe_name"))), F.lit("None"))
    job = F.coalesce(F.expr(V.text_of(V.get("current", "job_id"))), F.lit("None"))
    kept = F.filter("labels", lambda l: F.coalesce(~l.startswith("status-"), F.lit(True)))
    staged = state.filter(F.col("n_updates") > 0).withColumn("_s", s)
    return staged.select(
        "*",
        F.concat(F.lit(TITLE_PREFIX), name, F.lit(" ("), job, F.lit(") - "), F.upper("_s"))
        .alias("title"),
        F.array_append(kept, F.concat(F.lit("status-"), F.col("_s"))).alias("new_labels"),
    ).drop("_s")


def output_files(state: DataFrame) -> DataFrame:
    """One row per element of each job's current ``output_files`` list."""
    return state.select("handle", F.posexplode("output_files").alias("pos", "path")) \
        .withColumn("pos", F.col("pos").cast("int"))


# ------------------------------------------------------------ status history

def status_events(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Applying updates that carry a ``status`` key, with its text.

    Repeated deliveries are kept: a copy directly follows its original in
    (updated_at, update_id) order with the same status, so it is never a change.
    """
    # Each patch is parsed once: its status entry is generated as a row and
    # tested there, where the optimizer cannot push the test below the parse.
    entries = (with_patch(updates)
               .select("tracking_id", "updated_at", "update_id",
                       F.explode_outer(F.map_filter("patch_map", lambda k, _: k == "status"))
                       .alias("key", "value"))
               .filter(F.col("key").isNotNull()))
    handles = jobs.select(F.col("handle").alias("tracking_id"))
    return (entries.join(handles, "tracking_id", "left_semi")
            .select(F.col("tracking_id").alias("handle"), "updated_at", "update_id",
                    F.expr(V.text_of("value")).alias("status")))


def status_history(jobs: DataFrame, updates: DataFrame, bucket: str = "minute") -> DataFrame:
    """Per job, each change of status in (updated_at, update_id) order.

    The first update is compared with the record's initial status; nulls
    compare as a value.  A job with a very long history is not ordered in one
    task: its updates are cut into time buckets (``date_trunc`` units, a
    minute by default, so even a burst of updates to one job is ordered in
    small pieces) and each bucket is ordered on its own, in one window pass
    that also finds the changes inside the bucket.  Only one small summary row
    per bucket (first and last status, number of inner changes) is then
    ordered per job, to carry the status across bucket boundaries and to
    number the changes.
    """
    events = status_events(jobs, updates).withColumn(
        "bucket", F.date_trunc(bucket, "updated_at"))
    within = Window.partitionBy("handle", "bucket").orderBy("updated_at", "update_id")
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (events
              .withColumn("rn", F.row_number().over(within))
              .withColumn("prev", F.lag("status").over(within))
              .withColumn("bucket_last", F.last("status").over(whole))
              .withColumn("inner_change",
                          (F.col("rn") > 1) & ~F.col("status").eqNullSafe(F.col("prev")))
              .withColumn("inner_seen", F.sum(F.col("inner_change").cast("int")).over(upto))
              .withColumn("inner_total", F.sum(F.col("inner_change").cast("int")).over(whole)))
    per_job = Window.partitionBy("handle").orderBy("bucket")
    initial = jobs.select("handle", F.col("status").alias("initial_status"))
    buckets = (ranked.filter(F.col("rn") == 1)
               .select("handle", "bucket", F.col("status").alias("first_status"),
                       "bucket_last", "inner_total")
               .join(initial, "handle")
               .withColumn("carry_in", F.when(F.row_number().over(per_job) == 1,
                                              F.col("initial_status"))
                           .otherwise(F.lag("bucket_last").over(per_job)))
               .withColumn("first_change", ~F.col("first_status").eqNullSafe(F.col("carry_in")))
               .withColumn("n_changes", F.col("inner_total") + F.col("first_change").cast("int"))
               .withColumn("offset", F.coalesce(F.sum("n_changes").over(
                   per_job.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("handle", "bucket", "carry_in", "first_change", "offset"))
    first = F.col("rn") == 1
    return (ranked.join(buckets, ["handle", "bucket"])
            .filter(F.when(first, F.col("first_change")).otherwise(F.col("inner_change")))
            .select("handle",
                    (F.col("offset") + F.col("first_change").cast("int") + F.col("inner_seen"))
                    .cast("int").alias("seq"),
                    F.when(first, F.col("carry_in")).otherwise(F.col("prev")).alias("from_status"),
                    F.col("status").alias("to_status"),
                    F.col("updated_at").alias("changed_at")))


def status_durations(history: DataFrame) -> DataFrame:
    """Seconds each job spent queued (Q) and running (R); first move to R.

    A change's time in its status ends at the next change; the last status has
    no end.  The next change is found by joining on (handle, seq + 1), so no
    job's history is ordered in one task.
    """
    nxt = history.select("handle", (F.col("seq") - 1).alias("seq"),
                         F.col("changed_at").alias("next_at"))
    spans = history.join(nxt, ["handle", "seq"], "left").withColumn(
        "secs", F.unix_seconds("next_at") - F.unix_seconds("changed_at"))
    return spans.groupBy("handle").agg(
        F.coalesce(F.sum(F.when(F.col("to_status") == "Q", F.col("secs"))), F.lit(0))
        .cast("bigint").alias("queued_seconds"),
        F.coalesce(F.sum(F.when(F.col("to_status") == "R", F.col("secs"))), F.lit(0))
        .cast("bigint").alias("running_seconds"),
        F.min(F.when(F.col("to_status") == "R", F.col("changed_at"))).alias("first_run_at"))


def status_summary_by_day(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Job counts by dashboard category at the end of each UTC day.

    A job counts from the day of its first update that sets a status. Each job
    adds what it changed on a day: one to its new category, minus one to its old
    one. The running totals then go over one row per day, not over the jobs.
    """
    daily = (status_events(jobs, updates)
             .groupBy("handle", F.expr(V.utc_day("updated_at")).alias("day"))
             .agg(F.max_by("status", F.struct("updated_at", "update_id")).alias("status"))
             .withColumn("category", category_of("status"))
             .withColumn("before", F.lag("category").over(Window.partitionBy("handle").orderBy("day"))))
    change = {"total": F.col("before").isNull().cast("int")} | {
        c: (F.col("category") == c).cast("int") - F.coalesce((F.col("before") == c).cast("int"), F.lit(0))
        for c in CATEGORIES}
    changes = daily.groupBy("day").agg(*[F.sum(column).alias(name) for name, column in change.items()])
    days = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in change])


def late_updates_by_day(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of ``updated_at``: distinct updates, late ones and the largest lag."""
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("updated_at")) / 1_000_000)
    return (dedup_updates(updates).select(F.expr(V.utc_day("updated_at")).alias("day"), lag.alias("lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_updates"),
                                F.count_if(F.col("lag") > late_after_seconds).alias("n_late"),
                                F.max("lag").cast("bigint").alias("max_lag_seconds")))


def orphan_updates(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per handle that names no tracked job: distinct updates and first/last time."""
    per_handle = updates.groupBy("tracking_id").agg(
        F.count_distinct("update_id").alias("n_updates"), F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"))
    return per_handle.join(jobs.select(F.col("handle").alias("tracking_id")),
                           "tracking_id", "left_anti")
