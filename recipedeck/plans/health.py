"""Reports that join what manifests ask for with what became of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.functions import values as V
from recipedeck.operators import catalog as C
from recipedeck.operators import launch as L
from recipedeck.operators import sizing as Z
from recipedeck.operators import tracking as T
from recipedeck.plans.manifests import manifest_changes
from recipedeck.sources import tracker as K
from recipedeck.sources.manifests import parse_manifests
from recipedeck.sources.tables import read_table, spread

COMPARED_FIELDS = ["recipe_type", "recipe_config", "esmvaltool_version", "conda_module", "project", "repository_url"]


def _numbered_recipes(files: DataFrame) -> DataFrame:
    """Enabled, merged recipes that have a name, numbered within their file and name."""
    rows = C.enabled_matrix_rows(parse_manifests(files)).where("recipe_name is not null and not merge_error")
    # Numbered by place in the list of equal names, which is part of one file.
    named = rows.groupBy("file_path", "recipe_name").agg(F.sort_array(F.collect_list(
        F.struct("pos", *COMPARED_FIELDS))).alias("entries"))
    return named.select("file_path", "recipe_name", F.posexplode("entries").alias("place", "entry")).select(
        "file_path", "recipe_name", (F.col("place") + 1).cast("int").alias("occurrence"), "entry")


def recipe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Recipes that were added, removed or run with other settings between two snapshots of manifests.

    Only files whose text changed are parsed. Recipes are compared after the
    defaults of their file apply, so only what changes a run counts.
    """
    changed = manifest_changes(before, after).select("file_path")
    old, new = (_numbered_recipes(spread(files.join(changed, "file_path", "left_semi"))) for files in (before, after))
    keys = ["file_path", "recipe_name", "occurrence"]
    both = old.withColumnRenamed("entry", "old").join(new.withColumnRenamed("entry", "new"), keys, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), F.lit(name)) for name in COMPARED_FIELDS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields")
                       ).where("change <> 'changed' or size(fields) > 0")


def recipe_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the edits since the earlier snapshot of the manifests mean for the runs."""
    return recipe_changes(read_table(spark, base_dir, "manifest_files_before"), read_table(spark, base_dir, "manifest_files"))


def recipe_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the jobs of each enabled recipe last completed and failed, and how many failed since.

    Recipes without jobs keep their row. Updates are reduced to one row per job
    before jobs meet their recipe.
    """
    recipes = C.usage_across_manifests(C.enabled_matrix_rows(
        parse_manifests(read_table(spark, base_dir, "manifest_files")))).select("recipe_name", "recipe_type")
    jobs = K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues")).select("handle", "recipe_name", "recipe_type")
    category = T.category_of("status")
    outcomes = T.status_events(jobs, read_table(spark, base_dir, "status_updates")).groupBy("handle").agg(
        F.max(F.when(category == "completed", F.col("updated_at"))).alias("completed_at"),
        F.max(F.when(category == "failed", F.col("updated_at"))).alias("failed_at"))
    same = F.expr("r.recipe_name = j.recipe_name and r.recipe_type <=> j.recipe_type")
    per_job = recipes.alias("r").join(jobs.join(outcomes, "handle").alias("j"), same).select(
        "r.*", "completed_at", "failed_at")
    last = per_job.groupBy("recipe_name", "recipe_type").agg(
        F.max("completed_at").alias("last_completed_at"), F.max("failed_at").alias("last_failed_at"))
    since = per_job.alias("r").join(last.alias("j"), same).where(
        "failed_at > last_completed_at or failed_at is not null and last_completed_at is null").groupBy(
        "r.recipe_name", "r.recipe_type").agg(F.count("*").alias("failed_since"))
    found = recipes.alias("r").join(last.alias("j"), same, "left").select("r.*", "last_completed_at", "last_failed_at")
    return found.alias("r").join(since.alias("j"), same, "left").select(
        "r.*", F.coalesce("failed_since", F.lit(0)).alias("failed_since"))


def walltime_request_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The walltime that each recipe's jobs asked for, against what they used.

    A job's request is its last submission under the same scheduler id. Where that
    names no walltime, the type's default applies. Jobs that lack either figure, or
    have it in another form than ``H:MM:SS``, are left out.
    """
    metadata = F.expr(V.as_map("try_parse_json(metadata)"))
    cosima, other = L.RESOURCE_DEFAULTS["walltime"]
    records = T.job_records(read_table(spark, base_dir, "job_submissions")).where("job_id not in ('', 'unknown')")
    requests = (records.groupBy("job_id").agg(F.max_by(
        F.struct("recipe_name", "recipe_type", "metadata"), F.struct("submitted_at", "submission_id")).alias("r"))
        .select("job_id", "r.*").withColumn("metadata", metadata)
        .withColumn("config", F.expr(V.as_map(V.get("metadata", "matrix_config")))))

    def written(source: str, key: str) -> F.Column:
        value = V.get(source, key)
        return Z.hms_seconds(F.expr(f"CASE WHEN {V.is_text(value)} THEN {V.text_of(value)} END")).cast("long")

    default = Z.hms_seconds(F.when(F.lower("recipe_type") == "cosima", cosima).otherwise(other)).cast("long")
    asked = requests.select("job_id", "recipe_name", "recipe_type", F.when(
        F.coalesce(F.expr(V.has("config", "walltime")), F.lit(False)), written("config", "walltime")).otherwise(default).alias("asked"))
    jobs = K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues"))
    used = (T.current_jobs(jobs, read_table(spark, base_dir, "status_updates"))
            .select("job_id", F.expr(V.as_map(V.get("current", "resources_used"))).alias("resources"))
            .select("job_id", written("resources", "walltime").alias("used")))
    return (asked.where("asked is not null").join(used.where("used is not null"), "job_id")
            .groupBy("recipe_name", "recipe_type").agg(
                F.count("*").alias("n_jobs"), F.count_if(F.col("used") >= F.col("asked")).alias("n_out_of_time"),
                F.sum("asked").alias("requested_seconds"), F.sum("used").alias("used_seconds")))
