"""Learn per-recipe resource requests from what past jobs actually used.

For every recipe (name and type) with reported usage, a high percentile of
used walltime and memory, plus headroom, becomes the recommended request,
rounded up to what the site accepts (whole quarter hours, whole GB).  The
recommendation is compared with what launch requests for that recipe asked
for, so under- and over-sized requests can be spotted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recipedeck.functions import values as V

WALLTIME_HMS = r"^([0-9]+):([0-9]{2}):([0-9]{2})\z"
MEMORY_TEXT = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*([kKmMgGtT][bB])\s*\z"
_UNIT_KB = {"kb": 1, "mb": 1024, "gb": 1024 ** 2, "tb": 1024 ** 3}


def hms_seconds(col: F.Column) -> F.Column:
    """``H:MM:SS`` text (any number of hour digits) as seconds; null otherwise."""
    ok = col.rlike(WALLTIME_HMS)
    return F.when(ok, F.regexp_extract(col, WALLTIME_HMS, 1).cast("decimal(38,0)") * 3600
                  + F.regexp_extract(col, WALLTIME_HMS, 2).cast("int") * 60
                  + F.regexp_extract(col, WALLTIME_HMS, 3).cast("int"))


def memory_kb(col: F.Column) -> F.Column:
    """Memory text such as ``8gb``, ``500MB`` or ``4 gb`` in kilobytes; null otherwise."""
    amount = F.regexp_extract(col, MEMORY_TEXT, 1).cast("double")
    unit = F.lower(F.regexp_extract(col, MEMORY_TEXT, 2))
    factor = None
    for name, kb in _UNIT_KB.items():
        factor = (F.when(unit == name, F.lit(kb)) if factor is None
                  else factor.when(unit == name, F.lit(kb)))
    return F.when(col.rlike(MEMORY_TEXT), amount * factor)


def job_usage(state: DataFrame) -> DataFrame:
    """Per current job record: recipe name and type, used walltime seconds and memory kb."""
    used = V.as_map(V.get("current", "resources_used"))
    staged = state.withColumn("_used", F.expr(used)).filter(F.col("_used").isNotNull())
    wall = F.expr(f"CASE WHEN {V.is_text(V.get('_used', 'walltime'))}"
                  f" THEN {V.text_of(V.get('_used', 'walltime'))} END")
    mem = F.expr(f"CASE WHEN {V.is_text(V.get('_used', 'mem'))}"
                 f" THEN {V.text_of(V.get('_used', 'mem'))} END")
    return staged.select(
        F.expr(V.text_of(V.get("current", "recipe_name"))).alias("recipe_name"),
        F.expr(V.text_of(V.get("current", "recipe_type"))).alias("recipe_type"),
        hms_seconds(wall).cast("double").alias("walltime_seconds"),
        memory_kb(mem).alias("mem_kb"))


def recommend(usage: DataFrame, requests: DataFrame, quantile: float = 0.95,
              headroom: float = 1.25, accuracy: int = 10000) -> DataFrame:
    """Recommended walltime and memory per recipe, next to what requests asked for.

    ``requests`` has recipe_name, recipe_type, walltime and memory (resolved).
    Types are compared lower-cased.  Columns: recipe_name, recipe_type,
    n_jobs, used_walltime_seconds, used_mem_kb (the quantile),
    recommended_walltime, recommended_memory, n_requests, n_under_walltime,
    n_under_memory (requests asking for less than the recommendation).
    """
    q = usage.withColumn("recipe_type", F.lower("recipe_type")).groupBy(
        "recipe_name", "recipe_type").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.percentile_approx("walltime_seconds", quantile, accuracy).alias("used_walltime_seconds"),
        F.percentile_approx("mem_kb", quantile, accuracy).alias("used_mem_kb"))
    quarter = 15 * 60
    wall = F.ceil(F.col("used_walltime_seconds") * headroom / quarter) * quarter
    gb = F.ceil(F.col("used_mem_kb") * headroom / (1024 ** 2))
    rec = q.select(
        "*", wall.cast("bigint").alias("rec_seconds"), gb.cast("bigint").alias("rec_gb"),
        F.format_string("%02d:%02d:00", (wall / 3600).cast("bigint"),
                        ((wall % 3600) / 60).cast("bigint")).alias("recommended_walltime"),
        F.concat(gb.cast("bigint").cast("string"), F.lit("GB")).alias("recommended_memory"))
    asked = requests.select(
        "recipe_name", F.lower("recipe_type").alias("recipe_type"),
        hms_seconds(F.col("walltime")).alias("req_seconds"),
        memory_kb(F.col("memory")).alias("req_kb"))
    per_recipe = asked.join(rec.select("recipe_name", "recipe_type", "rec_seconds", "rec_gb"),
                            ["recipe_name", "recipe_type"]).groupBy(
        "recipe_name", "recipe_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("req_seconds") < F.col("rec_seconds")).alias("n_under_walltime"),
        F.count_if(F.col("req_kb") < F.col("rec_gb") * 1024 ** 2).alias("n_under_memory"))
    return (rec.join(per_recipe, ["recipe_name", "recipe_type"], "left")
            .select("recipe_name", "recipe_type", "n_jobs",
                    F.col("used_walltime_seconds").cast("bigint").alias("used_walltime_seconds"),
                    F.col("used_mem_kb").cast("bigint").alias("used_mem_kb"),
                    "recommended_walltime", "recommended_memory",
                    F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
                    F.coalesce("n_under_walltime", F.lit(0)).alias("n_under_walltime"),
                    F.coalesce("n_under_memory", F.lit(0)).alias("n_under_memory")))
