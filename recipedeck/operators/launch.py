"""Launch planning: validate a run request, resolve its resources, paths and runner.

Input is one row per run request (``run_requests`` or matrix rows).  Every
step is a column expression or an equi-join; candidate paths are resolved
once per distinct (checkout, type, name) and joined back, so requests that
repeat a recipe do not repeat the file lookups.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recipedeck.functions import values as V
from recipedeck.functions.config_text import normalize_config

# Site defaults by recipe type, used when a config lacks the key.  Type
# ``cosima`` (compared lower-cased) uses the first column, any other type the
# second.  Values: queue, memory, walltime, group, storage.
RESOURCE_DEFAULTS = {
    "queue": ("normal", "normal"),
    "memory": ("8gb", "4gb"),
    "walltime": ("04:00:00", "02:00:00"),
    "group": ("large", "medium"),
    "storage": ("gdata/xp65+gdata/fs38+gdata/oi10+gdata/rr3+gdata/v45+gdata/hh5", "gdata/xp65"),
}

# Queues the site accepts, and the memory suffixes it understands.
KNOWN_QUEUES = ["copyq", "normal", "express", "hugemem"]
MEMORY_SUFFIXES = ["GB", "MB", "gb", "mb"]
WALLTIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# Where jobs write logs and find modules and user configs.
LOG_BASE = "/g/data/xp65/admin"
BASE_DATA_DIR = "/g/data/xp65/admin"
MODULE_PATH = "/g/data/xp65/public/modules"
COSIMA_MODULE_PATH = "/g/data/hh5/public/modules"
COSIMA_ENVIRONMENT = "conda/analysis3"

# Checkout folder and default repository by type (type compared exactly).
CHECKOUT_NAMES = {"cosima": "COSIMA-recipes-ci", "other": "ESMValTool-ci"}
DEFAULT_REPOSITORIES = {"cosima": "https://github.com/COSIMA/cosima-recipes",
                        "other": "https://github.com/ESMValGroup/ESMValTool"}

# Candidate recipe paths, in priority order, relative to the checkout; {n} is
# the recipe name.  The asterisk in the last esmvaltool candidate is literal.
ESMVALTOOL_CANDIDATES = [
    "esmvaltool/recipes/{n}",
    "esmvaltool/recipes/{n}.yml",
    "esmvaltool/recipes/examples/{n}",
    "esmvaltool/recipes/examples/{n}.yml",
    "esmvaltool/recipes/*/recipe_{n}.yml",
]
# With the wildcard expanded, the last candidate and one more match in any one subfolder.
SUBFOLDER_ROOT = "esmvaltool/recipes/*/"
SUBFOLDER_CANDIDATES = [SUBFOLDER_ROOT + "recipe_{n}.yml", SUBFOLDER_ROOT + "{n}.yml"]
COSIMA_CANDIDATES = [
    "{n}", "{n}.py", "{n}.ipynb",
    "notebooks/{n}", "notebooks/{n}.py", "notebooks/{n}.ipynb",
    "scripts/{n}", "scripts/{n}.py",
    "examples/{n}", "examples/{n}.py", "examples/{n}.ipynb",
]

IS_COSIMA = "coalesce(lower(recipe_type) = 'cosima', false)"


def _candidates(templates: list[str], name: F.Column) -> F.Column:
    parts = []
    for template in templates:
        before, after = template.split("{n}")
        parts.append(F.concat(F.lit(before), name, F.lit(after)))
    return F.array(*parts)


def validate_names(requests: DataFrame) -> DataFrame:
    """Add ``error``: the first of empty_name, empty_type, invalid_type, else null."""
    return requests.withColumn("error", F.expr("""CASE
        WHEN recipe_name IS NULL OR recipe_name = '' THEN 'empty_name'
        WHEN recipe_type IS NULL OR recipe_type = '' THEN 'empty_type'
        WHEN recipe_type NOT IN ('esmvaltool', 'cosima') THEN 'invalid_type'
      END"""))


def _value_texts(json_text: F.Column) -> F.Column:
    return F.map_entries(F.from_json(json_text, "map<string,string>"))


def with_config(requests: DataFrame, text_col: str = "recipe_config") -> DataFrame:
    """Add ``config_form``, ``config_json``, ``config`` (``map<string,variant>``) and ``config_texts``.

    ``config_texts`` lists each key with its value's text as it was written, so
    ``2.0`` stays ``2.0``. A repeated key counts with its last value.
    """
    written = F.when(F.col("config_form") == "json", F.col(text_col)).otherwise(F.col("config_json"))
    return (requests.withColumn("_cfg", normalize_config(text_col))
            .select("*", "_cfg.config_form", "_cfg.config_json").drop("_cfg")
            .withColumn("config_texts", _value_texts(written))
            .withColumn("config", F.expr(
                f"coalesce({V.as_map('try_parse_json(config_json)')}, {V.EMPTY_ATTRS})")))


def with_json_config(rows: DataFrame, text_col: str = "recipe_config") -> DataFrame:
    """Add ``config`` (``map<string,variant>``) from config text that is JSON.

    For rows whose config this library wrote itself (matrix rows carry the
    merged config as JSON text or null), so no lenient recovery and no Python
    is needed: anything that is not a JSON object is the empty config, as it
    would be after ``with_config``.
    """
    return rows.withColumn("config", F.expr(
        f"coalesce({V.as_map(f'try_parse_json({text_col})')}, {V.EMPTY_ATTRS})")) \
        .withColumn("config_texts", _value_texts(F.col(text_col)))


def resolve_resources(requests: DataFrame) -> DataFrame:
    """Add queue, memory, walltime, group, storage and max_parallel_tasks.

    A key absent from ``config`` takes the type's default; a key present with
    null stays null; values that are not text become their JSON text.
    """
    def text_of(key: str) -> str:
        return f"try_element_at(filter(config_texts, e_ -> e_.key = '{key}'), -1).value"

    cols = []
    for key, (cosima, other) in RESOURCE_DEFAULTS.items():
        cols.append(F.expr(
            f"CASE WHEN {V.has('config', key)} THEN {text_of(key)}"
            f" WHEN {IS_COSIMA} THEN '{cosima}' ELSE '{other}' END").alias(key))
    cols.append(F.expr(text_of("max_parallel_tasks")).alias("max_parallel_tasks"))
    cols.append(F.expr(
        f"{V.has('config', 'max_parallel_tasks')} AND"
        f" {V.truthy(V.get('config', 'max_parallel_tasks'))}").alias("parallel_requested"))
    return requests.select("*", *cols)


def validate_resources(resolved: DataFrame) -> DataFrame:
    """Add ``violations``: bad_memory, bad_walltime, bad_queue, in that order."""
    memory_ok = F.lit(False)
    for suffix in MEMORY_SUFFIXES:
        memory_ok = memory_ok | F.coalesce(F.col("memory").endswith(suffix), F.lit(False))
    walltime_ok = F.coalesce(F.col("walltime").rlike(WALLTIME_PATTERN), F.lit(False))
    queue_ok = F.coalesce(F.col("queue").isin(KNOWN_QUEUES), F.lit(False))
    checks = F.array(F.when(~memory_ok, F.lit("bad_memory")),
                     F.when(~walltime_ok, F.lit("bad_walltime")),
                     F.when(~queue_ok, F.lit("bad_queue")))
    return resolved.withColumn("violations", F.array_compact(checks))


def launch_fields(resolved: DataFrame, log_base: str = LOG_BASE, module_path: str = MODULE_PATH,
                  cosima_module_path: str = COSIMA_MODULE_PATH,
                  cosima_environment: str = COSIMA_ENVIRONMENT) -> DataFrame:
    """Add job_name, log_out, log_err, module_path, environment, parallel_flag, script_name.

    The folders and the environment are those of the site that runs the jobs.
    """
    n, v = F.col("recipe_name"), F.col("esmvaltool_version")
    cos = F.expr(IS_COSIMA)
    stem = F.when(cos, F.concat(F.lit(f"{log_base}/COSIMA/logs/"), n)).otherwise(
        F.concat(F.lit(f"{log_base}/ESMValTool/logs/"), n, F.lit("-"), v))
    return resolved.select(
        "*",
        F.when(cos, F.concat(n, F.lit("-cosima"))).otherwise(F.concat(n, F.lit("-"), v))
        .alias("job_name"),
        F.concat(stem, F.lit(".out")).alias("log_out"),
        F.concat(stem, F.lit(".err")).alias("log_err"),
        F.when(cos, F.lit(cosima_module_path)).otherwise(F.lit(module_path)).alias("module_path"),
        F.when(cos, F.lit(cosima_environment)).otherwise(F.col("conda_module"))
        .alias("environment"),
        F.when(~cos & F.col("parallel_requested"),
               F.concat(F.lit("--max_parallel_tasks="), F.col("max_parallel_tasks")))
        .alias("parallel_flag"),
        F.concat(F.lit("launch_"), n, F.lit(".pbs")).alias("script_name"),
    )


def _parent_dir(col: str) -> F.Column:
    trimmed = F.regexp_replace(F.col(col), r"/+\z", "")
    return F.when(F.instr(trimmed, "/") > 0, F.regexp_replace(trimmed, r"/[^/]*\z", "")) \
        .otherwise(F.lit(""))


def resolve_repository(requests: DataFrame) -> DataFrame:
    """Add checkout_name, checkout_path and the effective repository_url (type exact)."""
    cos = F.coalesce(F.col("recipe_type") == "cosima", F.lit(False))
    name = F.when(cos, F.lit(CHECKOUT_NAMES["cosima"])).otherwise(F.lit(CHECKOUT_NAMES["other"]))
    default = F.when(cos, F.lit(DEFAULT_REPOSITORIES["cosima"])).otherwise(
        F.lit(DEFAULT_REPOSITORIES["other"]))
    url = F.col("repository_url")
    return requests.select(
        "*", name.alias("checkout_name"),
        F.concat(_parent_dir("scripts_dir"), F.lit("/"), name).alias("checkout_path"),
        F.when(url.isNotNull() & (url != ""), url).otherwise(default)
        .alias("resolved_repository_url"))


def with_checkout_root(requests: DataFrame, expand_wildcard: bool = False) -> DataFrame:
    """Add ``checkout`` (root folder probed for the recipe, type case-insensitive),
    ``is_cosima`` and ``candidates`` (paths in priority order)."""
    other = ([*ESMVALTOOL_CANDIDATES[:-1], *SUBFOLDER_CANDIDATES] if expand_wildcard
             else ESMVALTOOL_CANDIDATES)
    cos = F.expr(IS_COSIMA)
    folder = F.when(cos, F.lit(CHECKOUT_NAMES["cosima"])).otherwise(F.lit(CHECKOUT_NAMES["other"]))
    n = F.col("recipe_name")
    return requests.select(
        "*", F.concat(_parent_dir("scripts_dir"), F.lit("/"), folder).alias("checkout"),
        cos.alias("is_cosima"),
        F.when(cos, _candidates(COSIMA_CANDIDATES, n))
        .otherwise(_candidates(other, n)).alias("candidates"))


def resolve_paths(rooted: DataFrame, checkout_files: DataFrame, expand_wildcard: bool = False) -> DataFrame:
    """Per distinct (checkout, is_cosima, recipe_name): the first candidate that is a file.

    Returns ``checkout, is_cosima, recipe_name, recipe_path, priority`` (1-based).
    With ``expand_wildcard``, the asterisk of subfolder candidates stands for one
    folder whose name does not start with a dot; of several, the least path counts.
    Files are keyed by their path and by the same path with that asterisk, so both
    kinds of candidate are found by one equi-join.
    """
    keys = rooted.select("checkout", "is_cosima", "recipe_name", "candidates").dropDuplicates(
        ["checkout", "is_cosima", "recipe_name"])
    tried = keys.select("checkout", "is_cosima", "recipe_name",
                        F.posexplode("candidates").alias("idx", "path"))
    files = checkout_files.filter(F.col("kind") == "file").select("checkout", "path")
    if expand_wildcard:
        in_subfolder = rf"(?s)^{re.escape(SUBFOLDER_ROOT[:-2])}[^./][^/]*/(.*)\z"
        below = F.when(F.col("path").rlike(in_subfolder),
                       F.concat(F.lit(SUBFOLDER_ROOT), F.regexp_extract("path", in_subfolder, 1)))
        keyed = files.select("checkout", F.col("path").alias("file"), F.posexplode(
            F.array("path", below)).alias("any_folder", "path"))
        any_folder = (~F.col("is_cosima") & (F.col("idx") >= len(ESMVALTOOL_CANDIDATES) - 1)).cast("int")
        hits = (tried.withColumn("any_folder", any_folder)
                .join(keyed, ["checkout", "path", "any_folder"]).withColumn("path", F.col("file")))
    else:
        hits = tried.join(files, ["checkout", "path"], "left_semi")
    return (hits.groupBy("checkout", "is_cosima", "recipe_name")
            .agg(F.min(F.struct(F.col("idx"), F.col("path"))).alias("best"))
            .select("checkout", "is_cosima", "recipe_name",
                    F.col("best.path").alias("recipe_path"),
                    (F.col("best.idx") + 1).cast("int").alias("priority")))


def recipe_stem(path_col: str) -> F.Column:
    """A recipe's bare name: no folders, surrounding spaces, upper case or recipe file ending."""
    name = F.lower(F.trim(F.substring_index(F.col(path_col), "/", -1)))
    return F.regexp_replace(name, r"\.(yml|yaml|py|ipynb)\z", "")


def classify_runner(resolved: DataFrame) -> DataFrame:
    """Add ``runner``: esmvaltool, or for cosima python, notebook or unsupported."""
    path = F.col("recipe_path")
    return resolved.withColumn(
        "runner",
        F.when(path.isNull(), F.lit(None))
        .when(~F.col("is_cosima"), F.lit("esmvaltool"))
        .when(path.endswith(".py"), F.lit("python"))
        .when(path.endswith(".ipynb"), F.lit("notebook"))
        .otherwise(F.lit("unsupported")))


def attach_resolution(rooted: DataFrame, checkout_files: DataFrame) -> DataFrame:
    """Add recipe_path, priority, runner, checkout_present and unresolved ``reason``."""
    resolved = resolve_paths(rooted, checkout_files)
    present = (checkout_files.select("checkout").distinct()
               .withColumn("checkout_present", F.lit(True)))
    out = (rooted.join(resolved, ["checkout", "is_cosima", "recipe_name"], "left")
           .join(present, "checkout", "left")
           .withColumn("checkout_present", F.coalesce("checkout_present", F.lit(False))))
    out = classify_runner(out)
    return out.withColumn(
        "reason",
        F.when(F.col("recipe_path").isNotNull(), F.lit(None))
        .when(~F.col("checkout_present"), F.lit("checkout_missing"))
        .otherwise(F.lit("recipe_not_found")))


def user_config_paths(requests: DataFrame, site_config_files: DataFrame,
                      base_dir: str = BASE_DATA_DIR) -> DataFrame:
    """For non-cosima requests: the version's user config if it is a file, else the shared one."""
    folder = f"{base_dir}/ESMValTool/.esmvaltool"
    files = (site_config_files.filter(F.col("kind") == "file")
             .select(F.col("path").alias("_wanted")).distinct()
             .withColumn("versioned", F.lit(True)))
    wanted = F.concat(F.lit(f"{folder}/config-user-"), F.col("esmvaltool_version"), F.lit(".yml"))
    return (requests.filter(~F.expr(IS_COSIMA)).withColumn("_wanted", wanted)
            .join(files, "_wanted", "left")
            .select("*", F.coalesce("versioned", F.lit(False)).alias("_v"))
            .drop("versioned").withColumnRenamed("_v", "versioned")
            .withColumn("config_path", F.when(F.col("versioned"), F.col("_wanted"))
                        .otherwise(F.lit(f"{folder}/config-user.yml")))
            .drop("_wanted"))


def available_recipes(checkout_files: DataFrame, k: int = 10) -> DataFrame:
    """What each checkout offers: every top-level or examples ``.yml`` of an
    ESMValTool checkout; the ``k`` smallest ``.py`` and ``.ipynb`` paths (byte
    order) at any depth of a COSIMA checkout."""
    files = checkout_files.filter(F.col("kind") == "file").select("checkout", "path").distinct()
    yml = (files.filter(F.col("checkout").endswith("/" + CHECKOUT_NAMES["other"])
                        & F.col("path").rlike(r"^esmvaltool/recipes/(examples/)?[^/]*\.yml\z"))
           .withColumn("category", F.lit("yml")))
    cosima = files.filter(F.col("checkout").endswith("/" + CHECKOUT_NAMES["cosima"])).withColumn(
        "category", F.when(F.col("path").endswith(".py"), F.lit("py"))
        .when(F.col("path").endswith(".ipynb"), F.lit("ipynb")))
    ranked = cosima.filter(F.col("category").isNotNull()).withColumn(
        "_rank", F.row_number().over(
            Window.partitionBy("checkout", "category").orderBy(F.col("path").cast("binary"))))
    top = ranked.filter(F.col("_rank") <= k).drop("_rank")
    return yml.unionByName(top)
