"""Catalog operators: which recipes run, with what effective settings.

Input is the output of ``recipedeck.sources.manifests.parse_manifests``.  The
order is the generator's: select, then keep enabled entries, then merge each
entry over its manifest's defaults, then project the seven matrix fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recipedeck.functions import values as V

ENABLED = f"(NOT {V.has('recipe', 'enabled')} OR {V.truthy(V.get('recipe', 'enabled'))})"

# The seven run-matrix fields: output name, input key and the fallback used
# only when the key is absent after the merge (None: no fallback).
MATRIX_FALLBACKS = [
    ("recipe_type", "type", "esmvaltool"),
    ("esmvaltool_version", "esmvaltool_version", "main"),
    ("conda_module", "conda_module", "conda/analysis3"),
    ("project", "project", "w40"),
    ("repository_url", "repository_url", ""),
]
MATRIX_COLUMNS = ["recipe_name", "recipe_type", "recipe_config", "esmvaltool_version",
                  "conda_module", "project", "repository_url"]


def explode_recipes(manifests: DataFrame) -> DataFrame:
    """One row per recipe entry of every parsable manifest.

    Columns: ``file_path, pos`` (0-based list index), ``name`` (text, null when
    absent or null), ``recipe`` and ``defaults`` (``map<string,variant>``).
    """
    return (manifests.filter("ok")
            .select("file_path", "defaults", F.posexplode("recipes").alias("pos", "recipe"))
            .select("file_path", F.col("pos").cast("int").alias("pos"),
                    F.expr(V.manifest_text_of(V.get("recipe", "name"))).alias("name"),
                    "recipe", "defaults"))


def with_enabled(recipes: DataFrame) -> DataFrame:
    """Add ``enabled``: the entry's own flag is absent or truthy.

    ``defaults.enabled`` is deliberately ignored, and the string ``"false"``
    enables, as in the generator this replaces.
    """
    return recipes.withColumn("enabled", F.expr(ENABLED))


def filter_enabled(recipes: DataFrame) -> DataFrame:
    """Keep entries whose own ``enabled`` key is absent or truthy."""
    return recipes.filter(ENABLED)


def merge_defaults(recipes: DataFrame) -> DataFrame:
    """Lay each recipe over its manifest's defaults; merge ``config`` one level.

    Adds ``merged`` (``map<string,variant>``) and ``merge_error``.  The recipe
    wins key by key, even with an explicit null.  When the recipe has a
    ``config`` mapping it is laid over the defaults' ``config``; nested maps are
    replaced whole.  A recipe ``config`` that is null or not a mapping, or one
    laid over a default ``config`` that is not a mapping, cannot be merged:
    ``merge_error`` is true and ``merged`` keeps the recipe's value.
    """
    rc, bc = V.get("recipe", "config"), V.get("defaults", "config")
    staged = recipes.withColumn(
        "merge_error",
        F.expr(f"{V.has('recipe', 'config')} AND ({V.as_map(rc)} IS NULL OR"
               f" ({V.has('defaults', 'config')} AND {V.as_map(bc)} IS NULL))"),
    ).withColumn("_top", F.expr(V.overlay("defaults", "recipe")))
    merged_cfg = V.overlay(f"coalesce({V.as_map(bc)}, {V.EMPTY_ATTRS})", V.as_map(rc))
    merged = (f"CASE WHEN {V.has('recipe', 'config')} AND NOT merge_error THEN"
              f" map_concat(map_filter(_top, (mk_, mv_) -> mk_ <> 'config'),"
              f" map('config', to_variant_object({merged_cfg}))) ELSE _top END")
    return staged.withColumn("merged", F.expr(merged)).drop("_top")


def project_matrix(merged: DataFrame) -> DataFrame:
    """Project merged recipes onto the seven matrix fields.

    Fallbacks apply only to absent keys; an explicit null stays null.  Values
    that are not text become their JSON text.  ``recipe_config`` is the merged
    config as JSON (``{}`` when absent, null when it could not be merged).
    Adds ``has_name`` and ``error`` (``missing_name`` when ``name`` is absent).
    """
    cfg = V.get("merged", "config")
    cols = [F.expr(V.manifest_text_of(V.get("merged", "name"))).alias("recipe_name")]
    for out, key, fallback in MATRIX_FALLBACKS:
        cols.append(F.expr(V.field_or("merged", key, fallback)).alias(out))
    cols.append(F.expr(
        f"CASE WHEN merge_error THEN NULL WHEN {V.has('merged', 'config')} THEN"
        f" CASE WHEN is_variant_null({cfg}) THEN NULL ELSE {V.manifest_json_of(cfg)} END"
        f" ELSE '{{}}' END").alias("recipe_config"))
    has_name = F.expr(V.has("merged", "name"))
    return merged.select(
        "*", *cols, has_name.alias("has_name"),
        F.when(~has_name, F.lit("missing_name")).alias("error"))


def enabled_matrix_rows(manifests: DataFrame) -> DataFrame:
    """Every enabled recipe of every parsable manifest, merged and projected.

    Columns: ``file_path, pos, name, merged, merge_error, has_name, error`` and
    the seven matrix fields.
    """
    return (explode_recipes(manifests).transform(filter_enabled)
            .transform(merge_defaults).transform(project_matrix)
            .drop("recipe", "defaults"))


def selection_names(text_col: str) -> F.Column:
    """Comma-separated selection text -> distinct stripped names.

    Null or empty text means no selection (null).  A trailing comma selects
    the empty name.
    """
    col = F.col(text_col)
    names = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.when(col.isNull() | (col == ""), F.lit(None)).otherwise(F.array_distinct(names))


def first_of_name(recipes: DataFrame) -> DataFrame:
    """Per manifest and name, the first entry: ``first_pos`` and ``first_enabled``."""
    return (recipes.filter(F.col("name").isNotNull())
            .groupBy("file_path", "name")
            .agg(F.min(F.struct("pos", F.expr(ENABLED).alias("enabled"))).alias("f"))
            .select("file_path", "name", F.col("f.pos").alias("first_pos"),
                    F.col("f.enabled").alias("first_enabled")))


def count_by_type_queue(enabled_rows: DataFrame) -> DataFrame:
    """Enabled recipes per effective (type, queue), duplicates counted.

    The queue is the merged config's ``queue`` when present and not null, else
    ``normal``; entries whose merged config is null or not a mapping are left
    out.  Text is compared as written (``Normal`` and ``normal`` differ).
    """
    cfg = (f"CASE WHEN {V.has('merged', 'config')} THEN {V.as_map(V.get('merged', 'config'))}"
           f" ELSE {V.EMPTY_ATTRS} END")
    return (enabled_rows.filter(~F.col("merge_error"))
            .select("recipe_type", F.expr(cfg).alias("_cfg"))
            .filter(F.col("_cfg").isNotNull())
            .select("recipe_type",
                    F.coalesce(F.expr(V.manifest_text_of(V.get("_cfg", "queue"))), F.lit("normal"))
                    .alias("queue"))
            .groupBy("recipe_type", "queue").agg(F.count(F.lit(1)).alias("n_recipes")))


def duplicate_names(recipes: DataFrame) -> DataFrame:
    """Names that occur in two or more entries of one manifest, enabled or not."""
    return (recipes.filter(F.col("name").isNotNull())
            .groupBy("file_path", "name")
            .agg(F.count(F.lit(1)).cast("int").alias("n_entries"),
                 F.min("pos").cast("int").alias("first_pos"))
            .filter(F.col("n_entries") >= 2))


def usage_across_manifests(enabled_rows: DataFrame) -> DataFrame:
    """Per (recipe_name, recipe_type): manifests enabling it and enabled entries.

    Pre-aggregates per manifest first, so a name used everywhere is combined
    map-side instead of shuffling every entry to one task.
    """
    per_manifest = (enabled_rows.filter(F.col("recipe_name").isNotNull())
                    .groupBy("recipe_name", "recipe_type", "file_path")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_manifest.groupBy("recipe_name", "recipe_type")
            .agg(F.count(F.lit(1)).alias("n_manifests"), F.sum("n").alias("n_entries")))
