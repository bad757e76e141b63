"""Launch-planning jobs against the brute-force model."""

from __future__ import annotations

import json
from recipedeck.operators import launch as L


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_wildcard_is_literal_in_names_and_skips_hidden_folders(spark):
    root = "esmvaltool/recipes"
    names = ["a", "*/b", "c"]
    paths = [f"{root}/.hidden/a.yml", f"{root}/x/y/a.yml", f"{root}/z/b.yml", f"{root}/y/c.yml", f"{root}/b/c.yml",
             f"{root}/w/recipe_*/b.yml"]
    requests = spark.createDataFrame([(n, "esmvaltool", "/s/scripts") for n in names],
                                     "recipe_name string, recipe_type string, scripts_dir string")
    files = spark.createDataFrame([("/s/ESMValTool-ci", path, "file") for path in paths],
                                  "checkout string, path string, kind string")
    found = L.resolve_paths(L.with_checkout_root(requests, True), files, True).collect()
    assert {r["recipe_name"]: (r["recipe_path"], r["priority"]) for r in found} == {
        "*/b": (f"{root}/w/recipe_*/b.yml", 5), "c": (f"{root}/b/c.yml", 6)}
