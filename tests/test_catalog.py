"""Manifest and run-matrix jobs against the brute-force model."""

from __future__ import annotations

import datetime as dt
import json

import yaml
from recipedeck.plans import manifests as J


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_counts_equal_list_lengths(spark, small):
    counts = {r["request_id"]: r["n_recipes"] for r in _rows(J.manifest_recipe_counts(spark, small))}
    for r in _rows(J.manifest_recipe_lists(spark, small)):
        assert counts[r["request_id"]] == len(r["names"])


def _has_date(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return True
    if isinstance(value, dict):
        return any(_has_date(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_date(v) for v in value)
    return False


def _error_kind(content):
    if content is None or all(not l.strip() or l.strip().startswith("#")
                              for l in content.splitlines()):
        return "empty"
    try:
        doc = yaml.safe_load(content)
    except yaml.YAMLError:
        return "yaml_syntax"
    if not isinstance(doc, dict):
        return "not_mapping"
    recipes = doc.get("recipes")
    defaults = doc.get("defaults")
    if ("recipes" in doc and recipes is not None
            and not (isinstance(recipes, list) and all(isinstance(r, dict) for r in recipes))):
        return "not_mapping"
    if "defaults" in doc and defaults is not None and not isinstance(defaults, dict):
        return "not_mapping"
    if "recipes" in doc and recipes is None:
        return "recipes_null"
    recipes = recipes or []
    if "defaults" in doc and defaults is None and recipes:
        return "defaults_null"
    if any("name" not in r for r in recipes):
        return "missing_name"
    configs = [r.get("config") for r in recipes] + [(defaults or {}).get("config")]
    if any(isinstance(c, dict) and _has_date(c) for c in configs):
        return "date_in_config"
    return None
