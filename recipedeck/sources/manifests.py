"""Parse YAML recipe manifests into typed columns.

YAML is parsed once per file in a vectorised Arrow task with PyYAML's safe
loader (YAML 1.1 typing: bare ``48:00:00`` is an integer, ``yes``/``no`` are
booleans, unquoted dates are dates).  Each parsed value leaves Python as JSON
text and is turned into ``map<string, variant>`` on the JVM, so absent keys,
explicit nulls, ``false`` and ``"false"`` stay distinct for the operators.
"""

from __future__ import annotations

import datetime as _dt
import json
import math

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from recipedeck.functions.values import LONG_INTEGER_MARK

_LOADER = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
#: Spark's JSON reader takes no longer key, and no integer of more digits.
MAX_KEY_CHARS = 50_000
MAX_DIGITS = 38

PARSED_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("parse_status", StringType()),
    StructField("message", StringType()),
    StructField("defaults_state", StringType()),
    StructField("recipes_state", StringType()),
    StructField("defaults_json", StringType()),
    StructField("recipes_json", ArrayType(StringType())),
    StructField("bad_entries", IntegerType()),
    StructField("date_in_config", BooleanType()),
])

_ARROW_SCHEMA = pa.schema([
    ("file_path", pa.string()),
    ("modified_at", pa.timestamp("us", tz="UTC")),
    ("parse_status", pa.string()),
    ("message", pa.string()),
    ("defaults_state", pa.string()),
    ("recipes_state", pa.string()),
    ("defaults_json", pa.string()),
    ("recipes_json", pa.list_(pa.string())),
    ("bad_entries", pa.int32()),
    ("date_in_config", pa.bool_()),
])


def _key_text(key) -> str:
    if isinstance(key, str):
        return key
    if key is None:
        return "null"
    if isinstance(key, bool):
        return "true" if key else "false"
    return str(key)


def _dump(value) -> str:
    """YAML value -> JSON text; dates become their ISO text, very long integers marked text.

    Fractions are written with an exponent, which keeps them floating point where
    the text is parsed again: the version ``2.0`` stays ``2.0``.
    """
    if isinstance(value, dict):
        texts = {_key_text(k): _dump(v) for k, v in value.items()}
        if max(map(len, texts), default=0) > MAX_KEY_CHARS:
            raise ValueError(f"a key has more than {MAX_KEY_CHARS} characters")
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{v}" for k, v in texts.items()) + "}"
    if isinstance(value, (list, tuple, set)):
        return "[" + ",".join(map(_dump, value)) + "]"
    if isinstance(value, float) and math.isfinite(value):
        return repr(value) if "e" in repr(value) else f"{value!r}e0"
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()
    elif isinstance(value, float):
        value = str(value)
    elif isinstance(value, int) and len(str(abs(value))) > MAX_DIGITS:
        value = LONG_INTEGER_MARK + str(value)
    elif isinstance(value, bytes):
        value = value.decode("latin-1")
    return json.dumps(value, ensure_ascii=False)


def _has_date(value) -> bool:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return True
    if isinstance(value, dict):
        return any(_has_date(v) for v in value.values())
    if isinstance(value, (list, tuple, set)):
        return any(_has_date(v) for v in value)
    return False


def _is_blank(text: str) -> bool:
    for line in text.splitlines():
        stripped = line.strip()
        if stripped and not stripped.startswith("#"):
            return False
    return True


def _state(doc: dict, key: str, kind) -> str:
    if key not in doc:
        return "absent"
    value = doc[key]
    if value is None:
        return "null"
    return "ok" if isinstance(value, kind) else "other"


def describe_manifest(text):
    """Parse one manifest; returns the PARSED_SCHEMA fields after modified_at.

    Whatever a file holds, it only fails itself: dates that do not exist, tags
    that do not fit their value and aliases of their own parent are errors that
    the YAML library does not report as its own.
    """
    if text is None or _is_blank(text):
        return ("empty", "manifest has no content", None, None, None, None, None, False)
    try:
        return _describe_document(yaml.load(text, Loader=_LOADER))
    except Exception as exc:
        message = str(exc).replace("\n", " ") or type(exc).__name__
        return ("yaml_syntax", message, None, None, None, None, None, False)


def _describe_document(doc):
    if not isinstance(doc, dict):
        return ("not_mapping", f"top level is {type(doc).__name__}",
                None, None, None, None, None, False)
    doc = {_key_text(k): v for k, v in doc.items()}
    d_state = _state(doc, "defaults", dict)
    r_state = _state(doc, "recipes", list)
    defaults = doc.get("defaults") if d_state == "ok" else None
    recipes = doc.get("recipes") if r_state == "ok" else None
    entries = None
    bad = 0
    dated = False
    if defaults is not None:
        dated = _has_date(defaults.get("config"))
    if recipes is not None:
        entries = []
        for entry in recipes:
            if isinstance(entry, dict):
                dated = dated or _has_date(entry.get("config"))
            else:
                bad += 1
            entries.append(_dump(entry))
    return ("ok", None, d_state, r_state,
            _dump(defaults) if defaults is not None else None, entries, bad, dated)


def _batch_parser(keep: tuple[str, ...]):
    def parse(batches):
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            times = batch.column("modified_at")
            texts = batch.column("content").to_pylist()
            rows = [describe_manifest(t) for t in texts]
            columns = [pa.array(paths, pa.string()), times.cast(pa.timestamp("us", tz="UTC"))]
            for i, field in enumerate(list(_ARROW_SCHEMA)[2:]):
                columns.append(pa.array([r[i] for r in rows], field.type))
            columns += [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays(columns, names=[*_ARROW_SCHEMA.names, *keep])
    return parse


def parse_manifests(manifest_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per manifest file with its parse outcome and typed content.

    Columns: ``file_path, modified_at, ok, parse_status, error_kind, message,
    has_defaults, n_recipes, defaults`` (``map<string,variant>``, ``{}`` when
    absent), ``recipes`` (``array<map<string,variant>>``) and the columns of
    the input named in ``keep``.
    """
    source = manifest_files.select("file_path", "modified_at", "content",
                                   *[c for c in keep if c != "content"])
    schema = StructType(PARSED_SCHEMA.fields + [source.schema[c] for c in keep])
    parsed = source.mapInArrow(_batch_parser(keep), schema)
    recipes = F.expr(
        "transform(recipes_json, r -> try_variant_get(try_parse_json(r), '$', 'map<string,variant>'))")
    defaults = F.expr("try_variant_get(try_parse_json(defaults_json), '$', 'map<string,variant>')")
    # What YAML can express and Spark's JSON reader refuses fails only its own file.
    refused = F.expr("parse_status = 'ok' AND bad_entries = 0 AND exists(recipes, r -> r IS NULL)"
                     " OR defaults_json IS NOT NULL AND defaults IS NULL")
    ok = F.expr("parse_status = 'ok' AND recipes_state IN ('absent', 'ok') AND bad_entries = 0"
                " AND defaults_state IN ('absent', 'ok')")
    read = (parsed.withColumn("recipes", recipes).withColumn("defaults", defaults)
            .withColumn("refused", F.coalesce(refused, F.lit(False)))
            .withColumn("parse_status", F.when(F.col("refused"), "yaml_syntax").otherwise(F.col("parse_status")))
            .withColumn("message", F.when(F.col("refused"), "a value is too large to read").otherwise(F.col("message"))))
    out = read.select(
        "file_path", "modified_at", "parse_status", "message", "defaults_state", "recipes_state",
        "date_in_config", ok.alias("ok"),
        F.coalesce("defaults", F.expr("cast(map() as map<string,variant>)")).alias("defaults"),
        F.coalesce("recipes", F.expr("cast(array() as array<map<string,variant>>)")).alias("recipes"),
        F.col("bad_entries"), *keep)
    return out.select(
        "file_path", "modified_at", "ok", "parse_status", "defaults", "recipes",
        F.expr("""CASE
            WHEN parse_status <> 'ok' THEN parse_status
            WHEN recipes_state = 'other' OR bad_entries > 0 OR defaults_state = 'other'
              THEN 'not_mapping'
            WHEN recipes_state = 'null' THEN 'recipes_null'
            WHEN defaults_state = 'null' AND size(recipes) > 0 THEN 'defaults_null'
            WHEN exists(recipes, r -> NOT map_contains_key(r, 'name')) THEN 'missing_name'
            WHEN date_in_config THEN 'date_in_config'
          END""").alias("error_kind"),
        F.expr("""CASE
            WHEN parse_status <> 'ok' THEN message
            WHEN recipes_state = 'other' THEN 'recipes is not a list'
            WHEN bad_entries > 0 THEN 'a recipe entry is not a mapping'
            WHEN defaults_state = 'other' THEN 'defaults is not a mapping'
            WHEN recipes_state = 'null' THEN 'recipes is null'
            WHEN defaults_state = 'null' AND size(recipes) > 0 THEN 'defaults is null'
            WHEN exists(recipes, r -> NOT map_contains_key(r, 'name'))
              THEN 'a recipe entry has no name'
            WHEN date_in_config THEN 'a config holds a date'
          END""").alias("message"),
        F.expr("ok AND defaults_state = 'ok'").alias("has_defaults"),
        F.expr("CASE WHEN ok THEN size(recipes) END").cast("int").alias("n_recipes"),
        *keep,
    )
