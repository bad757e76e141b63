"""Expressions over open mappings held as ``map<string, variant>``.

A manifest entry or job record is an open mapping whose keys may be absent,
explicitly null, or hold any JSON value.  These helpers keep those cases
apart: a key test is ``map_contains_key``, a JSON null is ``is_variant_null``,
and Python truthiness is decided from the value's JSON text.
"""

from __future__ import annotations

EMPTY_ATTRS = "cast(map() as map<string,variant>)"


def get(m: str, key: str) -> str:
    """SQL for the value at ``key`` (SQL null when absent)."""
    return f"try_element_at({m}, '{key}')"


def has(m: str, key: str) -> str:
    return f"map_contains_key({m}, '{key}')"


def text_of(v: str) -> str:
    """SQL for a value's text: strings as they are, other values as JSON, null for null."""
    return f"try_variant_get({v}, '$', 'string')"


#: Stands before the digits of an integer that is too long for a variant's number.
LONG_INTEGER_MARK = "\0"


def manifest_text_of(v: str) -> str:
    """``text_of`` for values of manifests, whose longest integers are marked text."""
    return f"regexp_replace({text_of(v)}, '^\\\\x00(?=-?[0-9]+$)', '')"


def manifest_json_of(v: str) -> str:
    """SQL for the JSON text of manifest values, with marked integers as numbers again."""
    return f"regexp_replace(to_json({v}), '\"\\\\\\\\u0000(-?[0-9]+)\"', '$1')"


def is_text(v: str) -> str:
    return f"(schema_of_variant({v}) = 'STRING')"


def as_map(v: str) -> str:
    """SQL for a value as ``map<string,variant>``; null unless it is a JSON object."""
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def truthy(v: str) -> str:
    """SQL for Python truthiness of a present value.

    ``false``, ``null``, zero, ``""``, ``[]`` and ``{}`` are false; the string
    ``"false"`` is true.
    """
    return (f"NOT (is_variant_null({v}) OR to_json({v}) IN ('false', '0', '\"\"', '[]', '{{}}')"
            f" OR to_json({v}) RLIKE '^-?0(\\\\.0+)?([eE][-+]?[0-9]+)?$')")


def overlay(base: str, patch: str) -> str:
    """SQL for ``base`` with every key of ``patch`` laid over it (patch wins, nulls too)."""
    return (f"map_concat(map_filter({base}, (ok_, ov_) -> NOT map_contains_key({patch}, ok_)),"
            f" {patch})")


def field_or(m: str, key: str, fallback: str | None) -> str:
    """SQL for the text of ``key``, or ``fallback`` only when the key is absent."""
    fb = "CAST(NULL AS STRING)" if fallback is None else "'" + fallback.replace("'", "\\'") + "'"
    return f"CASE WHEN {has(m, key)} THEN {manifest_text_of(get(m, key))} ELSE {fb} END"


_OBJECT_SHAPE = r"(?s)^\\s*[{].*[}]\\s*$"

UTC_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def json_object_expr(text_sql: str) -> str:
    """SQL for JSON text read as an object map; null unless the whole text is one object.

    Repeated keys keep their last value (see ``recipedeck.session``).  The JSON
    parser ignores what follows the first value, so the text is parsed as the
    first item of a list that ends with the text's hash: with anything after the
    object, the second item would not be that hash.
    """
    listed = f"try_parse_json(concat('[', {text_sql}, ',', xxhash64({text_sql}), ']'))"
    whole = (f"transform(array({listed}), p_ -> CASE WHEN try_variant_get(p_, '$[1]', 'bigint') ="
             f" xxhash64({text_sql}) THEN try_variant_get(p_, '$[0]', 'map<string,variant>') END)[0]")
    return f"CASE WHEN {text_sql} RLIKE '{_OBJECT_SHAPE}' THEN {whole} END"


def utc_wall_time(ts: str) -> str:
    """SQL for a timestamp's UTC date and time, whole seconds, in any session time zone."""
    return f"({UTC_EPOCH} + make_dt_interval(0, 0, 0, cast(unix_seconds({ts}) as decimal(18, 6))))"


def utc_day(ts: str) -> str:
    """SQL for the UTC date of a timestamp."""
    return f"cast({utc_wall_time(ts)} as date)"


def iso_utc(ts: str) -> str:
    """SQL for a timestamp as ISO-8601 UTC text, microseconds only when present."""
    micros = f"pmod(unix_micros({ts}), 1000000)"
    return (f"concat(replace(cast({utc_wall_time(ts)} as string), ' ', 'T'), CASE WHEN {micros} <> 0"
            f" THEN concat('.', lpad({micros}, 6, '0')) ELSE '' END, '+00:00')")
