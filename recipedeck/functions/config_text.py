"""Recover resource configs from text that mixes JSON, Python literals and
quote-stripped ``{k: v}`` forms.

The first step that succeeds wins: null, empty or exactly ``{}`` is the empty
config; a JSON object is read on the JVM; only the remaining rows go to a
small Arrow-batched Python helper that tries a Python literal mapping and
then a quote repair.  Anything else is the empty config, marked invalid.
"""

from __future__ import annotations

import ast
import json
import re
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recipedeck.functions.values import json_object_expr

RECOVERED = StructType([StructField("config_form", StringType()),
                        StructField("config_json", StringType())])


_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_QUOTED = re.compile(r'".*"', re.DOTALL)


def _outer_parts(body: str) -> list[str]:
    """``body`` cut at the commas that no brace encloses."""
    signs = list(re.finditer(r"[{},]", body))
    levels = accumulate({"{": 1, "}": -1}.get(sign[0], 0) for sign in signs)
    cuts = [sign.start() for sign, level in zip(signs, levels) if sign[0] == "," and level == 0]
    return [body[start:end] for start, end in zip([0, *(cut + 1 for cut in cuts)], [*cuts, None])]


def _object_text(text: str) -> str:
    """JSON text of a ``{k: v, ...}`` form: bare keys and values quoted, decimals left as they are."""
    members = []
    for part in _outer_parts(text[1:-1]):
        key, colon, value = (side.strip() for side in part.partition(":"))
        if colon:
            bare_value = not (_QUOTED.fullmatch(value) or _DECIMAL.fullmatch(value))
            members.append((key if _QUOTED.fullmatch(key) else f'"{key}"')
                           + ":" + (f'"{value}"' if bare_value else value))
    return "{" + ",".join(members) + "}"


def _strict_json(value) -> str | None:
    """``value`` as JSON text if it is a mapping that JSON can express."""
    if not isinstance(value, dict):
        return None
    try:
        text = json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (TypeError, ValueError):
        return None
    try:
        text.encode()
    except UnicodeEncodeError:  # half of a surrogate pair can only be written escaped
        return json.dumps(value)
    return text


def recover_config(text):
    """(form, JSON text) for config text that is not plain JSON."""
    readers = [("python", ast.literal_eval)]
    if text.startswith("{") and text.endswith("}"):
        readers.append(("repaired", lambda braced: json.loads(_object_text(braced))))
    for form, read in readers:
        try:
            found = _strict_json(read(text))
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue  # not this form
        if found is not None:
            return form, found
    return "invalid", "{}"


@F.pandas_udf(RECOVERED)
def _recover_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [recover_config(t) if isinstance(t, str) else (None, None) for t in texts]
    return pd.DataFrame(rows, columns=["config_form", "config_json"])


def normalize_config(text_col: str) -> Column:
    """Struct ``(config_form, config_json)`` for a column of config text.

    ``config_form`` is one of ``empty, json, python, repaired, invalid``;
    ``config_json`` is the recovered object as JSON text.
    """
    t = F.col(text_col)
    obj = F.expr(json_object_expr(text_col))
    jvm_form = (F.when(t.isNull() | (t == "") | (t == "{}"), F.lit("empty"))
                .when(obj.isNotNull(), F.lit("json")))
    slow = _recover_batch(F.when(jvm_form.isNull(), t))
    return (F.when(jvm_form == "empty", F.struct(F.lit("empty").alias("config_form"),
                                                  F.lit("{}").alias("config_json")))
            .when(jvm_form == "json", F.struct(F.lit("json").alias("config_form"),
                                               F.to_json(obj).alias("config_json")))
            .otherwise(slow))
