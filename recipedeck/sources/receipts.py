"""Parse ``key=value`` submission receipts and scheduler output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys a receipt carries, in the order the submitter writes them.
RECEIPT_KEYS = ["job_id", "gadi_path", "repository_path", "status", "submission_time",
                "recipe_name", "recipe_type", "wait_for_completion", "github_run_id",
                "github_repository"]

# A scheduler job id: digits, a dot, then letters or digits (so the host
# suffix after a hyphen is not part of it).
JOB_ID_PATTERN = r"[0-9]+\.[a-zA-Z0-9]+"

# A date, a time and an offset. Spark would also read a lone time as one of today,
# and a time without an offset as one in the session's time zone.
OFFSET_TIME_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?"
                       r" ?(Z|[+-]\d{2}(:?\d{2})?)\z")


def _key_is(key: str):
    return lambda pair: pair["k"] == key


def parse_receipts(receipts: DataFrame, content_col: str = "content") -> DataFrame:
    """Add one typed column per receipt key, plus ``scripts_dir``.

    Lines split at line feeds, a trailing carriage return dropped; lines
    without ``=`` are ignored; a repeated key's last line wins.
    ``submission_time`` is converted to UTC (null when unparseable) and
    ``wait_for_completion`` is true only for the exact text ``true``.
    """
    lines = F.filter(
        F.transform(F.split(F.col(content_col), "\n"), lambda l: F.regexp_replace(l, r"\r\z", "")),
        lambda l: F.instr(l, "=") > 0)
    pairs = F.transform(lines, lambda l: F.struct(
        F.substring_index(l, "=", 1).alias("k"),
        F.substr(l, F.instr(l, "=") + 1).alias("v")))
    staged = receipts.withColumn("_kv", pairs)
    cols = []
    for key in RECEIPT_KEYS:
        matching = F.filter("_kv", _key_is(key))
        cols.append(F.when(F.size(matching) > 0, F.element_at(matching, -1)["v"]).alias(key))
    out = staged.select("*", *cols).drop("_kv")
    return out.withColumn("submission_time", F.when(
        F.col("submission_time").rlike(OFFSET_TIME_PATTERN), F.expr("try_to_timestamp(submission_time)"))) \
        .withColumn("wait_for_completion",
                    F.when(F.col("wait_for_completion").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.col("wait_for_completion") == "true")) \
        .withColumn("scripts_dir", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1))


def extract_job_id(text_col: str) -> F.Column:
    """The leftmost scheduler job id in captured output, null when there is none."""
    return F.regexp_substr(F.col(text_col), F.lit(JOB_ID_PATTERN))
