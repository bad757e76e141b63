"""Decode the job records embedded in tracker issue bodies.

A tracked issue's body is free text followed by the marker
``<!-- TRACKING_DATA``, a line feed, a JSON job record and a line feed with
``-->``.  The payload ends at the first such end after the marker, so an
earlier ``-->`` comment in the prose does not cut it short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recipedeck.functions import values as V

MARKER = "<!-- TRACKING_DATA"
END = "\n-->"
TRACKING_LABEL = "job-tracking"


def _payload_sql(b: str) -> str:
    after = f"(instr({b}, '{MARKER}') + {len(MARKER)})"
    start = f"(locate('\\n', {b}, {after}) + 1)"
    end = f"locate('\\n-->', {b}, {after})"
    return (f"CASE WHEN instr({b}, '{MARKER}') > 0 AND {end} > 0"
            f" THEN substring({b}, {start}, {end} - {start}) END")


def with_payload(issues: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``outcome`` (no_body, no_marker, no_end, bad_json, ok) and ``record``.

    ``record`` is the decoded job record as ``map<string,variant>`` on ok rows.
    """
    staged = issues.withColumn("_payload", F.expr(_payload_sql(body_col)))
    staged = staged.withColumn("record", F.expr(V.json_object_expr("_payload")))
    outcome = F.expr(f"""CASE
        WHEN {body_col} IS NULL THEN 'no_body'
        WHEN instr({body_col}, '{MARKER}') = 0 THEN 'no_marker'
        WHEN _payload IS NULL THEN 'no_end'
        WHEN record IS NULL THEN 'bad_json'
        ELSE 'ok' END""")
    return staged.withColumn("outcome", outcome).drop("_payload")


def scan_tracked_jobs(issues: DataFrame) -> DataFrame:
    """Tracked jobs: issues of any state labelled ``job-tracking`` whose payload decodes.

    Columns: ``handle`` (``issue-{number}``), ``issue_number``, ``issue_url``,
    ``body``, ``labels`` (names), ``record`` and the record's text fields.
    """
    labelled = issues.filter(F.exists("labels", lambda l: l["name"] == TRACKING_LABEL))
    # A decoded record implies every earlier outcome test passed.  The record
    # is produced as a generated row and tested there, where the optimizer
    # cannot push the test below the decode, so each body is decoded once.
    decoded = (labelled
               .select("*", F.explode_outer(F.array(F.expr(V.json_object_expr(
                   _payload_sql("body"))))).alias("record"))
               .filter(F.col("record").isNotNull()))
    fields = [F.expr(V.text_of(V.get("record", k))).alias(k)
              for k in ("tracking_id", "job_id", "recipe_name", "recipe_type", "status")]
    return decoded.select(
        F.concat(F.lit("issue-"), F.col("number").cast("string")).alias("handle"),
        F.col("number").alias("issue_number"), F.col("html_url").alias("issue_url"),
        "body", F.transform("labels", lambda l: l["name"]).alias("labels"),
        "record", *fields)


def scan_report(issues: DataFrame) -> DataFrame:
    """How many issues were kept or skipped, by outcome, among labelled issues."""
    labelled = issues.filter(F.exists("labels", lambda l: l["name"] == TRACKING_LABEL))
    return with_payload(labelled).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_issues"))


def embed_payload(body_col: str, record_json_col: str) -> F.Column:
    """New body: the text before the first marker, then the marker and the record."""
    body = F.col(body_col)
    prefix = F.when(F.instr(body, MARKER) > 0, F.substring_index(body, MARKER, 1)) \
        .otherwise(F.coalesce(body, F.lit("")))
    return F.concat(prefix, F.lit(MARKER + "\n"), F.col(record_json_col), F.lit(END))
