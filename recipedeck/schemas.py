"""Declared schemas of the input tables.  Inputs are never schema-inferred."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, T = StringType(), LongType(), TimestampType()

MANIFEST_FILES = _struct(
    ("file_path", S), ("content", S), ("size_bytes", L), ("modified_at", T))

MATRIX_REQUESTS = _struct(
    ("request_id", L), ("manifest_path", S), ("recipe_filter", S), ("output_kind", S),
    ("github_run_id", S), ("requested_at", T))

RUN_REQUESTS = _struct(
    ("request_id", L), ("github_run_id", S), ("github_repository", S), ("recipe_name", S),
    ("recipe_type", S), ("recipe_config", S), ("esmvaltool_version", S), ("conda_module", S),
    ("project", S), ("repository_url", S), ("scripts_dir", S), ("submit_job", S),
    ("wait_for_completion", S), ("requested_at", T))

SUBMISSION_LOGS = _struct(
    ("log_id", L), ("run_request_id", L), ("captured_at", T), ("output", S))

CHECKOUT_FILES = _struct(
    ("checkout", S), ("path", S), ("kind", S), ("size_bytes", L), ("modified_at", T))

SITE_CONFIG_FILES = _struct(
    ("path", S), ("kind", S), ("size_bytes", L), ("modified_at", T))

RECEIPT_FILES = _struct(
    ("receipt_id", L), ("file_path", S), ("content", S), ("modified_at", T))

JOB_SUBMISSIONS = _struct(
    ("submission_id", L), ("submitted_at", T), ("github_run_id", S),
    ("github_repository", S), ("job_data", S))

TRACKER_ISSUES = StructType([
    StructField("number", L), StructField("html_url", S), StructField("state", S),
    StructField("title", S), StructField("body", S),
    StructField("labels", ArrayType(_struct(("name", S), ("color", S)))),
    StructField("created_at", T), StructField("updated_at", T), StructField("closed_at", T),
])

STATUS_UPDATES = _struct(
    ("update_id", L), ("tracking_id", S), ("updated_at", T), ("received_at", T), ("patch", S))

TABLES = {
    "manifest_files": MANIFEST_FILES,
    "manifest_files_before": MANIFEST_FILES,
    "matrix_requests": MATRIX_REQUESTS,
    "run_requests": RUN_REQUESTS,
    "submission_logs": SUBMISSION_LOGS,
    "checkout_files": CHECKOUT_FILES,
    "site_config_files": SITE_CONFIG_FILES,
    "receipt_files": RECEIPT_FILES,
    "job_submissions": JOB_SUBMISSIONS,
    "tracker_issues": TRACKER_ISSUES,
    "status_updates": STATUS_UPDATES,
}
