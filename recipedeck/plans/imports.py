"""Load what the tracker keeps as files: its paged issue export, and its folder of job files.

Both loads keep records that cannot be read apart, with the reason, and go on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from recipedeck.functions import values as V
from recipedeck.schemas import TRACKER_ISSUES
from recipedeck.session import table_dir
from recipedeck.sources import store
from recipedeck.sources.small_files import read_small_files

# ------------------------------------------------------------- issue export

PAGE_RECORDS = "page string, place int, record string, whole boolean"


def page_records(text: str) -> Iterator[tuple[str, bool]]:
    """(text, whole) of each item in a page, which is a JSON array that may break off.

    From the first item that cannot be read on, the rest of the page is one broken item.
    """
    read, place = json.JSONDecoder().raw_decode, 0

    def skip(place: int, characters: str) -> int:
        while place < len(text) and text[place] in characters:
            place += 1
        return place

    place = skip(0, "﻿ \t\r\n")
    listed = text[place:place + 1] == "["
    place += listed
    while (place := skip(place, " \t\r\n")) < len(text) and not (listed and text[place] == "]"):
        try:
            _, end = read(text, place)
        except (ValueError, RecursionError):
            yield text[place:], False
            return
        yield text[place:end], True
        place = skip(end, " \t\r\n")
        place += text[place:place + 1] == ","


def _split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, content in zip(batch["path"].to_pylist(), batch["content"]):
            items = list(page_records(content.as_py() or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([page] * len(items), pa.string()), pa.array(range(len(items)), pa.int32()),
                 pa.array([item for item, _ in items], pa.string()), pa.array([whole for _, whole in items], pa.bool_())],
                names=["page", "place", "record", "whole"])


def exported_issues(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(issues, broken records) of export pages given as ``pages(path, content)``.

    An issue that stands on several pages counts with its latest copy, whatever
    the order of the pages. Issues have the schema of ``tracker_issues``.
    """
    written = StructType([StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType)
                          for f in TRACKER_ISSUES])
    records = (pages.select("path", "content").mapInArrow(_split_pages, PAGE_RECORDS)
               .withColumn("issue", F.when(F.col("whole"), F.from_json("record", written)))
               .persist(StorageLevel.MEMORY_AND_DISK))
    columns = [F.col(f"issue.{f.name}").try_cast(f.dataType).alias(f.name) for f in TRACKER_ISSUES]
    issues = records.where("issue.number is not null").select("record", *columns)
    latest = issues.groupBy("number").agg(F.max_by(
        F.struct(*[f.name for f in TRACKER_ISSUES]), F.struct("updated_at", F.xxhash64("record"))).alias("issue"))
    reason = F.when(F.col("whole"), "no_issue_number").otherwise("broken_off")
    broken = records.where("issue.number is null").select("page", "place", reason.alias("reason"), "record")
    return latest.select("issue.*"), broken


def tracker_export_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every page of an issue export into the issue table; return it with the labels' names.

    Publishes ``{out}/issues``, which job scans can read, and ``{out}/quarantine``.
    """
    root = out_dir.rstrip("/") if out_dir else table_dir(spark, "tracker_export_load", store.folder_key(folder))
    issues, broken = exported_issues(read_small_files(spark, folder, "*.json"))
    written = store.publish(issues, f"{root}/issues")
    store.publish(broken, f"{root}/quarantine")
    return spark.read.schema(TRACKER_ISSUES).parquet(written).withColumn(
        "labels", F.transform("labels", lambda label: label["name"]))


# ----------------------------------------------------------------- job files

JOB_FIELDS = StructType([
    *[StructField(name, StringType()) for name in ("tracking_id", "job_id", "recipe_name", "recipe_type", "status")],
    StructField("submitted_at", TimestampType()), StructField("gadi_path", StringType()),
    StructField("github_run_id", StringType()), StructField("github_run_url", StringType()),
    StructField("repository_path", StringType()), StructField("last_checked", TimestampType()),
    StructField("output_files", ArrayType(StringType())), StructField("metadata", StringType()),
])
#: What a load has read: each file with its stamp, and its record or the reason why it has none.
LOADED_FILES = StructType([
    StructField("path", StringType()), StructField("stamp", StringType()), StructField("load", LongType()),
    StructField("modified_at", TimestampType()), StructField("reason", StringType()), *JOB_FIELDS])
COMPACT_EVERY = 32


def job_file_records(files: DataFrame) -> DataFrame:
    """The job record in each of ``files(path, stamp, modified_at, content)``, or ``reason``.

    Reasons: ``empty``, ``not_json`` (also files that were cut off), ``not_object``
    and ``no_tracking_id``.
    """
    def value(name: str, kind) -> F.Column:
        found = V.get("record", name)
        if name == "metadata":
            return F.expr(f"to_json({found})")
        if isinstance(kind, ArrayType):
            return F.expr(f"try_variant_get({found}, '$', 'array<string>')")
        return F.expr(V.text_of(found)).try_cast(kind)

    # Generated, so that the tests on the record do not read each file's text again.
    read = files.select("*", F.explode(F.array(F.expr(V.json_object_expr("content")))).alias("record"))
    fields = read.select("path", "stamp", "modified_at", "content", F.col("record").isNotNull().alias("is_object"),
                         *[value(f.name, f.dataType).alias(f.name) for f in JOB_FIELDS])
    reason = (F.when(F.coalesce(F.trim("content"), F.lit("")) == "", "empty")
              .when(~F.col("is_object") & F.expr("try_parse_json(content)").isNull(), "not_json")
              .when(~F.col("is_object"), F.when(F.trim("content").startswith("{"), "not_json").otherwise("not_object"))
              .when(F.col("tracking_id").isNull(), "no_tracking_id"))
    return fields.withColumn("reason", reason).drop("content", "is_object")


def _latest_per_file(rows: DataFrame) -> DataFrame:
    """The last usable and the last unusable state of each file."""
    whole = F.struct(*[field.name for field in LOADED_FILES])
    return (rows.groupBy("path", F.col("reason").isNull().alias("usable"))
            .agg(F.max_by(whole, "load").alias("row")).select("row.*"))


def job_file_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per job of the files loaded so far.

    A file counts with its last usable content. Of several files for one job, the
    one written last counts.
    """
    files = _latest_per_file(store.read_changes(spark, root, LOADED_FILES).where("reason is null"))
    record = F.struct(*JOB_FIELDS.fieldNames())
    return (files.groupBy("tracking_id").agg(F.max_by(record, F.struct("modified_at", "path")).alias("job"))
            .select("job.*"))


def job_file_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder with one JSON file per job into a ledger, and return the ledger.

    Only files that are new or were written again since the last load are read.
    Unusable files stay in the ledger's folder with their reason.
    """
    root = out_dir.rstrip("/") if out_dir else table_dir(spark, "job_file_load", store.folder_key(folder))
    known = store.read_changes(spark, root, LOADED_FILES).select("path", "stamp").distinct()
    new = job_file_records(read_small_files(spark, folder, "*.json", known)).persist(StorageLevel.MEMORY_AND_DISK)
    if not new.isEmpty():
        load = store.latest_change(spark, root) + 1
        rows = new.withColumn("load", F.lit(load).cast("long")).select(*LOADED_FILES.fieldNames())
        store.write_version(rows, f"{root}/changes", load)
        store.write_full(_latest_per_file, root, LOADED_FILES, spark, COMPACT_EVERY)
    new.unpersist()
    return job_file_ledger(spark, root)
