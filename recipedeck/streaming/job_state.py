"""Fold a stream of status updates into the current state of every tracked job.

Each micro-batch adds its updates to a state kept as changes (see
``recipedeck.operators.update_state``), as version ``batch_id + 1``. A batch whose
version is already there is skipped, so a replay after a restart changes nothing.
No update is dropped for being late. The tracked jobs come from the tracker export
as a static table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from recipedeck.operators import tracking as T
from recipedeck.operators.update_state import add_updates, current_state
from recipedeck.session import table_dir
from recipedeck.sources import store
from recipedeck.sources import tracker as K
from recipedeck.sources.store import folder_key
from recipedeck.sources.tables import read_stream_table, read_table

DEFAULT_REFRESH = "15 minutes"

def _has_version(spark: SparkSession, root: str, version: int) -> bool:
    newest = store.latest(spark, root)
    return newest is not None and newest[0] >= version


def _fold_batch(spark: SparkSession, root: str, jobs: DataFrame, summary: bool):
    def fold(batch: DataFrame, batch_id: int) -> None:
        # State and summary are checked separately, so a replay after a stop
        # between the two writes still produces the summary of this trigger.
        version = batch_id + 1
        add_updates(spark, root, batch, version)
        if summary and not _has_version(spark, f"{root}/summary", version):
            state = T.with_current_fields(
                T.classify_status(current_state(spark, jobs, root)), "recipe_type")
            store.write_version(T.status_summary(state), f"{root}/summary", version)
    return fold


def start(spark: SparkSession, updates: DataFrame, jobs: DataFrame, root: str,
          summary: bool = False, available_now: bool = True,
          refresh: str = DEFAULT_REFRESH):
    """Start the fold over a streaming ``updates`` DataFrame; returns the query."""
    writer = (updates.writeStream.foreachBatch(_fold_batch(spark, root, jobs, summary))
              .option("checkpointLocation", f"{root}/changes-progress")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=refresh)
    return writer.start()


def start_summary_refresh(spark: SparkSession, base_dir: str, out_dir: str,
                          refresh: str = DEFAULT_REFRESH):
    """Keep the status summary under ``out_dir`` current on a timer; returns the running query."""
    jobs = K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues"))
    return start(spark, read_stream_table(spark, base_dir, "status_updates"), jobs, out_dir.rstrip("/"),
                 summary=True, available_now=False, refresh=refresh)


def latest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest summary that a refresh has written."""
    return store.read_latest(spark, f"{out_dir.rstrip('/')}/summary", SUMMARY_SCHEMA)


def _run(spark: SparkSession, base_dir: str, out_dir: str | None, summary: bool,
         max_files: int | None = None) -> tuple[str, DataFrame]:
    name = "status_summary_stream" if summary else "job_state_stream"
    root = out_dir.rstrip("/") if out_dir else table_dir(spark, name, folder_key(base_dir))
    jobs = K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues"))
    if summary:
        # Every trigger joins the state with the tracked jobs; keep the static
        # scan instead of re-reading and re-decoding the export each time.
        jobs = jobs.persist(StorageLevel.MEMORY_AND_DISK)
    updates = read_stream_table(spark, base_dir, "status_updates", max_files)
    query = start(spark, updates, jobs, root, summary=summary)
    query.awaitTermination()
    if summary:
        jobs.unpersist()
    return root, jobs


STATE_COLUMNS = ["handle", "status", "gadi_path", "output_files", "last_checked", "n_updates",
                 "record_json"]


def job_state_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process every status update available now and return the job state table."""
    root, jobs = _run(spark, base_dir, out_dir, summary=False)
    return current_state(spark, jobs, root).select(*STATE_COLUMNS)


SUMMARY_SCHEMA = StructType([StructField("recipe_type", StringType()),
                             StructField("total", LongType())]
                            + [StructField(c, LongType()) for c in T.CATEGORIES])


def status_summary_stream(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Process every status update available now; return the latest summary snapshot."""
    root, _ = _run(spark, base_dir, out_dir, summary=True)
    return latest_summary(spark, root)
