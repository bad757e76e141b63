"""Notify once when a tracked job completes or fails, from the feed of status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from recipedeck.operators import tracking as T
from recipedeck.operators.update_state import COMPACT_EVERY
from recipedeck.session import table_dir
from recipedeck.sources import store
from recipedeck.sources import tracker as K
from recipedeck.sources.store import folder_key
from recipedeck.sources.tables import read_stream_table, read_table

NOTIFICATION_SCHEMA = StructType([StructField(name, StringType()) for name in (
    "handle", "outcome", "recipe_name", "recipe_type", "issue_url")])


def notifications(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per tracked job and final outcome (completed, failed) that an update sets."""
    outcomes = (T.status_events(jobs, updates).select("handle", T.category_of("status").alias("outcome"))
                .where(F.col("outcome").isin("completed", "failed")).distinct())
    return outcomes.join(jobs.select("handle", "recipe_name", "recipe_type", "issue_url"), "handle") \
        .select(*NOTIFICATION_SCHEMA.fieldNames())


def sent_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """All notifications written so far."""
    return store.read_changes(spark, f"{out_dir.rstrip('/')}/notifications", NOTIFICATION_SCHEMA)


def _notify(spark: SparkSession, root: str, jobs: DataFrame):
    """Write a batch's notifications that no earlier batch has written.

    Each batch is reduced to one row per job and outcome before it is compared, so
    many updates of one job take no more than any others.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/notifications"
        if batch_id + 1 > store.latest_change(spark, folder):
            new = notifications(jobs, batch).join(
                sent_notifications(spark, root).select("handle", "outcome"), ["handle", "outcome"], "left_anti")
            store.write_version(new.select(*NOTIFICATION_SCHEMA.fieldNames()), f"{folder}/changes", batch_id + 1)
        store.write_full(lambda rows: rows, folder, NOTIFICATION_SCHEMA, spark, COMPACT_EVERY)
    return write


def job_notifications_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Process every status update available now; return all notifications written so far.

    A batch counts once its version is committed and is not written again, so each
    row appears exactly once, also across a stop and a restart.
    """
    root = (out_dir.rstrip("/") if out_dir
            else table_dir(spark, "job_notifications_stream", folder_key(base_dir)))
    jobs = K.scan_tracked_jobs(read_table(spark, base_dir, "tracker_issues"))
    updates = read_stream_table(spark, base_dir, "status_updates", max_files)
    query = (updates.writeStream.foreachBatch(_notify(spark, root, jobs))
             .option("checkpointLocation", f"{root}/changes-progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return sent_notifications(spark, root)
