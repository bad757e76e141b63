"""Outcome reports and notifications against the brute-force model."""

import datetime as dt
import os
import re
import shutil

import pyarrow.parquet as pq
from recipedeck.plans import jobs as J
from recipedeck.streaming import job_state as S
from recipedeck.streaming.notifications import job_notifications_stream


def test_no_status_updates_give_no_days(spark, small):
    none = spark.read.parquet(f"{small}/status_updates.parquet").where("false")
    jobs = J.K.scan_tracked_jobs(spark.read.parquet(f"{small}/tracker_issues.parquet"))
    assert J.T.status_summary_by_day(jobs, none).count() == 0


def test_summary_refreshes_on_a_timer(spark, small, tmp_path):
    query = S.start_summary_refresh(spark, small, str(tmp_path / "timed"), refresh="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    timed = sorted(map(str, S.latest_summary(spark, str(tmp_path / "timed")).collect()))
    assert timed == sorted(map(str, J.status_summary(spark, small).collect()))
