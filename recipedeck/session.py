"""Session settings the operators rely on, and where jobs keep their tables."""

from __future__ import annotations

import sys
import tempfile

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Job records and status patches are JSON written by Python tools, where a
# repeated key keeps its last value.  Spark's variant parser rejects repeated
# keys unless told to keep the last one, which is the behaviour we need.
# Python workers hold a whole batch of rows at once, and a row may be a file.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators need; safe to call repeatedly.

    The few Python helpers that run inside tasks (YAML and lenient-config
    parsing) are shipped by value with each job, so executors need only
    PySpark and PyYAML installed, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules["recipedeck"])
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming progress.

    Uses ``spark.checkpoint.dir`` as configured for the cluster.  Only a local
    session without that setting gets a fresh temporary folder, which is then
    also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    folder = tempfile.mkdtemp(prefix="recipedeck-")
    sc.setCheckpointDir(folder)
    return folder


def table_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, for one job's written tables."""
    return "/".join([shared_dir(spark), "recipedeck", *parts])
