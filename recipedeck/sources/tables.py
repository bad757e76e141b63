"""Read the service's input tables with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from recipedeck.schemas import TABLES
from recipedeck.session import prepare


# Tables whose rows carry heavy per-row work: text parsed row by row (YAML
# manifests, JSON patches and records, issue bodies, receipts, lenient
# configs), and matrix requests, each of which expands into a whole matrix
# and document.
ROW_HEAVY_TABLES = frozenset({"manifest_files", "status_updates", "tracker_issues",
                              "receipt_files", "job_submissions", "run_requests",
                              "matrix_requests"})


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows round-robin over every core when the scan yields fewer
    partitions than there are cores.

    A Parquet file is split only at row-group boundaries, so a few large files
    with one row group each would leave the parse that follows on a few cores.
    Inputs arriving as many files already have enough partitions and are
    returned unchanged, without a shuffle.  Column pruning and filters still
    reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the table's declared schema.

    Tables with heavy per-row work are spread over all cores first when
    they arrive in too few partitions (see ``spread``).
    """
    prepare(spark)
    df = spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in ROW_HEAVY_TABLES else df


def read_files(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Rows of the table ``name`` from some of its files, whose names are taken literally."""
    prepare(spark)
    literal = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    df = spark.read.schema(TABLES[name]).parquet(*literal)
    return spread(df) if name in ROW_HEAVY_TABLES else df


def read_stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None):
    """Read ``{base_dir}/{name}.parquet`` as a stream of Parquet files.

    The table may be one file or a folder that keeps receiving files; a single
    file is watched through its folder with a name filter.
    """
    prepare(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
    return reader.parquet(path)
