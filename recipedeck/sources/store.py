"""Versioned tables in a shared folder, for jobs that must be safe to rerun.

Each write goes to a new folder ``{root}/{version:010d}-{token}``.  A version
counts once Spark's job commit has written its ``_SUCCESS`` marker, so a job
stopped midway leaves no visible change, and nothing is ever overwritten or
deleted.  Readers take the newest committed version.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"^(\d{10})-[0-9a-f]{32}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _version_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder) of every version under ``root``, newest first, finished or not."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(((int(match.group(1)), f"{root}/{match.group(0)}")
                   for match in map(_VERSION_DIR.match, names) if match), reverse=True)


def committed_versions(spark: SparkSession, root: str, after: int = 0) -> list[tuple[int, str]]:
    """(version, folder) of every committed version above ``after``, oldest first."""
    return [(version, folder) for version, folder in reversed(_version_folders(spark, root))
            if version > after and exists(spark, f"{folder}/_SUCCESS")]


def latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest committed version; looks at no older ones."""
    return next((found for found in _version_folders(spark, root) if exists(spark, f"{found[1]}/_SUCCESS")), None)


def new_token() -> str:
    return uuid.uuid4().hex


def version_folder(root: str, version: int) -> str:
    """A new folder for ``version`` of the table at ``root``."""
    return f"{root}/{version:010d}-{new_token()}"


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as ``version`` of the table at ``root``; returns its folder."""
    folder = version_folder(root, version)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    current = latest(df.sparkSession, root)
    return write_version(df, root, (current[0] + 1) if current else 1, partition_by)


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version, or an empty table with ``schema``."""
    current = latest(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current[1])


def read_changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of the last full version under ``{root}/full`` and of all changes since, not merged."""
    full = latest(spark, f"{root}/full")
    changes = dict(committed_versions(spark, f"{root}/changes", after=full[0] if full else 0))
    folders = [*([full[1]] if full else []), *changes.values()]
    read = [spark.read.schema(schema).option("basePath", folder).parquet(folder) for folder in folders]
    return reduce(DataFrame.unionAll, read) if read else spark.createDataFrame([], schema)


def latest_change(spark: SparkSession, root: str) -> int:
    """The number of the newest change under ``root``; 0 before the first."""
    found = [latest(spark, f"{root}/{part}") for part in ("changes", "full")]
    return max((version for version, _ in filter(None, found)), default=0)


def write_full(merge: Callable[[DataFrame], DataFrame], root: str, schema: StructType, spark: SparkSession,
               every: int, partition_by: list[str] | None = None) -> None:
    """Merge all changes into a new full version once there are ``every`` since the last."""
    newest, full = latest_change(spark, root), latest(spark, f"{root}/full")
    if newest - (full[0] if full else 0) >= every:
        write_version(merge(read_changes(spark, root, schema)), f"{root}/full", newest, partition_by)


def folder_key(path: str) -> str:
    """A stable name for an input folder, to keep each input's outputs apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()
