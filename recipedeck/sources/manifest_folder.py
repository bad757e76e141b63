"""Read a folder tree of YAML manifest files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.session import prepare
from recipedeck.sources.small_files import can_open_files, list_files, literal_path, qualified, with_contents

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ENDINGS = ("*.yml", "*.yaml")
ENDINGS_GLOB = "*.{yml,yaml}"


def _overlooked(spark: SparkSession, fs, root: str) -> tuple[list[str], list[tuple]]:
    """What Spark's file listing skips below ``root``.

    It skips folders whose names start with a dot or an underscore, unless they
    are asked for: returned as one pattern per level of the tree. It also leaves
    out empty files and files that have such names themselves: returned as rows.
    """
    jvm = spark.sparkContext._jvm

    def matches(pattern: str):
        return fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []

    def row(status):
        content = b""
        if status.getLen() > 0:
            stream = fs.open(status.getPath())
            try:
                content = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            finally:
                stream.close()
        changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        return status.getPath().toString(), changed, status.getLen(), content

    patterns, rows, level = [], [], root
    while len(matches(f"{level}/*")) > 0:
        if len(matches(f"{level}/[._]*")) > 0:
            patterns.append(f"{level}/[._]*")
        hidden = [s for s in matches(f"{level}/[._]{ENDINGS_GLOB}")
                  if s.getLen() > 0 and not re.match("_.*=", s.getPath().getName())]
        empty = [s for s in matches(f"{level}/{ENDINGS_GLOB}") if s.getLen() == 0]
        rows += [row(s) for s in hidden + empty if s.isFile()]
        level += "/*"
    return patterns, rows


def read_manifest_folder(spark: SparkSession, folder: str, known_as: str | None = None) -> DataFrame:
    """Every ``.yml`` and ``.yaml`` file below ``folder``, hidden folders included.

    Returns the columns of ``manifest_files``. ``known_as`` is the path by which
    the manifests' users know the folder, if it is not where it is read from.
    The text is unchanged, but for bytes that are not UTF-8, which become
    replacement characters. A folder that does not exist is an error. Tasks list
    the tree and read the files; where only Spark can reach the store, the driver
    lists it, and reads the files with a hidden name of their own.
    """
    prepare(spark)
    root = qualified(spark, folder)
    if can_open_files(root):
        files = with_contents(list_files(spark, root, ENDINGS, hidden=True)).withColumnRenamed("modified_at", "modificationTime")
    else:
        files = _read_through_spark(spark, root)
    below = F.substring("path", len(root) + 1, 2**31 - 1)
    return files.select(
        F.concat(F.lit((folder if known_as is None else known_as).rstrip("/")), below).alias("file_path"),
        F.expr("make_valid_utf8(cast(content as string))").alias("content"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def _read_through_spark(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` with the columns of ``FILE_SCHEMA``, listed by Spark."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root or "/")
    pattern = literal_path(root)
    hidden, rows = _overlooked(spark, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), pattern)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", ENDINGS_GLOB).load([pattern, *hidden])
            .unionByName(spark.createDataFrame(rows, FILE_SCHEMA)))
