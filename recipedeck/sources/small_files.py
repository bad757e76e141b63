"""Folders of many small text files: read them in few tasks, and write one file per row.

Tasks list the folders and read the files, so that neither names nor contents pass
through the driver. Only where tasks cannot open a store by name, reading goes through
Spark's own file source, which lists on the driver.
Writing is a data source of its own, as Spark's writers choose file names themselves:
tasks write each row under the name it gives, and the commit adds the marker that
makes the folder count.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from recipedeck.session import prepare, table_dir

FILES = "path string, stamp string, modified_at timestamp, content string"
#: So many new files are opened by name; if there are more, the whole folder is read.
MAX_FILES_BY_NAME = 10_000
#: Files that one task reads, about, and bytes that it hands on at once.
FILES_PER_TASK, BATCH_BYTES = 5_000, 4 << 20
_LISTED = "path string, is_folder boolean, length long, modified_at timestamp"


def _scan(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(paths))


def literal_path(path: str) -> str:
    """A path as a pattern that matches only itself."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_stamp() -> F.Column:
    """Size and time of a file: they change when it is written again."""
    return F.concat_ws("|", "length", F.unix_micros("modificationTime"))


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder's full path with its scheme, as Spark names it. A folder that does not exist is an error."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") or "/")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        raise FileNotFoundError(f"no such folder: {folder}")
    return fs.makeQualified(jpath).toString().rstrip("/")


def _entries(folder: str) -> Iterator[tuple[str, bool, int, int]]:
    """(name, is a folder, length, milliseconds of the last change) of what a folder holds."""
    files, place = file_system(folder)
    if files.type_name != "local":
        for found in files.get_file_info(arrow_fs.FileSelector(place)):
            yield found.base_name, found.type == arrow_fs.FileType.Directory, found.size or 0, (found.mtime_ns or 0) // 10**6
        return
    with os.scandir(place or "/") as entries:
        for entry in entries:
            try:
                status = entry.stat()
            except FileNotFoundError:  # it went meanwhile, or is a link to nothing
                continue
            yield entry.name, entry.is_dir(), status.st_size, status.st_mtime_ns // 10**6


def list_files(spark: SparkSession, root: str, patterns: tuple[str, ...], hidden: bool = False) -> DataFrame:
    """(path, length, modified_at) of the files below ``root`` whose names fit one of ``patterns``.

    ``root`` is a qualified path that tasks can open. The folders of each level of
    the tree are dealt over tasks. Without ``hidden``, files and folders count as
    they do for Spark, which skips names that start with a dot or an underscore.
    """
    def skipped(name: str) -> bool:
        return not hidden and (name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")))],
                names=["path", "is_folder", "length", "modified_at"])

        rows = []
        for batch in batches:
            for folder in batch["path"].to_pylist():
                for name, is_folder, length, changed in _entries(folder):
                    if not skipped(name) and (is_folder or any(fnmatchcase(name, pattern) for pattern in patterns)):
                        rows.append((f"{folder}/{name}", is_folder, length, changed * 1000))
                    if len(rows) == 10_000:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    levels, folders = [], spark.createDataFrame([(root,)], "path string")
    listing = table_dir(spark, "file_lists", uuid.uuid4().hex)
    while not levels or not folders.isEmpty():
        levels.append(f"{listing}/{len(levels)}")
        (folders.repartition(spark.sparkContext.defaultParallelism, "path")
         .mapInArrow(listed, _LISTED).write.parquet(levels[-1]))
        folders = spark.read.schema(_LISTED).parquet(levels[-1]).where("is_folder").select("path")
    return spark.read.schema(_LISTED).parquet(*levels).where("not is_folder").drop("is_folder")


def with_contents(files: DataFrame) -> DataFrame:
    """``files(path, length, modified_at)`` with each file's bytes as ``content``, read in tasks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, size, start = [], 0, 0
            for place, path in enumerate(batch["path"].to_pylist(), 1):
                store, name = file_system(path)
                with store.open_input_stream(name) as opened:
                    contents.append(opened.read())
                size += len(contents[-1])
                if size >= BATCH_BYTES or place == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(start, place - start).columns, pa.array(contents, pa.binary())],
                        names=["path", "length", "modified_at", "content"])
                    contents, size, start = [], 0, place

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)
    return (files.select("path", "length", "modified_at").repartition(tasks, "path")
            .mapInArrow(read, "path string, length long, modified_at timestamp, content binary"))


def read_small_files(spark: SparkSession, folder: str, pattern: str, known: DataFrame | None = None) -> DataFrame:
    """(path, stamp, modified_at, content) of each file below ``folder`` whose name fits ``pattern``.

    Leaves out files in ``known(path, stamp)``. Bytes that are not UTF-8 become
    replacement characters. Empty files have null content and an empty stamp.
    """
    prepare(spark)
    root = qualified(spark, folder)
    if not can_open_files(root):
        return _read_through_spark(spark, folder, pattern, known)
    stamp = F.when(F.col("length") > 0, F.concat_ws("|", "length", F.unix_micros("modified_at"))).otherwise("")
    files = list_files(spark, root, (pattern,))
    if known is not None:
        files = files.withColumn("stamp", stamp).join(known, ["path", "stamp"], "left_anti")
    filled = F.col("length") > 0
    return with_contents(files).select(
        "path", stamp.alias("stamp"), F.when(filled, F.col("modified_at")).alias("modified_at"),
        F.when(filled, F.expr("make_valid_utf8(cast(content as string))")).alias("content"))


def _read_through_spark(spark: SparkSession, folder: str, pattern: str, known: DataFrame | None) -> DataFrame:
    """As ``read_small_files``, for stores that only Spark can reach."""
    files = _scan(spark, [literal_path(folder)], pattern)
    # Spark lists empty files but makes no rows of them. Only names pass through the driver here.
    named = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string")
    bare = files.select("path", file_stamp().alias("stamp"))
    bare = named.select(F.regexp_replace("path", "^file:/+", "file:/").alias("path")).join(bare, "path", "left").fillna("")
    if known is not None:
        bare = bare.join(known, ["path", "stamp"], "left_anti")
        few = [row["path"] for row in bare.where("stamp <> ''").limit(MAX_FILES_BY_NAME + 1).select("path").collect()]
        if not few:
            return bare.selectExpr("path", "stamp", "cast(null as timestamp) as modified_at", "cast(null as string) as content")
        if len(few) <= MAX_FILES_BY_NAME:
            files = _scan(spark, list(map(literal_path, few)), pattern)
    return bare.join(files, "path", "left").select(
        "path", "stamp", F.col("modificationTime").alias("modified_at"),
        F.expr("make_valid_utf8(cast(content as string))").alias("content"))


def file_system(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The store that holds a file or folder, as tasks open it, and its path there."""
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", folder)))


def can_open_files(folder: str) -> bool:
    """Whether tasks can open files below ``folder`` by name."""
    try:
        file_system(folder)
    except (ValueError, OSError, NotImplementedError):
        return False
    return True


class _FileWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows: Iterator) -> WriterCommitMessage:
        # A task that runs again writes the same files again.
        files, root = file_system(self.folder)
        made = set()
        for row in rows:
            path = f"{root}/{row['name']}"
            parent = path.rpartition("/")[0]
            if parent not in made:
                files.create_dir(parent, recursive=True)
                made.add(parent)
            with files.open_output_stream(path) as out:
                out.write((row["content"] or "").encode())
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = file_system(self.folder)
        files.create_dir(root, recursive=True)
        files.open_output_stream(f"{root}/_SUCCESS").close()


class NamedTextFiles(DataSource):
    """Rows of (name, content) as text files below a folder."""

    @classmethod
    def name(cls) -> str:
        return "named_text_files"

    def schema(self) -> str:
        return "name string, content string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _FileWriter(self.options["path"])


def write_small_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``files(name, content)`` as a text file below ``folder``, which must be new.

    Names may hold subfolders. The folder gets Spark's ``_SUCCESS`` marker when all are written.
    """
    prepare(files.sparkSession).dataSource.register(NamedTextFiles)
    files.select("name", "content").write.format(NamedTextFiles.name()).mode("append").save(folder)
