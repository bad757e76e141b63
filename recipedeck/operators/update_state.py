"""The state that status updates add up to, kept as changes in a shared folder.

Each set of new updates is folded by itself and only that fold is written, as one
more version under ``{root}/changes``. Readers merge the changes since the last
full state. Every ``COMPACT_EVERY`` versions they are merged into a new full state
under ``{root}/full``, so a small set of updates writes little however large the
state has grown.

A state has rows of four kinds:

- ``field``: a job's key, its winning value and the update that set it;
- ``job``: how many updates a job had, and the time of the last;
- ``ids``: a range of update ids that were counted, so repeated deliveries are
  told from new updates without keeping every id;
- ``file``: an input file whose updates are in the state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from recipedeck.operators import tracking as T
from recipedeck.sources import store

STATE_SCHEMA = StructType([
    StructField("tracking_id", StringType()), StructField("key", StringType()),
    StructField("value_json", StringType()), StructField("updated_at", TimestampType()),
    StructField("update_id", LongType()), StructField("n_updates", LongType()),
    StructField("last_id", LongType()), StructField("kind", StringType()),
])
COMPACT_EVERY = 32
#: A range of ids does not cross a multiple of this, which bounds what is sorted together.
IDS_TOGETHER = 4096


def _rows(df: DataFrame, kind: str, **values: F.Column) -> DataFrame:
    """``df`` as state rows of one kind; columns not given are null."""
    given = {"kind": F.lit(kind), **values}
    return df.select(*[given.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
                       for field in STATE_SCHEMA])


def _block(update_id: str) -> F.Column:
    return F.floor(F.col(update_id) / IDS_TOGETHER)


def id_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges(update_id, last_id)``, none of which overlap, with adjoining ones joined."""
    order = Window.partitionBy("block").orderBy("update_id")
    placed = ranges.select("update_id", "last_id", _block("update_id").alias("block"))
    apart = F.coalesce(F.col("update_id") > F.lag("last_id").over(order) + 1, F.lit(True))
    return (placed.withColumn("apart", apart.cast("int"))
            .withColumn("number", F.sum("apart").over(order)).groupBy("block", "number")
            .agg(F.min("update_id").alias("update_id"), F.max("last_id").alias("last_id")))


def unseen_updates(updates: DataFrame, state: DataFrame) -> DataFrame:
    """One row for each update id that ``state`` has not counted."""
    seen = state.where("kind = 'ids'").select(_block("update_id").alias("block"), F.col("update_id").alias("first"),
                                              F.col("last_id").alias("last"))
    fresh = T.dedup_updates(updates).withColumn("block", _block("update_id"))
    return fresh.join(seen, (fresh["block"] == seen["block"]) & F.col("update_id").between(
        F.col("first"), F.col("last")), "left_anti").drop("block")


def fold_updates(fresh: DataFrame) -> DataFrame:
    """State rows of updates that were not counted before, one row per update."""
    patches = T.with_patch(fresh)
    # Updates whose patch is no JSON object are skipped after each generator or inside the
    # aggregate, so that every patch is parsed once per branch.
    fields = (patches.select("tracking_id", "updated_at", "update_id", F.explode_outer("patch_map").alias("key", "value"))
              .where("key is not null").withColumn("value_json", F.to_json("value"))
              .groupBy("tracking_id", "key").agg(F.max_by(
                  F.struct("value_json", "updated_at", "update_id"), F.struct("updated_at", "update_id")).alias("w")))
    applied_at = F.when(F.col("patch_map").isNotNull(), F.col("updated_at"))
    jobs = (patches.select("tracking_id", applied_at.alias("at")).groupBy("tracking_id")
            .agg(F.count("at").alias("n"), F.max("at").alias("at")).where("n > 0"))
    ids = id_ranges(fresh.select("update_id", F.col("update_id").alias("last_id")))
    return (_rows(fields, "field", tracking_id=F.col("tracking_id"), key=F.col("key"), value_json=F.col("w.value_json"),
                  updated_at=F.col("w.updated_at"), update_id=F.col("w.update_id"))
            .unionAll(_rows(jobs, "job", tracking_id=F.col("tracking_id"), n_updates=F.col("n"), updated_at=F.col("at")))
            .unionAll(_rows(ids, "ids", update_id=F.col("update_id"), last_id=F.col("last_id"))))


def merge_changes(rows: DataFrame) -> DataFrame:
    """State rows of several folds as those of one: the latest update wins per key, counts add."""
    fields = (rows.where("kind = 'field'").groupBy("tracking_id", "key").agg(F.max_by(
        F.struct("value_json", "updated_at", "update_id"), F.struct("updated_at", "update_id")).alias("w")))
    jobs = rows.where("kind = 'job'").groupBy("tracking_id").agg(
        F.sum("n_updates").alias("n"), F.max("updated_at").alias("at"))
    ids = id_ranges(rows.where("kind = 'ids'"))
    files = rows.where("kind = 'file'").select("key").distinct()
    return (_rows(fields, "field", tracking_id=F.col("tracking_id"), key=F.col("key"), value_json=F.col("w.value_json"),
                  updated_at=F.col("w.updated_at"), update_id=F.col("w.update_id"))
            .unionAll(_rows(jobs, "job", tracking_id=F.col("tracking_id"), n_updates=F.col("n"), updated_at=F.col("at")))
            .unionAll(_rows(ids, "ids", update_id=F.col("update_id"), last_id=F.col("last_id")))
            .unionAll(_rows(files, "file", key=F.col("key"))))


def folded_patches(state: DataFrame) -> DataFrame:
    """State rows -> the ``fold_patches`` shape (tracking_id, fields, n_updates, last_update)."""
    merged = merge_changes(state)
    fields = (merged.where("kind = 'field'").groupBy("tracking_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "key", F.expr("parse_json(value_json)").alias("value")))).alias("fields")))
    jobs = merged.where("kind = 'job'").select("tracking_id", "n_updates", F.col("updated_at").alias("last_update"))
    return jobs.join(fields, "tracking_id", "left")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The state's rows; not merged."""
    return store.read_changes(spark, root, STATE_SCHEMA)


def add_updates(spark: SparkSession, root: str, updates: DataFrame, version: int,
                files: DataFrame | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Fold ``updates`` into the state as ``version``; ``files(file)`` are where they came from.

    A version that is already there is left alone, so a repeated call changes nothing.
    """
    if version > store.latest_change(spark, root):
        # Kept while it is folded in branches, which would each read the input again.
        fresh = unseen_updates(updates, read_changes(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = fold_updates(fresh)
            if files is not None:
                rows = rows.unionAll(_rows(files, "file", key=F.col("file")))
            store.write_version(rows, f"{root}/changes", version, partition_by=["kind"])
        finally:
            fresh.unpersist()
    store.write_full(merge_changes, root, STATE_SCHEMA, spark, compact_every, partition_by=["kind"])


def current_state(spark: SparkSession, jobs: DataFrame, root: str) -> DataFrame:
    """Tracked jobs with every update in the state applied."""
    return T.apply_updates(jobs, folded_patches(read_changes(spark, root)))


def unread_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """(path, file) of files below ``folder`` that are not in the state.

    ``file`` names a file with its size and time, so one that was written again
    counts as new. Only file listings are read.
    """
    listed = spark.read.format("binaryFile").load(folder).select(
        "path", F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")).alias("file"))
    known = read_changes(spark, root).where("kind = 'file'").select(F.col("key").alias("file"))
    return listed.join(known, "file", "left_anti")
