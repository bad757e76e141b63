"""Manifest and run-matrix jobs over ``manifest_files`` and ``matrix_requests``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from recipedeck.functions import values as V
from recipedeck.operators import catalog as C
from recipedeck.operators import matrix as M
from recipedeck.sources.manifest_folder import read_manifest_folder
from recipedeck.sources.manifests import parse_manifests
from recipedeck.session import table_dir
from recipedeck.sources import store
from recipedeck.sources.small_files import can_open_files, write_small_files
from recipedeck.sources.store import folder_key
from recipedeck.sources.tables import read_table, spread


def _root(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else table_dir(spark, job, folder_key(base_dir))


def load_manifests(spark: SparkSession, base_dir: str, persist: bool = True) -> DataFrame:
    """Parsed manifests; kept for reuse because the YAML parse runs in Python."""
    parsed = parse_manifests(read_table(spark, base_dir, "manifest_files"))
    return parsed.persist(StorageLevel.MEMORY_AND_DISK) if persist else parsed


def manifest_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manifest file with whether it parses, its entry count and defaults flag."""
    return load_manifests(spark, base_dir, persist=False).select(
        "file_path", "ok", "n_recipes", "has_defaults")


MANIFEST_TABLE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("content", StringType()),
    StructField("size_bytes", LongType()), StructField("ok", BooleanType()),
    StructField("n_recipes", IntegerType())])


def manifest_folder_load(spark: SparkSession, folder: str, known_as: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Load a folder tree of YAML manifest files and say which of them can be used.

    Publishes the next version of ``{out}/manifests``, which replaces the one
    before it, and returns it as written. See ``read_manifest_folder`` for the
    files read and for ``known_as``.
    """
    root = _root(spark, "manifest_folder_load", folder, out_dir)
    files = parse_manifests(spread(read_manifest_folder(spark, folder, known_as)),
                            keep=("content", "size_bytes"))
    written = store.publish(files.select(*MANIFEST_TABLE_SCHEMA.fieldNames()), f"{root}/manifests")
    return spark.read.schema(MANIFEST_TABLE_SCHEMA).parquet(written)


PARSE_ERRORS_SCHEMA = StructType([StructField("file_path", StringType()),
                                  StructField("error_kind", StringType()),
                                  StructField("message", StringType())])


def manifest_parse_errors(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Quarantine the manifest files that cannot yield a matrix, with the first error kind.

    Publishes the next version of ``{out}/quarantine`` and returns it as written.
    """
    root = _root(spark, "manifest_parse_errors", base_dir, out_dir)
    errors = (load_manifests(spark, base_dir, persist=False)
              .filter(F.col("error_kind").isNotNull())
              .select(*PARSE_ERRORS_SCHEMA.fieldNames()))
    written = store.publish(errors, f"{root}/quarantine")
    return spark.read.schema(PARSE_ERRORS_SCHEMA).parquet(written)


def recipe_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per recipe entry of every parsable manifest, with its defaults."""
    return C.explode_recipes(load_manifests(spark, base_dir, persist=False)).select(
        "file_path", "pos", "name", F.expr(V.manifest_json_of("recipe")).alias("recipe_json"),
        F.expr(V.manifest_json_of("defaults")).alias("defaults_json"))


def recipe_enabled_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipe entries whose own ``enabled`` flag is absent or truthy."""
    recipes = C.explode_recipes(load_manifests(spark, base_dir, persist=False))
    return C.filter_enabled(recipes).select("file_path", "pos", "name")


def recipe_defaults_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry laid over its manifest's defaults; config merged one level."""
    recipes = C.explode_recipes(load_manifests(spark, base_dir, persist=False))
    return C.merge_defaults(recipes).select(
        "file_path", "pos",
        F.when(~F.col("merge_error"), F.expr(V.manifest_json_of("merged"))).alias("merged_json"),
        F.col("merge_error").alias("error"))


def matrix_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled, merged entries projected onto the seven matrix fields."""
    rows = C.enabled_matrix_rows(load_manifests(spark, base_dir, persist=False))
    return rows.select("file_path", "pos", *C.MATRIX_COLUMNS, "error")


def enabled_recipes_by_type_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled recipes per effective type and queue across all manifests."""
    rows = C.enabled_matrix_rows(load_manifests(spark, base_dir, persist=False))
    return C.count_by_type_queue(rows)


def duplicate_recipe_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that occur more than once within one manifest."""
    return C.duplicate_names(C.explode_recipes(load_manifests(spark, base_dir, persist=False)))


def recipe_usage_across_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipe name and type: manifests enabling it and enabled entries."""
    rows = C.enabled_matrix_rows(load_manifests(spark, base_dir, persist=False))
    return C.usage_across_manifests(rows)


class MatrixInputs:
    """Parsed manifests and their derived tables, shared by the request jobs."""

    def __init__(self, spark: SparkSession, base_dir: str, manifests: DataFrame | None = None,
                 requests: DataFrame | None = None):
        self.manifests = (manifests.persist(StorageLevel.MEMORY_AND_DISK) if manifests is not None
                          else load_manifests(spark, base_dir))
        self.requests = (requests if requests is not None
                         else read_table(spark, base_dir, "matrix_requests"))
        self.recipes = C.explode_recipes(self.manifests)
        self.enabled_rows = C.enabled_matrix_rows(self.manifests)
        self._outcomes = None
        self._selected = None

    def outcomes(self) -> DataFrame:
        """Per-request outcome, kept: about one small row per request, used by
        several branches of every request job."""
        if self._outcomes is None:
            self._outcomes = M.request_outcomes(
                self.requests, self.manifests, self.recipes, self.enabled_rows,
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._outcomes

    def selected(self) -> DataFrame:
        """Selected entries of requests with a selection, kept like ``outcomes``."""
        if self._selected is None:
            self._selected = M.selected_entries(
                self.requests, self.manifests, self.recipes,
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._selected

    def matrix(self) -> DataFrame:
        return M.matrix_rows(self.outcomes(), self.enabled_rows, self.selected())

    def release(self) -> None:
        """Drop the kept frames; for jobs that have written their results."""
        for df in (self._outcomes, self._selected, self.manifests):
            if df is not None:
                df.unpersist()

    def parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """What the per-request results are made of: outcomes, enabled rows, selected entries."""
        return self.outcomes(), self.enabled_rows, self.selected()


def recipe_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """For requests with a selection, the first entry of each selected name."""
    m = MatrixInputs(spark, base_dir)
    return m.selected().select("request_id", "pos", "name")


def missing_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected names that the request's manifest does not contain."""
    m = MatrixInputs(spark, base_dir)
    return M.missing_selections(m.requests, m.manifests, m.recipes)


def manifest_recipe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled recipe count per request (the generator's count output)."""
    return MatrixInputs(spark, base_dir).outcomes().select("request_id", "n_recipes", "failed")


def manifest_recipe_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered enabled recipe names per request (the generator's list output)."""
    return M.recipe_lists(*MatrixInputs(spark, base_dir).parts())


def selection_request_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request with a selection on a parsable manifest: asked, found, enabled, missing."""
    out = MatrixInputs(spark, base_dir).outcomes()
    parsable = ~F.coalesce(
        F.col("reason").isin("manifest_missing", "manifest_unparsable", "recipes_null"),
        F.lit(False))
    return (out.filter(F.col("has_selection") & parsable)
        .select("request_id", "n_selected", "n_found", "n_enabled",
                F.col("n_missing").cast("int").alias("n_missing")))


MATRIX_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("pos", IntegerType())]
    + [StructField(c, StringType()) for c in C.MATRIX_COLUMNS])
QUARANTINE_SCHEMA = StructType([StructField("request_id", LongType()),
                                StructField("reason", StringType())])


def manifest_matrix_build(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Expand every matrix request into run-matrix rows and publish them.

    Writes the next version of ``{out}/matrix`` and of ``{out}/quarantine``
    (failed requests with their reason) and returns the matrix as written.
    """
    root = _root(spark, "manifest_matrix_build", base_dir, out_dir)
    m = MatrixInputs(spark, base_dir)
    outcomes = m.outcomes()
    matrix = M.matrix_rows(outcomes, m.enabled_rows, m.selected())
    written = store.publish(matrix.select(*MATRIX_SCHEMA.fieldNames()), f"{root}/matrix")
    store.publish(outcomes.filter(~F.col("matrix_ok")).select("request_id", "reason"),
                  f"{root}/quarantine")
    m.release()
    return spark.read.schema(MATRIX_SCHEMA).parquet(written)


def matrix_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one compact include-document per successful request as text.

    Each request's document is the file ``{request_id}.json`` of a new version
    folder. Where the store cannot be written by name, it lies in a folder of its
    own, ``request_id={request_id}``. The documents are computed once, kept while
    they are written, and returned from there.
    """
    root = _root(spark, "matrix_documents", base_dir, out_dir)
    docs = (M.matrix_documents(*MatrixInputs(spark, base_dir).parts())
            .select("request_id", "document").persist(StorageLevel.MEMORY_AND_DISK))
    current = store.latest(spark, root)
    version = current[0] + 1 if current else 1
    # Requests of one popular manifest arrive together; hashing by request over one
    # partition per core spreads the files that each task writes.
    dealt = docs.repartition(spark.sparkContext.defaultParallelism, "request_id")
    if can_open_files(root):
        write_small_files(dealt.select(F.concat("request_id", F.lit(".json")).alias("name"),
                                       F.col("document").alias("content")), store.version_folder(root, version))
    else:
        store.write_version(dealt.select("document", "request_id"), root, version,
                            partition_by=["request_id"], fmt="text")
    return docs


def matrix_resource_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matrix rows whose effective resources break the site's format rules."""
    from recipedeck.operators import launch as L

    rows = MatrixInputs(spark, base_dir).matrix()
    checked = L.validate_resources(L.resolve_resources(L.with_json_config(rows)))
    return checked.filter(F.size("violations") > 0).select("request_id", "pos", "violations")


MANIFEST_CHANGE_LOG_SQL = """
SELECT coalesce(a.file_path, b.file_path) AS file_path,
       CASE WHEN b.file_path IS NULL THEN 'added' WHEN a.file_path IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.modified_at AS modified_before, a.modified_at AS modified_after
FROM manifest_files a FULL JOIN manifest_files_before b ON a.file_path = b.file_path
WHERE a.file_path IS NULL OR b.file_path IS NULL OR a.content IS DISTINCT FROM b.content
"""


def manifest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files added, removed or changed between two snapshots of manifest files.

    Only the content decides whether a file changed. Contents are compared by
    digest, so the join moves no manifest text.
    """
    sides = [files.select("file_path", "modified_at", F.sha2("content", 256).alias("digest"),
                          F.lit(True).alias("here")).alias(name)
             for name, files in (("before", before), ("after", after))]
    change = (F.when(F.col("before.here").isNull(), "added").when(F.col("after.here").isNull(), "removed")
              .when(~F.col("before.digest").eqNullSafe(F.col("after.digest")), "changed"))
    return (sides[0].join(sides[1], F.col("before.file_path") == F.col("after.file_path"), "full")
            .select(F.coalesce("after.file_path", "before.file_path").alias("file_path"),
                    change.alias("change"), F.col("before.modified_at").alias("modified_before"),
                    F.col("after.modified_at").alias("modified_after"))
            .where("change is not null"))


def manifest_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed in the manifest files since the earlier snapshot."""
    return manifest_changes(read_table(spark, base_dir, "manifest_files_before"),
                            read_table(spark, base_dir, "manifest_files"))
