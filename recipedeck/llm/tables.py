"""Reading corpus tables, writing intermediate ones, and the labels' split."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.session import prepare, table_dir


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``{base_dir}/{name}.parquet`` with whatever columns it has."""
    return prepare(spark).read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written to a new folder of the shared store and read back.

    Cuts the lineage: a lost executor costs a reread, not the work before it,
    and branches that use the result do not repeat that work.
    """
    spark = df.sparkSession
    folder = table_dir(spark, "llm", uuid.uuid4().hex)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def join_spread(rows: DataFrame, few: DataFrame, keys: list[str], spread_by: str, how: str = "inner",
                parts: int = 16) -> DataFrame:
    """``rows`` joined with ``few``, which has one row per key, each key over ``parts`` tasks.

    ``few`` is repeated that often, so that a key with very many rows costs no one
    task more than its share. ``spread_by`` is a column that tells a key's rows apart.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    repeated = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*keys, "part"], how).drop("part")


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``.

    Null ids have no fold of their own and count as fold -1.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))

